"""Preparing text corpora for language-model training: labelling, filtering, de-duplicating,
mixing, tokenizing and packing documents."""
