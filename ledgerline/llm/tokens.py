"""Token ids of whole texts, fast enough for corpora that repeat most of their words.

Byte-level BPE splits a text before every single space that a non-space follows, so each
space-separated word can be encoded on its own. ``TextEncoder`` keeps the ids of the words it
has seen, sends only new ones to the tokenizer, and puts texts together from them with Arrow's
column functions. A text where that does not hold (several spaces in a row, a space before other
white space) or that holds a very long word is encoded as a whole.
"""

from __future__ import annotations

import os
import re
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

END_ID = 2
CACHED_WORDS = 250_000
#: Texts to encode in one call.
ENCODED_TEXTS = 1_000
#: Texts whose words depend on each other, or that hold words too long to keep.
ENCODED_WHOLE = r" (?:[\x09-\x0d\x1c-\x20\x{85}\pZ]|$)|[^ ]{200}"
#: Latin letters, which every version of Unicode counts as such.
LETTERS = "".join(c for c in map(chr, range(0x250)) if c.isalpha())
#: The letters a word begins with, if the tokenizer is sure to split the word behind them.
STEM = re.compile(rf"[{LETTERS}]+(?=[\x00-@\[-`{{-\x7f]|\Z)")


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer file, read once by the driver and sent to every executor (a few MB).

    ``path`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _as_bytes(lists: list[list[int]]) -> list[bytes]:
    """Each list of ids as little-endian unsigned 32-bit integers."""
    data = np.fromiter(chain.from_iterable(lists), "<u4").tobytes()
    ends = np.cumsum([0, *map(len, lists)]) * 4
    return [data[a:b] for a, b in pairwise(ends.tolist())]


class TextEncoder:
    """Encodes texts to ids, each text followed by an end id.

    A null text counts as empty and gives the end id alone. Special tokens are not added.
    """

    def __init__(self, vocabulary: str, end_id: int = END_ID, cached_words: int = CACHED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.end = np.array([end_id], "<u4").tobytes()
        self.cached_words = cached_words
        self.words: dict[str, bytes] = {}  # ids of " word"
        self.rests: dict[str, bytes] = {}  # ids of what follows a stem
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.space = split(" ")[0][0]
        # The model reads bytes spelled as printable characters; most keep their Latin-1 one.
        spelled = chain.from_iterable(
            zip(c.encode().decode("latin-1"), split(c)[0][0], strict=True) for c in LETTERS
        )
        self.spelling = {byte: char for byte, char in spelled if byte != char}

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return _as_bytes([e.ids for e in found])

    def _learn(self, words: list[str]) -> None:
        """Keep the ids of new words. Stems go straight to the BPE model, each only once."""
        cut = [m.end() if (m := STEM.match(w)) else 0 for w in words]
        stems = list({w[:n] for w, n in zip(words, cut, strict=True) if n}.difference(self.words))
        spelled = " ".join(stems).encode().decode("latin-1")
        for byte, char in self.spelling.items():
            spelled = spelled.replace(byte, char)
        found = map(self.tokenizer.model.tokenize, (self.space + x for x in spelled.split(" ")))
        if stems:
            ids = _as_bytes([[token.id for token in tokens] for tokens in found])
            self.words.update(zip(stems, ids, strict=True))
        others = [(w, w[:n], w[n:] if n else " " + w)
                  for w, n in zip(words, cut, strict=True) if w and n < len(w)]
        rests = list({rest for _, _, rest in others}.difference(self.rests))
        self.rests.update(zip(rests, self._encode_each(rests), strict=True))
        self.words[""] = b""
        for word, stem, rest in others:
            self.words[word] = self.words[stem] + self.rests[rest]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` one after the other, and the number of ids of each text."""
        texts = texts.fill_null("")
        whole = pc.match_substring_regex(texts, ENCODED_WHOLE)
        split = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        starts, found = split.offsets.to_numpy(), split.flatten().dictionary_encode()
        words = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        places = found.indices.to_numpy().astype(np.int64)
        if len(self.words) + len(self.rests) > self.cached_words:
            # Words that have come back are likely to do so again; most others never do.
            self.words = {w: self.words[w] for w in words if w in self.words}
            self.rests.clear()
        self._learn([w for w in words if w not in self.words])
        # No space comes before the first word of a text, so it is encoded for each text anew.
        first = [words[i] for i in places[starts[:-1]]]
        for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            first[i] = texts[i].as_py()
        parts = [*map(self.words.__getitem__, words), *self._encode_each(first), self.end]
        places[starts[:-1]] = len(words) + np.arange(len(texts))
        places = np.insert(places, starts[1:], len(parts) - 1)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        lists = pa.LargeListArray.from_arrays(
            np.concatenate([[0], np.cumsum(sizes)]), np.frombuffer(b"".join(parts), "<u4")
        )
        ids = lists.take(pa.array(places)).flatten().to_numpy()
        return ids, np.add.reduceat(sizes[places], starts[:-1] + np.arange(len(texts)))


_encoders: dict[int, TextEncoder] = {}


def encoder(vocabulary: Broadcast) -> TextEncoder:
    """This worker process's encoder, with the words it has cached in earlier tasks."""
    key = hash(vocabulary.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(vocabulary.value)
    return _encoders[key]
