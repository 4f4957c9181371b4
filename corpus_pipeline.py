"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of tables) and works on what the stage before it kept; all
but the last return rows with the columns of ``documents``. A scheduler can run the stages one by
one and keep each result as Parquet, which ``run`` does in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.exact_dedup import drop_copies
from ledgerline.llm.mixing import take_mix
from ledgerline.llm.near_duplicates import drop_near_duplicates
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.toxicity import drop_toxic, train_toxicity
from ledgerline.settings import staged
from ledgerline.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop toxic documents, as learned from the labelled documents among ``docs``."""
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, root, "labels")))


def remove_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return drop_copies(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of each group of nearly equal texts."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and skip documents until every source has its share of the words."""
    return take_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_copies),
    ("near duplicates", remove_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; the result has one row per packed piece."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
