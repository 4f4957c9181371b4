"""Exact de-duplication by progressive refinement.

Texts are equal when they match after every run of white space becomes one space. Cheap
properties rule most texts out before anything expensive is computed: a text whose length no
other text shares has no copy, nor has one whose length and first characters are unique. Only
the groups that survive both tests have their full texts hashed. Every test counts its groups
with partial sums, so a group that holds a third of all rows sends one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import SMALL_ROWS, small_side
from ledgerline.settings import staged
from ledgerline.sources.tables import read_table, require_columns

PREFIX_CHARS = 64


def normalized(text: str | Column) -> Column:
    """The text with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digest(text: str | Column) -> Column:
    """SHA-256 of the normalized text in UTF-8, as lower-case hex."""
    return F.sha2(normalized(text).cast("binary"), 256)


def _repeated(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("n").alias("n")).where("n > 1")


def copy_groups(docs: DataFrame, prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """Groups of two or more equal texts: ``digest, keep_id, group_size, keep_rows``.

    ``keep_id`` is the smallest non-null ``doc_id`` of the group (null if it has none), and
    ``keep_rows`` the number of rows that carry it. No copies, or an empty table, give no rows.
    """
    require_columns(docs, ["doc_id", "text"], "documents")
    text = normalized("text")
    chars, prefix = F.length(text), F.xxhash64(F.substring(text, 1, prefix_chars))
    counted = (
        docs.select(chars.alias("chars"), prefix.alias("prefix"))
        .groupBy("chars", "prefix")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    by_length = counted.join(_repeated(counted, ["chars"]).select("chars"), "chars", "left_semi")
    survivors = staged(
        _repeated(by_length, ["chars", "prefix"]).select("chars", "prefix"), "copy_candidates"
    )
    rows = docs.select("doc_id", "text", chars.alias("chars"), prefix.alias("prefix"))
    keys = ["chars", "prefix"]
    if survivors.count() <= SMALL_ROWS:
        # Texts are tested where they are read: the others are neither hashed nor moved.
        hashed = rows.join(F.broadcast(survivors), keys, "left_semi").withColumn(
            "digest", text_digest("text")
        )
    else:
        # Too many groups to send everywhere, and a digest is cheaper to move than its text.
        hashed = rows.select("doc_id", *keys, text_digest("text").alias("digest")).join(
            survivors, keys, "left_semi"
        )
    per_id = hashed.groupBy("digest", "doc_id").count()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "count"))
    return (
        per_id.groupBy("digest")
        .agg(first.alias("first"), F.sum("count").alias("group_size"))
        .where("group_size > 1")
        .select(
            "digest",
            F.col("first.doc_id").alias("keep_id"),
            "group_size",
            F.col("first.count").alias("keep_rows"),
        )
    )


def copy_report(docs: DataFrame) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts, the row with the smallest ``doc_id`` is kept (null ids count as largest); if
    several rows share that id, one of them is. Null texts equal empty ones.
    """
    rows = docs.groupBy("doc_id", text_digest("text").alias("digest")).count()
    joined = rows.join(small_side(copy_groups(docs)), "digest", "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", "count").alias("group_size"),
        F.explode(F.sequence(F.lit(1), "count")).alias("copy"),
        F.col("digest").alias("text_sha256"),
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as in ``copy_report``."""
    groups = small_side(copy_groups(docs))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    kept = (
        docs.select(row, text_digest("text").alias("digest"))
        .join(groups, "digest", "left")
        .where("group_size IS NULL OR row.doc_id <=> keep_id")
    )
    once = kept.where("keep_rows IS NULL OR keep_rows = 1").select("row.*")
    if groups.where("keep_rows > 1").isEmpty():
        return once
    return once.union(kept.where("keep_rows > 1").dropDuplicates(["digest"]).select("row.*"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """The copy report over all of ``documents``."""
    return copy_report(read_table(spark, root, "documents"))
