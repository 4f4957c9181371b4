"""Small tables that many rows look up, and tables that only one job needs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.settings import run_folder, staged

#: Tables up to this many rows (some tens of MB at most) are broadcast.
SMALL_ROWS = 200_000
#: Bits in a key filter: 16 MB, whatever the number of keys.
FILTER_BITS = 2**27
_BLOCK = 32_768  # bits in one bitmap of bitmap_construct_agg


def small_side(df: DataFrame) -> DataFrame:
    """``df`` stored once, and marked for broadcast if it has few rows (counted, not assumed)."""
    df = staged(df, "small_side")
    return F.broadcast(df) if df.count() <= SMALL_ROWS else df


def mark_likely(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``df`` with a boolean ``likely``: false only where ``key`` is certainly not in ``keys``.

    Rows that a join would find nothing for need not be shuffled. The keys' hashed bits are
    broadcast in a fixed size; very many keys only mean that more rows are likely.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    block, place = F.floor(slot / _BLOCK), slot % _BLOCK
    bits = keys.groupBy(block.alias("_block")).agg(F.bitmap_construct_agg(place).alias("_bits"))
    byte = F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))
    bit = F.pow(F.lit(2), place % 8).cast("int")
    likely = F.conv(F.hex(byte), 16, 10).cast("int").bitwiseAND(bit) > 0
    return (
        df.withColumn("_block", block)
        .join(F.broadcast(staged(bits, "key_filter")), "_block", "left")
        .select(*df.columns, F.coalesce(likely, F.lit(False)).alias("likely"))
    )


@contextmanager
def stored_for_now(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """``df`` stored in a new folder, which is removed at the end of the block.

    Whatever is read from it must be written by then.
    """
    spark, path = df.sparkSession, run_folder(df.sparkSession, job)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
