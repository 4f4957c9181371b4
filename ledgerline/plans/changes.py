"""What changed between two daily snapshots, so that later jobs handle only those rows."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.files import write_parquet
from ledgerline.sources.tables import require_columns

# Snapshot folder name -> the column that identifies its rows.
SNAPSHOT_KEYS: Mapping[str, str] = {
    "trans": "trans_id",
    "order": "order_id",
    "account": "account_id",
    "client": "client_id",
    "disp": "disp_id",
    "district": "district_id",
    "loan": "loan_id",
}


def changed_rows(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` whose row differs: ``row_key, change, changed_columns, row``.

    ``change`` is ``added``, ``removed`` or ``changed``; ``changed_columns`` names the columns that
    differ, in table order, and is empty for the other two; ``row`` is the row in ``new`` (null if
    removed). Null equals null and text is compared exactly. Rows that share a key are copies and
    count once. A column that only one side has is null on the other. Keys should not be null: a
    row without one matches nothing, so it counts as removed and added.
    """
    for side in (old, new):
        require_columns(side, [key], "snapshot")
    names = [*new.columns, *(c for c in old.columns if c not in new.columns)]

    def side(df: DataFrame, name: str) -> DataFrame:
        # Copies are dropped by key, so the join finds both sides already dealt by it.
        return df.dropDuplicates([key]).select(
            F.col(f"`{key}`").alias(f"{name}_key"), F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(name)
        )

    def value(df: DataFrame, name: str, column: str) -> Column:
        return F.col(name)[column] if column in df.columns else F.lit(None)

    pairs = side(old, "old").join(side(new, "new"), F.expr("old_key = new_key"), "full")
    differing = F.array_compact(F.array(*[
        F.when(~value(old, "old", c).eqNullSafe(value(new, "new", c)), F.lit(c)) for c in names
    ]))
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    )
    found = pairs.select(
        F.when(F.col("new").isNull(), F.col("old_key")).otherwise(F.col("new_key")).alias("row_key"),
        change.alias("change"),
        F.when(change == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        F.col("new").alias("row"),
    )
    return found.where("change <> 'changed' OR size(changed_columns) > 0")


def write_changes(
    spark: SparkSession,
    old_root: str,
    new_root: str,
    out: str,
    keys: Mapping[str, str] = SNAPSHOT_KEYS,
    parallel_tables: int = 4,
) -> DataFrame:
    """Compare the snapshots table by table and replace three folders for each under ``out``.

    ``changes`` holds what ``changed_rows`` finds, ``upserts`` the added and changed rows as they
    are now, and ``removed`` the keys that are gone. A rerun leaves one copy. Returns ``dataset,
    row_key, change, changed_columns`` over all tables.
    """
    roots = [r.rstrip("/") for r in (old_root, new_root, out)]

    def compare(name: str, key: str) -> DataFrame:
        old, new = (spark.read.parquet(f"{r}/{name}") for r in roots[:2])
        base = f"{roots[2]}/{name}"
        changes = spark.read.parquet(write_parquet(changed_rows(old, new, key), f"{base}/changes"))
        write_parquet(changes.where("change <> 'removed'").select("row.*"), f"{base}/upserts")
        gone = changes.where("change = 'removed'").select(F.col("row_key").alias(key))
        write_parquet(gone, f"{base}/removed")
        return changes.select(
            F.lit(name).alias("dataset"), F.col("row_key").cast("bigint"), "change", "changed_columns"
        )

    with ThreadPoolExecutor(max_workers=max(1, parallel_tables)) as pool:
        return reduce(DataFrame.union, pool.map(compare, keys.keys(), keys.values()))
