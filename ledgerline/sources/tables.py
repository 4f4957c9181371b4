"""Reading named tables from a folder of Parquet datasets, and checking required columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``: ``root/name.parquet`` if present, else ``root/name``.

    Both a single Parquet file and a folder of part files are accepted. The scan is lazy:
    Spark prunes it to the columns and row groups the caller's plan needs.
    """
    base = root.rstrip("/")
    try:
        return spark.read.parquet(f"{base}/{name}.parquet")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
    return spark.read.parquet(f"{base}/{name}")


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> DataFrame:
    """Fail with a clear message when ``df`` lacks any of ``columns``; return ``df`` unchanged."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{what} lacks required columns {missing}; it has {df.columns}")
    return df
