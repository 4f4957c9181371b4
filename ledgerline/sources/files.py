"""File readers and writers: CSV, Parquet, text lines and catalog tables.

CSV options are chosen so that text survives a write-then-read round trip unchanged: quotes
inside fields are doubled (not backslash-escaped), padding spaces are kept, and the empty string
and null are both written as an empty field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.columns import widen_integrals

# Text that common CSV producers write for a missing value. These are the tokens pandas reads as
# missing by default, so files written by pandas-based tools load with the same nulls.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

_CSV_READ = {"header": "true", "escape": '"', "mode": "FAILFAST"}
_CSV_WRITE = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}

# Times are written with microseconds so that a read-back gives the same instants.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Scan CSV files with a header row.

    Without ``schema`` the column types are inferred (one extra pass over the input; pass a
    schema for large inputs). Numbers with a fraction infer as DOUBLE (cast them, or
    pass a schema, where sums must be exact), and inferred 32-bit integers are widened to BIGINT so products
    of whole numbers cannot overflow. With ``schema``, columns are bound by header name, not
    position, and a header that does not match fails the read. Set ``multi_line`` only when
    quoted fields may hold line breaks: it stops Spark from splitting a file across tasks.
    """
    reader = spark.read.options(**_CSV_READ).option("multiLine", str(multi_line).lower())
    if schema is None:
        df = reader.options(inferSchema="true").csv(path)
        return widen_integrals(df, *df.columns)
    return reader.options(enforceSchema="false").schema(schema).csv(path)


def read_csv_null_tokens(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    null_tokens: Sequence[str] = NULL_TOKENS,
    multi_line: bool = False,
) -> DataFrame:
    """Scan CSV files with a header, reading any of ``null_tokens`` as null, then apply ``schema``.

    Every field is read as text first, so a token such as ``NA`` becomes null in any column,
    text columns included; the remaining text is cast to the schema's types by column name.
    Text a numeric column cannot hold fails the job.
    """
    raw = (
        spark.read.options(**_CSV_READ)
        .options(inferSchema="false", multiLine=str(multi_line).lower())
        .csv(path)
    )
    return apply_null_tokens(raw, schema, null_tokens)


def apply_null_tokens(
    raw: DataFrame, schema: T.StructType | str, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Select ``schema``'s columns from text columns: null tokens become null, the rest is cast.

    Works on batch and streaming frames alike.
    """
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}; it has {raw.columns}")
    tokens = list(null_tokens)
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        cleaned = F.when(c.isNull() | c.isin(tokens), F.lit(None)).otherwise(c)
        cols.append(cleaned.cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet dataset; filters and column choices of later steps reach the scan."""
    return spark.read.parquet(path)


def read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """One row (``value STRING``) per line of every file matching ``pattern``.

    A pattern that matches no file gives an empty frame instead of an error, so a day without
    logs reports zeros.
    """
    try:
        return spark.read.text(pattern)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
    return spark.createDataFrame([], T.StructType([T.StructField("value", T.StringType())]))


def write_parquet(df: DataFrame, path: str) -> str:
    """Replace the Parquet dataset at ``path`` with ``df``; return the path."""
    df.write.mode("overwrite").parquet(path)
    return path


def write_csv(
    df: DataFrame, path: str, single_file: bool = False, time_format: str = TIME_FORMAT
) -> str:
    """Replace the CSV output at ``path`` with ``df``: a header, no index column, text unchanged.

    The output is a folder of part files in the frame's row order. ``single_file`` funnels
    every row through one task; use it only for outputs known to be small. Timestamps are
    written in ``time_format``.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .options(**_CSV_WRITE)
        .options(timestampFormat=time_format, timestampNTZFormat=time_format)
        .csv(path)
    )
    return path


def write_lines(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Replace the text output at ``path`` with one line per row of the single string column."""
    if len(df.columns) != 1:
        raise ValueError(f"text output needs exactly one column, got {df.columns}")
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").text(path)
    return path


def write_table(df: DataFrame, name: str) -> str:
    """Replace the catalog table ``name`` (``db.table``) with ``df``; return the name.

    Works with the in-memory catalog and a Hive metastore alike. Duplicate column names are
    rejected by Spark before anything is written.
    """
    df.write.mode("overwrite").saveAsTable(name)
    return name
