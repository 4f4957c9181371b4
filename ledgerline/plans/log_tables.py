"""Loading application logs into a table that can be searched by day."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.logs import parse_lines
from ledgerline.settings import run_folder, staged
from ledgerline.sources.tables import read_table
from ledgerline.streaming.targets import VersionedTable

COLUMNS = ("log_file", "line_no", "logged_at", "level", "thread", "message")
QUARANTINE = "log_file string, line_no bigint, value string"


def read_log_table(spark: SparkSession, table: str) -> DataFrame | None:
    """The loaded lines with their ``day``, which picks the folders a search reads; None if the
    table does not exist yet."""
    try:
        return spark.read.parquet(table)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return None


def load_log_table(lines: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Parse ``lines`` (``log_file``, ``line_no``, ``value``) into ``table``, one folder per day.

    Lines that do not parse go to ``quarantine`` unchanged. A load holds whole log files and replaces
    what an earlier one stored of them, so a rerun, also after a stop, leaves one copy of each line.
    Only the days that the files cover are written anew. Returns the table.
    """
    spark = lines.sparkSession
    rows = staged(parse_lines(lines), "parsed_lines")
    files = rows.select("log_file").distinct()
    loaded = rows.where("logged_at IS NOT NULL").select(*COLUMNS, F.to_date("logged_at").alias("day"))
    stored = read_log_table(spark, table)
    if stored is not None:
        days = [r["day"] for r in loaded.select("day").distinct().collect()]  # one row per day
        others = stored.where(F.col("day").isin(days)).join(files, "log_file", "left_anti")
        loaded = staged(loaded.unionByName(others), "loaded_days")  # read before it is replaced
    (
        # Ranges split a busy day over several tasks and files.
        loaded.repartitionByRange("day", "log_file", "line_no")
        .sortWithinPartitions("day", "log_file", "line_no")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(table)
    )
    rejected = VersionedTable(quarantine)
    known = rejected.versions(spark)
    kept = rejected.read(spark, QUARANTINE).join(files, "log_file", "left_anti")
    fresh = rows.where("logged_at IS NULL").select("log_file", "line_no", "value")
    rejected.write(kept.unionByName(fresh), known[-1] + 1 if known else 0)
    stored = read_log_table(spark, table)
    return loaded.limit(0) if stored is None else stored


def log_table_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the log lines of ``root`` into a new table, and return its lines."""
    work = run_folder(spark, "log_table")
    lines = read_table(spark, root, "log_lines")
    return load_log_table(lines, f"{work}/lines", f"{work}/quarantine").select(*COLUMNS)
