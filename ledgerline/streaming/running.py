"""Running aggregates over arriving files, kept current by Structured Streaming.

Each job reads a folder as a file stream with a fixed schema and keeps its aggregate in
Spark's state store, which lives in the checkpoint folder: a restarted job resumes from the last
committed batch, so no row is counted twice and none is skipped. Every micro-batch emits the new
values of the keys it changed (``update`` output mode), and those rows replace the stored rows
of the same keys in a ``KeyedTable``, which always holds one row per key.

The jobs run with ``availableNow``: they process everything that has arrived, in bounded
micro-batches, and stop. A scheduler calls them again when more files have landed; the
checkpoint remembers which files are done. For large state, set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider (see
``ledgerline.settings.STREAMING_CONF``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.columns import day_key, keyword_count_columns, line_total
from ledgerline.streaming.consume import KEEP_FILES
from ledgerline.streaming.targets import KeyedTable


def file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: str,
    file_format: str = "parquet",
    max_files_per_batch: int = 5000,
) -> DataFrame:
    """A stream of the rows of the files arriving in ``source_dir`` (searched recursively)."""
    reader = spark.readStream.schema(schema).format(file_format)
    reader = reader.options(
        recursiveFileLookup="true",
        maxFileAge=KEEP_FILES,
        maxFilesPerTrigger=str(max_files_per_batch),
    )
    return reader.load(source_dir)


def run_updates_into(updates: DataFrame, table: KeyedTable, checkpoint: str) -> StreamingQuery:
    """Run a streaming aggregate until the arrived input is consumed, upserting changed keys."""
    query = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: table.upsert(batch, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


# Aggregates (streaming DataFrame in, streaming aggregate out) ---------------------------------


def daily_product_revenue_updates(sales: DataFrame) -> DataFrame:
    """Running revenue per calendar day and exact product name; null keys are groups."""
    return sales.groupBy(day_key("date").alias("date"), F.col("product_name")).agg(
        F.sum(line_total("price", "quantity")).cast("double").alias("total_sales")
    )


def trans_count_updates(trans: DataFrame) -> DataFrame:
    """Running movement count per account id; null ids form one group."""
    return trans.groupBy("account_id").agg(F.count(F.lit(1)).alias("count"))


def balance_alert_updates(trans: DataFrame) -> DataFrame:
    """Per account with a negative balance: first such date, such rows, lowest balance."""
    negative = trans.where(F.col("account_id").isNotNull() & (F.col("balance") < 0))
    return negative.groupBy("account_id").agg(
        F.min("date").alias("first_negative_date"),
        F.count(F.lit(1)).alias("negative_rows"),
        F.min("balance").alias("lowest_balance"),
    )


def log_keyword_updates(lines: DataFrame) -> DataFrame:
    """Running keyword line counts over all lines seen, as one row."""
    return lines.agg(*keyword_count_columns("value"))


# Jobs -----------------------------------------------------------------------------------------


def maintain_daily_product_revenue(
    spark: SparkSession, source_dir: str, schema: str, target: str, checkpoint: str
) -> DataFrame:
    """Keep daily product revenue current over the sale-line files in ``source_dir``."""
    table = KeyedTable(target, ("date", "product_name"))
    updates = daily_product_revenue_updates(file_stream(spark, source_dir, schema))
    run_updates_into(updates, table, checkpoint)
    return table.current(
        spark, "date string, product_name string, total_sales double"
    )


def maintain_trans_counts(
    spark: SparkSession, source_dir: str, schema: str, target: str, checkpoint: str
) -> DataFrame:
    """Keep movement counts per account current over the movement files in ``source_dir``."""
    table = KeyedTable(target, ("account_id",))
    updates = trans_count_updates(file_stream(spark, source_dir, schema))
    run_updates_into(updates, table, checkpoint)
    return table.current(spark, "account_id bigint, count bigint")


def maintain_balance_alerts(
    spark: SparkSession, source_dir: str, schema: str, target: str, checkpoint: str
) -> DataFrame:
    """Keep one alert row per account whose balance went below zero."""
    table = KeyedTable(target, ("account_id",))
    updates = balance_alert_updates(file_stream(spark, source_dir, schema))
    run_updates_into(updates, table, checkpoint)
    return table.current(
        spark,
        "account_id bigint, first_negative_date date, negative_rows bigint, "
        "lowest_balance decimal(18,2)",
    )


def maintain_log_keyword_counts(
    spark: SparkSession, source_dir: str, target: str, checkpoint: str
) -> DataFrame:
    """Keep keyword line counts current over the text log files arriving in ``source_dir``."""
    table = KeyedTable(target, ())
    lines = file_stream(spark, source_dir, "value string", file_format="text")
    run_updates_into(log_keyword_updates(lines), table, checkpoint)
    current = table.current(spark, "error bigint, warning bigint, info bigint")
    # Before any file has arrived the counts are zeros, as for an empty log.
    zeros = spark.createDataFrame([(0, 0, 0)], "error bigint, warning bigint, info bigint")
    return current.unionByName(zeros).agg(
        *[F.max(c).alias(c) for c in ("error", "warning", "info")]
    )


def deduplicate_stream(
    spark: SparkSession,
    source_dir: str,
    schema: str,
    key: str,
    dest: str,
    checkpoint: str,
) -> DataFrame:
    """Pass each ``key`` on once: append first-seen rows to the Parquet folder ``dest``.

    Seen keys are kept in the state store across restarts; the file sink commits each batch
    exactly once through its own log, so readers of ``dest`` never see a replayed batch twice.
    """
    stream = file_stream(spark, source_dir, schema).dropDuplicates([key])
    query = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", dest)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(schema).parquet(dest)
