"""Consume-once processing of files arriving in a folder.

A file stream with a fixed schema picks up files oldest first; the checkpoint's file log is the
only record of what has been handled, so each file reaches ``on_batch`` in exactly one committed
micro-batch across runs. ``on_batch`` may be called again for the same micro-batch after a
failure (at-least-once), so it must write idempotently, for example keyed on the batch id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

#: Files are handled however old their time stamps are. By default Spark ignores a file that is a
#: week older than the newest one handled, which would lose late deliveries. Spark remembers every
#: handled path in return; archive handled files to keep busy folders short.
KEEP_FILES = "36500d"

#: How many files a micro-batch takes at most. Each micro-batch has a fixed cost of some seconds.
FILES_PER_BATCH = 20_000


#: How many tasks look up the files of a batch. By default every file gets a task of its own.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def small_file_conf(spark: SparkSession) -> dict[str, str]:
    """Session settings that let a few tasks share the many small files of a batch.

    By default every file is looked up by a task of its own, and some 30 files fill a reading task.
    Starting and merging so many tasks takes longer than reading the small files that arrive here.
    """
    cores = spark.sparkContext.defaultParallelism
    return {
        LISTING_TASKS: str(2 * cores),
        "spark.sql.files.openCostInBytes": "16384",
        "spark.sql.files.minPartitionNum": str(4 * cores),
    }


BatchHandler = Callable[[DataFrame, int], None]


def arriving_files(
    spark: SparkSession,
    source_dir: str,
    schema: str,
    file_format: str = "csv",
    files_per_batch: int = FILES_PER_BATCH,
    archive_dir: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A stream over the files in ``source_dir`` (searched recursively), oldest first.

    With ``archive_dir``, Spark moves handled files there once the batch that read them has
    committed (the move can trail by one batch); otherwise handled files stay in place. The
    checkpoint, not the file's absence, is what keeps a file from being handled twice. Input
    files are never deleted. ``options`` are passed to the file reader (for CSV,
    e.g. ``{"header": "true"}``).
    """
    reader = (
        spark.readStream.schema(schema)
        .format(file_format)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", KEEP_FILES)
        .option("maxFilesPerTrigger", str(files_per_batch))
        .options(**(options or {}))
    )
    if archive_dir is not None:
        reader = reader.options(cleanSource="archive", sourceArchiveDir=archive_dir)
    return reader.load(source_dir)


def consume_files(stream: DataFrame, checkpoint: str, on_batch: BatchHandler) -> StreamingQuery:
    """Hand every not-yet-handled file of ``stream`` to ``on_batch``, then stop.

    Runs with ``availableNow``: everything that has arrived is processed in bounded
    micro-batches and the call returns; a later call picks up only newer files.
    """
    spark = stream.sparkSession
    wanted = small_file_conf(spark)
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:  # each batch looks these up anew, so they have to last until the query ends
        query = (
            stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(on_batch)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    return query
