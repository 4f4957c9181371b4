"""Token ids as Parquet list columns, written in document order for selective reads.

Each row holds one document: its id, the number of its tokens, where it starts and the ids as a
list column. Ids repeat a lot, so the writer's dictionary encoding packs them into about two
bytes each before compression, and small row groups with page indexes let a reader fetch the
ids of a few documents, or only the small columns, without scanning the rest.
"""

from __future__ import annotations

import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerline.llm.tables import small_side
from ledgerline.llm.tokens import ENCODED_TEXTS, encoder, load_vocabulary
from ledgerline.settings import run_folder
from ledgerline.sources.tables import read_table, require_columns

#: Version 2 pages switch to delta encoding for columns whose dictionary would not pay, such as
#: document ids and starts; the dictionary page holds every id of a 50,000-word vocabulary.
FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(1 << 20),
    "parquet.page.row.count.limit": "1000",
}


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str | None = None, options: dict | None = None
) -> None:
    """Write the ids of every whole text of ``docs`` to ``path``, in ascending ``doc_id`` order.

    Columns: ``doc_id``, ``part`` (the file's place in the order), ``start_in_part`` (ids before
    the document in its file), ``n_tokens`` (with the end id) and ``ids``. A null text counts as
    empty. Null ids come first; rows that share an id are all written, ordered by their texts.
    """
    require_columns(docs, ["doc_id", "text"], "documents")
    vocabulary = load_vocabulary(docs.sparkSession, tokenizer)
    ordered = (
        docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
        .repartitionByRange("doc_id")  # sampled without reading the texts
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text")
    )

    def encode(batches):
        part, start, encode_texts = TaskContext.get().partitionId(), 0, encoder(vocabulary).encode
        for batch in batches:
            for i in range(0, len(batch), ENCODED_TEXTS):
                some = batch.slice(i, ENCODED_TEXTS)
                ids, sizes = encode_texts(some.column("text"))
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column("doc_id"),
                        pa.array(np.full(len(some), part, np.int32)),
                        pa.array(start + ends - sizes),
                        pa.array(sizes),
                        pa.ListArray.from_arrays(
                            pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                            pa.array(ids.view("<i4")),
                        ),
                    ],
                    names=["doc_id", "part", "start_in_part", "n_tokens", "ids"],
                )
                start += int(ends[-1])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, part int, start_in_part bigint, n_tokens bigint, ids array<int>"
    ordered.mapInArrow(encode, schema).write.options(**(options or FILE_OPTIONS)).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of ``write_token_files`` with ``start``: the ids of all documents before each.

    Starts come from the small columns alone: one total per file, added up in file order.
    """
    rows = spark.read.parquet(path)
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    return rows.join(small_side(bases), "part").select(
        "doc_id", (F.col("base") + F.col("start_in_part")).alias("start"), "n_tokens", "ids"
    )


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """crc32 of a list of ids as little-endian unsigned 32-bit integers."""
    data = memoryview(ids.values.to_numpy().astype("<u4", copy=False)).cast("B")
    ends = (4 * ids.offsets.to_numpy().astype(np.int64)).tolist()
    return pa.array([zlib.crc32(data[a:b]) for a, b in pairwise(ends)], pa.int64())


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of ``documents`` as token files, read them back, and return per document
    ``doc_id``, ``start``, ``n_tokens`` and a checksum of the ids found in the files."""
    path = run_folder(spark, "token_files")
    write_token_files(read_table(spark, root, "documents"), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32")
    )
