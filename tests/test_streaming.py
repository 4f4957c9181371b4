"""Incremental jobs: each file once, restarts, replayed batches and late lines.

The drop files, movements and log lines written here are made up for the tests.
"""

import datetime as dt
import os
import time

import pytest

from ledgerline.streaming import  running
from ledgerline.streaming.consume import LISTING_TASKS, arriving_files, consume_files

RUN_TS = dt.datetime(2024, 8, 1)


def _drop(folder, name, lines, arrived):
    """Write a made-up drop file with the given lines and arrival time."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write("date,sales_amount\n")
        for date, amount in lines:
            f.write(f"{date},{amount}\n")
    stamp = arrived.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (stamp, stamp))


def _rows(df, *cols):
    def order(row):
        return [(v is None, v if v is not None else 0) for v in row]

    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=order)


def _parts(spark, df, folder, n):
    df.repartition(n).write.mode("overwrite").parquet(folder)
    return sorted(os.path.join(folder, p) for p in os.listdir(folder) if p.endswith(".parquet"))


def _arrive(files, dest):
    import shutil

    os.makedirs(dest, exist_ok=True)
    for f in files:
        shutil.copy(f, os.path.join(dest, os.path.basename(f)))


def test_running_counts_survive_a_restart(spark, scratch):
    # Made-up movements with a hot account, a null account and repeated rows.
    rows = [(i, 7 if i % 3 else i % 11, -5.0 if i % 17 == 0 else 1.0) for i in range(400)]
    rows += [(1, 7, 1.0), (2, None, -1.0)]
    trans = spark.createDataFrame(rows, "trans_id long, account_id long, balance double")
    files = _parts(spark, trans, os.path.join(scratch, "pending"), 4)
    source = os.path.join(scratch, "in")
    schema = "trans_id long, account_id long, balance double"
    args = (spark, source, schema, os.path.join(scratch, "t"), os.path.join(scratch, "ck"))
    _arrive(files[:2], source)
    running.maintain_trans_counts(*args)
    _arrive(files[2:], source)
    got = running.maintain_trans_counts(*args)
    want = trans.groupBy("account_id").count()
    assert _rows(got, "account_id", "count") == _rows(want, "account_id", "count")
    dedup_args = (spark, source, schema, "trans_id", os.path.join(scratch, "d"),
                  os.path.join(scratch, "ck2"))
    deduped = running.deduplicate_stream(*dedup_args)
    assert deduped.count() == 400 and deduped.select("trans_id").distinct().count() == 400


def test_log_counts_before_and_after_files(spark, scratch):
    source = os.path.join(scratch, "logs")
    os.makedirs(source)
    args = (spark, source, os.path.join(scratch, "t"), os.path.join(scratch, "ck"))
    assert tuple(running.maintain_log_keyword_counts(*args).first()) == (0, 0, 0)
    with open(os.path.join(source, "a.log"), "w") as f:
        f.write("ERROR x\nInfo y\nno errors, information\n")
    assert tuple(running.maintain_log_keyword_counts(*args).first()) == (2, 0, 2)
    with open(os.path.join(source, "b.log"), "w") as f:
        f.write("WARNING z\n")
    assert tuple(running.maintain_log_keyword_counts(*args).first()) == (2, 1, 2)


def test_every_batch_looks_up_its_files_with_few_tasks(spark, scratch):
    for i in range(3):
        spark.range(0, 1, 1, 1).write.parquet(f"{scratch}/in/{i}")
    stream = arriving_files(spark, f"{scratch}/in", "id long", "parquet", files_per_batch=1)
    before, seen = spark.conf.get(LISTING_TASKS), []
    consume_files(stream, f"{scratch}/cp", lambda *_: seen.append(spark.conf.get(LISTING_TASKS)))
    assert seen == [str(2 * spark.sparkContext.defaultParallelism)] * 3
    assert spark.conf.get(LISTING_TASKS) == before
