"""Erasing clients from the stored copies of the bank tables.

The links that say which accounts go with a client are themselves erased, so both lists are stored
before anything is rewritten. Each folder is then rewritten in two steps, first beside the tables
and then in place, and a journal notes every finished step. A run that stopped anywhere is picked
up from the journal by the next one and ends with the same tables and the same report.

What the work folder keeps is emptied at the end; only the journal, which names no client, stays.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import require_columns

#: The folders of a bank snapshot, and the list whose ids are erased from each.
ERASED_BY = {
    "client": "client_id",
    "disp": "client_id",
    "account": "account_id",
    "trans": "account_id",
    "loan": "account_id",
    "order": "account_id",
}
JOURNAL = "run string, dataset string, step string, removed bigint, kept bigint"


def accounts_of_erased(disp: DataFrame, clients: DataFrame) -> DataFrame:
    """``account_id`` of the accounts that ``disp`` links to ``clients`` and to nobody else.

    A link without a client counts as somebody else.
    """
    gone = clients.select(F.col("client_id").alias("_gone")).distinct()
    linked = disp.select("account_id", "client_id").distinct()
    return (
        linked.join(gone, F.col("client_id") == F.col("_gone"), "left")
        .groupBy("account_id")
        .agg(F.every(F.col("_gone").isNotNull()).alias("all_gone"))
        .where("all_gone AND account_id IS NOT NULL")
        .select("account_id")
    )


class _Run:
    """One erasure and the steps it has finished."""

    def __init__(self, spark: SparkSession, root: str, work: str):
        self.spark, self.root, self.work = spark, root.rstrip("/"), work.rstrip("/")
        steps = self._journal()
        finished = {s["run"] for s in steps if s["step"] == "finished"}
        stopped = [s for s in steps if s["run"] not in finished]
        self.resumed = bool(stopped)
        self.name = stopped[0]["run"] if stopped else uuid.uuid4().hex
        self.steps = {(s["dataset"], s["step"]): s for s in stopped}

    def _journal(self) -> list:
        try:  # a few rows for each run
            return self.spark.read.schema(JOURNAL).parquet(f"{self.work}/journal").collect()
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return []

    def note(self, dataset: str, step: str, removed: int = 0, kept: int = 0) -> None:
        row = self.spark.createDataFrame([(self.name, dataset, step, removed, kept)], JOURNAL)
        row.coalesce(1).write.mode("append").parquet(f"{self.work}/journal")
        self.steps[dataset, step] = row.first()

    def folder(self, name: str) -> str:
        return f"{self.work}/{self.name}/{name}"

    def listed(self, key: str) -> DataFrame:
        return self.spark.read.parquet(self.folder(key))

    def rewrite(self, dataset: str, key: str) -> None:
        """Replace a folder by its rows whose ``key`` is not listed; null keys stay."""
        path, beside = f"{self.root}/{dataset}", self.folder(f"kept_{dataset}")
        if (dataset, "kept") not in self.steps:
            rows = self.spark.read.parquet(path)
            removed = rows.join(self.listed(key), key, "left_semi").count()
            if removed:
                rows.join(self.listed(key), key, "left_anti").select(rows.columns).write.mode(
                    "overwrite"
                ).parquet(beside)
            self.note(dataset, "kept", removed, rows.count() - removed)
        if self.steps[dataset, "kept"]["removed"] and (dataset, "replaced") not in self.steps:
            self.spark.read.parquet(beside).write.mode("overwrite").parquet(path)
            self.note(dataset, "replaced")
            self.empty(f"kept_{dataset}")

    def empty(self, name: str) -> None:
        schema = self.spark.read.parquet(self.folder(name)).schema
        self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(self.folder(name))


def erase_clients(spark: SparkSession, root: str, clients: DataFrame, work: str) -> DataFrame:
    """Erase ``clients`` (``client_id``), and accounts nobody else uses, from the folders in ``root``.

    ``work`` is a folder that all erasures of ``root`` share. If the last run stopped, it is
    finished first; ``clients`` it did not cover are then erased in a run of their own. Returns
    ``dataset``, ``rows_removed`` and ``rows_left`` for each folder.
    """
    require_columns(clients, ["client_id"], "clients")
    run = _Run(spark, root, work)
    if ("", "listed") not in run.steps:
        asked = clients.select("client_id").where("client_id IS NOT NULL").distinct()
        asked.write.mode("overwrite").parquet(run.folder("client_id"))
        disp = spark.read.parquet(f"{run.root}/disp")
        accounts_of_erased(disp, run.listed("client_id")).write.mode("overwrite").parquet(
            run.folder("account_id")
        )
        run.note("", "listed")
        run.resumed = False
    more = run.resumed and not clients.join(run.listed("client_id"), "client_id", "left_anti").where(
        "client_id IS NOT NULL"
    ).isEmpty()
    for dataset, key in ERASED_BY.items():
        run.rewrite(dataset, key)
    done = {d: run.steps[d, "kept"] for d in ERASED_BY}
    for name in ("client_id", "account_id", *(f"kept_{d}" for d, s in done.items() if s["removed"])):
        run.empty(name)
    run.note("", "finished")
    counts = [(d, s["removed"], s["kept"]) for d, s in done.items()]
    if more:
        later = {r["dataset"]: r for r in erase_clients(spark, root, clients, work).collect()}
        counts = [(d, n + later[d]["rows_removed"], later[d]["rows_left"]) for d, n, _ in counts]
    return spark.createDataFrame(counts, "dataset string, rows_removed bigint, rows_left bigint")
