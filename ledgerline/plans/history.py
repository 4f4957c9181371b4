"""The history of a table that its source overwrites: every version of every row, by day.

A daily snapshot is compared with the versions that are still open. Rows that changed or vanished
close their version, and new or changed rows open one. Only the open versions and those that
closed on the day are written, so a long history costs nothing in the daily run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from ledgerline.sources.tables import require_columns
from ledgerline.streaming.targets import VersionedTable

EPOCH = dt.date(1970, 1, 1)


def compare_versions(open_: DataFrame, snapshot: DataFrame, key: str) -> DataFrame:
    """Pair up ``open_`` versions (with ``valid_from``) and the ``snapshot`` by ``key``.

    Columns: ``old`` and ``new`` (rows as structs, null where one side lacks the key),
    ``valid_from`` and ``same``. Null equals null; text is compared exactly.
    """
    names = snapshot.columns
    old = open_.select(F.col(key).alias("_old_key"), F.struct(*names).alias("old"), "valid_from")
    new = snapshot.distinct().select(F.col(key).alias("_new_key"), F.struct(*names).alias("new"))
    return old.join(new, F.col("_old_key") == F.col("_new_key"), "full").select(
        "old", "new", "valid_from", F.col("old").eqNullSafe(F.col("new")).alias("same")
    )


@dataclass(frozen=True)
class HistoryTable:
    """A stored history with one row per version of each ``key``.

    A version holds from ``valid_from`` up to, not including, ``valid_to`` (null: still open).
    ``open`` under ``path`` keeps the open versions, ``closed`` those that ended, one folder per
    day. The day counts once its open versions are complete, so readers never see half of it.
    """

    path: str
    key: str

    def _open(self) -> VersionedTable:
        return VersionedTable(f"{self.path.rstrip('/')}/open")

    def apply(self, snapshot: DataFrame, day: dt.date) -> None:
        """Add the ``snapshot`` of ``day``: whole, one row per key, repeated rows counting once.

        Snapshots come in date order. The latest one can be applied again, also after a run that
        stopped halfway, and then changes nothing.
        """
        require_columns(snapshot, [self.key], "snapshot")
        spark, number = snapshot.sparkSession, (day - EPOCH).days
        known = self._open().versions(spark)
        if known and number < known[-1]:
            last = EPOCH + dt.timedelta(days=known[-1])
            raise ValueError(f"the history already holds {last}; {day} comes too late")
        schema = StructType(list(snapshot.schema.fields)).add("valid_from", DateType())
        before = self._open().read(spark, schema, before=number)
        pairs = compare_versions(before, snapshot, self.key).persist()
        today = F.lit(day)
        pairs.where("old IS NOT NULL AND NOT same").select("old.*", "valid_from").write.mode(
            "overwrite"
        ).parquet(f"{self.path.rstrip('/')}/closed/valid_to={day}")
        self._open().write(
            pairs.where("new IS NOT NULL").select(
                "new.*", F.when(F.col("same"), F.col("valid_from")).otherwise(today).alias("valid_from")
            ),
            number,
        )
        pairs.unpersist()

    def read(self, spark: SparkSession, schema: str | StructType) -> DataFrame:
        """All versions: ``schema``'s columns (those of the snapshots), ``valid_from``, ``valid_to``."""
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else StructType(list(schema.fields))
        fields = fields.add("valid_from", DateType())
        open_ = self._open().read(spark, fields).withColumn("valid_to", F.lit(None).cast("date"))
        known = self._open().versions(spark)
        try:
            closed = spark.read.schema(StructType(list(fields.fields)).add("valid_to", DateType())).parquet(
                f"{self.path.rstrip('/')}/closed"
            )
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return open_
        last = EPOCH + dt.timedelta(days=known[-1]) if known else EPOCH
        return open_.unionByName(closed.where(F.col("valid_to") <= F.lit(last)))
