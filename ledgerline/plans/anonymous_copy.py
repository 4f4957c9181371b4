"""Copies of the bank tables for analysts and test systems, without recognisable people.

Clients, accounts and accounts at other banks get new ids. A new id comes from the old one and a
secret alone: no lookup table has to be kept, every table can be copied by itself, and the same
secret gives the same ids in later copies. Without the secret they cannot be traced back.
"""

from __future__ import annotations

import hashlib
import hmac
import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.bank_publish import SNAPSHOT_TABLES, TableReader, parquet_reader, snapshot_tables
from ledgerline.settings import run_folder

SECRET_VARIABLE = "LEDGERLINE_COPY_SECRET"
#: Columns with ids, and whose numbering they share.
ID_COLUMNS = {
    "client_id": "client",
    "account_id": "account",
    "partner_account": "account elsewhere",
    "account_to": "account elsewhere",
}
_ROUNDS = 6
_HALF = 2**32 - 1


def new_id(old: Column, keys: Column) -> Column:
    """``old`` (BIGINT) as another BIGINT, by a Feistel network with one of ``keys`` a round.

    Each round can be undone with its key, so different ids always stay different.
    """

    def mix(halves: Column, key: Column) -> Column:
        right = halves["right"]
        digest = F.sha2(F.concat(key, right.cast("string")), 256)
        noise = F.conv(F.left(digest, F.lit(8)), 16, 10).cast("bigint")
        return F.struct(right.alias("left"), halves["left"].bitwiseXOR(noise).alias("right"))

    start = F.struct(
        F.shiftrightunsigned(old, 32).alias("left"), old.bitwiseAND(F.lit(_HALF)).alias("right")
    )
    return F.aggregate(
        keys, start, mix, lambda halves: F.shiftleft(halves["left"], 32).bitwiseOR(halves["right"])
    )


def hide_people(df: DataFrame, secret: str) -> DataFrame:
    """``df`` with new ids, names that only repeat the new id, and birth dates cut to the year.

    Nulls, column types, repeated rows and all other columns stay as they are.
    """
    if len(secret) < 16:
        raise ValueError("the secret needs 16 characters or more, or ids could be found by trying")
    kinds = sorted({ID_COLUMNS[c] for c in df.columns if c in ID_COLUMNS})
    if not kinds:
        return df
    keys = [
        [hmac.new(secret.encode(), f"{kind} {n}".encode(), hashlib.sha256).hexdigest() for n in range(_ROUNDS)]
        for kind in kinds
    ]
    # One row beside the data: as literals, the keys would show in plans and event logs.
    names = [f"_keys_{i}" for i in range(len(kinds))]
    table = df.sparkSession.createDataFrame([tuple(keys)], ", ".join(f"{n} array<string>" for n in names))
    ids = {
        c: new_id(F.col(c).cast("bigint"), F.col(names[kinds.index(ID_COLUMNS[c])]))
        for c in df.columns if c in ID_COLUMNS
    }
    changed = dict(ids)
    if "client_name" in df.columns:
        name = F.concat_ws(" ", F.lit("Client"), ids["client_id"].cast("string"))
        changed["client_name"] = F.when(F.col("client_name").isNotNull(), name)
    if "birth_date" in df.columns:
        changed["birth_date"] = F.trunc("birth_date", "year")
    return df.crossJoin(F.broadcast(table)).select(
        *[changed[c].alias(c) if c in changed else F.col(c) for c in df.columns]
    )


def _links(copy: DataFrame, dataset: str, accounts: DataFrame) -> DataFrame:
    """Row and id counts of one copied folder; ids it lacks count as null."""
    none = F.lit(None).cast("bigint")
    clients = F.count_distinct("client_id") if "client_id" in copy.columns else none
    if "account_id" not in copy.columns:
        found = copy.agg(F.count(F.lit(1)).alias("row_count"), clients.alias("clients"))
        return found.select(
            F.lit(dataset).alias("dataset"), "row_count", "clients",
            none.alias("accounts"), none.alias("known_account_rows"),
        )
    # Rows are counted per account before the join, so a busy account sends one row.
    per_account = copy.groupBy("account_id").agg(F.count(F.lit(1)).alias("n"))
    known = accounts.select(F.col("account_id").alias("known")).distinct()
    found = per_account.join(known, F.col("account_id") == F.col("known"), "left").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
        F.count("account_id").alias("accounts"),
        F.coalesce(F.sum(F.when(F.col("known").isNotNull(), F.col("n"))), F.lit(0)).alias("known_account_rows"),
    )
    people = copy.agg(clients.alias("clients"))
    return found.join(F.broadcast(people)).select(
        F.lit(dataset).alias("dataset"), "row_count", "clients", "accounts", "known_account_rows"
    )


def copy_for_tests(spark: SparkSession, read: TableReader, root: str, secret: str) -> DataFrame:
    """Replace the seven folders under ``root`` with copies that show no people.

    Returns ``dataset, row_count, clients, accounts, known_account_rows``, counted in the copies:
    they equal those of the source tables, which shows that the copies still join.
    """
    snapshot_tables(spark, lambda name: hide_people(read(name), secret), root)
    copies = {name: spark.read.parquet(f"{root.rstrip('/')}/{name}") for name in SNAPSHOT_TABLES}
    report = None
    for name, copy in copies.items():
        links = _links(copy, name, copies["account"])
        report = links if report is None else report.union(links)
    return report


def bank_test_copy(spark: SparkSession, root: str) -> DataFrame:
    """Copy the bank tables in ``root`` into a new run folder and count what the copies hold.

    The secret comes from ``LEDGERLINE_COPY_SECRET``; without it, one is drawn for this copy alone.
    """
    secret = os.environ.get(SECRET_VARIABLE) or secrets.token_hex(32)
    return copy_for_tests(spark, parquet_reader(spark, root), run_folder(spark, "bank_test_copy"), secret)


def _links_sql(dataset: str, table: str, client: bool, account: bool) -> str:
    clients = "COUNT(DISTINCT client_id)" if client else "CAST(NULL AS BIGINT)"
    accounts, known = "CAST(NULL AS BIGINT)", "CAST(NULL AS BIGINT)"
    if account:
        accounts = "COUNT(DISTINCT account_id)"
        known = "COUNT(*) FILTER (WHERE account_id IN (SELECT account_id FROM account))"
    return (f"SELECT '{dataset}' AS dataset, COUNT(*) AS row_count, {clients} AS clients, "
            f"{accounts} AS accounts, {known} AS known_account_rows FROM {table}")


# The same counts, stated over the source tables.
BANK_TEST_COPY_SQL = " UNION ALL ".join(
    _links_sql(dataset, table, dataset in ("client", "disp"), dataset not in ("client", "district"))
    for dataset, table in SNAPSHOT_TABLES.items()
)
