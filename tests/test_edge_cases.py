"""Small hand-built tables with nulls, repeats, orphans and overlaps, and their known results.

Every row in this module is made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import bank, logs


@pytest.fixture
def sales_rows(spark):
    rows = [
        ("2024-01-01 09:00:00", "tea", 2.50, 4), ("2024-01-01 17:00:00", "tea", 2.50, 2),
        ("2024-01-01 17:00:00", "tea", 2.50, -1), ("2024-01-02 09:00:00", "jam", None, 3),
        ("2024-01-02 09:00:00", None, 1.00, 1), (None, "tea", 3.00, 1),
    ]
    return spark.createDataFrame(rows, "date string, product_name string, price double, quantity int").select(
        F.col("date").cast("timestamp_ntz").alias("date"),
        "product_name",
        F.col("price").cast("decimal(18,2)").alias("price"),
        "quantity",
    )


def _set(df):
    return sorted(tuple(r) for r in df.collect())


def test_log_keywords_overlap_and_zeros(spark):
    lines = spark.createDataFrame(
        [("ERROR disk error",), ("Warning: low memory",), ("WARN short form",),
         ("INFO 0 errors",), ("more information",), ("",)], "value string"
    )
    assert tuple(logs.keyword_counts(lines).first()) == (2, 1, 2)
    empty = lines.where("false")
    assert tuple(logs.keyword_counts(empty).first()) == (0, 0, 0)
    assert [tuple(r) for r in logs.keyword_rows(logs.keyword_counts(empty)).collect()] == [
        (1, "error", 0), (2, "warning", 0), (3, "info", 0)]
    assert [r[0] for r in logs.summary_lines(logs.keyword_counts(lines)).collect()] == [
        "error: 2", "warning: 1", "info: 2"]


def test_level_counts_parse_only_well_formed_heads(spark):
    lines = spark.createDataFrame(
        [("2024-01-01 10:00:00 Warning x",), ("2024-01-01 10:00:00.5 WARNING y",),
         ("2024-01-01 11:00:00 WARN z",), ("2024-01-02 00:00:00 İNFO a",), ("",),
         ("garbage",)], "value string"
    )
    got = {(r[0], r[1]): r[2] for r in logs.level_counts_per_day(lines).collect()}
    assert got == {("2024-01-01", "WARNING"): 2, ("2024-01-01", "WARN"): 1,
                   ("2024-01-02", "İNFO"): 1, (None, None): 2}


@pytest.fixture
def bank_rows(spark):
    client = spark.createDataFrame(
        [(1, "c1", 10), (2, "c2", 20), (3, "c3", 30)], "client_id long, client_name string, district_id int"
    )
    disp = spark.createDataFrame(
        [(1, 100), (2, 100), (2, 100), (1, 999), (9, 100), (None, 100)],
        "client_id long, account_id long",
    )
    account = spark.createDataFrame(
        [(100, 77, "monthly", dt.date(2020, 1, 1)), (200, 88, "weekly", dt.date(2021, 1, 1))],
        "account_id long, district_id int, statement_freq string, date date",
    )
    trans = spark.createDataFrame(
        [(100, 10.0, 100.0), (100, 30.0, None), (100, None, 300.0), (200, None, None),
         (None, 50.0, 5.0)], "account_id long, amount double, balance double",
    ).select("account_id", *[F.col(c).cast("decimal(18,2)").alias(c) for c in ("amount", "balance")])
    return client, disp, account, trans


def test_bank_joins_keep_repeats_and_drop_orphans(bank_rows):
    client, disp, account, _ = bank_rows
    assert _set(bank.client_accounts(client, disp)) == [
        (1, "c1", 10, 100), (1, "c1", 10, 999), (2, "c2", 20, 100), (2, "c2", 20, 100)]
    d = dt.date(2020, 1, 1)
    assert _set(bank.client_account_details(client, disp, account)) == [
        (1, "c1", 10, 100, "monthly", d), (2, "c2", 20, 100, "monthly", d),
        (2, "c2", 20, 100, "monthly", d)]
    wide = bank.client_account_details(client, disp, account, account_district=True)
    assert wide.columns == ["client_id", "client_name", "district_id", "account_id",
                            "account_district_id", "statement_freq", "account_date"]
    assert _set(wide)[0] == (1, "c1", 10, 100, 77, "monthly", d)


def test_bank_aggregates(bank_rows):
    *_, trans = bank_rows
    counts = {r[0]: r[1] for r in bank.transaction_counts(trans).collect()}
    assert counts == {100: 3, 200: 1, None: 1}
    assert bank.average_amount(trans).first()[0] == 30.0
    totals = {r[0]: (r[1], r[2]) for r in bank.account_totals(trans).collect()}
    assert totals == {100: (40.0, 200.0), 200: (None, None), None: (50.0, 5.0)}
    with_avg = {r[0]: tuple(r[1:]) for r in bank.account_totals(trans, True).collect()}
    assert with_avg[100] == (40.0, 20.0, 200.0)
    assert bank.average_amount(trans.where("false")).first()[0] is None
    assert bank.transaction_counts(trans.where("false")).count() == 0


def test_dangling_links_reasons(spark, bank_rows):
    client, disp, account, _ = bank_rows
    disp = disp.withColumn("disp_id", F.monotonically_increasing_id())
    reasons = sorted(r["reason"] for r in bank.disp_dangling_links(disp, client, account).collect())
    assert reasons == ["null_client", "unknown_account", "unknown_client"]


def test_quality_report_requires_columns(spark, bank_rows):
    *_, trans = bank_rows
    with pytest.raises(ValueError, match="trans_id"):
        bank.trans_quality_report(trans, bank_rows[2])
