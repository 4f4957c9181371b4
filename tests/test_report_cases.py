"""Hand-built cases for the finer rules of the bank, sales and hourly reports.

Every row in this module is made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators import bank

D = dt.date


def _trans(spark, rows):
    """Made-up movements: (trans_id, account_id, date, type, amount, balance, bank)."""
    df = spark.createDataFrame(
        rows,
        "trans_id long, account_id long, date date, type string, amount double, "
        "balance double, bank string",
    )
    return df.withColumn("amount", F.col("amount").cast("decimal(18,2)")).withColumn(
        "balance", F.col("balance").cast("decimal(18,2)")
    )


def test_latest_balance_ties_and_nulls(spark):
    trans = _trans(spark, [
        (5, 1, D(2024, 1, 3), "credit", 10.0, 50.0, None),
        (9, 1, D(2024, 1, 3), "debit", 4.0, 46.0, None),   # same day, larger id: the latest
        (2, 1, D(2024, 1, 1), "credit", 1.0, 99.0, None),
        (7, 2, D(2024, 1, 2), "credit", 3.0, None, None),  # latest balance is null
        (6, 2, D(2024, 1, 1), "debit", 3.0, 10.0, None),
        (1, 1, D(2024, 2, 1), "other", 8.0, 1.0, None),
    ])
    got = {(r["account_id"], r["month"]): tuple(r)[2:] for r in
           bank.monthly_account_statement(trans).collect()}
    assert got[(1, "2024-01")] == (3, 11.0, 4.0, 7.0, 46)
    assert got[(2, "2024-01")] == (2, 3.0, 3.0, 0.0, None)
    assert got[(1, "2024-02")] == (1, None, None, 0.0, 1)
    daily = {(r["account_id"], r["date"]): r["closing_balance"]
             for r in bank.account_daily_balances(trans).collect()}
    assert daily[(1, D(2024, 1, 3))] == 46 and daily[(2, D(2024, 1, 2))] is None


def test_partner_flows_count_amounts_and_orders(spark):
    trans = _trans(spark, [
        (1, 1, D(2024, 1, 1), "credit", 10.0, 0.0, "AB"),
        (2, 1, D(2024, 1, 1), "credit", None, 0.0, "AB"),
        (3, 1, D(2024, 1, 1), "debit", 5.0, 0.0, "AB"),
        (4, 1, D(2024, 1, 1), "debit", 5.0, 0.0, None),
    ])
    orders = spark.createDataFrame(
        [(1, 1, "AB", 7.0), (2, 1, "CD", 2.0)], "order_id long, account_id long, bank_to string, amount double"
    )
    got = {r["bank"]: tuple(r)[1:] for r in bank.partner_bank_flows(trans, orders).collect()}
    assert got == {"AB": (1, 10.0, 1, 5.0, 1, 7.0), "CD": (0, None, 0, None, 1, 2.0)}


def test_order_purposes_ignore_blank_symbols(spark):
    orders = spark.createDataFrame(
        [(1, 1, 5.0, "rent"), (2, 1, 5.0, "rent"), (3, 1, 1.0, " "), (4, 1, 1.0, ""),
         (5, 1, 1.0, None), (6, 1, 1.0, "loan")],
        "order_id long, account_id long, amount double, k_symbol string",
    )
    row = bank.account_order_totals(orders).first()
    assert (row["orders"], row["total_amount"], row["purposes"]) == (6, 14.0, 2)


def test_portfolio_counts_joint_accounts_fully_and_links_once(spark):
    client = spark.createDataFrame([(1,), (2,), (3,)], "client_id long")
    disp = spark.createDataFrame(
        [(1, 100), (1, 100), (2, 100), (2, 555), (None, 100)], "client_id long, account_id long"
    )
    trans = _trans(spark, [(1, 100, D(2024, 1, 1), "credit", 2.0, 0.0, None),
                           (2, 100, D(2024, 1, 1), "credit", 3.0, 0.0, None)])
    got = {r[0]: tuple(r)[1:] for r in bank.client_portfolio(client, disp, trans).collect()}
    assert got == {1: (1, 2, 5.0), 2: (2, 2, 5.0), 3: (0, 0, None)}
