"""What running loans owe: instalments against payments, by month and by age.

The loan ledger books instalments that fall due (``due``), money received (``payment``) and payments
taken back (``reversal``). One loan can have a large share of all entries, so they are summed per
loan and month or day before anything is put in order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import month_key
from ledgerline.sources.tables import require_columns

RUNNING = ("C", "D")


def _entries(ledger: DataFrame) -> DataFrame:
    """Usable entries, re-delivered copies counted once."""
    columns = ["entry_id", "loan_id", "date", "kind", "amount"]
    require_columns(ledger, columns, "loan ledger")
    usable = F.col("loan_id").isNotNull() & F.col("amount").isNotNull()
    return ledger.where(usable & F.col("kind").isin("due", "payment", "reversal")).select(*columns).distinct()


def _running(loans: DataFrame) -> DataFrame:
    require_columns(loans, ["loan_id", "account_id", "status"], "loan")
    return loans.where(F.col("status").isin(*RUNNING)).select("loan_id", "account_id")


def _total(condition: Column, amount: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0)).cast("decimal(28,2)")


def _paid() -> Column:
    return F.when(F.col("kind") == "payment", F.col("amount")).otherwise(-F.col("amount"))


def payment_schedule(loans: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per running loan and month with entries: what was ``expected``, what was ``observed``, and the
    ``arrears`` up to and including the month (negative when the loan is paid ahead).

    A payment counts in the month it was made, less the payments taken back in that month.
    """
    due = F.col("kind") == "due"
    monthly = (
        _entries(ledger).groupBy("loan_id", month_key("date").alias("month"))
        .agg(_total(due, F.col("amount")).alias("expected"), _total(~due, _paid()).alias("observed"))
    )
    so_far = Window.partitionBy("loan_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.join(_running(loans), "loan_id").select(
        "loan_id", "account_id", "month", "expected", "observed",
        F.sum(F.col("expected") - F.col("observed")).over(so_far).cast("decimal(28,2)").alias("arrears"),
    )


LOAN_PAYMENT_SCHEDULE_SQL = """
WITH entries AS (
  SELECT DISTINCT entry_id, loan_id, date, kind, amount FROM loan_ledger
  WHERE loan_id IS NOT NULL AND amount IS NOT NULL AND kind IN ('due', 'payment', 'reversal')
), monthly AS (
  SELECT l.loan_id, l.account_id, strftime(e.date, '%Y-%m') AS month,
    COALESCE(SUM(amount) FILTER (WHERE kind = 'due'), 0) AS expected,
    COALESCE(SUM(CASE kind WHEN 'payment' THEN e.amount WHEN 'reversal' THEN -e.amount END), 0) AS observed
  FROM entries e JOIN (SELECT loan_id, account_id FROM loan WHERE status IN ('C', 'D')) l USING (loan_id)
  GROUP BY 1, 2, 3
)
SELECT *, SUM(expected - observed) OVER (PARTITION BY loan_id ORDER BY month) AS arrears FROM monthly
"""


def arrears_ageing(loans: DataFrame, ledger: DataFrame, on: dt.date | None = None) -> DataFrame:
    """What each running loan owes ``on`` a date (the ledger's latest by default), by age.

    Payments less reversals, at least 0, settle the instalments oldest first; what remains of those
    due before the date is overdue. One row per loan with something overdue: ``oldest_due``,
    ``days_overdue``, ``overdue``, and its parts by the age of each instalment in days. Amounts of 0
    or less are left out, and so are entries after the date.
    """
    latest = F.lit(on) if on else F.lit(ledger.agg(F.max("date")).first()[0])
    daily = (
        _entries(ledger).where((F.col("amount") > 0) & (F.col("date") <= latest.cast("date")))
        .groupBy("loan_id", "date")
        .agg(_total(F.col("kind") == "due", F.col("amount")).alias("due"),
             _total(F.col("kind") != "due", _paid()).alias("paid"))
    )
    loan = Window.partitionBy("loan_id")
    paid = F.greatest(F.sum("paid").over(loan), F.lit(0))
    due = F.sum("due").over(loan.orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    age = F.datediff(latest.cast("date"), "date")
    open_ = daily.select(
        "loan_id", "date", age.alias("age"),
        F.least(F.col("due"), F.greatest(due - paid, F.lit(0))).cast("decimal(28,2)").alias("open"),
    ).where("open > 0 AND age > 0")
    parts = {
        "overdue_1_30": F.col("age") <= 30,
        "overdue_31_60": F.col("age").between(31, 60),
        "overdue_61_90": F.col("age").between(61, 90),
        "overdue_over_90": F.col("age") > 90,
    }
    owed = open_.groupBy("loan_id").agg(
        F.min("date").alias("oldest_due"), F.max("age").alias("days_overdue"),
        F.sum("open").cast("decimal(28,2)").alias("overdue"),
        *[_total(when, F.col("open")).alias(name) for name, when in parts.items()],
    )
    return owed.join(_running(loans), "loan_id").select(
        "loan_id", "account_id", "oldest_due", "days_overdue", "overdue", *parts
    )


LOAN_ARREARS_AGEING_SQL = """
WITH entries AS (
  SELECT DISTINCT entry_id, loan_id, date, kind, amount FROM loan_ledger
  WHERE loan_id IS NOT NULL AND amount > 0 AND kind IN ('due', 'payment', 'reversal')
), today AS (SELECT MAX(date) AS today FROM loan_ledger),
paid AS (
  SELECT loan_id, GREATEST(COALESCE(SUM(CASE kind WHEN 'payment' THEN amount WHEN 'reversal' THEN -amount END), 0), 0) AS paid
  FROM entries GROUP BY 1
), dues AS (
  SELECT loan_id, entry_id, date, amount,
         SUM(amount) OVER (PARTITION BY loan_id ORDER BY date, entry_id ROWS UNBOUNDED PRECEDING) AS so_far
  FROM entries WHERE kind = 'due'
), late AS (
  SELECT loan_id, date, today - date AS age, LEAST(amount, so_far - paid) AS rest
  FROM dues JOIN paid USING (loan_id), today WHERE so_far > paid AND date < today
)
SELECT loan_id, ANY_VALUE(account_id) AS account_id, MIN(late.date) AS oldest_due, CAST(MAX(age) AS INTEGER) AS days_overdue,
  SUM(rest) AS overdue,
  COALESCE(SUM(rest) FILTER (WHERE age <= 30), 0) AS overdue_1_30,
  COALESCE(SUM(rest) FILTER (WHERE age BETWEEN 31 AND 60), 0) AS overdue_31_60,
  COALESCE(SUM(rest) FILTER (WHERE age BETWEEN 61 AND 90), 0) AS overdue_61_90,
  COALESCE(SUM(rest) FILTER (WHERE age > 90), 0) AS overdue_over_90
FROM late JOIN (SELECT loan_id, account_id FROM loan WHERE status IN ('C', 'D')) USING (loan_id) GROUP BY loan_id
"""
