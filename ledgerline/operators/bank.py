"""Retail-bank marts: client-account links, transaction aggregates and account profiles.

Inputs are the bank's core tables as a database snapshot delivers them: ``client_data``,
``disp`` (who may use which account), ``account``, ``trans`` (account movements), ``loan``,
``order_data`` (standing orders) and ``district_data``. No key is assumed to exist on the other
side of a join, and extra columns pass through where a mart keeps whole rows.

Skew: one company account can hold a large share of all movements. Every mart that relates
movements to accounts, clients or districts first aggregates ``trans`` per ``account_id``
(a partial aggregation, so the hot account is combined map-side inside each task) and joins
the per-account result, which has one row per account. No raw movement row is ever joined.
The client-account links are row-level joins against tables with one row per key; a key that
holds many links is split across tasks by adaptive execution's skew-join handling.

Each ``*_SQL`` constant states the same result in plain SQL over the tables registered under
their own names; the tests run it on an independent engine and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import (
    date_then_id_key,
    money_mean,
    money_sum,
    month_key,
    sum_where,
)
from ledgerline.operators.joins import enrich
from ledgerline.sources.tables import require_columns


def client_accounts(client: DataFrame, disp: DataFrame) -> DataFrame:
    """Every client column, then ``account_id``, for each disp row naming a known client.

    Inner equi-join on ``client_id``: null and unknown client ids drop out, a link recorded
    twice gives two rows, and the account id is copied whether or not the account exists.
    """
    require_columns(client, ["client_id"], "client")
    require_columns(disp, ["client_id", "account_id"], "disp")
    return enrich(client, disp, "client_id", ["account_id"])


CLIENT_ACCOUNTS_SQL = """
SELECT c.*, d.account_id FROM client_data c JOIN disp d ON c.client_id = d.client_id
"""


def client_account_details(
    client: DataFrame, disp: DataFrame, account: DataFrame, account_district: bool = False
) -> DataFrame:
    """Client-account links with the account's ``statement_freq`` and ``date`` as ``account_date``.

    With ``account_district`` the account's own district is added as ``account_district_id``,
    before ``statement_freq``; the client's ``district_id`` keeps its name, so no two columns
    share one. Links to accounts missing from ``account`` drop out.
    """
    require_columns(account, ["account_id", "district_id", "statement_freq", "date"], "account")
    links = client_accounts(client, disp)
    take = {"district_id": "account_district_id"} if account_district else {}
    take.update({"statement_freq": "statement_freq", "date": "account_date"})
    return enrich(links, account, "account_id", take)


CLIENT_ACCOUNT_DETAILS_SQL = """
SELECT c.*, d.account_id, a.statement_freq, a.date AS account_date
FROM client_data c JOIN disp d ON c.client_id = d.client_id
JOIN account a ON d.account_id = a.account_id
"""

CLIENT_ACCOUNT_DISTRICT_SQL = """
SELECT c.*, d.account_id, a.district_id AS account_district_id, a.statement_freq,
       a.date AS account_date
FROM client_data c JOIN disp d ON c.client_id = d.client_id
JOIN account a ON d.account_id = a.account_id
"""


def transaction_counts(trans: DataFrame, name: str = "count") -> DataFrame:
    """Rows per ``account_id`` (null ids form one group), in a column called ``name``."""
    require_columns(trans, ["account_id"], "trans")
    return trans.groupBy("account_id").agg(F.count(F.lit(1)).alias(name))


TRANS_COUNT_PER_ACCOUNT_SQL = """
SELECT account_id, COUNT(*) AS count FROM trans GROUP BY account_id
"""


def average_amount(trans: DataFrame) -> DataFrame:
    """One row: ``avg_amount``, the mean of all non-null amounts; null when there is none."""
    require_columns(trans, ["amount"], "trans")
    return trans.agg(money_mean("amount").alias("avg_amount"))


AVG_TRANSACTION_AMOUNT_SQL = """
SELECT CAST(SUM(amount) AS DOUBLE) / NULLIF(COUNT(amount), 0) AS avg_amount FROM trans
"""


def account_totals(trans: DataFrame, include_avg_amount: bool = False) -> DataFrame:
    """Per ``account_id``: ``total_amount``, optionally ``avg_amount``, and ``avg_balance``."""
    require_columns(trans, ["account_id", "amount", "balance"], "trans")
    aggs = [money_sum("amount").alias("total_amount")]
    if include_avg_amount:
        aggs.append(money_mean("amount").alias("avg_amount"))
    aggs.append(money_mean("balance").alias("avg_balance"))
    return trans.groupBy("account_id").agg(*aggs)


ACCOUNT_TRANSACTION_TOTALS_SQL = """
SELECT account_id, CAST(SUM(amount) AS DOUBLE) AS total_amount,
       CAST(SUM(balance) AS DOUBLE) / NULLIF(COUNT(balance), 0) AS avg_balance
FROM trans GROUP BY account_id
"""

ACCOUNT_TOTALS_WITH_AVG_AMOUNT_SQL = """
SELECT account_id, CAST(SUM(amount) AS DOUBLE) AS total_amount,
       CAST(SUM(amount) AS DOUBLE) / NULLIF(COUNT(amount), 0) AS avg_amount,
       CAST(SUM(balance) AS DOUBLE) / NULLIF(COUNT(balance), 0) AS avg_balance
FROM trans GROUP BY account_id
"""


def top_accounts_by_trans_count(trans: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` accounts with the most movement rows, ranked; ties go to the smaller id.

    Counting is a partial aggregation and the top ``n`` is a bounded ordered take, so no step
    sorts or gathers the whole table.
    """
    counts = (
        trans.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("trans_count"))
    )
    order = [F.desc("trans_count"), F.asc("account_id")]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "account_id",
        "trans_count",
    )


TOP_ACCOUNTS_BY_TRANS_COUNT_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY trans_count DESC, account_id) AS INTEGER) AS rank,
       account_id, trans_count
FROM (SELECT account_id, COUNT(*) AS trans_count FROM trans
      WHERE account_id IS NOT NULL GROUP BY account_id)
ORDER BY trans_count DESC, account_id LIMIT 10
"""


def _credit() -> F.Column:
    return F.col("type") == "credit"


def _debit() -> F.Column:
    return F.col("type") == "debit"


def daily_transaction_totals(trans: DataFrame) -> DataFrame:
    """Per calendar ``date``: row count and the credited and debited sums."""
    require_columns(trans, ["date", "type", "amount"], "trans")
    return trans.groupBy("date").agg(
        F.count(F.lit(1)).alias("trans_count"),
        sum_where(_credit(), "amount").alias("credit_total"),
        sum_where(_debit(), "amount").alias("debit_total"),
    )


DAILY_TRANSACTION_TOTALS_SQL = """
SELECT date, COUNT(*) AS trans_count,
       CAST(SUM(amount) FILTER (WHERE type = 'credit') AS DOUBLE) AS credit_total,
       CAST(SUM(amount) FILTER (WHERE type = 'debit') AS DOUBLE) AS debit_total
FROM trans GROUP BY date
"""


def _last_balance() -> F.Column:
    # Balance of the latest movement; on equal dates the larger trans_id is the later one.
    # max_by is an ordinary (partially aggregated) aggregate, unlike a window per account.
    return F.max_by("balance", date_then_id_key("date", "trans_id"))


def monthly_account_statement(trans: DataFrame) -> DataFrame:
    """Per account and month (``yyyy-MM``): movements, credits, debits, net change, last balance."""
    require_columns(trans, ["account_id", "date", "trans_id", "type", "amount", "balance"], "trans")
    credit = F.sum(F.when(_credit(), F.col("amount")))
    debit = F.sum(F.when(_debit(), F.col("amount")))
    agg = (
        trans.where(F.col("account_id").isNotNull())
        .groupBy("account_id", month_key("date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("trans_count"),
            credit.alias("_credit"),
            debit.alias("_debit"),
            _last_balance().alias("last_balance"),
        )
    )
    return agg.select(
        "account_id",
        "month",
        "trans_count",
        F.col("_credit").cast("double").alias("credit_total"),
        F.col("_debit").cast("double").alias("debit_total"),
        (F.coalesce("_credit", F.lit(0)) - F.coalesce("_debit", F.lit(0)))
        .cast("double")
        .alias("net_change"),
        "last_balance",
    )


MONTHLY_ACCOUNT_STATEMENT_SQL = """
WITH m AS (
  SELECT *, strftime(date, '%Y-%m') AS month,
         ROW_NUMBER() OVER (PARTITION BY account_id, strftime(date, '%Y-%m')
                            ORDER BY date DESC, trans_id DESC) AS rn
  FROM trans WHERE account_id IS NOT NULL)
SELECT account_id, month, COUNT(*) AS trans_count,
       CAST(SUM(amount) FILTER (WHERE type = 'credit') AS DOUBLE) AS credit_total,
       CAST(SUM(amount) FILTER (WHERE type = 'debit') AS DOUBLE) AS debit_total,
       CAST(COALESCE(SUM(amount) FILTER (WHERE type = 'credit'), 0)
            - COALESCE(SUM(amount) FILTER (WHERE type = 'debit'), 0) AS DOUBLE) AS net_change,
       MAX(CASE WHEN rn = 1 THEN balance END) AS last_balance
FROM m GROUP BY account_id, month
"""


def _per_account_activity(trans: DataFrame) -> DataFrame:
    """Movement count and amount sum per known ``account_id``; one row per account."""
    return (
        trans.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amount"))
    )


def district_monthly_flows(account: DataFrame, trans: DataFrame) -> DataFrame:
    """Per branch district and month: movements, credits, debits and net flow of its accounts.

    Movements are first combined per account and month (map-side), then each account-month
    takes its account's district through a join with one row per account. Movements of
    unknown accounts and accounts without a district are left out.
    """
    require_columns(trans, ["account_id", "date", "type", "amount"], "trans")
    per_account_month = (
        trans.where(F.col("account_id").isNotNull())
        .groupBy("account_id", month_key("date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(F.when(_credit(), F.col("amount"))).alias("_credit"),
            F.sum(F.when(_debit(), F.col("amount"))).alias("_debit"),
        )
    )
    located = per_account_month.join(
        account.where(F.col("district_id").isNotNull()).select("account_id", "district_id"),
        "account_id",
    )
    agg = located.groupBy("district_id", "month").agg(
        F.sum("_n").alias("trans_count"),
        F.sum("_credit").alias("_credit"),
        F.sum("_debit").alias("_debit"),
    )
    return agg.select(
        "district_id",
        "month",
        "trans_count",
        F.col("_credit").cast("double").alias("credit_total"),
        F.col("_debit").cast("double").alias("debit_total"),
        (F.coalesce("_credit", F.lit(0)) - F.coalesce("_debit", F.lit(0)))
        .cast("double")
        .alias("net_flow"),
    )


DISTRICT_MONTHLY_FLOWS_SQL = """
SELECT a.district_id, strftime(t.date, '%Y-%m') AS month, COUNT(*) AS trans_count,
       CAST(SUM(t.amount) FILTER (WHERE t.type = 'credit') AS DOUBLE) AS credit_total,
       CAST(SUM(t.amount) FILTER (WHERE t.type = 'debit') AS DOUBLE) AS debit_total,
       CAST(COALESCE(SUM(t.amount) FILTER (WHERE t.type = 'credit'), 0)
            - COALESCE(SUM(t.amount) FILTER (WHERE t.type = 'debit'), 0) AS DOUBLE) AS net_flow
FROM trans t JOIN account a ON t.account_id = a.account_id
WHERE a.district_id IS NOT NULL GROUP BY 1, 2
"""


def client_portfolio(client: DataFrame, disp: DataFrame, trans: DataFrame) -> DataFrame:
    """Per client: distinct linked accounts, and the movements and amount on those accounts.

    A joint account counts fully for each of its users. Clients without links get 0, 0, null.
    """
    require_columns(disp, ["client_id", "account_id"], "disp")
    links = (
        disp.where(F.col("client_id").isNotNull()).select("client_id", "account_id").distinct()
    )
    per_client = (
        links.join(_per_account_activity(trans), "account_id", "left")
        .groupBy("client_id")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.sum("_n").alias("trans_count"),
            F.sum("_amount").cast("double").alias("total_amount"),
        )
    )
    return (
        client.select("client_id")
        .join(per_client, "client_id", "left")
        .select(
            "client_id",
            F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
            F.coalesce("trans_count", F.lit(0)).cast("bigint").alias("trans_count"),
            "total_amount",
        )
    )


CLIENT_PORTFOLIO_SQL = """
WITH links AS (SELECT DISTINCT client_id, account_id FROM disp WHERE client_id IS NOT NULL),
per_account AS (SELECT account_id, COUNT(*) AS n, SUM(amount) AS amount FROM trans
                WHERE account_id IS NOT NULL GROUP BY account_id),
per_client AS (SELECT l.client_id, COUNT(*) AS accounts, SUM(p.n) AS trans_count,
                      SUM(p.amount) AS amount
               FROM links l LEFT JOIN per_account p ON l.account_id = p.account_id
               GROUP BY l.client_id)
SELECT c.client_id, CAST(COALESCE(accounts, 0) AS BIGINT) AS accounts,
       CAST(COALESCE(trans_count, 0) AS BIGINT) AS trans_count,
       CAST(amount AS DOUBLE) AS total_amount
FROM client_data c LEFT JOIN per_client p ON c.client_id = p.client_id
"""


def district_account_activity(
    district: DataFrame, account: DataFrame, trans: DataFrame
) -> DataFrame:
    """Per district: accounts kept there, and movements and amount on those accounts."""
    per_district = (
        account.select("account_id", "district_id")
        .join(_per_account_activity(trans), "account_id", "left")
        .where(F.col("district_id").isNotNull())
        .groupBy("district_id")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.sum("_n").alias("trans_count"),
            F.sum("_amount").cast("double").alias("total_amount"),
        )
    )
    return (
        district.select("district_id", "district_name", "region")
        .join(per_district, "district_id", "left")
        .select(
            "district_id",
            "district_name",
            "region",
            F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
            F.coalesce("trans_count", F.lit(0)).cast("bigint").alias("trans_count"),
            "total_amount",
        )
    )


DISTRICT_ACCOUNT_ACTIVITY_SQL = """
WITH per_account AS (SELECT account_id, COUNT(*) AS n, SUM(amount) AS amount FROM trans
                     WHERE account_id IS NOT NULL GROUP BY account_id),
per_district AS (SELECT a.district_id, COUNT(*) AS accounts, SUM(p.n) AS trans_count,
                        SUM(p.amount) AS amount
                 FROM account a LEFT JOIN per_account p ON a.account_id = p.account_id
                 WHERE a.district_id IS NOT NULL GROUP BY a.district_id)
SELECT d.district_id, d.district_name, d.region,
       CAST(COALESCE(accounts, 0) AS BIGINT) AS accounts,
       CAST(COALESCE(trans_count, 0) AS BIGINT) AS trans_count,
       CAST(amount AS DOUBLE) AS total_amount
FROM district_data d LEFT JOIN per_district p ON d.district_id = p.district_id
"""


def district_client_counts(district: DataFrame, client: DataFrame) -> DataFrame:
    """Per district: name, region and the number of clients living there (0 if none)."""
    per_district = client.groupBy("district_id").agg(F.count(F.lit(1)).alias("clients"))
    return (
        district.select("district_id", "district_name", "region")
        .join(per_district, "district_id", "left")
        .select(
            "district_id",
            "district_name",
            "region",
            F.coalesce("clients", F.lit(0)).cast("bigint").alias("clients"),
        )
    )


DISTRICT_CLIENT_COUNTS_SQL = """
SELECT d.district_id, d.district_name, d.region,
       (SELECT COUNT(*) FROM client_data c WHERE c.district_id = d.district_id) AS clients
FROM district_data d
"""


def loan_status_by_district(
    loan: DataFrame, account: DataFrame, district: DataFrame
) -> DataFrame:
    """Loans per (district of the loan's account, status): count, amount and mean payment."""
    located = loan.join(account.select("account_id", "district_id"), "account_id", "inner")
    agg = located.groupBy("district_id", "status").agg(
        F.count(F.lit(1)).alias("loans"),
        money_sum("amount").alias("total_amount"),
        money_mean("payments").alias("avg_payments"),
    )
    return agg.join(
        district.select("district_id", "district_name"), "district_id", "left"
    ).select("district_id", "district_name", "status", "loans", "total_amount", "avg_payments")


LOAN_STATUS_BY_DISTRICT_SQL = """
SELECT a.district_id, d.district_name, l.status, COUNT(*) AS loans,
       CAST(SUM(l.amount) AS DOUBLE) AS total_amount,
       CAST(SUM(l.payments) AS DOUBLE) / NULLIF(COUNT(l.payments), 0) AS avg_payments
FROM loan l JOIN account a ON l.account_id = a.account_id
LEFT JOIN district_data d ON a.district_id = d.district_id
GROUP BY a.district_id, d.district_name, l.status
"""


def account_order_totals(orders: DataFrame) -> DataFrame:
    """Per account: standing orders, their total amount, and distinct non-blank purposes."""
    purpose = F.when(F.trim(F.col("k_symbol")) != "", F.col("k_symbol"))
    return orders.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("amount").alias("total_amount"),
        F.count_distinct(purpose).alias("purposes"),
    )


ACCOUNT_ORDER_TOTALS_SQL = """
SELECT account_id, COUNT(*) AS orders, CAST(SUM(amount) AS DOUBLE) AS total_amount,
       COUNT(DISTINCT CASE WHEN trim(k_symbol) <> '' THEN k_symbol END) AS purposes
FROM order_data GROUP BY account_id
"""


def account_overview(
    account: DataFrame,
    district: DataFrame,
    trans: DataFrame,
    loan: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """One wide row per account: branch district, movement totals, last balance, loans, orders.

    Each side is aggregated to one row per account before the joins, so the joins are
    one-to-one on ``account_id`` whatever the skew of the movements.
    """
    moves = (
        trans.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("trans_count"),
            sum_where(_credit(), "amount").alias("credit_total"),
            sum_where(_debit(), "amount").alias("debit_total"),
            _last_balance().alias("last_balance"),
        )
    )
    loans = loan.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("loans"), money_sum("amount").alias("loan_amount")
    )
    standing = orders.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("orders"), money_sum("amount").alias("order_amount")
    )
    return (
        account.select("account_id", "district_id", "statement_freq")
        .join(district.select("district_id", "district_name"), "district_id", "left")
        .join(moves, "account_id", "left")
        .join(loans, "account_id", "left")
        .join(standing, "account_id", "left")
        .select(
            "account_id",
            "district_id",
            "district_name",
            "statement_freq",
            F.coalesce("trans_count", F.lit(0)).cast("bigint").alias("trans_count"),
            "credit_total",
            "debit_total",
            "last_balance",
            F.coalesce("loans", F.lit(0)).cast("bigint").alias("loans"),
            "loan_amount",
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            "order_amount",
        )
    )


ACCOUNT_OVERVIEW_SQL = """
WITH ranked AS (
  SELECT account_id, balance,
         ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY date DESC, trans_id DESC) AS rn
  FROM trans WHERE account_id IS NOT NULL),
moves AS (
  SELECT account_id, COUNT(*) AS trans_count,
         CAST(SUM(amount) FILTER (WHERE type = 'credit') AS DOUBLE) AS credit_total,
         CAST(SUM(amount) FILTER (WHERE type = 'debit') AS DOUBLE) AS debit_total
  FROM trans WHERE account_id IS NOT NULL GROUP BY account_id),
last AS (SELECT account_id, balance AS last_balance FROM ranked WHERE rn = 1),
loans AS (SELECT account_id, COUNT(*) AS loans, CAST(SUM(amount) AS DOUBLE) AS loan_amount
          FROM loan GROUP BY account_id),
orders AS (SELECT account_id, COUNT(*) AS orders, CAST(SUM(amount) AS DOUBLE) AS order_amount
           FROM order_data GROUP BY account_id)
SELECT a.account_id, a.district_id, d.district_name, a.statement_freq,
       COALESCE(m.trans_count, 0) AS trans_count, m.credit_total, m.debit_total,
       l.last_balance, COALESCE(n.loans, 0) AS loans, n.loan_amount,
       COALESCE(o.orders, 0) AS orders, o.order_amount
FROM account a
LEFT JOIN district_data d ON a.district_id = d.district_id
LEFT JOIN moves m ON a.account_id = m.account_id
LEFT JOIN last l ON a.account_id = l.account_id
LEFT JOIN loans n ON a.account_id = n.account_id
LEFT JOIN orders o ON a.account_id = o.account_id
"""


def disp_dangling_links(disp: DataFrame, client: DataFrame, account: DataFrame) -> DataFrame:
    """Disp rows the client-account marts drop, with ``reason``.

    The reason is the first that applies of ``null_client``, ``unknown_client`` and
    ``unknown_account``. The id lists joined here have one row per client or account.
    """
    known_clients = client.select(
        F.col("client_id").alias("_known_client"), F.lit(True).alias("_client_ok")
    )
    known_accounts = account.select(
        F.col("account_id").alias("_known_account"), F.lit(True).alias("_account_ok")
    )
    flagged = disp.join(
        known_clients, disp["client_id"] == known_clients["_known_client"], "left"
    ).join(known_accounts, disp["account_id"] == known_accounts["_known_account"], "left")
    reason = (
        F.when(F.col("client_id").isNull(), F.lit("null_client"))
        .when(F.col("_client_ok").isNull(), F.lit("unknown_client"))
        .when(F.col("_account_ok").isNull(), F.lit("unknown_account"))
    )
    return (
        flagged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*[F.col(c) for c in disp.columns], "reason")
    )


DISP_DANGLING_LINKS_SQL = """
SELECT d.*, CASE WHEN d.client_id IS NULL THEN 'null_client'
                 WHEN d.client_id NOT IN (SELECT client_id FROM client_data) THEN 'unknown_client'
                 ELSE 'unknown_account' END AS reason
FROM disp d
WHERE d.client_id IS NULL
   OR d.client_id NOT IN (SELECT client_id FROM client_data)
   OR d.account_id NOT IN (SELECT account_id FROM account)
"""

TRANS_REQUIRED_COLUMNS = ("trans_id", "account_id", "date", "type", "amount", "balance")


def trans_quality_report(trans: DataFrame, account: DataFrame) -> DataFrame:
    """One-row data quality summary of the movements table; fails if a required column is missing.

    Rows sharing a ``trans_id`` are whole copies of one another, so distinct whole rows equal
    distinct ids, and every copy carries the same ``account_id``. That lets one aggregation per
    account (partial, so skew-safe) feed every figure, the unknown-account check included.
    """
    require_columns(trans, TRANS_REQUIRED_COLUMNS, "trans")
    per_account = trans.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("trans_id").alias("ids"),
        F.count_if(F.col("amount").isNull()).alias("null_amount"),
        F.count_if(F.col("balance").isNull()).alias("null_balance"),
        F.count_if(F.col("type").isNull()).alias("null_type"),
        F.count_if(~F.col("type").isin("credit", "debit")).alias("bad_type"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    )
    known = account.select("account_id", F.lit(True).alias("_known"))
    unknown = F.col("account_id").isNotNull() & F.col("_known").isNull()
    total = per_account.join(known, "account_id", "left").agg(
        F.sum("rows").alias("rows"),
        F.sum("ids").alias("distinct_trans_ids"),
        F.sum(F.when(F.col("account_id").isNull(), F.col("rows"))).alias("null_account"),
        F.sum(F.when(unknown, F.col("rows"))).alias("unknown_account"),
        F.sum("null_amount").alias("null_amount"),
        F.sum("null_balance").alias("null_balance"),
        F.sum("null_type").alias("null_type"),
        F.sum("bad_type").alias("bad_type"),
        F.min("min_date").alias("min_date"),
        F.max("max_date").alias("max_date"),
    )
    counts = [
        "rows", "distinct_trans_ids", "null_account", "unknown_account", "null_amount",
        "null_balance", "null_type", "bad_type",
    ]
    z = F.lit(0)
    c = {name: F.coalesce(F.col(name), z).cast("bigint") for name in counts}
    return total.select(
        c["rows"].alias("rows"),
        c["distinct_trans_ids"].alias("distinct_trans_ids"),
        (c["rows"] - c["distinct_trans_ids"]).alias("repeated_rows"),
        *[c[name].alias(name) for name in counts[2:]],
        "min_date",
        "max_date",
    )


TRANS_QUALITY_REPORT_SQL = """
SELECT COUNT(*) AS rows,
       COUNT(DISTINCT trans_id) AS distinct_trans_ids,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM trans)) AS repeated_rows,
       COUNT(*) FILTER (WHERE account_id IS NULL) AS null_account,
       COUNT(*) FILTER (WHERE account_id IS NOT NULL
                        AND account_id NOT IN (SELECT account_id FROM account)) AS unknown_account,
       COUNT(*) FILTER (WHERE amount IS NULL) AS null_amount,
       COUNT(*) FILTER (WHERE balance IS NULL) AS null_balance,
       COUNT(*) FILTER (WHERE type IS NULL) AS null_type,
       COUNT(*) FILTER (WHERE type NOT IN ('credit', 'debit')) AS bad_type,
       MIN(date) AS min_date, MAX(date) AS max_date
FROM trans
"""


def deduplicate_transactions(trans: DataFrame) -> DataFrame:
    """One row per ``trans_id``: re-delivered copies removed, every column kept.

    Rows sharing a ``trans_id`` are whole copies, so the distinct whole rows are exactly one per
    id. Whole-row distinct is a hash aggregate that drops copies map-side before the shuffle
    (keeping "any row" per id would force a sort-based aggregate over every row).
    """
    require_columns(trans, ["trans_id"], "trans")
    return trans.distinct()


TRANS_DEDUPLICATED_SQL = "SELECT DISTINCT * FROM trans"


def partner_bank_flows(trans: DataFrame, orders: DataFrame) -> DataFrame:
    """Per partner bank: transfers in and out (from movements) and standing orders to it."""
    moves = (
        trans.where(F.col("bank").isNotNull())
        .groupBy("bank")
        .agg(
            F.count(F.when(_credit(), F.col("amount"))).alias("transfers_in"),
            sum_where(_credit(), "amount").alias("amount_in"),
            F.count(F.when(_debit(), F.col("amount"))).alias("transfers_out"),
            sum_where(_debit(), "amount").alias("amount_out"),
        )
    )
    standing = (
        orders.where(F.col("bank_to").isNotNull())
        .groupBy(F.col("bank_to").alias("bank"))
        .agg(F.count(F.lit(1)).alias("standing_orders"), money_sum("amount").alias("order_amount"))
    )
    z = F.lit(0)
    return moves.join(standing, "bank", "full").select(
        "bank",
        F.coalesce("transfers_in", z).cast("bigint").alias("transfers_in"),
        "amount_in",
        F.coalesce("transfers_out", z).cast("bigint").alias("transfers_out"),
        "amount_out",
        F.coalesce("standing_orders", z).cast("bigint").alias("standing_orders"),
        "order_amount",
    )


PARTNER_BANK_FLOWS_SQL = """
WITH moves AS (
  SELECT bank, COUNT(amount) FILTER (WHERE type = 'credit') AS transfers_in,
         CAST(SUM(amount) FILTER (WHERE type = 'credit') AS DOUBLE) AS amount_in,
         COUNT(amount) FILTER (WHERE type = 'debit') AS transfers_out,
         CAST(SUM(amount) FILTER (WHERE type = 'debit') AS DOUBLE) AS amount_out
  FROM trans WHERE bank IS NOT NULL GROUP BY bank),
standing AS (
  SELECT bank_to AS bank, COUNT(*) AS standing_orders,
         CAST(SUM(amount) AS DOUBLE) AS order_amount
  FROM order_data WHERE bank_to IS NOT NULL GROUP BY bank_to)
SELECT COALESCE(m.bank, s.bank) AS bank, COALESCE(transfers_in, 0) AS transfers_in, amount_in,
       COALESCE(transfers_out, 0) AS transfers_out, amount_out,
       COALESCE(standing_orders, 0) AS standing_orders, order_amount
FROM moves m FULL JOIN standing s ON m.bank = s.bank
"""


def account_daily_balances(trans: DataFrame) -> DataFrame:
    """Per account and day with movements: count, credits, debits and the closing balance.

    The closing balance is the balance after the day's last movement (largest ``trans_id``);
    null if that row's balance is null. Feeds statements and overdraft reporting.
    """
    require_columns(trans, ["account_id", "date", "trans_id", "type", "amount", "balance"], "trans")
    return (
        trans.where(F.col("account_id").isNotNull())
        .groupBy("account_id", "date")
        .agg(
            F.count(F.lit(1)).alias("trans_count"),
            sum_where(_credit(), "amount").alias("credit_total"),
            sum_where(_debit(), "amount").alias("debit_total"),
            _last_balance().alias("closing_balance"),
        )
    )


ACCOUNT_DAILY_BALANCES_SQL = """
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY account_id, date ORDER BY trans_id DESC) AS rn
  FROM trans WHERE account_id IS NOT NULL)
SELECT account_id, date, COUNT(*) AS trans_count,
       CAST(SUM(amount) FILTER (WHERE type = 'credit') AS DOUBLE) AS credit_total,
       CAST(SUM(amount) FILTER (WHERE type = 'debit') AS DOUBLE) AS debit_total,
       MAX(CASE WHEN rn = 1 THEN balance END) AS closing_balance
FROM ranked GROUP BY account_id, date
"""


def cash_structuring_alerts(trans: DataFrame, limit: int = 10_000, days: int = 7) -> DataFrame:
    """Accounts whose small cash deposits reach the reporting ``limit`` together within ``days``.

    Small deposits are 'cash deposit' movements below ``limit``; repeated rows count once. One row
    per account and date with a small deposit where those of the date and the calendar days before
    it sum to ``limit`` or more: their number (``deposits``) and sum (``total``). The window runs
    over daily sums, so an account with millions of deposits sends one row a day to it.
    """
    require_columns(trans, ["trans_id", "account_id", "date", "operation", "amount"], "trans")
    daily = (
        trans.where(F.col("account_id").isNotNull() & (F.col("operation") == "cash deposit"))
        .where(F.col("amount") < limit)
        .select("trans_id", "account_id", "date", "amount").distinct()
        .groupBy("account_id", "date")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("paid"))
    )
    week = (
        Window.partitionBy("account_id").orderBy(F.unix_date("date")).rangeBetween(1 - days, 0)
    )
    return daily.select(
        "account_id", "date", F.sum("n").over(week).alias("deposits"),
        F.sum("paid").over(week).cast("decimal(28,2)").alias("total"),
    ).where(F.col("total") >= limit)


CASH_STRUCTURING_ALERTS_SQL = """
WITH small AS (
  SELECT DISTINCT trans_id, account_id, date, amount FROM trans
  WHERE operation = 'cash deposit' AND account_id IS NOT NULL AND amount < 10000
)
SELECT d.account_id, d.date, COUNT(*) AS deposits, CAST(SUM(s.amount) AS DECIMAL(28,2)) AS total
FROM (SELECT DISTINCT account_id, date FROM small) d
JOIN small s ON s.account_id = d.account_id AND s.date BETWEEN d.date - 6 AND d.date
GROUP BY 1, 2 HAVING SUM(s.amount) >= 10000
"""
