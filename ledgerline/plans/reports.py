"""Batch reports over a folder of Parquet tables.

Each function takes the caller's session and the folder holding the tables (``client_data``,
``disp``, ``account``, ``trans``, ``loan``, ``order_data``, ``district_data``, ``sales_data``,
``hourly_sales``, ``log_lines``), reads what it needs and returns the report as a lazy
DataFrame. Nothing runs until the caller acts on it, so Spark prunes every scan to the columns
and row groups the report uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import approx, bank, hourly, households, loans, logs, models, sales
from ledgerline.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# Bank marts ---------------------------------------------------------------------------------


def client_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Client rows linked to each account a disp row gives them."""
    return bank.client_accounts(_t(spark, root, "client_data"), _t(spark, root, "disp"))


def client_account_details(spark: SparkSession, root: str) -> DataFrame:
    """Client-account links with the account's statement frequency and opening date."""
    return bank.client_account_details(
        _t(spark, root, "client_data"), _t(spark, root, "disp"), _t(spark, root, "account")
    )


def client_account_district(spark: SparkSession, root: str) -> DataFrame:
    """Client account details that also carry the account's district as account_district_id."""
    return bank.client_account_details(
        _t(spark, root, "client_data"),
        _t(spark, root, "disp"),
        _t(spark, root, "account"),
        account_district=True,
    )


def trans_count_per_account(spark: SparkSession, root: str) -> DataFrame:
    """Movement rows per account id."""
    return bank.transaction_counts(_t(spark, root, "trans"))


def avg_transaction_amount(spark: SparkSession, root: str) -> DataFrame:
    """Mean movement amount over the whole table, one row."""
    return bank.average_amount(_t(spark, root, "trans"))


def account_transaction_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per account: total amount and mean balance."""
    return bank.account_totals(_t(spark, root, "trans"))


def account_totals_with_avg_amount(spark: SparkSession, root: str) -> DataFrame:
    """Per account: total amount, mean amount and mean balance."""
    return bank.account_totals(_t(spark, root, "trans"), include_avg_amount=True)


def top_accounts_by_trans_count(spark: SparkSession, root: str) -> DataFrame:
    """The ten accounts with the most movement rows."""
    return bank.top_accounts_by_trans_count(_t(spark, root, "trans"))


def daily_transaction_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar day: movements, credits and debits."""
    return bank.daily_transaction_totals(_t(spark, root, "trans"))


def monthly_account_statement(spark: SparkSession, root: str) -> DataFrame:
    """Per account and month: movements, credits, debits, net change and last balance."""
    return bank.monthly_account_statement(_t(spark, root, "trans"))


def client_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Per client: linked accounts and the movements on them."""
    return bank.client_portfolio(
        _t(spark, root, "client_data"), _t(spark, root, "disp"), _t(spark, root, "trans")
    )


def district_account_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per district: accounts kept there and the movements on them."""
    return bank.district_account_activity(
        _t(spark, root, "district_data"), _t(spark, root, "account"), _t(spark, root, "trans")
    )


def district_monthly_flows(spark: SparkSession, root: str) -> DataFrame:
    """Per branch district and month: movements, credits, debits and net flow."""
    return bank.district_monthly_flows(_t(spark, root, "account"), _t(spark, root, "trans"))


def district_client_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clients per district, with name and region."""
    return bank.district_client_counts(
        _t(spark, root, "district_data"), _t(spark, root, "client_data")
    )


def loan_status_by_district(spark: SparkSession, root: str) -> DataFrame:
    """Loans per district of the loan's account and per status."""
    return bank.loan_status_by_district(
        _t(spark, root, "loan"), _t(spark, root, "account"), _t(spark, root, "district_data")
    )


def account_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Standing orders per account: count, amount and distinct purposes."""
    return bank.account_order_totals(_t(spark, root, "order_data"))


def account_overview(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per account: district, movements, last balance, loans and orders."""
    return bank.account_overview(
        _t(spark, root, "account"),
        _t(spark, root, "district_data"),
        _t(spark, root, "trans"),
        _t(spark, root, "loan"),
        _t(spark, root, "order_data"),
    )


def disp_dangling_links(spark: SparkSession, root: str) -> DataFrame:
    """Disp rows the client-account marts drop, with the reason."""
    return bank.disp_dangling_links(
        _t(spark, root, "disp"), _t(spark, root, "client_data"), _t(spark, root, "account")
    )


def trans_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One-row data quality summary of the movements table."""
    return bank.trans_quality_report(_t(spark, root, "trans"), _t(spark, root, "account"))


def account_daily_balances(spark: SparkSession, root: str) -> DataFrame:
    """Per account and day: movements, credits, debits and closing balance."""
    return bank.account_daily_balances(_t(spark, root, "trans"))


def partner_bank_flows(spark: SparkSession, root: str) -> DataFrame:
    """Transfers and standing orders per partner bank."""
    return bank.partner_bank_flows(_t(spark, root, "trans"), _t(spark, root, "order_data"))


# Sales --------------------------------------------------------------------------------------


def daily_product_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per calendar day and product."""
    return sales.daily_product_revenue(_t(spark, root, "sales_data"))


def raw_date_product_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per exact sale time and product."""
    return sales.raw_date_product_revenue(_t(spark, root, "sales_data"))


def product_revenue_totals(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, units and lines per product."""
    return sales.product_revenue_totals(_t(spark, root, "sales_data"))


def monthly_product_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per calendar month and product."""
    return sales.monthly_product_revenue(_t(spark, root, "sales_data"))


def daily_sales_totals(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, lines and distinct products per calendar day."""
    return sales.daily_sales_totals(_t(spark, root, "sales_data"))


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ten products with the highest revenue."""
    return sales.top_products_by_revenue(_t(spark, root, "sales_data"))


def product_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Products sold under several spellings, with their combined lines and revenue."""
    return sales.product_name_variants(_t(spark, root, "sales_data"))


def sales_rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines with a missing key or measure, with the reason."""
    return sales.sales_rejected_rows(_t(spark, root, "sales_data"))


# Hourly sales -------------------------------------------------------------------------------


def hourly_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Daily total and mean of hourly sales amounts."""
    return hourly.daily_rollup(_t(spark, root, "hourly_sales"))


def hourly_earliest_day(spark: SparkSession, root: str) -> DataFrame:
    """The rollup row of the earliest day."""
    return hourly.earliest_day(hourly.daily_rollup(_t(spark, root, "hourly_sales")))


def hourly_rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Hourly lines without a date or an amount, with the reason."""
    return hourly.hourly_rejected_rows(_t(spark, root, "hourly_sales"))


def hourly_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per sales day: lines, late lines and the largest delay in days."""
    return hourly.late_arrivals(_t(spark, root, "hourly_sales"))


def hourly_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Per drop file: lines, days covered, arrival time and total."""
    return hourly.file_manifest(_t(spark, root, "hourly_sales"))


# Logs ---------------------------------------------------------------------------------------


def log_keyword_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines containing error, warning and info, as one row."""
    return logs.keyword_counts(_t(spark, root, "log_lines"))


def log_keyword_rows(spark: SparkSession, root: str) -> DataFrame:
    """The keyword counts as three (position, keyword, line_count) rows."""
    return logs.keyword_rows(logs.keyword_counts(_t(spark, root, "log_lines")))


def log_keyword_counts_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Keyword line counts per log file."""
    return logs.keyword_counts_per_file(_t(spark, root, "log_lines"))


def log_keyword_counts_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Keyword line counts per day written in the lines."""
    return logs.keyword_counts_per_day(_t(spark, root, "log_lines"))


def log_level_counts_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Lines per day and written log level."""
    return logs.level_counts_per_day(_t(spark, root, "log_lines"))


def log_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Log lines with collector re-deliveries removed."""
    return logs.dedup_lines(_t(spark, root, "log_lines"))


def log_message_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Log messages that differ only in their numbers, grouped per level."""
    return logs.message_patterns(_t(spark, root, "log_lines"))


def log_error_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Error lines of each node grouped into incidents by gaps of over 15 minutes."""
    return logs.error_incidents(_t(spark, root, "log_lines"))


def hourly_store_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Hours without any sales line per store and day."""
    return hourly.store_gaps(_t(spark, root, "hourly_sales"))


# Loans and alerts ---------------------------------------------------------------------------


def cash_structuring_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose small cash deposits of a week reach the reporting limit together."""
    return bank.cash_structuring_alerts(_t(spark, root, "trans"))


def loan_payment_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Expected and observed payments per running loan and month, with the arrears so far."""
    return loans.payment_schedule(_t(spark, root, "loan"), _t(spark, root, "loan_ledger"))


def loan_arrears_ageing(spark: SparkSession, root: str) -> DataFrame:
    """How much of each running loan's instalments is overdue, and for how long."""
    return loans.arrears_ageing(_t(spark, root, "loan"), _t(spark, root, "loan_ledger"))


# Sketches -----------------------------------------------------------------------------------


def approx_distinct_products_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct products and exact lines per calendar day."""
    return approx.distinct_products_per_day(_t(spark, root, "sales_data"))


def approx_distinct_clients_per_district(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct clients and exact links per district of the linked account."""
    return approx.distinct_clients_per_district(_t(spark, root, "disp"), _t(spark, root, "account"))


def approx_median_amount_per_account(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median movement amount per account."""
    return approx.median_amount_per_account(_t(spark, root, "trans"))


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate amount quantiles per movement type."""
    return approx.amount_quantiles(_t(spark, root, "trans"))


def approx_heavy_products(spark: SparkSession, root: str) -> DataFrame:
    """Products with at least one percent of all named sale lines."""
    return approx.heavy_products(_t(spark, root, "sales_data"))


# Graph --------------------------------------------------------------------------------------


def client_households(spark: SparkSession, root: str) -> DataFrame:
    """Clients grouped into households of shared accounts (needs ``spark.checkpoint.dir``)."""
    return households.client_households(_t(spark, root, "disp"))


# Models -------------------------------------------------------------------------------------


def loan_default_model(spark: SparkSession, root: str) -> DataFrame:
    """Running loans scored by their modelled probability of going bad, with the expected loss
    on the amount still outstanding at the last movement date."""
    trans = _t(spark, root, "trans")
    features = models.loan_features(
        _t(spark, root, "loan"),
        _t(spark, root, "account"),
        trans,
        _t(spark, root, "disp"),
        _t(spark, root, "client_data"),
        _t(spark, root, "district_data"),
    )
    as_of = trans.agg(F.max("date")).first()[0]
    return models.loan_default_scores(features, as_of=as_of)


def daily_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Daily hourly-sales totals forecast for four weeks past the last day in the data."""
    return models.hourly_sales_forecast(_t(spark, root, "hourly_sales"))


def trans_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every movement with a robust score of how unusual its amount is for its account."""
    return models.transaction_anomaly_scores(_t(spark, root, "trans"))


def client_segments(spark: SparkSession, root: str) -> DataFrame:
    """Clients clustered by account activity into four segments."""
    activity = models.client_activity(
        _t(spark, root, "client_data"),
        _t(spark, root, "disp"),
        _t(spark, root, "trans"),
        _t(spark, root, "loan"),
    )
    return models.client_segments(activity)[1]
