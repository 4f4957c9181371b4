"""Publishing the sales reports, with the lines they cannot use quarantined beside them."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import sales
from ledgerline.settings import run_folder
from ledgerline.sources.files import write_parquet
from ledgerline.sources.tables import read_table

# Report folder name -> report over the sale lines.
SALES_REPORTS = {
    "daily_product_revenue": sales.daily_product_revenue,
    "raw_date_product_revenue": sales.raw_date_product_revenue,
    "product_revenue_totals": sales.product_revenue_totals,
    "monthly_product_revenue": sales.monthly_product_revenue,
    "daily_sales_totals": sales.daily_sales_totals,
}


def publish_sales_reports(spark: SparkSession, root: str, dest: str) -> DataFrame:
    """Write every sales report of ``root`` under ``dest``, and the rejected lines beside them.

    Each report replaces its own Parquet folder; ``dest/rejected_rows`` holds every sale line
    with a null date, product, price or quantity and the reason. Returns the rejected lines as
    written.
    """
    lines = read_table(spark, root, "sales_data")
    base = dest.rstrip("/")
    outputs = {name: report(lines) for name, report in SALES_REPORTS.items()}
    outputs["rejected_rows"] = sales.sales_rejected_rows(lines)
    # Each output is its own Spark job; run them side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        for done in [
            pool.submit(write_parquet, df, f"{base}/{name}") for name, df in outputs.items()
        ]:
            done.result()
    return spark.read.parquet(f"{base}/rejected_rows")


def sales_rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Publish the sales reports of ``root`` to a new run folder; return the rejected lines."""
    return publish_sales_reports(spark, root, run_folder(spark, "sales_reports"))
