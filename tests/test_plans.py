"""Physical plans: scans read only needed columns, no Python per row, no Cartesian products."""

import pytest

from ledgerline.plans import reports
from tests.compare import data_dir

ROW_PYTHON = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")
JOBS = [
    name for name in dir(reports)
    if not name.startswith("_") and callable(getattr(reports, name))
    and name not in ("read_table", "DataFrame", "SparkSession", "annotations")
    and not name.startswith(("loan_", "client_segments"))
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_report_plans_stay_in_the_jvm(spark, name):
    plan = _plan(getattr(reports, name)(spark, data_dir("sf0.001")))
    # The heavy-hitter sketch runs per Arrow batch in Python by design; nothing runs per row.
    assert not any(tag in plan for tag in ROW_PYTHON), plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, plan


def test_scans_are_pruned_to_the_columns_used(spark):
    plan = _plan(reports.account_transaction_totals(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<account_id:bigint,amount:decimal(18,2),balance:decimal(18,2)>" in plan


def test_filters_reach_the_scan(spark):
    plan = _plan(reports.top_accounts_by_trans_count(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(account_id)]" in plan


def test_movements_are_aggregated_before_joining(spark):
    # The per-account aggregate sits below the join, so no raw movement row is shuffled for it.
    df = reports.district_account_activity(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join")
    assert "Aggregate [account_id" in plan[join_at:]


def test_log_counts_scan_once(spark):
    plan = _plan(reports.log_keyword_counts(spark, data_dir("sf0.001")))
    assert plan.count("FileScan parquet") == 1
