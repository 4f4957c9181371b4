"""Models: held-out accuracy, brute-force checks of scores and assignments, output shapes."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from ledgerline.operators import models
from ledgerline.plans import reports
from tests.compare import data_dir, duck


def test_loan_model_learns_a_clear_signal(spark):
    # Made-up loans: bad loans come from accounts that often go negative, good ones rarely.
    rng = random.Random(3)
    rows = []
    for i in range(600):
        bad = rng.random() < 0.3
        negative = rng.gauss(30 if bad else 5, 6)
        status = rng.choice("BD") if bad else rng.choice("AC")
        rows.append((i, i, status, 1.0 if bad else 0.0, rng.uniform(1e4, 5e5), 24.0, 1e3,
                     200.0, 1e5, 9e4, 5e3, -1e3, negative, 700.0, 0.2, 1.0, 40.0, 0.0, 1e4,
                     3.0, 1e5))
    cols = ["loan_id", "account_id", "status", "label", *models.LOAN_FEATURES]
    features = spark.createDataFrame(rows, cols).withColumn("granted", F.lit(dt.date(2020, 1, 1)))
    assert models.held_out_auc(features) > 0.85


def test_loan_scores_cover_every_running_loan(spark):
    root = data_dir("sf0.01")
    scores = reports.loan_default_model(spark, root)
    assert scores.columns == [
        "loan_id", "account_id", "status", "default_probability", "outstanding_estimate",
        "expected_loss",
    ]
    running = duck(root).execute(
        "SELECT COUNT(*) FROM loan WHERE status IN ('C', 'D')"
    ).fetchone()[0]
    rows = scores.collect()
    assert len(rows) == running == len({r["loan_id"] for r in rows})
    assert all(0.0 <= r["default_probability"] <= 1.0 for r in rows)
    assert all(0.0 <= r["expected_loss"] <= r["outstanding_estimate"] for r in rows)


def test_forecast_follows_the_last_day(spark):
    out = reports.daily_sales_forecast(spark, data_dir("sf0.001")).collect()
    last = duck(data_dir("sf0.001")).execute(
        "SELECT MAX(CAST(left(date, 10) AS DATE)) FROM hourly_sales"
    ).fetchone()[0]
    assert [r["date"] for r in out] == [
        (last + dt.timedelta(days=i)).isoformat() for i in range(1, 29)
    ]
    assert [r["horizon_day"] for r in out] == list(range(1, 29))


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_anomaly_scores_match_exact_medians(spark, folder):
    # Groups here are smaller than the sketch accuracy, so approximate medians are exact
    # lower medians; recompute every score by brute force.
    root = data_dir(folder)
    got = reports.trans_anomaly_scores(spark, root).toPandas()
    trans = duck(root).execute("SELECT account_id, amount FROM trans").df()
    known = trans.dropna()
    stats = {}
    for account, values in known.groupby("account_id")["amount"]:
        v = sorted(float(x) for x in values)
        med = v[math.ceil(0.5 * len(v)) - 1]
        dev = sorted(abs(x - med) for x in v)
        mad = dev[math.ceil(0.5 * len(dev)) - 1]
        stats[account] = (med, max(1.4826 * mad, abs(med) * 0.01, 1.0))
    assert len(got) == len(trans)
    for row in got.itertuples():
        if row.account_id != row.account_id or row.amount is None or row.account_id not in stats:
            assert row.anomaly_score != row.anomaly_score or row.anomaly_score is None
            continue
        med, scale = stats[row.account_id]
        assert row.median_amount == pytest.approx(med)
        assert row.anomaly_score == pytest.approx(abs(float(row.amount) - med) / scale, rel=1e-6)


def test_segments_assign_each_client_to_its_nearest_centre(spark):
    root = data_dir("sf0.001")
    tables = {n: spark.read.parquet(f"{root}/{n}.parquet")
              for n in ("client_data", "disp", "trans", "loan")}
    activity = models.client_activity(
        tables["client_data"], tables["disp"], tables["trans"], tables["loan"]
    )
    model, out = models.client_segments(activity, k=4)
    assert out.count() == tables["client_data"].count()
    centres = np.array(model.stages[-1].clusterCenters())
    scaled = model.transform(models._with_logs(activity)).select(
        "segment", vector_to_array("features").alias("f")
    ).collect()
    for r in scaled:
        d = ((centres - np.array(r["f"])) ** 2).sum(axis=1)
        assert d[r["segment"]] == pytest.approx(d.min())


def test_loan_model_beats_chance_on_held_out_loans(spark):
    root = data_dir("sf0.1")
    tables = {n: spark.read.parquet(f"{root}/{n}.parquet") for n in
              ("loan", "account", "trans", "disp", "client_data", "district_data")}
    features = models.loan_features(
        tables["loan"], tables["account"], tables["trans"], tables["disp"],
        tables["client_data"], tables["district_data"],
    ).persist()
    assert models.held_out_auc(features, seed=1) > 0.55


def test_loan_history_stops_at_the_grant(spark):
    # Made-up account with movements before and after its loan was granted.
    loan = spark.createDataFrame([(1, 10, dt.date(2020, 6, 1))], "loan_id long, account_id long, date date")
    trans = spark.createDataFrame(
        [(10, dt.date(2020, 1, 1), "credit", 100.0, -5.0),
         (10, dt.date(2020, 5, 31), "debit", 40.0, 10.0),
         (10, dt.date(2020, 6, 1), "credit", 999.0, -99.0),
         (10, dt.date(2021, 1, 1), "debit", 999.0, -99.0)],
        "account_id long, date date, type string, amount double, balance double",
    ).withColumn("amount", F.col("amount").cast("decimal(18,2)")).withColumn(
        "balance", F.col("balance").cast("decimal(18,2)"))
    row = models._history_before_grant(loan, trans).first()
    assert (row["trans_count"], row["credit_total"], row["debit_total"]) == (2, 100.0, 40.0)
    assert (row["min_balance"], row["negative_rows"], row["history_days"]) == (-5.0, 1, 152.0)


def test_expected_loss_uses_payments_due_since_the_grant(spark):
    # Made-up book: two bad and two good loans to fit on, one running loan to score.
    base = [0.0] * (len(models.LOAN_FEATURES) - 3)
    rows = [(i, i, s, lab, 1200.0, 12.0, 100.0, *base)
            for i, (s, lab) in enumerate([("A", 0.0), ("B", 1.0), ("A", 0.0), ("D", 1.0)])]
    rows.append((9, 9, "C", 0.0, 1200.0, 12.0, 100.0, *base))
    cols = ["loan_id", "account_id", "status", "label", *models.LOAN_FEATURES]
    features = spark.createDataFrame(rows, cols).withColumn("granted", F.lit(dt.date(2020, 1, 1)))
    scores = {r["loan_id"]: r for r in
              models.loan_default_scores(features, as_of=dt.date(2020, 7, 15)).collect()}
    assert set(scores) == {3, 9}
    assert scores[9]["outstanding_estimate"] == 600.0
    assert scores[9]["expected_loss"] == pytest.approx(600.0 * scores[9]["default_probability"])
