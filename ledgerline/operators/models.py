"""Models over the bank and sales tables, trained and applied with Spark ML.

Features are built with grouped aggregates (one row per account, client or day) before any
join, so the skew of the movements never reaches a join, and training runs on Spark ML's
distributed optimisers.

- ``loan_default_scores``: logistic regression of bad loans (status B or D) on loan terms,
  the account's history before the grant, district and owner; running loans (C, D) are scored.
- ``daily_sales_forecast``: the best of a constant level, weekday levels, or trend plus weekday
  levels (chosen on the most recent days) for daily hourly-sales totals, projected over the
  days after the last day in the data, with a residual band.
- ``transaction_anomaly_scores``: robust z-score of each amount against its account's median
  and median absolute deviation.
- ``client_segments``: k-means on log-scaled, standardised client activity.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import money_mean, sum_where
from ledgerline.operators.hourly import daily_rollup
from ledgerline.operators.joins import attach_per_key
from ledgerline.settings import checkpointed

BAD_LOAN_STATUSES = ("B", "D")
RUNNING_LOAN_STATUSES = ("C", "D")

# Loan features: numeric columns of ``loan_features``.
LOAN_FEATURES = (
    "amount", "duration", "payments", "trans_count", "credit_total", "debit_total",
    "avg_balance", "min_balance", "negative_rows", "history_days", "payment_to_credit", "users",
    "owner_age", "owner_female", "avg_salary", "unemployment_rate", "inhabitants",
)


def _account_activity(trans: DataFrame) -> DataFrame:
    credit = F.col("type") == "credit"
    debit = F.col("type") == "debit"
    return (
        trans.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("trans_count"),
            sum_where(credit, "amount").alias("credit_total"),
            sum_where(debit, "amount").alias("debit_total"),
            money_mean("balance").alias("avg_balance"),
            F.min("balance").cast("double").alias("min_balance"),
            F.count_if(F.col("balance") < 0).alias("negative_rows"),
        )
    )


def _history_before_grant(loan: DataFrame, trans: DataFrame) -> DataFrame:
    """Per loan, its account's movements dated before the loan was granted.

    Later movements are left out: they are not known when a loan is decided, and a model
    trained on them would learn the outcome from its own consequences. The loans are attached
    to the movements with a size-checked broadcast (or salted join), so the busiest account's
    movements are not funnelled into one task; the aggregate per loan then combines map-side.
    """
    grants = loan.select("account_id", "loan_id", F.col("date").alias("_granted"))
    moves = trans.where(F.col("account_id").isNotNull()).select(
        "account_id", "date", "type", "amount", "balance"
    )
    before = attach_per_key(moves, grants, "account_id", how="inner").where(
        F.col("date") < F.col("_granted")
    )
    return before.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("trans_count"),
        sum_where(F.col("type") == "credit", "amount").alias("credit_total"),
        sum_where(F.col("type") == "debit", "amount").alias("debit_total"),
        money_mean("balance").alias("avg_balance"),
        F.min("balance").cast("double").alias("min_balance"),
        F.count_if(F.col("balance") < 0).alias("negative_rows"),
        F.datediff(F.max("_granted"), F.min("date")).cast("double").alias("history_days"),
    )


def loan_features(
    loan: DataFrame,
    account: DataFrame,
    trans: DataFrame,
    disp: DataFrame,
    client: DataFrame,
    district: DataFrame,
) -> DataFrame:
    """One row per loan: its terms, its account's history before the grant, users, owner and
    district."""
    users = disp.groupBy("account_id").agg(F.count(F.lit(1)).alias("users"))
    owners = (
        disp.where(F.col("type") == "OWNER")
        .join(client.select("client_id", "birth_date", "gender"), "client_id")
        .groupBy("account_id")
        .agg(
            F.min("birth_date").alias("owner_birth_date"),
            F.max((F.col("gender") == "F").cast("double")).alias("owner_female"),
        )
    )
    places = account.select("account_id", "district_id").join(
        district.select("district_id", "avg_salary", "unemployment_rate", "inhabitants"),
        "district_id",
        "left",
    )
    feats = (
        loan.join(places, "account_id", "left")
        .join(_history_before_grant(loan, trans), "loan_id", "left")
        .join(users, "account_id", "left")
        .join(owners, "account_id", "left")
    )
    monthly_credit = F.col("credit_total") / F.greatest(F.col("history_days") / 30.0, F.lit(1.0))
    return feats.select(
        "loan_id",
        "account_id",
        "status",
        F.col("date").alias("granted"),
        F.col("status").isin(*BAD_LOAN_STATUSES).cast("double").alias("label"),
        F.col("amount").cast("double").alias("amount"),
        F.col("duration").cast("double").alias("duration"),
        F.col("payments").cast("double").alias("payments"),
        F.coalesce(F.col("trans_count"), F.lit(0)).cast("double").alias("trans_count"),
        F.coalesce(F.col("credit_total"), F.lit(0.0)).alias("credit_total"),
        F.coalesce(F.col("debit_total"), F.lit(0.0)).alias("debit_total"),
        F.col("avg_balance"),
        F.col("min_balance"),
        F.coalesce(F.col("negative_rows"), F.lit(0)).cast("double").alias("negative_rows"),
        F.coalesce(F.col("history_days"), F.lit(0.0)).alias("history_days"),
        (F.col("payments").cast("double") / monthly_credit).alias("payment_to_credit"),
        F.coalesce(F.col("users"), F.lit(0)).cast("double").alias("users"),
        (F.datediff(F.col("date"), F.col("owner_birth_date")) / F.lit(365.25)).alias("owner_age"),
        F.col("owner_female"),
        F.col("avg_salary").cast("double").alias("avg_salary"),
        F.col("unemployment_rate").cast("double").alias("unemployment_rate"),
        F.col("inhabitants").cast("double").alias("inhabitants"),
    )


def loan_default_estimator(reg_param: float = 0.01) -> Pipeline:
    """Median imputation, standardisation and logistic regression on ``LOAN_FEATURES``."""
    cols = list(LOAN_FEATURES)
    imputed = [f"{c}_filled" for c in cols]
    return Pipeline(
        stages=[
            Imputer(inputCols=cols, outputCols=imputed, strategy="median"),
            VectorAssembler(inputCols=imputed, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
            LogisticRegression(
                featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50
            ),
        ]
    )


SCORING_FOLDS = 3


def loan_default_scores(
    features: DataFrame, as_of: dt.date | None = None, reg_param: float = 0.01
) -> DataFrame:
    """Score every running loan (status C or D) with a model that was trained without it.

    Loans are dealt to ``SCORING_FOLDS`` folds by a hash of their id; the running loans of a fold
    are scored by a model of all other folds, so no loan's own status can shape its score.

    Returns ``loan_id``, ``account_id``, ``status``, ``default_probability`` (the model's
    probability that the loan goes bad) and, when ``as_of`` is given, ``outstanding_estimate``
    (amount less the monthly payments due since the grant, at least 0) and ``expected_loss``
    (probability times outstanding amount), for ranking the running book by risk.
    """
    # The optimiser passes over the features many times; keep them instead of re-joining.
    features = features.persist()
    fold = F.pmod(F.xxhash64("loan_id"), F.lit(SCORING_FOLDS))
    running = features.where(F.col("status").isin(*RUNNING_LOAN_STATUSES))
    probability = vector_to_array("probability")[1]
    cols = ["loan_id", "account_id", "status", probability.alias("default_probability")]
    if as_of is not None:
        months = F.floor(F.months_between(F.lit(as_of), F.col("granted")))
        paid = F.least(F.greatest(months, F.lit(0)), F.col("duration")) * F.col("payments")
        outstanding = F.greatest(F.col("amount") - paid, F.lit(0.0))
        cols += [
            outstanding.alias("outstanding_estimate"),
            (probability * outstanding).alias("expected_loss"),
        ]
    scored = [
        loan_default_estimator(reg_param).fit(features.where(fold != k))
        .transform(running.where(fold == k)).select(*cols)
        for k in range(SCORING_FOLDS)
    ]
    scores = reduce(DataFrame.union, scored)
    # Store the scores in the shared checkpoint folder, then release the cached features.
    scores = checkpointed(scores)
    features.unpersist()
    return scores


def held_out_auc(features: DataFrame, test_fraction: float = 0.3, seed: int = 7) -> float:
    """Area under the ROC curve of the loan model on a held-out share of the loans."""
    train, test = features.randomSplit([1 - test_fraction, test_fraction], seed=seed)
    model: PipelineModel = loan_default_estimator().fit(train)
    evaluator = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
    return evaluator.evaluate(model.transform(test))


# Forecast -------------------------------------------------------------------------------------


def _day_features(df: DataFrame, first_day: str) -> DataFrame:
    dow = F.dayofweek("day")
    cols = [
        F.lit(0.0).alias("level"),
        F.datediff("day", F.col(first_day)).cast("double").alias("t"),
    ]
    cols += [(dow == d).cast("double").alias(f"dow_{d}") for d in range(2, 8)]
    return df.select("*", *cols)


_WEEKDAYS = [f"dow_{d}" for d in range(2, 8)]

# Candidate models, from simplest to richest: a constant level, a level per weekday, and a
# linear trend with a level per weekday. ``level`` is an all-zero input, so that model is the
# intercept alone.
FORECAST_MODELS = {
    "level": ["level"],
    "weekday": _WEEKDAYS,
    "trend_weekday": ["t", *_WEEKDAYS],
}


def _fit(train: DataFrame, inputs: list[str]):
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="total_sales").fit(
        assembler.transform(train)
    )
    return assembler, model


def _choose_model(days: DataFrame, validation_days: int) -> str:
    """The candidate with the smallest mean absolute error on the last ``validation_days``."""
    last_day = days.agg(F.max("day")).first()[0]
    cut = F.date_sub(F.lit(last_day), validation_days - 1)
    fit_part = days.where(F.col("day") < cut)
    check_part = days.where(F.col("day") >= cut)
    errors = {}
    for name, inputs in FORECAST_MODELS.items():
        assembler, model = _fit(fit_part, inputs)
        err = (
            model.transform(assembler.transform(check_part))
            .agg(F.avg(F.abs(F.col("prediction") - F.col("total_sales"))))
            .first()[0]
        )
        errors[name] = err if err is not None else float("inf")
    return min(errors, key=lambda n: (errors[n], list(FORECAST_MODELS).index(n)))


def daily_sales_forecast(
    daily: DataFrame, horizon_days: int = 28, validation_days: int | None = None
) -> DataFrame:
    """Forecast ``total_sales`` for the ``horizon_days`` days after the last day of ``daily``.

    ``daily`` has one row per day (``date`` text ``yyyy-MM-dd``, ``total_sales``). Three least-
    squares models (constant level; level per weekday; trend plus weekday levels) are compared on
    the last ``validation_days`` (default: the horizon, at most a quarter of the history); the
    best is refitted on all days. The band is the forecast plus or minus 1.96 residual standard
    deviations. Future days follow the data's own last day, so nothing is fixed in advance.
    """
    history = daily.select(F.to_date("date").alias("day"), "total_sales").where(
        F.col("day").isNotNull() & F.col("total_sales").isNotNull()
    )
    first_day, last_day = history.agg(F.min("day"), F.max("day")).first()
    if first_day is None:
        raise ValueError("no day with a total to forecast from")
    days = _day_features(history.withColumn("first_day", F.lit(first_day)), "first_day")
    days = checkpointed(days)
    n_days = days.count()
    check = validation_days or max(1, min(horizon_days, n_days // 4))
    chosen = _choose_model(days, check) if n_days >= 2 * check + 2 else "level"
    assembler, model = _fit(days, FORECAST_MODELS[chosen])
    band = 1.96 * model.summary.rootMeanSquaredError
    last = F.lit(last_day)
    future = history.sparkSession.range(1).select(
        F.lit(first_day).alias("first_day"),
        F.posexplode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon_days))).alias(
            "_pos", "day"
        ),
    )
    predicted = model.transform(assembler.transform(_day_features(future, "first_day")))
    return predicted.select(
        F.date_format("day", "yyyy-MM-dd").alias("date"),
        (F.col("_pos") + 1).cast("int").alias("horizon_day"),
        F.col("prediction").alias("forecast_total_sales"),
        (F.col("prediction") - F.lit(band)).alias("lower_bound"),
        (F.col("prediction") + F.lit(band)).alias("upper_bound"),
        F.lit(chosen).alias("model"),
    )


def hourly_sales_forecast(hourly: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Daily hourly-sales totals, rolled up, then forecast past the last day."""
    return daily_sales_forecast(daily_rollup(hourly), horizon_days)


# Anomalies ------------------------------------------------------------------------------------

# A robust z-score above this marks a movement for review.
ANOMALY_THRESHOLD = 3.5


def transaction_anomaly_scores(
    trans: DataFrame, accuracy: int = 1000, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score every movement by how far its amount lies from its account's typical amount.

    score = |amount - median| / scale, with scale = 1.4826 * MAD (the median absolute deviation,
    a robust standard deviation), floored at 1% of the median and at 1.0 so accounts with
    constant amounts do not divide by zero. Medians are approximate (``accuracy``) and computed
    per account by mergeable sketches. Rows without an account or amount get a null score.
    """
    known = trans.where(F.col("account_id").isNotNull() & F.col("amount").isNotNull())
    medians = known.groupBy("account_id").agg(
        F.percentile_approx("amount", 0.5, accuracy).cast("double").alias("median_amount")
    )
    with_median = attach_per_key(known.select("account_id", "amount"), medians, "account_id")
    mads = with_median.groupBy("account_id").agg(
        F.percentile_approx(
            F.abs(F.col("amount").cast("double") - F.col("median_amount")), 0.5, accuracy
        ).alias("mad")
    )
    stats = medians.join(mads, "account_id")
    scored = attach_per_key(trans, stats, "account_id")
    scale = F.greatest(
        F.lit(1.4826) * F.col("mad"), F.abs(F.col("median_amount")) * F.lit(0.01), F.lit(1.0)
    )
    score = F.abs(F.col("amount").cast("double") - F.col("median_amount")) / scale
    return scored.select(
        "trans_id",
        "account_id",
        "date",
        "type",
        "operation",
        "amount",
        "median_amount",
        score.alias("anomaly_score"),
        (score > F.lit(threshold)).alias("is_anomaly"),
    )


# Segments -------------------------------------------------------------------------------------

SEGMENT_FEATURES = (
    "accounts", "trans_count", "credit_total", "debit_total", "loans", "loan_amount",
)


def client_activity(
    client: DataFrame, disp: DataFrame, trans: DataFrame, loan: DataFrame
) -> DataFrame:
    """One row per client: linked accounts, movements, credits, debits, loans and loan amount."""
    per_account = _account_activity(trans).select(
        "account_id", "trans_count", "credit_total", "debit_total"
    )
    loans = loan.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("amount").cast("double").alias("loan_amount")
    )
    links = disp.where(F.col("client_id").isNotNull()).select("client_id", "account_id").distinct()
    per_client = (
        links.join(per_account, "account_id", "left")
        .join(loans, "account_id", "left")
        .groupBy("client_id")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.sum("trans_count").alias("trans_count"),
            F.sum("credit_total").alias("credit_total"),
            F.sum("debit_total").alias("debit_total"),
            F.sum("loans").alias("loans"),
            F.sum("loan_amount").alias("loan_amount"),
        )
    )
    return client.select("client_id").join(per_client, "client_id", "left").select(
        "client_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in SEGMENT_FEATURES],
    )


def segment_estimator(k: int = 4, seed: int = 7) -> Pipeline:
    """log1p of the activity figures, standardised, then k-means."""
    logs_cols = [f"{c}_log" for c in SEGMENT_FEATURES]
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=logs_cols, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
        ]
    )


def _with_logs(activity: DataFrame) -> DataFrame:
    # Activity figures are non-negative except debits and credits of odd rows; sign-preserving
    # log1p keeps the order of every value.
    return activity.select(
        "*",
        *[
            (F.signum(c) * F.log1p(F.abs(F.col(c)))).alias(f"{c}_log")
            for c in SEGMENT_FEATURES
        ],
    )


def client_segments(
    activity: DataFrame, k: int = 4, seed: int = 7
) -> tuple[PipelineModel, DataFrame]:
    """Fit k-means segments on client activity; return the model and one row per client."""
    # k-means passes over the clients many times; keep the prepared rows instead of re-joining.
    prepared = _with_logs(activity).persist()
    model = segment_estimator(k, seed).fit(prepared)
    out = model.transform(prepared).select(
        "client_id", F.col("segment").cast("int").alias("segment"), *SEGMENT_FEATURES
    )
    out = checkpointed(out)
    prepared.unpersist()
    return model, out
