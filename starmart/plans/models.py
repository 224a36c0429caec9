"""Learned and forecast views of the arrivals: departure matching and monthly port volumes."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import days_to_date, parse_mmddyyyy

# What a traveler declares on arrival, as categories.
DECLARED = ("return_ticket", "exit_mode", "prior_visits", "intended_stay")
# Categorical arrival-time fields used by the departure-match model.
MATCH_CATEGORIES = ("i94port", "visatype", "gender", "airline_known", "mode", "visa", "res", *DECLARED)
# Numeric arrival-time fields used by the departure-match model.
MATCH_NUMBERS = ("age", "arrival_month", "arrival_weekday", "admitted_days")

# Visits from this number on count alike, and so do planned stays from this number of weeks on.
MOST_VISITS = 10
MOST_WEEKS = 12

# Records are split by a hash of their id; one bucket in this many is held out for evaluation.
HOLDOUT_BUCKETS = 5


def declared_answers(declarations: DataFrame) -> DataFrame:
    """One row per record id: the answers of its latest declaration as categories, NULL where not answered."""
    latest = declarations.groupBy("cicid").agg(
        F.max(F.struct("declaration_id", "return_ticket", "exit_mode", "prior_visits", "intended_days")).alias("d")
    )
    weeks = F.floor(F.col("d.intended_days") / 7)
    return latest.select(
        "cicid",
        F.upper("d.return_ticket").alias("return_ticket"),
        F.lower("d.exit_mode").alias("exit_mode"),
        F.when(F.col("d.prior_visits") < MOST_VISITS, F.col("d.prior_visits").cast("string"))
        .when(F.col("d.prior_visits").isNotNull(), "many")
        .alias("prior_visits"),
        F.when(weeks < MOST_WEEKS, weeks.cast("string")).when(weeks.isNotNull(), "long").alias("intended_stay"),
    )


def match_features(records: DataFrame, declarations: DataFrame) -> DataFrame:
    """Arrival-time fields of each record, its traveler's declaration, and its label: 1.0 when the departure was matched.

    A record without a declaration, or an answer left out, has the category `?`.
    Only what is known when the traveler arrives is used - never the
    departure date or the departure flags, which would give the answer away.
    """
    arrival = days_to_date("arrdate", what="arrdate")
    until = parse_mmddyyyy("dtaddto")

    def text(c: Column) -> Column:
        return F.coalesce(c, F.lit("?"))

    return records.join(declared_answers(declarations), "cicid", "left").select(
        "cicid",
        *(text(F.col(c)).alias(c) for c in DECLARED),
        text(F.col("i94port")).alias("i94port"),
        text(F.col("visatype")).alias("visatype"),
        text(F.col("gender")).alias("gender"),
        F.when(F.col("airline").isNotNull(), "yes").otherwise("no").alias("airline_known"),
        text(F.col("i94mode").cast("int").cast("string")).alias("mode"),
        text(F.col("i94visa").cast("int").cast("string")).alias("visa"),
        text(F.col("i94res").cast("long").cast("string")).alias("res"),
        F.coalesce(F.col("i94bir"), F.lit(-1.0)).alias("age"),
        F.coalesce(F.month(arrival), F.lit(0)).cast("double").alias("arrival_month"),
        F.coalesce(F.dayofweek(arrival), F.lit(0)).cast("double").alias("arrival_weekday"),
        F.coalesce(F.datediff(until, arrival), F.lit(-1)).cast("double").alias("admitted_days"),
        F.when(F.col("matflag") == "M", 1.0).otherwise(0.0).alias("label"),
    )


def is_holdout() -> Column:
    """True for the evaluation share of records, stable for a given record id."""
    return F.pmod(F.xxhash64("cicid"), F.lit(HOLDOUT_BUCKETS)) == 0


def match_pipeline() -> Pipeline:
    """One-hot categories plus numbers into a distributed logistic regression."""
    idx = [f"{c}_idx" for c in MATCH_CATEGORIES]
    vec = [f"{c}_vec" for c in MATCH_CATEGORIES]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=list(MATCH_CATEGORIES), outputCols=idx, handleInvalid="keep"),
            OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
            VectorAssembler(inputCols=vec + list(MATCH_NUMBERS), outputCol="features"),
            LogisticRegression(maxIter=30, regParam=0.01),
        ]
    )


def train_match_model(features: DataFrame) -> PipelineModel:
    """Fit the departure-match model on the training share of the records."""
    return match_pipeline().fit(features.where(~is_holdout()))


def score_matches(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Match probability and predicted class of each record."""
    return model.transform(features).select(
        "cicid",
        "i94port",
        "label",
        vector_to_array(F.col("probability"))[1].alias("match_probability"),
        "prediction",
    )


def departure_match_model(records: DataFrame, declarations: DataFrame) -> DataFrame:
    """Train on most records and score the held-out ones: id, port, actual, probability, prediction."""
    features = match_features(records, declarations)
    model = train_match_model(features)
    return score_matches(model, features.where(is_holdout()))


# ---------------------------------------------------------------------------
# Monthly volume forecast


def monthly_port_series(fact: DataFrame) -> DataFrame:
    """Arrivals per port and month index (year * 12 + month - 1), zero-filled up to the last month.

    Each port's series runs from its first month to the last month seen in
    the whole fact, so a port that went quiet forecasts from its zeros.
    """
    counts = (
        fact.where(F.col("PORT_NAME").isNotNull() & F.col("ARRIVAL_DATE").isNotNull())
        .groupBy(
            "PORT_NAME",
            (F.year("ARRIVAL_DATE") * 12 + F.month("ARRIVAL_DATE") - 1).alias("month_idx"),
        )
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    # One row per port: the global window below only sees that small table.
    spans = counts.groupBy("PORT_NAME").agg(
        F.min("month_idx").alias("lo"), F.max("month_idx").alias("hi")
    ).withColumn("last", F.max("hi").over(Window.partitionBy()))
    grid = spans.select("PORT_NAME", F.explode(F.sequence("lo", "last")).alias("month_idx"))
    return grid.join(counts, ["PORT_NAME", "month_idx"], "left").select(
        "PORT_NAME", "month_idx", F.coalesce("arrivals", F.lit(0)).cast("long").alias("arrivals")
    )


def forecast_next_month(series: DataFrame, cutoff_idx: int | None = None) -> DataFrame:
    """Forecast each port's arrivals for the month after the cutoff (default: the last month).

    Seasonal with growth when two years of history exist: the same month a
    year earlier, scaled by the last twelve months over the twelve before.
    Otherwise the mean of those of the last three months that the port has a history for.
    """
    s = series if cutoff_idx is None else series.where(F.col("month_idx") <= cutoff_idx)
    t = F.col("_t")
    s = s.withColumn("_t", F.max("month_idx").over(Window.partitionBy()) if cutoff_idx is None else F.lit(cutoff_idx))
    idx, y = F.col("month_idx"), F.col("arrivals")
    agg = s.groupBy("PORT_NAME").agg(
        F.first(t).alias("_t"),
        F.avg(F.when(idx.between(t - 2, t), y)).alias("recent_mean"),
        F.max(F.when(idx == t - 11, y)).alias("year_ago"),
        F.sum(F.when(idx.between(t - 11, t), y)).alias("last_12"),
        F.sum(F.when(idx.between(t - 23, t - 12), y)).alias("prev_12"),
        F.count(F.when(idx.between(t - 23, t - 12), 1)).alias("prev_months"),
        F.max(F.when(idx == t, y)).alias("last_month_arrivals"),
    )
    seasonal = (F.col("prev_months") == 12) & (F.col("prev_12") > 0) & F.col("year_ago").isNotNull()
    target = F.col("_t") + 1
    return agg.select(
        "PORT_NAME",
        (F.floor(target / 12)).cast("int").alias("forecast_year"),
        (target % 12 + 1).cast("int").alias("forecast_month"),
        F.when(seasonal, F.col("year_ago") * F.col("last_12") / F.col("prev_12"))
        .otherwise(F.coalesce(F.col("recent_mean"), F.lit(0.0)))
        .alias("forecast"),
        F.coalesce("last_month_arrivals", F.lit(0)).cast("long").alias("last_month_arrivals"),
        F.when(seasonal, "seasonal").otherwise("recent mean").alias("method"),
    )


def arrival_volume_forecast(fact: DataFrame) -> DataFrame:
    """Next month's forecast arrivals per port from the monthly history of the fact."""
    return forecast_next_month(monthly_port_series(fact))
