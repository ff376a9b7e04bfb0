"""Per-merchant prediction models, trained on earlier cohorts.

Each merchant is represented by tokens such as "device=Phone", hashed into a fixed-size feature vector. As a result,
model size is independent of the number of channels, unseen values carry no weight, and scoring is a projection
with no join. Merchants with identical features are aggregated into one weighted example before training.
"""

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwell.functions.dates import timestamp_ntz_literal
from stepwell.functions.rates import round_float_noise
from stepwell.funnel import Funnel
from stepwell.operators.journeys import COMPLETION_WINDOW
from stepwell.settings import ATTRIBUTES
from stepwell.workspace import materialize, new_scratch_path

FEATURES = ("channel", *ATTRIBUTES)
NUM_HASH_FEATURES = 2**16
EXAMPLES_PER_TASK = 50_000
FIT_PARAMS = {
    "weightCol": "count",
    "standardization": False,
    "maxIter": 25,
    "tol": 1e-4,
}

# Ridge penalties, given as the inverse variance of a prior on each coefficient. They shrink rare tokens toward 0.
LOGISTIC_REGULARIZATION = 6.0
LINEAR_REGULARIZATION = 15.0

# Scores are clipped so that they are never exactly 0 or 1.
MIN_PROBABILITY = 1e-6

FEATURE_WINDOW = dt.timedelta(hours=24)


def predict_activation_propensity(export: DataFrame, split_date: dt.date) -> DataFrame:
    """Predict the activation probability of each export row from `split_date` onward, using signup-time features."""
    train_df, test_df = _split_train_test(export, split_date)
    examples = train_df.groupBy(
        *FEATURES, F.expr("int(activated = 1) AS label")
    ).count()
    scored = _fit_and_score_logistic(
        examples.withColumn("tokens", _feature_tokens()),
        test_df.withColumn("tokens", _feature_tokens()),
    )
    return scored.selectExpr(
        "user_id", "cohort_week", "activated", "score AS propensity"
    )


def days_to_launch(export: DataFrame, split_date: dt.date) -> DataFrame:
    """Predict the days to launch for each activated merchant in cohorts from `split_date` onward.

    The regression is fitted on log days, so it predicts the typical duration rather than a mean skewed by outliers.
    """
    train_df, test_df = _split_train_test(
        export.filter("activated = 1 AND days_to_activate >= 0"), split_date
    )
    log_days = round_float_noise(F.avg(F.log1p("days_to_activate")))
    examples = train_df.groupBy(*FEATURES).agg(
        log_days.alias("label"), F.count("*").alias("count")
    )
    examples, total_weight, constant_label = _prepare_training_data(
        examples.withColumn("tokens", _feature_tokens())
    )
    if constant_label is None:
        regression = LinearRegression(
            regParam=LINEAR_REGULARIZATION / total_weight, solver="l-bfgs", **FIT_PARAMS
        )
        scored = regression.fit(examples).transform(
            _hash_features(test_df.withColumn("tokens", _feature_tokens()))
        )
    else:
        scored = test_df.withColumn("prediction", F.lit(constant_label))
    predicted_days_expr = "greatest(expm1(prediction), 0D) AS predicted_days"
    return scored.selectExpr(
        "user_id", "cohort_week", "days_to_activate", predicted_days_expr
    )


def predict_early_launch(
    events: DataFrame,
    funnel: Funnel,
    train_before: dt.date,
    score_from: dt.date,
    score_before: dt.date,
) -> DataFrame:
    """Predict the probability of launching within two weeks for merchants that signed up in the scoring period.

    Leave two weeks between `train_before` and `score_from`, so that every training label is known at scoring time.
    """
    signup_ts = F.col("signup_ts")
    in_training = signup_ts < timestamp_ntz_literal(train_before)
    in_scoring = (signup_ts >= timestamp_ntz_literal(score_from)) & (
        signup_ts < timestamp_ntz_literal(score_before)
    )
    merchants = materialize(
        build_first_day_features(events, funnel).filter(in_training | in_scoring)
    )
    examples = (
        merchants.filter(in_training)
        .groupBy("tokens", F.expr("int(launched) AS label"))
        .count()
    )
    scored = _fit_and_score_logistic(examples, merchants.filter(in_scoring))
    return scored.selectExpr("user_id", "launched", "score AS launch_score")


def build_first_day_features(events: DataFrame, funnel: Funnel) -> DataFrame:
    """Build feature `tokens` and the `launched` label for merchants that had not launched a day after signup.

    The tokens are the event names and the attributes of the first signup event received by then. Events are
    deduplicated to the first arrival per merchant and event name before the join to signups, so high-volume
    accounts cannot skew that join and duplicate deliveries have no effect.
    """
    is_signup, is_launch = (
        F.col("event_name") == step.event_name
        for step in (funnel.steps[0], funnel.steps[-1])
    )
    window_end = F.col("signup_ts") + FEATURE_WINDOW
    merchants = (
        events.filter(is_signup | is_launch)
        .groupBy("user_id")
        .agg(
            F.min(F.when(is_signup, F.col("event_ts"))).alias("signup_ts"),
            F.min(F.when(is_launch, F.col("event_ts"))).alias("launch_ts"),
            F.min(F.when(is_signup, F.struct("received_ts", *FEATURES))).alias(
                "signup"
            ),
        )
        .filter(F.coalesce("launch_ts", window_end) >= window_end)
        .withColumn(
            "launched",
            F.coalesce(
                F.col("launch_ts") <= F.col("signup_ts") + COMPLETION_WINDOW,
                F.lit(False),
            ),
        )
        .select(
            "user_id", "signup_ts", "launched", *(f"signup.{name}" for name in FEATURES)
        )
    )
    first_arrivals = events.groupBy("user_id", "event_name").agg(
        F.min("received_ts").alias("received_ts")
    )
    tokens = F.array_append(
        F.when(is_signup, _feature_tokens()).otherwise(F.array()), F.col("event_name")
    )
    window_tokens = F.sort_array(
        F.flatten(F.collect_list(F.when(F.col("received_ts") < window_end, tokens)))
    )
    return (
        merchants.join(first_arrivals, "user_id")
        .groupBy("user_id", "signup_ts", "launched")
        .agg(window_tokens.alias("tokens"))
    )


def _split_train_test(
    export: DataFrame, split_date: dt.date
) -> tuple[DataFrame, DataFrame]:
    return export.filter(F.col("cohort_week") < split_date), export.filter(
        F.col("cohort_week") >= split_date
    )


def _feature_tokens() -> Column:
    return F.array_compact(
        F.array(*(F.concat(F.lit(f"{name}="), name) for name in FEATURES))
    )


def _hash_features(df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_HASH_FEATURES
    ).transform(df)


def _prepare_training_data(examples: DataFrame) -> tuple[DataFrame, int, float | None]:
    """Return the hashed examples, their total weight, and their label if it is constant (otherwise None).

    Each training iteration runs one task per partition, so the partition count scales with the number of examples.
    Partitions are sorted so that floating-point sums do not depend on the input row order.
    """
    examples = materialize(
        _hash_features(examples).selectExpr(
            "xxhash64(tokens, label) AS key", "features", "label", "count"
        )
    )
    n_examples, total_weight, min_label, max_label = examples.agg(
        F.count("*"), F.sum("count"), F.min("label"), F.max("label")
    ).first()
    partitioned = examples.repartition(
        1 + n_examples // EXAMPLES_PER_TASK, "key"
    ).sortWithinPartitions("key")
    return (
        partitioned,
        total_weight or 0,
        float(min_label or 0) if min_label == max_label else None,
    )


def _fit_and_score_logistic(examples: DataFrame, df: DataFrame) -> DataFrame:
    """Fit a logistic regression on the weighted examples and add a `score` column to `df`, which must have `tokens`."""
    examples, total_weight, constant_label = _prepare_training_data(examples)
    if constant_label is not None:
        return df.withColumn(
            "score", F.lit((constant_label * total_weight + 1) / (total_weight + 2))
        )
    fitted = LogisticRegression(
        regParam=LOGISTIC_REGULARIZATION / total_weight, **FIT_PARAMS
    ).fit(examples)
    model = _strip_training_summary(df.sparkSession, fitted)
    probability = vector_to_array(F.col("probability"))[1]
    score = F.least(
        F.greatest(probability, F.lit(MIN_PROBABILITY)), F.lit(1 - MIN_PROBABILITY)
    )
    return model.transform(_hash_features(df)).withColumn("score", score)


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload the model so that only its coefficients and params remain.

    A newly fitted model is serialized to the scoring tasks with its training summary, which references the session.
    Spark cannot serialize a session in which any job has used an `Observation`.
    """
    path = new_scratch_path(spark, "model")
    model.write().session(spark).save(path)
    return LogisticRegressionModel.read().session(spark).load(path)
