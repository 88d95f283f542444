"""Payment probability model for new fines, trained on historical fines."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lit,
    log,
    lower,
    to_date,
    trim,
    when,
)

from martworks.functions.times import timestamp_literal
from martworks.operators.joins import lookup
from martworks.operators.rows import get_current_state, filter_not_null
from martworks.sources.scratch import materialize

_NUMERIC_FEATURES = ("log_cost", "age_decades")
_CATEGORICAL_FEATURES = ("reason", "gender")
_HASH_BUCKETS = 4096
# Precision of the Gaussian prior on each weight (L2 penalty). Shrinks rare fine reasons towards the average.
_PRIOR_PRECISION = 1.0


def _build_features(fine_feed: DataFrame, customer_feed: DataFrame) -> DataFrame:
    """Build the features available at issue time for each fine with a non-null ``fixed_dttm``."""
    fines = get_current_state(
        fine_feed,
        "fine_id",
        "customer_id",
        "fixed_dttm",
        "fine_reason",
        "cost",
        "is_paid",
    )
    customers = get_current_state(customer_feed, "customer_id", "birth_date", "gender")
    age = datediff(to_date("fixed_dttm"), "birth_date") / 365.25
    return lookup(
        filter_not_null(fines, "fixed_dttm"), customers, ["customer_id"]
    ).select(
        "fine_id",
        "fixed_dttm",
        "is_paid",
        lower(trim("fine_reason")).alias("reason"),
        col("gender").cast("string"),
        log("cost").alias("log_cost"),
        when(age.between(0, 120), age / 10).alias("age_decades"),
    )


def predict_payment_probabilities(
    fine_feed: DataFrame, customer_feed: DataFrame, score_from: datetime
) -> DataFrame:
    """Predict ``paid_probability`` for fines issued from ``score_from`` on, by logistic regression on earlier fines.

    Missing numeric features are mean-imputed. Missing or unseen categories do not contribute to the score.
    """
    examples = materialize(_build_features(fine_feed, customer_feed))
    is_new = col("fixed_dttm") >= timestamp_literal(score_from)
    is_training = ~is_new & isnotnull("is_paid")
    training_stats = examples.where(is_training).agg(
        count("*"), count_if("is_paid"), *map(avg, _NUMERIC_FEATURES)
    )
    training_cnt, paid_cnt, *means = training_stats.first()
    if paid_cnt in (0, training_cnt):
        smoothed_rate = lit((paid_cnt + 1) / (training_cnt + 2))
        return examples.where(is_new).select(
            "fine_id", "is_paid", smoothed_rate.alias("paid_probability")
        )

    centred = examples.withColumns(
        {
            name: col(name) - (mean or 0.0)
            for name, mean in zip(_NUMERIC_FEATURES, means)
        }
    )
    hasher = FeatureHasher(
        inputCols=[*_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES],
        outputCol="features",
        numFeatures=_HASH_BUCKETS,
    )
    vectors = hasher.transform(centred)
    regression = LogisticRegression(
        regParam=_PRIOR_PRECISION / training_cnt,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    model = regression.fit(
        vectors.where(is_training).withColumn("label", col("is_paid").cast("double"))
    )
    predictions = model.transform(vectors.where(is_new))
    return predictions.select(
        "fine_id",
        "is_paid",
        vector_to_array("probability")[1].alias("paid_probability"),
    )
