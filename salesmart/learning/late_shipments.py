"""Predict the probability that an order ships after its due date, using features known at order time."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    month,
)

from salesmart.scratch import materialize, temporary_scratch_dir

NUM_HASHED_FEATURES = 1 << 13
# The prior standard deviation of a feature's effect on the log odds, and its multiplier for the ship method. With few
# orders, the model therefore relies on the ship method alone.
PRIOR_STDDEV = 0.3
SHIP_METHOD_WEIGHT = 7


def add_late_label(headers: DataFrame) -> DataFrame:
    """Filter to shipped orders and add the ``is_late`` label."""
    return headers.filter(isnotnull("shipdate")).withColumn(
        "is_late", datediff("shipdate", "duedate") > 0
    )


def train(orders: DataFrame, path: str) -> None:
    """Fit a logistic regression to orders labelled with ``is_late``, and save it to a new directory.

    All features are categorical, so orders are pre-aggregated per combination and the counts used as sample weights.
    """
    counts = (
        orders.withColumns(_categorical_features())
        .groupBy(*_categorical_features(), "is_late")
        .agg(count("*").alias("orders"))
    )
    # Laplace smoothing: add one featureless order per class, so that the model never predicts exactly 0 or 1.
    pseudo_counts = orders.sparkSession.range(2).select(
        (col("id") == 1).alias("is_late"), lit(1).alias("orders")
    )
    with temporary_scratch_dir(orders.sparkSession, "traits") as scratch_dir:
        training_df = materialize(
            counts.unionByName(pseudo_counts, allowMissingColumns=True), scratch_dir
        )
        # The L2 penalty is equivalent to a normal prior on each coefficient, and decreases as orders accumulate.
        reg_param = 1 / (PRIOR_STDDEV**2 * training_df.agg(F.sum("orders")).first()[0])
        estimator = LogisticRegression(
            weightCol="orders", regParam=reg_param, standardization=False, tol=1e-4
        )
        estimator.fit(
            _with_features(training_df).withColumn(
                "label", col("is_late").cast("double")
            )
        ).save(path)


def score(orders: DataFrame, path: str) -> DataFrame:
    """Add ``late_probability`` from the saved model. Categories not seen in training have zero weight."""
    scored = LogisticRegressionModel.load(path).transform(
        _with_features(orders.withColumns(_categorical_features()))
    )
    return scored.select(
        *orders.columns, vector_to_array("probability")[1].alias("late_probability")
    )


def _categorical_features() -> dict[str, Column]:
    lead_time_weeks = floor(datediff("duedate", "orderdate") / 7)
    features = {
        "method": col("shipmethodid"),
        "territory": col("territoryid"),
        "channel": col("onlineorderflag"),
        "season": month("orderdate"),
        "promise": least(greatest(lead_time_weeks, lit(0)), lit(2)),
        "size": floor(log(100.0, greatest("subtotal", lit(1)))),
    }
    return {name: value.cast("string") for name, value in features.items()}


def _with_features(df: DataFrame) -> DataFrame:
    """Add a hashed one-hot ``features`` vector. Repeating an input column scales its indicator, and so its prior."""
    input_cols = ["method"] * (SHIP_METHOD_WEIGHT - 1) + list(_categorical_features())
    return FeatureHasher(
        inputCols=input_cols, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    ).transform(df)
