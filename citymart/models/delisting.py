"""Predict the probability that a listing is missing from the next snapshot, training on earlier snapshots."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead, lit

from citymart.frames import create_local_df
from citymart.operators.calendar import build_day_calendar, collect_distinct_days
from citymart.scratch import materialize
from citymart.sources.archive import read_table

# Binary features of a listing on a given day, as SQL expressions. Null is treated as false.
FEATURE_EXPRESSIONS = {
    "fully_blocked": "availability_365 = 0",
    "never_reviewed": "number_of_reviews = 0",
    "well_reviewed": "number_of_reviews >= 20",
    "not_reviewed_lately": "datediff(ds, last_review) > 180",
    "not_updated_lately": "datediff(ds, updated_date) > 30",
    "long_stays_only": "minimum_nights >= 28",
    "entire_place": "room_type = 'Entire place'",
    "host_of_several": "calculated_host_listings_count > 1",
}


def build_labelled_listings(snapshots: DataFrame) -> DataFrame:
    """Return one row per listing and snapshot with its features, labelled ``gone`` if absent from the next snapshot."""
    features = (
        F.max(coalesce(expr(condition), lit(False)).cast("int")).alias(name)
        for name, condition in FEATURE_EXPRESSIONS.items()
    )
    daily = (
        snapshots.groupBy("id", "ds")
        .agg(*features)
        .join(build_day_calendar(snapshots), "ds")
    )
    next_seen_ds = lead("ds").over(Window.partitionBy("id").orderBy("ds"))
    return daily.select(
        "id",
        "ds",
        *FEATURE_EXPRESSIONS,
        (~next_seen_ds.eqNullSafe(col("next_ds"))).alias("gone")
    )


def predict_delisting_risk(snapshots: DataFrame, day: date) -> DataFrame:
    """Predict the ``risk`` of each listing on ``day`` with a logistic regression trained on earlier snapshots.

    Rows with identical features and label are first aggregated into one weighted row. Training then
    runs on a few hundred rows regardless of the number of listings, and is deterministic.
    """
    labelled = materialize(build_labelled_listings(snapshots).filter(col("ds") <= day))
    weighted_examples = (
        labelled.filter(col("ds") < day)
        .groupBy(*FEATURE_EXPRESSIONS, col("gone").cast("double").alias("label"))
        .count()
    )
    assembler = VectorAssembler(
        inputCols=list(FEATURE_EXPRESSIONS), outputCol="features"
    )
    training = assembler.transform(
        materialize(
            weighted_examples.repartition(1).sortWithinPartitions(
                *FEATURE_EXPRESSIONS, "label"
            )
        )
    )
    model = LogisticRegression(
        weightCol="count", regParam=0.001, family="binomial"
    ).fit(training)
    scored = model.transform(assembler.transform(labelled.filter(col("ds") == day)))
    return scored.select(
        "id", "gone", _positive_class_probability(col("probability")).alias("risk")
    )


def listing_delisting_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the model: return risks for the second-to-last snapshot, with the actual outcomes from the last."""
    snapshots = read_table(spark, data_dir, "listing_snapshots")
    days = collect_distinct_days(snapshots)
    if len(days) < 3:
        return create_local_df(spark, "id long, gone boolean, risk double", [])
    return predict_delisting_risk(snapshots, days[-2])


def _positive_class_probability(probabilities: Column) -> Column:
    return F.round(vector_to_array(probabilities)[1], 8)
