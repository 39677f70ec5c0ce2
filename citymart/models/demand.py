"""Per-city demand models: expected customers given the rental supply, and a signup forecast."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    expr,
    length,
    lit,
    log,
    log1p,
    struct,
)

from citymart.functions.text import city_key
from citymart.plans.mart.counts import count_customers_per_city
from citymart.scratch import materialize
from citymart.sources.archive import read_tables

FORECAST_DAYS = 28
# Half-life of the exponential decay applied to signups when computing each city's share.
SHARE_HALF_LIFE_DAYS = 84
# With this many signups in the last period, a city's own count and its share-based estimate have equal weight.
PRIOR_WEIGHT_SIGNUPS = 200


def build_supply_features(listings: DataFrame) -> DataFrame:
    """Return ``nb_listings`` and the supply ``features`` vector for each non-null city.

    A misspelt city has listings but hardly any customers, and its listings' place labels name a
    different city. The last two features capture this.
    """
    label_matches_city = "contains(upper(column_20) || ',', ', ' || upper(city) || ',')"
    cities = (
        listings.filter("city IS NOT NULL")
        .groupBy(city_key())
        .agg(
            count_distinct("id").alias("nb_listings"),
            expr(f"avg(if({label_matches_city}, 1, 0)) AS labelled"),
        )
    )
    log_size = log("nb_listings")
    match_rate = col("labelled")
    features = {
        "size": log_size,
        "size_squared": log_size * log_size,
        "labelled": match_rate,
        "labelled_size": match_rate * log_size,
    }
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(cities.withColumns(features)).select(
        "city", "nb_listings", "features"
    )


def expected_customers(
    listings: DataFrame, companies: DataFrame, held_out: Column
) -> DataFrame:
    """Return actual and predicted customers for each city with listings, using a regression on supply features.

    The model is fitted to ``ln(1 + customers)`` of the cities that are not ``held_out``.
    """
    cities = (
        build_supply_features(listings)
        .join(count_customers_per_city(companies), "city", "left")
        .fillna(0, ["nb_customers"])
    )
    cities = materialize(
        cities.withColumns({"held_out": held_out, "label": log1p("nb_customers")})
    )
    training = cities.filter(~col("held_out"))
    if training.isEmpty():
        scored = cities.withColumn("prediction", lit(0.0))
    else:
        scored = (
            LinearRegression(solver="normal", regParam=0.001)
            .fit(training)
            .transform(cities)
        )
    # The upper bound is only there to prevent the exponential from overflowing.
    expected_expr = (
        "round(expm1(least(greatest(prediction, 0), 40)), 6) AS expected_customers"
    )
    return scored.selectExpr(
        "city", "nb_listings", "nb_customers", "held_out", expected_expr
    )


def count_daily_signups(batches: DataFrame, companies: DataFrame) -> DataFrame:
    """Count ``signups`` per ``ds`` and city. A signup is the earliest batch row of an id not in ``companies``."""
    first_rows = batches.groupBy("id").agg(
        F.min(struct(col("created_at").alias("ds"), city_key())).alias("first")
    )
    return (
        first_rows.join(companies, "id", "anti")
        .groupBy("first.ds", "first.city")
        .agg(count("*").alias("signups"))
    )


def forecast_signups(
    signups: DataFrame, cutoff_date: Column, days: int = FORECAST_DAYS
) -> DataFrame:
    """Return each city's ``forecast`` and ``actual`` signups for the ``days`` after ``cutoff_date``.

    The baseline is the national total over the last ``days``. Most cities have too few signups in one
    period for a reliable estimate, so that total is allocated by their long-term shares. The more
    recent signups a city has, the more weight its own count gets (credibility weighting).
    """
    per_city = (
        signups.withColumn("age", datediff(cutoff_date, "ds"))
        .groupBy("city")
        .agg(
            expr(f"sum(if(age BETWEEN -{days} AND -1, signups, 0)) AS actual"),
            expr(f"sum(if(age BETWEEN 0 AND {days - 1}, signups, 0)) AS recent"),
            expr(
                f"sum(signups * pow(0.5, age / {SHARE_HALF_LIFE_DAYS})) FILTER (WHERE age >= 0) AS weight"
            ),
        )
    )
    cities = materialize(per_city.filter("weight IS NOT NULL"))
    signups_per_weight = cities.agg(
        expr("coalesce(try_divide(sum(recent), sum(weight)), 0)")
    ).scalar()
    credibility = f"recent / (recent + {PRIOR_WEIGHT_SIGNUPS})"
    return cities.withColumn("by_share", col("weight") * signups_per_weight).selectExpr(
        "city",
        "actual",
        f"round(by_share + {credibility} * (recent - by_share), 6) AS forecast",
    )


def city_customer_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expected and actual customers per city, holding out about a quarter of the cities for evaluation."""
    listings, companies = read_tables(spark, data_dir, "listings", "companies")
    return expected_customers(listings, companies, held_out=length("city") % 4 == 0)


def city_signup_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the model: forecast the archive's last four weeks from the preceding data."""
    batches, companies = read_tables(spark, data_dir, "company_batches", "companies")
    cutoff_date = batches.agg(date_sub(F.max("created_at"), FORECAST_DAYS)).scalar()
    return forecast_signups(count_daily_signups(batches, companies), cutoff_date)
