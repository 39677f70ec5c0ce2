"""Impute a company's city from its zip and address, training on companies whose city is known.

The model is a decision list (Yarowsky, ACL 1994). Each feature value, such as a zip, defines a rule
that predicts its most frequent city, and each company uses its best matching rule. Cities are counted
by normalised name so that spelling variants do not split the vote, and are output in their most
common spelling.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat,
    expr,
    inline,
    inline_outer,
    lit,
    regexp_substr,
    struct,
    when,
)

from citymart.functions.addresses import address_key, national_zip
from citymart.functions.text import city_key, fold
from citymart.operators.skew import lookup_join, salted_lookup_join
from citymart.scratch import materialize
from citymart.sources.archive import read_table

# Every fifth id is held out of training so that predictions can be evaluated.
HOLDOUT_MODULUS = 5


def predict_cities(training: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``predicted_city`` and ``confidence`` to ``companies``, without using their existing city values.

    Confidence is the fraction of a rule's training rows that agree with it, smoothed by adding one to
    the denominator. If no rule matches, the prediction falls back to the most frequent city overall. It is
    null only if there is no training data.
    """
    fallback_feature = expr("struct(0 AS tier, 'anywhere' AS clue, '' AS value)")
    examples = training.select(
        city_key(), inline(array_append(_city_features(), fallback_feature))
    ).dropna()
    city_counts = examples.groupBy("clue", "value", "city").count()
    city_counts = materialize(
        city_counts.withColumn("town", coalesce(fold("city"), "city"))
    )
    canonical_names = (
        city_counts.filter("clue = 'anywhere'")
        .groupBy("town")
        .agg(_mode("city").alias("predicted_city"))
    )
    rules = (
        city_counts.groupBy("clue", "value", "town")
        .agg(F.sum("count").alias("count"))
        .groupBy("clue", "value")
        .agg(
            _mode("town").alias("town"),
            expr("max(count) / (sum(count) + 1) AS confidence"),
        )
    )
    rules = materialize(lookup_join(rules, canonical_names, ["town"], "inner"))
    rule = struct("predicted_city", "confidence").alias("rule")
    default_rule = rules.filter("clue = 'anywhere'").select(rule).scalar()

    passthrough_cols = [
        name for name in companies.columns if name not in ("address", "zip")
    ]
    non_null_features = F.filter(
        _city_features(), lambda feature: feature["value"].isNotNull()
    )
    matched = salted_lookup_join(
        companies.select(*passthrough_cols, inline_outer(non_null_features)),
        rules,
        ["clue", "value"],
        passthrough_cols,
    )
    best_rule = F.min(
        when(col("confidence").isNotNull(), struct("tier", -col("confidence"), rule))
    )["rule"]
    predictions = (
        matched.groupBy(*passthrough_cols)
        .agg(best_rule.alias("rule"))
        .withColumn("rule", coalesce("rule", default_rule))
    )
    return predictions.selectExpr(
        *passthrough_cols,
        "rule.predicted_city",
        "coalesce(rule.confidence, 0D) AS confidence"
    )


def company_city_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a city for companies that lack one, and for the holdout set used for evaluation."""
    companies = read_table(spark, data_dir, "companies")
    has_city = col("city").isNotNull()
    held_out = has_city & (col("id") % HOLDOUT_MODULUS == 0)
    to_predict = companies.filter(held_out | ~has_city).select(
        "id", held_out.alias("held_out"), "address", "zip"
    )
    return predict_cities(companies.filter(has_city & ~held_out), to_predict)


def _city_features() -> Column:
    """Build a company's feature array. Lower tiers take precedence; within a tier, the highest confidence does."""
    zip_code, address = national_zip(), address_key()
    features = [
        (1, "site", concat(zip_code, lit("|"), address)),
        (1, "zip", zip_code),
        (2, "address", address),
        (2, "area", regexp_substr(zip_code, lit("^[0-9]{2}"))),
    ]
    structs = (struct(lit(tier), lit(name), value) for tier, name, value in features)
    return array(*structs).cast("array<struct<tier: int, clue: string, value: string>>")


def _mode(column: str) -> Column:
    return F.min(struct(-col("count"), column))[column]
