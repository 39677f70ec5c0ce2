from datetime import date

import pytest
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import DateType, DoubleType, LongType, StructType
from citymart.functions.casts import safe_cast, safe_cast_sql
from citymart.functions.dates import date_keys, date_range, parse_file_date
from citymart.functions.text import city_key, fold, word_set
from citymart.operators.conform import (
    apply_null_markers,
    conform_schema,
    filter_by_facets,
)
from citymart.plans.mart.counts import build_city_mart
from tests.support import multiset, day, create_df, rows


def evaluate_on_inputs(spark, expression, expected: dict) -> dict:
    """Evaluate ``expression`` with the keys of ``expected`` as column ``text`` and map each input to its result."""
    return dict(
        create_df(spark, "text string", [(text,) for text in expected])
        .select("text", expression)
        .collect()
    )


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            LongType(),
            {
                " 007 ": 7,
                "+7": 7,
                "-9223372036854775808": -(2**63),
                "9223372036854775808": None,
            },
        ),
        (
            LongType(),
            dict.fromkeys([None, "", "7\n", "\t7", "7.0", "7e0", "7L", "٧", "- 7"]),
        ),
        (
            DoubleType(),
            {
                "1": 1.0,
                "-.5e1": -5.0,
                "NaN": None,
                "Infinity": None,
                "1d": None,
                "0x10": None,
            },
        ),
        (
            DateType(),
            {
                "2024-02-29": date(2024, 2, 29),
                "2023-02-29": None,
                "2024-1-2": None,
                "2024-01-02 x": None,
            },
        ),
    ],
)
def test_safe_cast_accepts_only_exact_literals(spark, data_type, expected):
    assert (
        evaluate_on_inputs(spark, safe_cast(col("text"), data_type), expected)
        == expected
    )
    assert (
        evaluate_on_inputs(spark, expr(safe_cast_sql("text", data_type)), expected)
        == expected
    )


def test_converts_between_file_names_and_dates(spark):
    assert rows(spark.range(1).select(*date_keys(lit(day(2))))) == multiset(
        ("2024-01-02.csv", "20240102")
    )
    invalid_names = [
        "2024-01-02.CSV",
        "2024-02-30.csv",
        "a/2024-01-02.csv",
        "2024-01-02.csv.bak",
        "2024-1-2.csv",
    ]
    expected = {"2024-01-02.csv": day(2), **dict.fromkeys(invalid_names)}
    assert evaluate_on_inputs(spark, parse_file_date(col("text")), expected) == expected
    assert date_range(day(2), day(3)) == [day(2), day(3)]
    assert date_range(day(3), day(2)) == []


def test_city_key_only_changes_case(spark):
    expected = {
        "Évry": "ÉVRY",
        " evry": " EVRY",
        "Straße": "STRASSE",
        "a-b": "A-B",
        "": "",
        None: None,
    }
    assert evaluate_on_inputs(spark, city_key("text"), expected) == expected


def test_fold_drops_accents_and_punctuation(spark):
    expected = {
        "Évry": "EVRY",
        "E\u0301vry": "EVRY",
        " l’Haÿ--les 2 ": "L HAY LES 2",
        "Œuf": "ŒUF",
        "--": None,
        None: None,
    }
    assert evaluate_on_inputs(spark, fold("text"), expected) == expected


def test_word_set_returns_distinct_lowercase_tokens(spark):
    expected = {"Loft, LOFT près-2 ★": ["loft", "près", "2"], "★": [], None: None}
    assert evaluate_on_inputs(spark, word_set("text"), expected) == expected


def test_filter_by_facets_requires_exact_match(spark):
    countries = create_df(
        spark, "country string", [("France",), ("france",), ("France ",), (None,)]
    )
    assert rows(filter_by_facets(countries, country="France")) == multiset(("France",))


def test_null_markers_become_null_except_in_verbatim_columns(spark):
    df = create_df(
        spark,
        "city string, zip string",
        [("NA", "NA"), ("", ""), ("na", " NA"), ("#N/A N/A", None)],
    )
    assert rows(apply_null_markers(df, ["city", "zip"], verbatim=["zip"])) == multiset(
        (None, "NA"), (None, None), ("na", " NA"), (None, None)
    )


def test_conform_schema_resolves_fields_by_name(spark):
    source_df = create_df(
        spark,
        "extra int, at struct<lat: string, alt: int>, id string",
        [(0, {"lat": "2.5"}, "7"), (0, None, "x")],
    )
    target_schema = StructType.fromDDL(
        "id long, name string, at struct<lon: double, lat: double>"
    )
    conformed_df = conform_schema(source_df, target_schema)
    assert conformed_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in target_schema
    ]
    assert rows(conformed_df) == multiset((7, None, (None, 2.5)), (None, None, None))


def test_mart_counts_distinct_ids_and_does_not_join_null_cities(spark):
    schema = "id long, city string"
    listings = create_df(
        spark,
        schema,
        [(1, "Paris"), (2, "PARIS"), (2, "paris"), (2, "Nice"), (3, None), (4, "")],
    )
    companies = create_df(
        spark, schema, [(1, "paris"), (2, None), (3, None), (4, " Paris")]
    )
    assert rows(build_city_mart(listings, companies)) == multiset(
        ("PARIS", 2, 1),
        ("NICE", 1, None),
        ("", 1, None),
        (" PARIS", None, 1),
        (None, 1, None),
        (None, None, 2),
    )
