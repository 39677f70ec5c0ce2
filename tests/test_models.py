"""Evaluate the models on held-out rows and check for data leakage."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import length, lit

from citymart import queries, schemas
from citymart.models.delisting import predict_delisting_risk
from citymart.models.demand import expected_customers, forecast_signups
from citymart.models.imputation import predict_cities
from citymart.models.zones import compute_service_zones
from citymart.sources.archive import read_table
from tests.support import multiset, connect, day, create_df, make_listing, rows


def most_common_city(cities: list[str]) -> str:
    return min(Counter(cities).items(), key=lambda item: (-item[1], item[0]))[0]


def assert_valid_zones(zones: list, positions: list[tuple], num_zones: int) -> None:
    points = np.array(positions)
    centroids = np.array([(zone.lon, zone.lat) for zone in sorted(zones)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    labels = squared_distances.argmin(axis=1)
    assert [zone.zone for zone in sorted(zones)] == list(range(1, num_zones + 1))
    assert centroids.tolist() == sorted(centroids.tolist())
    assert [zone.n_points for zone in sorted(zones)] == np.bincount(labels).tolist()
    assert all(
        math.dist(points[labels == zone].mean(axis=0), centroids[zone]) <= 0.05
        for zone in range(num_zones)
    )
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.06 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_zones_are_compact_and_do_not_depend_on_partitioning(spark, archives):
    positions = connect(archives["sf0.01"]).sql(
        """SELECT lon, lat FROM (SELECT DISTINCT id, unnest(coordinates) FROM listings)
           WHERE lon BETWEEN -5 AND 10 AND lat BETWEEN 41 AND 52"""
    )
    zones = queries.listing_service_zones(spark, archives["sf0.01"]).collect()
    assert_valid_zones(zones, positions.fetchall(), 20)
    assert rows(
        compute_service_zones(
            read_table(spark, archives["sf0.01"], "listings").repartition(5)
        )
    ) == Counter(zones)


@pytest.mark.parametrize(
    ("positions", "count"),
    [
        ([(2.0, 45.0)] * 3, 1),
        ([(2.0, 45.0), (2.0, 45.0), (2.0000001, 45.0), (9.0, 51.0)], 3),
        (
            [(2 + x / 1e4, 45 + y / 1e4) for x in range(12) for y in range(12)]
            + [(9.0, 51.0)],
            20,
        ),
        ([(x / 4 - 5, y / 4 + 41) for x in range(61) for y in range(45)], 20),
    ],
)
def test_zones_are_valid_for_few_dense_or_uniform_points(spark, positions, count):
    invalid_listings = [
        make_listing(-1, 48.0, 2.0),
        make_listing(-2),
        make_listing(-3, float("nan"), 45.0),
    ]
    listings = create_df(
        spark,
        schemas.LISTINGS,
        [make_listing(key, *point) for key, point in enumerate(positions)]
        + invalid_listings,
    )
    assert_valid_zones(compute_service_zones(listings).collect(), positions, count)


def test_city_imputation_matches_or_beats_zip_mode_baseline(spark, archives):
    companies = (
        connect(archives["sf0.1"]).sql("SELECT id, zip, city FROM companies").fetchall()
    )
    labeled_rows = [
        (key, zip_code, city.upper())
        for key, zip_code, city in companies
        if city is not None
    ]
    cities_by_zip = defaultdict(list)
    for key, zip_code, city in labeled_rows:
        if key % 5:
            cities_by_zip[zip_code].append(city)
    training_cities = [city for cities in cities_by_zip.values() for city in cities]
    mode_by_zip = {
        key: most_common_city(cities)
        for key, cities in cities_by_zip.items()
        if key is not None
    }
    global_mode = most_common_city(training_cities)
    held_out = [row for row in labeled_rows if row[0] % 5 == 0]

    predictions = {
        row.id: row
        for row in queries.company_city_imputation(spark, archives["sf0.1"]).collect()
    }
    assert len(predictions) == len(companies) - len(training_cities)
    assert {row.predicted_city for row in predictions.values()} <= set(training_cities)
    assert all(0 <= row.confidence <= 1 for row in predictions.values())
    num_correct = sum(
        predictions[key].held_out and predictions[key].predicted_city == city
        for key, _, city in held_out
    )
    assert num_correct >= sum(
        mode_by_zip.get(zip_code, global_mode) == city for _, zip_code, city in held_out
    )


def test_imputation_groups_spelling_variants_and_uses_hierarchical_fallback(spark):
    schema = "id long, address string, zip string, city string"
    examples = [
        ("91000", "Évry"),
        ("91000", "Évry"),
        ("91000", "Evry"),
        ("91000", "Ris"),
        ("91000", "Ris"),
        ("01000", "Bourg"),
    ]
    training_df = create_df(
        spark, schema, [(0, None, *example) for example in examples]
    )
    test_df = create_df(
        spark,
        schema,
        [
            (1, "a", "91000", "X"),
            (2, None, "1000", None),
            (3, "a", "01999", None),
            (4, None, None, None),
        ],
    )
    assert rows(
        predict_cities(training_df, test_df), "id", "predicted_city", "confidence"
    ) == multiset(
        (1, "ÉVRY", 3 / 6), (2, "BOURG", 1 / 2), (3, "BOURG", 1 / 2), (4, "ÉVRY", 3 / 7)
    )
    assert set(
        rows(
            predict_cities(training_df.limit(0), test_df),
            "predicted_city",
            "confidence",
        )
    ) == {(None, 0.0)}


def test_customer_model_beats_mean_baseline_on_held_out_cities(spark, archives):
    cities = queries.city_customer_model(spark, archives["sf0.1"]).collect()
    training_mean = np.mean(
        [math.log1p(city.nb_customers) for city in cities if not city.held_out]
    )
    held_out = [city for city in cities if city.held_out]
    squared_error = sum(
        (math.log1p(city.nb_customers) - math.log1p(city.expected_customers)) ** 2
        for city in held_out
    )
    assert len(held_out) >= 700 and all(city.expected_customers >= 0 for city in cities)
    assert squared_error <= 0.8 * sum(
        (math.log1p(city.nb_customers) - training_mean) ** 2 for city in held_out
    )


def test_held_out_customers_do_not_leak_into_model(spark):
    listings = create_df(
        spark,
        schemas.LISTINGS,
        [
            make_listing(key, city=city)
            for key, city in enumerate(["A", "B", "B", "CC", None])
        ],
    )
    held_out = length("city") == 2

    def predict(cities: list[str], held_out=held_out) -> Counter:
        companies = create_df(spark, "id long, city string", list(enumerate(cities)))
        return rows(
            expected_customers(listings, companies, held_out),
            "city",
            "expected_customers",
        )

    assert predict(["B", "B"]) == predict(["B", "B", "CC", "CC", "CC"])
    assert predict(["B"], held_out=lit(True)) == multiset(
        ("A", 0.0), ("B", 0.0), ("CC", 0.0)
    )


def test_signup_forecast_matches_or_beats_previous_period_baseline(spark, archives):
    reference = connect(archives["sf0.1"]).sql(
        """SELECT upper(city), count_if(age < 28), count_if(age BETWEEN 28 AND 55)
           FROM (SELECT *, (SELECT max(created_at) FROM company_batches) - created_at AS age
                 FROM company_batches ANTI JOIN companies USING (id)
                 QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at) = 1)
           GROUP BY 1 HAVING max(age) >= 28"""
    )
    reference = reference.fetchall()
    forecasts = queries.city_signup_forecast(spark, archives["sf0.1"]).collect()
    assert Counter(row[:2] for row in forecasts) == Counter(
        row[:2] for row in reference
    )
    absolute_error = sum(
        abs(row.actual - row.forecast) for row in forecasts if row.city is not None
    )
    assert absolute_error <= sum(
        abs(actual - previous)
        for city, actual, previous in reference
        if city is not None
    )


def test_forecast_period_signups_do_not_leak_into_forecast(spark):
    history = [
        (day(1) - timedelta(days=84), "A", 400),
        (day(1), "B", 200),
        (day(1), None, 200),
    ]
    future = [(day(2), "A", 50), (day(29), "C", 1), (day(30), "B", 9)]
    forecast = forecast_signups(
        create_df(spark, "ds date, city string, signups long", history + future),
        lit(day(1)),
    )
    # Each city gets an equal share of 400; B and the null city average that share with their own 200 signups.
    assert rows(forecast) == multiset(
        ("A", 50, 133.333333), ("B", 0, 166.666667), (None, 0, 166.666667)
    )


def test_delisted_listings_have_higher_predicted_risk(spark, archives):
    predictions = queries.listing_delisting_risk(spark, archives["sf0.1"]).collect()
    delisted_risks, active_risks = (
        np.array([row.risk for row in predictions if row.gone == label])
        for label in (True, False)
    )
    assert (
        len({row.id for row in predictions}) == len(predictions)
        and len(delisted_risks) >= 100
    )
    assert (
        np.mean(delisted_risks[:, None] > active_risks)
        + np.mean(delisted_risks[:, None] == active_risks) / 2
        >= 0.6
    )


def test_next_snapshot_does_not_leak_into_delisting_risk(spark):
    def make_snapshot(day_number: int, ids) -> list[dict]:
        return [
            make_listing(
                key, ds=day(day_number), availability_365=[None, 0, 9][key % 3]
            )
            for key in ids
        ]

    history = (
        make_snapshot(1, range(60))
        + make_snapshot(2, [key for key in range(60) if key % 6 != 1])
        + make_snapshot(2, [0])
    )
    risk_df, alternate_risk_df = (
        predict_delisting_risk(
            create_df(
                spark, schemas.LISTING_SNAPSHOTS, history + make_snapshot(3, ids)
            ),
            day(2),
        )
        for ids in (range(30), [59])
    )
    assert rows(risk_df, "id", "risk") == rows(alternate_risk_df, "id", "risk")
    predictions = {row.id: row for row in risk_df.collect()}
    assert len(predictions) == 50 and all(
        row.gone == (key >= 30) for key, row in predictions.items()
    )
    assert predictions[4].risk > 0.4 > predictions[0].risk
