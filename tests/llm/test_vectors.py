import math
from itertools import product

import pytest

from citymart.llm.vectors import MAX_SQUARED_NORM, is_valid_vector
from tests.support import create_df

SCALE = 4096
# 2**18 is the smallest component that fails the norm limit on its own; two components of 200,000 fail it together.
EDGE_CASE_COMPONENTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -1.5,
    200_000.0,
    -200_000.0,
    2.0**18 - 1,
    -(2.0**18),
    1e30,
]


def plain_is_usable(vector: list | None) -> bool:
    return (
        vector is not None
        and None not in vector
        and sum((SCALE * x) ** 2 for x in vector) < MAX_SQUARED_NORM
    )


@pytest.mark.parametrize("kind", ["float", "double"])
def test_vector_is_valid_iff_finite_and_below_norm_limit(spark, kind):
    vectors = [
        None,
        *(
            list(vector)
            for length in range(3)
            for vector in product(EDGE_CASE_COMPONENTS, repeat=length)
        ),
    ]
    # Repartition so the predicate is evaluated by tasks rather than by the optimizer.
    df = create_df(
        spark, f"place int, vector array<{kind}>", list(enumerate(vectors))
    ).repartition(2, "place")
    actual = dict(df.select("place", is_valid_vector("vector", SCALE)).collect())
    assert actual == dict(enumerate(map(plain_is_usable, vectors)))
