from datetime import date
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, row_number

from foliotrail.relational.components import find_component_roots
from foliotrail.relational.ordering import apply_chunked_window, with_ordinal
from foliotrail.relational.series import forward_fill_daily
from tests.support.compare import assert_rows_equal, rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with about half its rows on one key. Keys and values include nulls and ties."""
    rng = Random(3)
    records = [
        (
            rng.choice(["hot"] * 5 + ["a", "b", "", None, str(row_id)]),
            rng.choice([1, 2, 3, None]),
            row_id,
        )
        for row_id in range(600)
    ]
    return spark.createDataFrame(records, "key string, value int, id int")


def test_with_ordinal_matches_row_number_window(skewed):
    order_by = [asc_nulls_last("value"), "id"]
    window = Window.partitionBy("key")
    expected_df = skewed.select(
        "*", row_number().over(window.orderBy(*order_by)), count("*").over(window)
    )
    assert_rows_equal(with_ordinal(skewed, ["key"], order_by, slices=17), expected_df)
    assert_rows_equal(
        with_ordinal(skewed, ["key"], order_by, small_groups=True), expected_df
    )


@pytest.mark.parametrize("chunk_rows", [2, 5, 64])
def test_chunked_window_lags_match_unchunked_window(skewed, chunk_rows):
    def add_lags(df, window):
        return df.withColumns(
            {f"lag_{lag}": F.lag("id", lag).over(window) for lag in (1, 5)}
        )

    expected_df = add_lags(skewed, Window.partitionBy("key").orderBy("value", "id"))
    assert_rows_equal(
        apply_chunked_window(skewed, ["key"], ["value", "id"], 5, add_lags, chunk_rows),
        expected_df,
    )


def test_forward_fill_repeats_row_until_next_observation(spark):
    series_df = spark.createDataFrame(
        [(1, date(2022, 1, day)) for day in (1, 2, 5, 9)], "key int, file_date date"
    )
    filled_rows = rows(
        forward_fill_daily(series_df, ["key"], date(2022, 1, 3), date(2022, 1, 6)),
        "as_of",
        "file_date",
    )
    assert [(as_of.day, file_date.day) for as_of, file_date in filled_rows] == [
        (3, 2),
        (4, 2),
        (5, 5),
        (6, 5),
    ]


def test_finds_connected_components_of_long_chain_star_and_cycle(spark):
    chain = Random(4).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 450)),
        (700, 701),
        (701, 702),
        (702, 700),
    ]
    roots_df = find_component_roots(
        spark.createDataFrame([*edges, (900, 900)], "a long, b long"), "a", "b"
    )
    nodes_by_root = {0: range(1, 300), 400: [*range(401, 450), 500], 700: [701, 702]}
    assert_rows_equal(
        roots_df,
        [(node, root) for root, nodes in nodes_by_root.items() for node in nodes],
    )
