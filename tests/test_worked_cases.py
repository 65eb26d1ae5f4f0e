"""Small test cases with hand-computed expected values, independent of the jobs' SQL."""

import math
from datetime import date, datetime, timedelta

import pytest

from lagline.plans import (
    console_games,
    energy_forecasts,
    experiments,
    retail_features,
)
from tests.awkward_tables import write_table
from tests.support import assert_rows_equal, collect_rows

MONDAY = date(2016, 6, 6)
HELD_OUT = date(2016, 8, 16)
REQUESTED = date(2017, 8, 21)


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write a small retail dataset and return its directory.

    Items 1 to 3 sell 1, 2 and 4 units a day, so their bins are 0, 74 and 149. Item 5 sells only in the holdout month.
    """
    data_dir = tmp_path_factory.mktemp("shop")
    sales = [
        (MONDAY, 1, 1.0),
        (MONDAY, 2, 2.0),
        (MONDAY, 3, 4.0),
        (MONDAY, 3, -9.0),
        (HELD_OUT, 5, 7.0),
    ]
    write_table(
        data_dir,
        "daily_sales",
        [(i, day, 1, *sale, "True") for i, (day, *sale) in enumerate(sales)],
    )
    requests = [(1, 1), (1, 4), (1, 5), (1, 6), (1, 7), (2, 4)]
    write_table(
        data_dir,
        "forecast_requests",
        [(10 + i, REQUESTED, *pair, "true") for i, pair in enumerate(requests)],
    )
    catalog = [
        (1, "tea", 8, 0),
        (3, "tea", 8, 0),
        (4, "tea", 8, 0),
        (5, "Tea", 8, 1),
        (6, None, None, None),
    ]
    write_table(data_dir, "catalog_items", catalog)
    write_table(
        data_dir, "store_sites", [(1, "b", "north", None, 3), (9, "a", "north", "x", 4)]
    )
    write_table(
        data_dir,
        "holiday_events",
        [(HELD_OUT, "town", "fair", "True"), (HELD_OUT, "town", "feast", "False")],
    )
    return str(data_dir)


def test_weekday_means_apply_only_to_requests_with_matching_weekday(spark, shop):
    actual = {
        row["id"]: tuple(row)[2:]
        for row in retail_features.item_weekday_mean_encoding(spark, shop).collect()
    }
    assert [actual[i] for i in (2, 4, 10, 12)] == [
        (3, 0, 4, 1),
        (5, 1, None, 0),
        (1, 0, 1, 1),
        (5, 0, None, 0),
    ]


def test_episodes_split_on_life_loss_except_at_zero_lives_or_after_game_over(
    spark, tmp_path
):
    states = [
        (3, False),
        (2, False),
        (2, False),
        (0, False),
        (5, True),
        (3, False),
        (None, False),
        (1, False),
    ]
    steps = [
        (1, 10 * i, datetime(2020, 1, 1), None, None, 0, 2.0**i, *state)
        for i, state in enumerate(states)
    ]
    write_table(tmp_path, "game_steps", steps + steps[:2])
    assert sorted(
        map(tuple, console_games.life_episodes(spark, str(tmp_path)).collect())
    ) == [
        (1, 0, 0, 0, 2, 3, "life_lost"),
        (1, 1, 0, 20, 3, 28, "game_over"),
        (1, 2, 1, 50, 3, 224, "open"),
    ]


def test_cold_start_bins(spark, shop):
    """The tea family has rows in bins 0 and 149, and their mean of 74.5 rounds half to even.

    Items 6 (null attributes) and 7 (not in the catalog) get their bin from item 2 (also not in the catalog).
    """
    actual = sorted(map(tuple, retail_features.cold_start_bins(spark, shop).collect()))
    assert actual == [
        (1, 4, 2, 74),
        (1, 5, 0, None),
        (1, 6, 1, 74),
        (1, 7, 1, 74),
        (2, 4, 0, None),
    ]


def test_unseen_items(spark, shop):
    actual = (
        retail_features.unseen_items(spark, shop)
        .select("item_nbr", "id", "family")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [
        (4, 11, "tea"),
        (5, 12, "Tea"),
        (6, 13, None),
        (7, 14, None),
    ]


def test_design_matrix(spark, shop):
    """Store 1 has two weekdays (Monday, Tuesday), months (June, August) and years (2016, 2017).

    Store 2 is missing from store_sites and has one of each.
    """
    actual = {
        row["id"]: row
        for row in collect_rows(retail_features.retail_design_matrix(spark, shop))
    }
    assert sorted(actual) == [0, 1, 2, 4, *range(10, 16)]
    assert [actual[i]["dataset"] for i in (2, 4, 15)] == ["train", "holdout", "test"]
    assert actual[2]["features"] == [
        1,
        1,
        8,
        1,
        1,
        0,
        -1,
        3,
        -1,
        6,
        5,
        4,
        149,
        1,
        0,
        1,
        0,
        1,
        0,
    ]
    assert actual[4]["features"] == [
        1,
        0,
        8,
        1.25,
        1,
        0,
        -1,
        3,
        0,
        16,
        1,
        -1,
        75,
        0,
        1,
        0,
        1,
        1,
        0,
    ]
    assert actual[15]["features"] == [
        -1,
        1,
        8,
        1,
        -1,
        -1,
        -1,
        -1,
        -1,
        21,
        6,
        -1,
        75,
        1,
        1,
        1,
    ]


def test_holdout_split_by_id_table(spark, shop, tmp_path):
    spark.sql("SELECT explode(array(1L, 1L, 3L, 4L, 99L, NULL)) AS id").write.parquet(
        f"{tmp_path}/ids"
    )
    actual = (
        retail_features.sales_holdout_by_ids(spark, shop, f"{tmp_path}/ids")
        .select("id", "split")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [
        (0, "train"),
        (1, "holdout"),
        (2, "train"),
        (4, "holdout"),
        (4, "holdout"),
    ]


def test_linear_fit(spark, tmp_path):
    """The first four readings fit y = 1.5 + x with absolute residuals 0.5, 1.5, 1.5, 0.5; the fifth has error 2.5."""
    start = datetime(2016, 3, 1)
    usages = [1.0, 4.0, 2.0, 5.0, 8.0]
    readings = [
        (i, 1, start + timedelta(hours=i), usage, float(i))
        for i, usage in enumerate(usages)
    ]
    write_table(
        tmp_path, "meter_readings", [*readings, readings[0], (9, 1, start, None, 0.0)]
    )
    (actual,) = energy_forecasts.energy_linear_fit(spark, str(tmp_path)).collect()
    assert tuple(actual) == pytest.approx((1, 4, 1, 1.0, 1.5, 1.25, 6.25))


def test_run_params_json_parsing(spark, tmp_path):
    cases = {
        '{"seed": 1, "seed": 2, "gamma": 1}': {"valid": True, "seed": 2, "gamma": 1.0},
        '{"seed": 1, "seed": null, "gamma": 1e-2}': {"valid": True, "gamma": 0.01},
        '{"seed": 1.0, "gamma": "0.9", "exp_name": 5}': {"valid": True},
        '{"seed": 1e2, "gamma": 0.95, "animate": 1}': {"valid": True, "gamma": 0.95},
        '{"seed": 9223372036854775808, "Gamma": 1, "animate": false}': {
            "valid": True,
            "animate": False,
        },
        '\n {"exp_name": " a\\u00e9\\n", "other": {"seed": 3, "seed": 4}}\r\n': {
            "valid": True,
            "exp_name": " aé\n",
        },
        '{"exp_name": ["a"], "seed": true, "gamma": {}}': {"valid": True},
        "{}": {"valid": True},
    }
    invalid_json = [
        '{"seed": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "[{}]",
        '{"seed": 1,}',
        "{'seed': 1}",
        '{"gamma": NaN}',
    ]
    cases |= dict.fromkeys(
        [*invalid_json, '{"seed": 01}', '{"seed": 1', "null", "7", "", None],
        {"valid": False},
    )
    write_table(
        tmp_path,
        "run_files",
        [(i, "params.json", "e", text) for i, text in enumerate(cases)],
    )
    null_params = dict.fromkeys(["seed", "gamma", "exp_name", "animate"])
    actual_df = experiments.run_params_table(spark, str(tmp_path)).select(
        "run_id", "valid", *null_params
    )
    assert_rows_equal(
        actual_df,
        [
            {"run_id": i, **null_params, **params}
            for i, params in enumerate(cases.values())
        ],
    )
