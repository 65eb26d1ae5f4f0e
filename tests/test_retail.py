import csv
import json
import math
from collections import defaultdict
from fractions import Fraction
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit

from lagline.arrow import create_local_dataframe
from lagline.plans import retail_features
from lagline.sources.tables import read_table
from lagline.workspace import JobOutput
from tests.support import (
    assert_rows_equal,
    query_reference_rows,
    get_physical_plan,
    collect_rows,
    group_sorted_rows,
)


def read_submission(folder: Path) -> list[dict]:
    records = [
        row
        for part in folder.glob("*.csv")
        for row in csv.DictReader(part.read_text().splitlines())
    ]
    return [
        {"id": int(record["id"]), "unit_sales": float(record["unit_sales"])}
        for record in records
    ]


def mean_sales_by_key(rows: list[dict], key) -> dict:
    sales = defaultdict(list)
    for row in rows:
        if row["dataset"] == "train":
            sales[key(row)].append(row["unit_sales"])
    return {group_key: np.mean(values) for group_key, values in sales.items()}


def pair(row: dict) -> tuple:
    return row["store_nbr"], row["item_nbr"]


def weighted_rmsle(rows: list[dict], predict) -> float:
    log_errors = [
        math.log1p(row["actual"]) - math.log1p(max(predict(row), 0)) for row in rows
    ]
    return math.sqrt(
        np.average(np.square(log_errors), weights=[row["weight"] for row in rows])
    )


@pytest.mark.parametrize(
    "repeated, rewritten",
    [("false", 10), ("id = 3", 20), ("id % 10 = 0", 10), ("true", 100)],
)
def test_only_dates_with_duplicates_are_rewritten(spark, tmp_path, repeated, rewritten):
    df = spark.range(100).selectExpr(
        "if(id < 80, 'train', 'test') AS dataset",
        "id",
        "if(id % 10 = 0, NULL, DATE '2016-06-01' + int(id % 10)) AS sale_date",
        "nullif(id % 4, 3) AS store_nbr",
        "id % 7 AS item_nbr",
        "0 AS transferred",
    )
    duplicates_df = df.where(repeated).withColumn("transferred", explode(lit([1, 0])))
    saved_df = retail_features.save_prepared(
        duplicates_df.union(df), JobOutput(spark, str(tmp_path), "test")
    )
    actual_df = retail_features.materialize_deduplicated(saved_df)
    assert_rows_equal(actual_df, collect_rows(df))
    assert (
        spark.read.parquet(
            *set(actual_df.inputFiles()) - set(saved_df.inputFiles())
        ).count()
        == rewritten
    )


def test_counting_model_inputs_does_not_join_sales_bins(spark, tables, tmp_path):
    matrix_df = retail_features.retail_design_matrix(spark, tables, str(tmp_path))
    assert "item_nbr" not in get_physical_plan(matrix_df.groupBy("store_nbr").count())


def compute_exact_bins(means: dict[int, Fraction], bins: int) -> dict[int, int]:
    ranked, edges = sorted(means.values()), set()
    for rank in (Fraction(k * (len(means) - 1), bins) for k in range(bins + 1)):
        edges.add(
            ranked[math.floor(rank)]
            + rank % 1 * (ranked[math.ceil(rank)] - ranked[math.floor(rank)])
        )
    return {
        item: max(sum(edge < mean for edge in edges) - 1, 0)
        for item, mean in means.items()
    }


def test_bins_match_rational_arithmetic_at_any_magnitude(spark):
    stores = {
        "a trillionth apart": [
            [1 + 1e-12 * (item % 9), 1.0, 1 + 2e-12 * (item % 9)] for item in range(14)
        ],
        "beyond whole doubles": [[1e17, 1.0 * item, 3e16] for item in range(12)],
        "extremes": [
            [1.7e308, 1.7e308],
            [1.7e308, 1.6e308],
            [5e-324],
            [1e-323, 0.0],
            [0.0],
            [3e-310, 1e-300],
        ],
        "same means": [
            [2**53 + 2.0, 0.5, 0.5],
            [2**53 + 2.0, 1.0, 0.0],
            [2.0**53, 3.0, 0.0],
            [1 / 3] * 7,
            [1 / 3],
        ],
    }
    rows = [
        {"dataset": "train", "store_nbr": store, "item_nbr": item, "unit_sales": value}
        for store, items in stores.items()
        for item, sales in enumerate(items)
        for value in sales
    ]
    df = create_local_dataframe(
        spark, rows, "dataset string, store_nbr string, item_nbr int, unit_sales double"
    )
    actual = group_sorted_rows(
        collect_rows(retail_features.bin_store_items(df.repartition(5), bins=10)),
        "store_nbr",
        "item_nbr",
    )
    for store, items in stores.items():
        means = {
            item: sum(map(Fraction, sales)) / len(sales)
            for item, sales in enumerate(items)
        }
        assert [row["bin"] for row in actual[store]] == list(
            compute_exact_bins(means, 10).values()
        )
        assert [row["av_sales"] for row in actual[store]] == list(
            map(float, means.values())
        )


def test_approximate_bin_edges_are_within_rank_tolerance(spark, tables):
    means = defaultdict(list)
    for (store, _), mean in mean_sales_by_key(
        query_reference_rows(tables, "season_sales"), pair
    ).items():
        means[store].append(mean)
    actual = group_sorted_rows(
        collect_rows(retail_features.item_bin_edges_approx(spark, tables)),
        "store_nbr",
        "k",
    )
    assert actual.keys() == means.keys()
    for store, rows in actual.items():
        values, edges = np.sort(means[store]), [row["edge"] for row in rows]
        assert [(row["k"], row["items"]) for row in rows] == [
            (k, len(values)) for k in range(151)
        ]
        assert (edges[0], edges[-1], edges) == (values[0], values[-1], sorted(edges))
        ranks = np.arange(151) / 150 * len(values)
        tolerance = 0.001 * len(values) + 1
        assert (np.searchsorted(values, edges, "left") <= ranks + tolerance).all()
        assert (np.searchsorted(values, edges, "right") >= ranks - tolerance).all()


def test_clusters_are_compact_deterministic_and_joined_to_rows(spark, tables, tmp_path):
    rows = query_reference_rows(tables, "sales_and_requests")
    means = mean_sales_by_key(
        rows, lambda row: (row["item_nbr"], row["sale_date"].weekday())
    )
    actual = collect_rows(
        retail_features.item_weekday_clusters(spark, tables, str(tmp_path)).orderBy(
            "item_nbr", "weekday"
        )
    )
    points = np.array([[*key, mean] for key, mean in sorted(means.items())])
    assert np.allclose(
        points, [[row["item_nbr"], row["weekday"], row["av_sales"]] for row in actual]
    )
    centers = np.array(
        list({row["kcluster"]: row["center"] for row in actual}.values())
    )
    sq_distances = ((points - [row["center"] for row in actual]) ** 2).sum(axis=1)
    assert np.allclose(
        sq_distances, ((points[:, None] - centers) ** 2).sum(axis=2).min(axis=1)
    )
    assert sq_distances.sum() <= 2 * sum(
        ((part - part.mean(axis=0)) ** 2).sum() for part in np.array_split(points, 100)
    )
    assert_rows_equal(retail_features.item_weekday_clusters(spark, tables), actual)
    clustered_rows = collect_rows(spark.read.parquet(f"{tmp_path}/clustered_rows"))
    assert len(clustered_rows) == len(rows)
    assert all(
        (row["kcluster"] is None) == ((row["item_nbr"], row["weekday"]) not in means)
        for row in clustered_rows
    )
