"""Feature engineering for the demand models, from raw sales, forecast requests and dimension tables."""

import datetime
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    month,
    struct,
    unix_date,
    when,
)

from lagline.functions.calendar import date_parts, payday_distance
from lagline.functions.values import is_finite, map_values
from lagline.models.clustering import cluster_points
from lagline.operators.binning import approximate_edges, exact_means, quantile_bins
from lagline.operators.encoding import (
    fit_vocabularies,
    indicator_names,
    indicators,
    join_vocabularies,
    label_encode,
)
from lagline.operators.ordering import Ordering
from lagline.operators.relational import (
    distinct_keys,
    feature_array,
    first_per_key,
    group_mean,
    join_statistics,
    new_keys,
    profile_nulls,
    union_all,
)
from lagline.operators.splits import (
    in_month,
    split_by_date,
    split_by_ids,
    split_by_month,
)
from lagline.session import (
    ensure_scan_parallelism,
    run_concurrently,
    shuffle_partitions,
)
from lagline.sources.buckets import bucket_count, read_bucketed, save_bucketed
from lagline.sources.csv_files import check_header, read_csv
from lagline.sources.tables import SCHEMAS, read_table
from lagline.workspace import JobOutput, materialize

FACT_TABLES = ("daily_sales", "forecast_requests")
RETAIL_TABLES = (*FACT_TABLES, "catalog_items", "store_sites", "holiday_events")
STORE_ITEM_KEYS = ("store_nbr", "item_nbr")
CATEGORY_COLUMNS = ("family", "item_class", "perishable")
ATTRIBUTE_COLUMNS = (
    *CATEGORY_COLUMNS,
    "city",
    "province",
    "store_type",
    "store_cluster",
    "transferred",
)

MISSING_VALUE = -1
FLAG_CODES = {"False": 0, "True": 1}
PERISHABLE_WEIGHTS = {0: 1.0, 1: 1.25}
SALES_BINS = 150
_PAGE_ROWS = 2048

# Feature vector order: the numeric features, followed by the one-hot encoded calendar columns.
NUMERIC_FEATURES = (
    "onpromotion",
    "family",
    "item_class",
    "perishable",
    "city",
    "province",
    "store_type",
    "store_cluster",
    "transferred",
    "day",
    "payday",
    "av_sales",
    "bin",
)
INDICATOR_FEATURES = ("weekday", "mon", "yea")


@dataclass(frozen=True)
class TrainingPeriod:
    """The season of sales used for training, and the month held out for evaluation."""

    first_year: int = 2016
    first_month: int = 6
    last_month: int = 9
    holdout_year: int = 2016
    holdout_month: int = 8

    def sales(self, sales: DataFrame) -> DataFrame:
        """Filter sales to the season, dropping product returns and null or non-finite ``unit_sales``."""
        on_or_after_start = col("sale_date") >= datetime.date(
            self.first_year, self.first_month, 1
        )
        in_month_range = month("sale_date").between(self.first_month, self.last_month)
        return sales.where(
            on_or_after_start
            & in_month_range
            & is_finite("unit_sales")
            & (col("unit_sales") >= 0)
        )

    def is_holdout(self) -> Column:
        return in_month("sale_date", self.holdout_year, self.holdout_month)

    def training_sales(self, sales: DataFrame) -> DataFrame:
        return self.sales(sales).where(~self.is_holdout())

    def stack(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Union the season's sales and the forecast requests, setting ``dataset`` to train and test respectively."""
        train = self.sales(tables["daily_sales"]).withColumn("dataset", lit("train"))
        return union_all(
            [train, tables["forecast_requests"].withColumn("dataset", lit("test"))]
        )

    def hold_out(self, rows: DataFrame) -> DataFrame:
        """Change ``dataset`` from train to holdout for rows in the holdout month."""
        is_holdout_row = (col("dataset") == "train") & self.is_holdout()
        return rows.withColumn(
            "dataset", when(is_holdout_row, "holdout").otherwise(col("dataset"))
        )


def encode_flag(flag: str) -> Column:
    return coalesce(map_values(flag, FLAG_CODES), lit(MISSING_VALUE))


def read_retail_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str] = RETAIL_TABLES
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def read_retail_csv(
    spark: SparkSession, csv_dir: str, multi_line: bool = False
) -> dict[str, DataFrame]:
    """Read the five input tables from ``<csv_dir>/<table>.csv``, each a file or directory of files with header rows.

    Dimension tables always support multiline fields. ``multi_line`` enables them for the fact tables too, but makes
    those files non-splittable.
    """
    tables = {}
    for name in RETAIL_TABLES:
        path = f"{csv_dir}/{name}.csv"
        tables[name] = read_csv(
            spark, path, SCHEMAS[name], multi_line or name not in FACT_TABLES
        )
        check_header(spark, path, tables[name].columns)
    return tables


class Dimensions(NamedTuple):
    """Numerically encoded item, store and holiday dimension tables.

    They are encoded before the join to the facts because they are small and their codes must not depend on the facts.
    """

    items: DataFrame
    stores: DataFrame
    holidays: DataFrame

    @staticmethod
    def encode(
        tables: Mapping[str, DataFrame], deduplicate_holidays: bool = False
    ) -> "Dimensions":
        """Encode the dimensions. ``deduplicate_holidays`` keeps only the minimum ``transferred`` flag per date."""
        holidays = tables["holiday_events"].select(
            col("holiday_date").alias("sale_date"),
            encode_flag("transferred").alias("transferred"),
        )
        if deduplicate_holidays:
            holidays = holidays.groupBy("sale_date").agg(
                F.min("transferred").alias("transferred")
            )
        encode_tasks = [
            partial(label_encode, tables[name])
            for name in ("catalog_items", "store_sites")
        ]
        items, stores = run_concurrently(holidays.sparkSession, encode_tasks)
        items = items.withColumn(
            "perishable", map_values("perishable", PERISHABLE_WEIGHTS)
        )
        return Dimensions(items, stores, holidays)

    def attach(self, facts: DataFrame) -> DataFrame:
        """Add ``ATTRIBUTE_COLUMNS`` and calendar columns to raw facts, and encode ``onpromotion``.

        Missing attributes and flags become -1.
        """
        return self._complete(facts.join(self.items, "item_nbr", "left"), facts.columns)

    def attach_by_pair(self, facts: DataFrame, store_items: DataFrame) -> DataFrame:
        """Like :meth:`attach`, but also add the columns of ``store_items``, which must cover every pair in ``facts``.

        Items are joined to ``store_items`` first, so the facts are shuffled once for both tables. Fact rows with a
        null store get no values from either.
        """
        joined = facts.join(
            store_items.join(self.items, "item_nbr", "left"),
            list(STORE_ITEM_KEYS),
            "left",
        )
        return self._complete(
            joined, [*facts.columns, *store_items.drop(*STORE_ITEM_KEYS).columns]
        )

    def _complete(self, with_items: DataFrame, columns: Sequence[str]) -> DataFrame:
        joined = (
            with_items.withColumn("onpromotion", encode_flag("onpromotion"))
            .join(self.stores, "store_nbr", "left")
            .join(self.holidays, "sale_date", "left")
        )
        return (
            joined.fillna(MISSING_VALUE, list(ATTRIBUTE_COLUMNS))
            .select(*columns, *ATTRIBUTE_COLUMNS)
            .withColumns(_calendar_columns())
        )


def prepare_retail_data(
    tables: Mapping[str, DataFrame],
    season: TrainingPeriod = TrainingPeriod(),
    one_per_id: bool = False,
) -> DataFrame:
    """Join the dimensions to the sales and requests, encoding attributes as numbers with -1 for missing values.

    The holiday join duplicates rows on dates with several holiday entries. ``one_per_id`` prevents this by keeping
    only the minimum ``transferred`` flag per date.
    """
    facts = season.stack(tables).select(
        "dataset", "id", "sale_date", *STORE_ITEM_KEYS, "unit_sales", "onpromotion"
    )
    return Dimensions.encode(tables, one_per_id).attach(facts)


def save_prepared(prepared: DataFrame, output: JobOutput) -> DataFrame:
    """Write ``prepared_train`` and ``prepared_test``, then read them back and return their union.

    Both are bucketed by store and item, so grouping or joining on those keys needs no shuffle, and the largest store is
    still spread over all buckets. Each bucket is sorted by store, so a store filter skips other stores' Parquet pages.
    """
    num_buckets = bucket_count(output.spark, shuffle_partitions(output.spark))

    def save(dataset: str) -> DataFrame:
        rows = prepared.where(col("dataset") == dataset).repartition(
            num_buckets, *STORE_ITEM_KEYS
        )
        write_options = {"parquet.page.row.count.limit": _PAGE_ROWS}
        return save_bucketed(
            rows,
            output.path(f"prepared_{dataset}"),
            STORE_ITEM_KEYS,
            num_buckets,
            **write_options,
        )

    return union_all(
        run_concurrently(output.spark, [partial(save, "train"), partial(save, "test")])
    )


def load_prepared(output: JobOutput) -> DataFrame | None:
    """Load the rows written by :func:`save_prepared`, or return None if either table is missing or incomplete."""
    names = ["prepared_train", "prepared_test"]
    if not all(map(output.has, names)):
        return None
    return union_all(read_bucketed(output.spark, output.path(name)) for name in names)


def deduplicate_by_id(prepared: DataFrame) -> DataFrame:
    """Remove duplicates created by the holiday join, keeping the row with the minimum ``transferred`` flag.

    In the saved tables, all duplicates of a row are in the same bucket.
    """
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(STORE_ITEM_KEYS)}, id, dataset, sale_date ORDER BY transferred)"
    return (
        prepared.withColumn("_copy", expr(row_number_sql))
        .where("_copy = 1")
        .drop("_copy")
    )


def materialize_deduplicated(prepared: DataFrame) -> DataFrame:
    """Apply :func:`deduplicate_by_id` to the saved tables, materializing the affected rows for repeated reads.

    Only dates that contain duplicates, and null dates, are sorted and rewritten. All other rows are read in place.
    """
    epoch_day = unix_date("sale_date")
    duplicates = (
        prepared.groupBy(*STORE_ITEM_KEYS, "id", "sale_date").count().where("count > 1")
    )
    needs_dedup = epoch_day.isNull() | epoch_day.isin(
        [day for (day,) in duplicates.select(epoch_day).dropna().distinct().collect()]
    )
    return union_all(
        [
            prepared.where(~needs_dedup),
            materialize(deduplicate_by_id(prepared.where(needs_dedup))),
        ]
    )


def bin_store_items(rows: DataFrame, bins: int = SALES_BINS) -> DataFrame:
    """Compute each store-item pair's mean training sales, training row count and quantile bin within its store.

    Pairs without training rows get a mean of -1 and the middle bin.
    """
    masked_sales = rows.withColumn(
        "unit_sales", expr("if(dataset = 'train', unit_sales, NULL)")
    )
    means = materialize(exact_means(masked_sales, STORE_ITEM_KEYS, "unit_sales"))
    by_mean = Ordering(
        ("store_nbr",), ("mean", "remainder", "item_nbr"), has_copies=False
    )
    item_bins = union_all(
        [
            quantile_bins(means.where("support > 0"), by_mean, bins),
            means.where("support = 0"),
        ]
    )
    return item_bins.selectExpr(
        *STORE_ITEM_KEYS, "mean AS av_sales", "support", "bin"
    ).fillna({"av_sales": MISSING_VALUE, "bin": bins // 2})


def build_feature_layouts(rows: DataFrame) -> DataFrame:
    """Build each store's weekday, month and year vocabularies and the resulting ``feature_names``."""
    vocabularies = fit_vocabularies(
        rows.withColumns(_calendar_columns()), ["store_nbr"], INDICATOR_FEATURES
    )
    names = concat(lit(list(NUMERIC_FEATURES)), indicator_names(INDICATOR_FEATURES))
    return vocabularies.withColumn("feature_names", names)


def add_features(
    prepared: DataFrame, item_bins: DataFrame, layouts: DataFrame
) -> DataFrame:
    """Add ``features`` using the materialized results of :func:`bin_store_items` and :func:`build_feature_layouts`.

    ``features`` is null for stores without a layout.
    """
    # The join keys are already unique. dropDuplicates tells the optimizer so, letting it skip the join for row counts.
    binned = prepared.join(
        item_bins.dropDuplicates(list(STORE_ITEM_KEYS)), list(STORE_ITEM_KEYS), "left"
    )
    return assemble_features(binned, layouts).select(*prepared.columns, "features")


def assemble_features(binned: DataFrame, layouts: DataFrame) -> DataFrame:
    """Add ``features`` to prepared rows that are already joined to the result of :func:`bin_store_items`."""
    binned = binned.fillna({"av_sales": MISSING_VALUE, "bin": SALES_BINS // 2})
    features = concat(
        feature_array(NUMERIC_FEATURES), indicators(INDICATOR_FEATURES)
    ).alias("features")
    return join_vocabularies(binned, layouts, ["store_nbr"], INDICATOR_FEATURES).select(
        *binned.columns, features
    )


def build_design_matrix(
    prepared: DataFrame, output: JobOutput, season: TrainingPeriod = TrainingPeriod()
) -> DataFrame:
    """Add ``features`` to materialized prepared rows with unique ids, and write each store's ``feature_names``."""
    rows = season.hold_out(prepared)
    item_bins, layouts = run_concurrently(
        output.spark,
        [
            lambda: materialize(bin_store_items(rows.where("dataset = 'train'"))),
            lambda: output.save("feature_names", build_feature_layouts(rows)),
        ],
    )
    return add_features(rows, item_bins, layouts)


def retail_prepare(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    season: TrainingPeriod = TrainingPeriod(),
    multi_line: bool = False,
) -> DataFrame:
    """Convert the five raw CSV inputs to numeric train and test tables and save them.

    Train contains the season's sales excluding product returns, and test contains all requests. Rows are duplicated
    on dates with several holiday entries. The tables are written as ``prepared_train`` and ``prepared_test``, and the
    result is read back from them, so validation sees the same data that downstream jobs will load.
    """
    output = JobOutput(spark, output_dir, "retail_prepare")
    return save_prepared(
        prepare_retail_data(read_retail_csv(spark, csv_dir, multi_line), season), output
    )


def retail_design_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: TrainingPeriod = TrainingPeriod(),
) -> DataFrame:
    """Build each store's features and labels, using the same layout for its train, holdout and test rows.

    ``features`` contains ``NUMERIC_FEATURES`` followed by one-hot encodings of the store's weekdays, months and
    years. Mean sales and bins come from train rows only, which prevents leakage from the holdout month.
    """
    output = JobOutput(spark, output_dir, "retail_design_matrix")
    prepared = ensure_scan_parallelism(
        materialize(
            prepare_retail_data(
                read_retail_tables(spark, data_dir), season, one_per_id=True
            )
        )
    )
    matrix = build_design_matrix(prepared, output, season)
    return matrix.select(
        "dataset", "id", "store_nbr", col("unit_sales").alias("label"), "features"
    )


def item_sales_bins(
    spark: SparkSession,
    data_dir: str,
    bins: int = SALES_BINS,
    season: TrainingPeriod = TrainingPeriod(),
) -> DataFrame:
    """Assign each store's items to equal-frequency bins by mean training sales.

    The bin encodes how well an item sells in its store without using the item id as a feature. Equal means share a
    bin, and items with no training sales in the store get the middle bin.
    """
    rows = season.hold_out(
        season.stack(read_retail_tables(spark, data_dir, FACT_TABLES))
    )
    return bin_store_items(rows, bins).select(*STORE_ITEM_KEYS, "av_sales", "bin")


def item_bin_edges_approx(
    spark: SparkSession,
    data_dir: str,
    bins: int = SALES_BINS,
    season: TrainingPeriod = TrainingPeriod(),
) -> DataFrame:
    """Approximate each store's bin edges with quantile sketches, to avoid sorting a very large catalog.

    Returns one row per store and quantile ``k``. The first and last edges are exact, and duplicate edges are kept.
    """
    training = season.training_sales(read_table(spark, data_dir, "daily_sales"))
    return approximate_edges(
        group_mean(training, STORE_ITEM_KEYS, "unit_sales", "av_sales"),
        ["store_nbr"],
        "av_sales",
        bins,
    )


def cold_start_bins(
    spark: SparkSession,
    data_dir: str,
    bins: int = SALES_BINS,
    season: TrainingPeriod = TrainingPeriod(),
) -> DataFrame:
    """Impute bins for requested store-item pairs that have no training sales.

    Uses the mean bin of the store's training rows in the same category (family, class and perishability). The mean
    is rounded half to even, and is null if the store has no training sales in that category.
    """
    tables = read_retail_tables(spark, data_dir, (*FACT_TABLES, "catalog_items"))
    training = season.training_sales(tables["daily_sales"]).withColumn(
        "dataset", lit("train")
    )
    item_bins = bin_store_items(training, bins)

    def with_category(store_items: DataFrame) -> DataFrame:
        # Struct equality treats null fields as equal, so items missing from the catalog form their own category.
        return store_items.join(tables["catalog_items"], "item_nbr", "left").withColumn(
            "category", struct(*CATEGORY_COLUMNS)
        )

    category_bins = (
        with_category(item_bins)
        .groupBy("store_nbr", "category")
        .agg(
            expr("sum(support) AS rows"),
            expr("int(rint(sum(bin * support) / sum(support))) AS bin"),
        )
    )
    unseen = with_category(
        new_keys(tables["forecast_requests"], item_bins, STORE_ITEM_KEYS)
    )
    return join_statistics(unseen, category_bins, ["store_nbr", "category"]).selectExpr(
        *STORE_ITEM_KEYS, "coalesce(rows, 0) AS category_rows", "bin"
    )


def unseen_items(
    spark: SparkSession, data_dir: str, season: TrainingPeriod = TrainingPeriod()
) -> DataFrame:
    """Return requested items with no training sales in any store, each with its first request and category."""
    tables = read_retail_tables(spark, data_dir, (*FACT_TABLES, "catalog_items"))
    first_requests = first_per_key(
        tables["forecast_requests"].drop("onpromotion"),
        ["item_nbr"],
        ["sale_date", "id"],
    )
    sold_items = distinct_keys(
        season.training_sales(tables["daily_sales"]), ["item_nbr"]
    )
    return first_requests.join(sold_items, "item_nbr", "left_anti").join(
        tables["catalog_items"], "item_nbr", "left"
    )


def item_weekday_mean_encoding(
    spark: SparkSession, data_dir: str, season: TrainingPeriod = TrainingPeriod()
) -> DataFrame:
    """Target-encode every train, holdout and test row with the mean training sales for its item and weekday.

    The mean is over all stores. ``support`` is the number of training rows averaged; if it is 0, the mean is null.
    """
    rows = _read_rows_with_weekday(spark, data_dir, season)
    encoded = join_statistics(
        rows, _compute_weekday_means(rows), ["item_nbr", "weekday"]
    ).fillna({"support": 0})
    return encoded.select("dataset", "id", "item_nbr", "weekday", "av_sales", "support")


def item_weekday_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = 100,
    coordinates: Sequence[str] = ("item_nbr", "weekday", "av_sales"),
    seed: int = 0,
    season: TrainingPeriod = TrainingPeriod(),
) -> DataFrame:
    """Cluster item-weekday demand with k-means, and write the labelled sales and requests to ``clustered_rows``.

    Each item-weekday pair with training sales is one point. The ``coordinates`` are not scaled, so the one with the
    largest range dominates. Results are deterministic for a given ``seed``.
    """
    output = JobOutput(spark, output_dir, "item_weekday_clusters")
    rows = _read_rows_with_weekday(spark, data_dir, season)
    points = output.save(
        "clusters",
        cluster_points(
            _compute_weekday_means(rows).drop("support"), coordinates, clusters, seed
        ),
    )
    output.save(
        "clustered_rows",
        rows.join(points.drop("center"), ["item_nbr", "weekday"], "left"),
    )
    return points


def sales_time_splits(
    spark: SparkSession,
    data_dir: str,
    share: float = 0.95,
    season: TrainingPeriod = TrainingPeriod(),
) -> DataFrame:
    """Label each sale as train or test in two ways: by a fraction of the date range, and by the holdout month."""
    sales = read_table(spark, data_dir, "daily_sales")
    return sales.select(
        "id",
        "sale_date",
        split_by_date(sales, "sale_date", share).alias("by_date"),
        split_by_month("sale_date", season.holdout_year, season.holdout_month).alias(
            "by_month"
        ),
    )


def sales_holdout_by_ids(
    spark: SparkSession,
    data_dir: str,
    ids_path: str | None = None,
    season: TrainingPeriod = TrainingPeriod(),
) -> DataFrame:
    """Label prepared sales as train or holdout using a table of holdout ids, by default those of the holdout month.

    ``ids_path`` can be any Parquet table with an ``id`` column. The split depends only on the id, so duplicates
    created by the holiday join stay in the same split.
    """
    tables = read_retail_tables(spark, data_dir)
    holdout_ids = (
        spark.read.parquet(ids_path)
        if ids_path
        else tables["daily_sales"].where(season.is_holdout())
    )
    sales = (
        prepare_retail_data(tables, season).where("dataset = 'train'").drop("dataset")
    )
    return split_by_ids(sales, holdout_ids, ["id"], "holdout").select(
        "id", "split", *sales.drop("id").columns
    )


def sales_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column in the sales and requests, after joining item and store attributes."""
    tables = read_retail_tables(spark, data_dir)

    def profile_table(dataset: str, table_name: str) -> DataFrame:
        with_items = tables[table_name].join(
            tables["catalog_items"], "item_nbr", "left"
        )
        null_counts = profile_nulls(
            with_items.join(tables["store_sites"], "store_nbr", "left")
        )
        return null_counts.select(lit(dataset).alias("dataset"), "*")

    return profile_table("train", "daily_sales").union(
        profile_table("test", "forecast_requests")
    )


def _calendar_columns() -> dict[str, Column]:
    parts = date_parts("sale_date")
    date_columns = {
        "yea": parts["year"],
        "mon": parts["month"],
        "day": parts["day"],
        "weekday": parts["weekday"],
    }
    return date_columns | {"payday": payday_distance("sale_date")}


def _read_rows_with_weekday(
    spark: SparkSession, data_dir: str, season: TrainingPeriod
) -> DataFrame:
    rows = season.hold_out(
        season.stack(read_retail_tables(spark, data_dir, FACT_TABLES))
    )
    return rows.withColumn("weekday", date_parts("sale_date")["weekday"])


def _compute_weekday_means(rows: DataFrame) -> DataFrame:
    return group_mean(
        rows.where("dataset = 'train'"),
        ["item_nbr", "weekday"],
        "unit_sales",
        "av_sales",
    )
