"""Train/test splits. Each split produces a label column, so both sets are computed in one pass."""

import datetime
import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, last_day, lit, when

from lagline.functions.draws import Draws
from lagline.operators.relational import distinct_keys

TRAIN_FRACTION = 0.8


def split_label(is_train: Column) -> Column:
    return when(is_train, "train").otherwise("test")


def split_by_date(df: DataFrame, date_col: str, train_fraction: float = 0.95) -> Column:
    """Label the first ``train_fraction`` of the date range in ``df`` as train, regardless of row counts."""
    min_date, max_date = df.agg(F.min(date_col), F.max(date_col)).first()
    cutoff = min_date and min_date + datetime.timedelta(
        math.floor((max_date - min_date).days * Fraction(str(train_fraction)))
    )
    return split_label(col(date_col) <= lit(cutoff))


def in_month(date_col: str, year: int, month: int) -> Column:
    """Check whether ``date_col`` is in the given month, using a range filter to allow Parquet predicate pushdown."""
    month_start = lit(datetime.date(year, month, 1))
    return col(date_col).between(month_start, last_day(month_start))


def split_by_month(date_col: str, year: int, month: int) -> Column:
    """Label the given month as test and all other dates, including later ones, as train."""
    return split_label(~in_month(date_col, year, month))


def train_count(train_fraction: float = TRAIN_FRACTION) -> Column:
    """Compute ``floor(train_fraction * length)`` in integer arithmetic, for rows numbered by ``number_rows``."""
    ratio = Fraction(train_fraction).limit_denominator(1_000_000)
    return expr(f"length * {ratio.numerator} div {ratio.denominator}")


def split_by_position(
    train_fraction: float = TRAIN_FRACTION, count: int | None = None
) -> Column:
    """Label the first ``train_fraction`` of each numbered sequence as train, or the first ``count`` rows if given."""
    return split_label(
        col("position") < (train_count(train_fraction) if count is None else count)
    )


def split_by_tail(count: int) -> Column:
    """Label the last ``count`` rows of each numbered sequence as test."""
    return split_label(expr(f"position < length - {count}"))


def split_randomly(rng: Draws, train_fraction: float = TRAIN_FRACTION) -> Column:
    """Label each row as train with probability ``train_fraction``."""
    return split_label(rng.uniform() < train_fraction)


def split_by_ids(
    df: DataFrame, holdout_df: DataFrame, id_cols: Sequence[str], label: str = "test"
) -> DataFrame:
    """Add a ``split`` column set to ``label`` for rows whose IDs are in ``holdout_df``, and to train otherwise.

    ``holdout_df`` can be any size. Its duplicate, null and unmatched IDs have no effect.
    """
    labels_df = distinct_keys(holdout_df, id_cols).withColumn("split", lit(label))
    return df.join(labels_df, list(id_cols), "left").fillna({"split": "train"})
