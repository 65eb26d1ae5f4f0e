"""Row numbering, lag/lead and running aggregates that scale to skewed keys.

A window partitioned only by key processes each sequence in a single task. This module samples the input to detect
heavy keys and uses the sampled rows as boundaries to range-partition those sequences into *spans*. Window functions
run within each span, and each span is aggregated to one summary row. A window over the small summary table computes
cross-span corrections, which are joined back without reshuffling the rows. All other keys use a plain window.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from lagline.arrow import iter_rows, create_local_dataframe
from lagline.session import shuffle_partitions

SPAN, IS_CUT = "_span", "_is_cut"

# Session config key that overrides ``span_rows`` for every ordering.
SPAN_ROWS_SETTING = "spark.lagline.spanRows"
SPANS_PER_PARTITION = 16
# Limits partition size to roughly this multiple of ``span_rows``, even if the session has few shuffle partitions.
PARTITION_SPAN_ROWS = 256
MAX_SAMPLE_ROWS = 65_536
# A key or duplicated row sampled this many times makes up a significant fraction of a partition.
HEAVY_KEY_MIN_SAMPLES = 3

_NO_CAP = 2**62
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class Ordering:
    """Defines how rows are grouped and sorted into sequences.

    Attributes:
        keys: Columns that identify a sequence.
        order: Sort columns within a sequence. Rows with the same key and order values are deduplicated.
        has_copies: Whether the input may contain duplicates. Set to False to skip deduplication.
        span_rows: Minimum average number of rows per span. Use a smaller value for wide rows.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    has_copies: bool = True
    span_rows: int = 8192

    def window(self, partitioned_df: DataFrame) -> str:
        """Return the SQL window spec over the rows of one span."""
        span_cols = [SPAN, IS_CUT] if _has_span_boundaries(partitioned_df) else []
        return f"PARTITION BY {_format_column_list([*self.keys, *span_cols])} ORDER BY {_format_column_list(self.order)}"

    def span_window(self) -> str:
        """Return the SQL window spec over the span summaries of one sequence."""
        return f"PARTITION BY {_format_column_list(self.keys)} ORDER BY {SPAN}"


class Shift(NamedTuple):
    """A lead (positive ``offset``) or lag (negative) of ``column``. Lags can ``wrap`` to the end of the sequence."""

    column: str
    offset: int
    wrap: bool = False


def partition_by_span(df: DataFrame, ordering: Ordering) -> DataFrame:
    """Deduplicate rows and repartition them by span. A sequence that is not split forms a single span.

    The operators below call this automatically; calling it up front lets several of them share one shuffle. The
    key and order columns are scanned eagerly, so materialize inputs that are expensive to compute.
    """
    if SPAN in df.columns:
        return df
    spark = df.sparkSession
    dedup_cols = [*ordering.keys, *ordering.order]
    row_count = df.count()
    max_spans = row_count // int(
        spark.conf.get(SPAN_ROWS_SETTING, str(ordering.span_rows))
    )
    min_partitions = row_count // (ordering.span_rows * PARTITION_SPAN_ROWS)
    num_partitions = min(max_spans + 1, max(shuffle_partitions(spark), min_partitions))
    sample_counts = _sample_row_counts(
        df.select(*dedup_cols),
        row_count,
        min(max_spans, SPANS_PER_PARTITION * num_partitions),
    )
    if max(sample_counts.values(), default=0) >= HEAVY_KEY_MIN_SAMPLES:
        # Duplicates of a row always land in the same span, so drop frequent ones first to avoid skew.
        df = df.dropDuplicates(dedup_cols)
    if boundaries := _choose_span_boundaries(sample_counts, len(ordering.keys)):
        partitioned_df = _assign_span_ids(df, ordering, boundaries).repartition(
            num_partitions, *ordering.keys, SPAN
        )
    else:
        partitioned_df = df.selectExpr("*", f"0 AS {SPAN}").repartition(
            num_partitions, *ordering.keys
        )
    if not ordering.has_copies:
        return partitioned_df
    window = ordering.window(partitioned_df)
    flagged_df = partitioned_df.selectExpr(
        "*", f"rank() OVER ({window}) < row_number() OVER ({window}) AS _is_copy"
    )
    return flagged_df.where("NOT _is_copy").drop("_is_copy")


def number_rows(
    df: DataFrame, ordering: Ordering, shifts: Mapping[str, Shift] | None = None
) -> DataFrame:
    """Add each row's 0-based ``position``, its sequence's ``length`` and a lag/lead column per entry in ``shifts``.

    A non-wrapping shift that falls outside the sequence is null.
    """
    shifts, partitioned_df = shifts or {}, partition_by_span(df, ordering)
    window = ordering.window(partitioned_df)
    span_window = ordering.span_window()
    numbered_df = partitioned_df.selectExpr(
        "*",
        f"row_number() OVER ({window}) - 1L AS position",
        f"count(*) OVER ({window} {_UNBOUNDED_FRAME}) AS length",
        *[
            f"{_lag_or_lead_sql(shift.column, shift.offset, window)} AS {name}"
            for name, shift in shifts.items()
        ],
    )
    circular_shifts = {name: shift for name, shift in shifts.items() if shift.wrap}
    for name, shift in circular_shifts.items():
        lags_sql = ", ".join(
            _lag_or_lead_sql(shift.column, offset, window)
            for offset in range(shift.offset + 1, 1)
        )
        numbered_df = numbered_df.withColumn(
            f"_end_{name}", F.expr(f"array({lags_sql})")
        )
        numbered_df = numbered_df.withColumn(
            f"_end_{name}",
            F.expr(f"last(_end_{name}) OVER ({window} {_UNBOUNDED_FRAME})"),
        )

    if _has_span_boundaries(partitioned_df):
        spans_df = (
            _collect_boundary_rows(partitioned_df, ordering, shifts)
            if shifts
            else _aggregate_spans(partitioned_df, ordering, "count(*) _size")
        )
        spans_df = spans_df.selectExpr(
            "*",
            f"sum(_size) OVER ({span_window} {_PRECEDING_ROWS_FRAME}) AS _offset",
            f"sum(_size) OVER ({span_window} {_UNBOUNDED_FRAME}) AS _total",
        )
        corrections = {
            "position": "position + coalesce(_offset, 0)",
            "length": "coalesce(_total, length)",
        }
        corrections |= {
            name: _cross_span_shift_sql(name, shift) for name, shift in shifts.items()
        }
        corrections |= {
            f"_end_{name}": f"coalesce(_end.`{shift.column}`, _end_{name})"
            for name, shift in circular_shifts.items()
        }
        numbered_df = _apply_span_corrections(
            numbered_df, spans_df, ordering, corrections
        )

    for name, shift in circular_shifts.items():
        target_pos = f"position + {shift.offset}"
        wrapped_value = (
            f"element_at(_end_{name}, int(pmod({target_pos}, length) - length))"
        )
        numbered_df = numbered_df.withColumn(
            name, F.expr(f"if({target_pos} < 0, {wrapped_value}, {name})")
        )
    return numbered_df.select(
        *map(_quote_identifier, df.columns), "position", "length", *shifts
    )


def add_running_aggregates(
    df: DataFrame,
    ordering: Ordering,
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and maxima of the given SQL expressions, including the current row."""
    aggs = {name: ("sum", expr) for name, expr in (sums or {}).items()}
    aggs |= {name: ("max", expr) for name, expr in (maxima or {}).items()}
    partitioned_df = partition_by_span(df, ordering)
    over_cumulative = f"OVER ({ordering.window(partitioned_df)} {_CUMULATIVE_FRAME})"
    over_prior_spans = f"OVER ({ordering.span_window()} {_PRECEDING_ROWS_FRAME})"
    running_df = partitioned_df.selectExpr(
        "*",
        *[
            f"{func}({expr}) {over_cumulative} AS {name}"
            for name, (func, expr) in aggs.items()
        ],
    )
    if _has_span_boundaries(partitioned_df):
        spans_df = _aggregate_spans(
            partitioned_df,
            ordering,
            *[f"{func}({expr}) AS _{name}" for name, (func, expr) in aggs.items()],
        )
        prefix_exprs = [
            f"{func}(_{name}) {over_prior_spans} AS _before_{name}"
            for name, (func, _) in aggs.items()
        ]
        merge_templates = {
            "sum": "coalesce({0} + {1}, {0}, {1})",
            "max": "greatest({0}, {1})",
        }
        corrections = {
            name: merge_templates[func].format(name, f"_before_{name}")
            for name, (func, _) in aggs.items()
        }
        running_df = _apply_span_corrections(
            running_df, spans_df.selectExpr("*", *prefix_exprs), ordering, corrections
        )
    return running_df.select(*map(_quote_identifier, df.columns), *aggs)


def assign_segments(
    df: DataFrame, ordering: Ordering, is_end: Column, cap: int | None = None
) -> DataFrame:
    """Split sequences into segments that end at each row where ``is_end`` is true, or after ``cap`` rows.

    Adds ``segment`` (0-based within the sequence) and ``t`` (0-based within the segment). A group of n rows
    up to an end marker yields ceil(n / cap) segments, so no sequential scan is needed. Only the first group in a
    span depends on earlier spans, through ``_open``, their row count since the last end marker.
    """
    cap = cap or _NO_CAP
    partitioned_df = partition_by_span(df, ordering)
    window = ordering.window(partitioned_df)
    over_prior_rows = f"OVER ({window} {_PRECEDING_ROWS_FRAME})"
    over_prior_spans = f"OVER ({ordering.span_window()} {_PRECEDING_ROWS_FRAME})"
    end_index = "if(_ends, _index, NULL)"
    first_group_segments = f"(_open + _first_end) div {cap} + 1"
    later_group_segments = f"if(_ends, _since_end div {cap} + 1, 0)"
    indexed_df = partitioned_df.select(
        "*",
        is_end.alias("_ends"),
        F.expr(f"row_number() OVER ({window}) - 1 AS _index"),
    ).selectExpr(
        "*",
        f"min({end_index}) {over_prior_rows} AS _first_end",
        f"_index - 1 - max({end_index}) {over_prior_rows} AS _since_end",
    )
    counts_df = indexed_df.selectExpr(
        "*",
        f"coalesce(sum({later_group_segments}) {over_prior_rows}, 0) _closes",
        "0L _open",
        "0L _closed",
    )

    if _has_span_boundaries(partitioned_df):
        span_aggs = [
            "count(*) AS _size",
            f"min({end_index}) AS _first_end",
            f"max({end_index}) AS _last_end",
        ]
        spans_df = (
            _aggregate_spans(
                indexed_df,
                ordering,
                *span_aggs,
                f"coalesce(sum({later_group_segments}), 0) AS _closes",
            )
            .selectExpr("*", f"coalesce(sum(_size) {over_prior_spans}, 0) AS _offset")
            .selectExpr(
                "*",
                f"_offset - coalesce(max(_offset + _last_end + 1) {over_prior_spans}, 0) AS _open",
            )
            .selectExpr(
                *ordering.keys,
                SPAN,
                "_open _rows",
                f"sum({first_group_segments} + _closes) {over_prior_spans} _segments",
            )
        )
        counts_df = _apply_span_corrections(
            counts_df,
            spans_df,
            ordering,
            {"_open": "coalesce(_rows, 0)", "_closed": "coalesce(_segments, 0)"},
        )

    index_in_group = "coalesce(_since_end, _open + _index)"
    return counts_df.selectExpr(
        *map(_quote_identifier, df.columns),
        f"_closed + coalesce({first_group_segments} + _closes, 0) + {index_in_group} div {cap} AS segment",
        f"{index_in_group} % {cap} AS t",
    )


def fold_sections(
    sections_df: DataFrame,
    keys: Sequence[str],
    index_col: str,
    update_state: Callable[[dict | None, dict], dict],
    state_schema: str,
) -> DataFrame:
    """Fold over each key's sections in ``index_col`` order, for stateful logic that SQL windows cannot express.

    ``update_state(state, section)`` returns the next state, starting from None. The result holds the state after
    each section. Each section should summarise thousands of input rows; only a few are held in memory at a time.
    """
    id_cols = [*keys, index_col]
    schema = StructType(
        sections_df.select(*id_cols).schema.fields
        + StructType.fromDDL(state_schema).fields
    )
    arrow_schema = to_arrow_schema(schema)

    def iter_states(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for _, sections in groupby(
            iter_rows(batches), lambda row: [row[key] for key in keys]
        ):
            state = None
            for section in sections:
                state = update_state(state, section)
                yield {**state, **{column: section[column] for column in id_cols}}

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = iter_states(batches)
        while records := list(islice(states, 256)):
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return (
        sections_df.repartition(*keys)
        .sortWithinPartitions(*id_cols)
        .mapInArrow(fold_partition, schema)
    )


def _quote_identifier(name: str) -> str:
    return f"`{name}`"


def _format_column_list(names: Sequence[str]) -> str:
    return ", ".join(map(_quote_identifier, names))


def _has_span_boundaries(partitioned_df: DataFrame) -> bool:
    return IS_CUT in partitioned_df.columns


def _aggregate_spans(
    partitioned_df: DataFrame, ordering: Ordering, *agg_exprs: str
) -> DataFrame:
    """Aggregate split sequences to one row per span. The row count is roughly bounded by the sample size."""
    return (
        partitioned_df.where(IS_CUT)
        .groupBy(*ordering.keys, SPAN)
        .agg(*map(F.expr, agg_exprs))
    )


def _apply_span_corrections(
    df: DataFrame,
    spans_df: DataFrame,
    ordering: Ordering,
    corrections: Mapping[str, str],
) -> DataFrame:
    """Join the span summaries and overwrite span-local columns with the SQL expressions in ``corrections``."""
    joined_df = df.join(spans_df, [*ordering.keys, SPAN], "left")
    return joined_df.withColumns(
        {name: F.expr(expr) for name, expr in corrections.items()}
    )


def _sample_row_counts(
    df: DataFrame, row_count: int, sample_size: int
) -> Counter[tuple]:
    """Count each row's occurrences in a sample of about ``sample_size`` rows, capped at ``MAX_SAMPLE_ROWS``."""
    if sample_size < HEAVY_KEY_MIN_SAMPLES:
        return Counter()
    sample = df.sample(
        min(sample_size, MAX_SAMPLE_ROWS / 2) / row_count, seed=0
    ).toArrow()
    return Counter(zip(*sample.slice(0, MAX_SAMPLE_ROWS).to_pydict().values()))


def _choose_span_boundaries(
    sampled_rows: Iterable[tuple], num_key_cols: int
) -> dict[tuple, list[tuple]]:
    """Return the sampled sort values of each heavy key, for use as span boundaries."""
    samples_by_key = defaultdict(list)
    for row in sampled_rows:
        samples_by_key[row[:num_key_cols]].append(row[num_key_cols:])
    return {
        key: samples
        for key, samples in samples_by_key.items()
        if len(samples) >= HEAVY_KEY_MIN_SAMPLES
    }


def _assign_span_ids(
    df: DataFrame, ordering: Ordering, boundaries: Mapping[tuple, list[tuple]]
) -> DataFrame:
    """Assign each row a span ID: the number of its key's boundaries at or before it, found by binary search."""
    order_schema = df.select(*ordering.order).schema
    schema = StructType(df.select(*ordering.keys).schema.fields).add(
        "_cuts", ArrayType(order_schema)
    )
    records = [
        {**dict(zip(ordering.keys, key)), "_cuts": key_boundaries}
        for key, key_boundaries in boundaries.items()
    ]
    boundaries_df = create_local_dataframe(df.sparkSession, records, schema)
    lookup_df = boundaries_df.selectExpr(
        *ordering.keys, "sort_array(_cuts) AS _cuts", f"true AS {IS_CUT}"
    )
    strides = ", ".join(
        str(2**power)
        for power in reversed(range(max(map(len, boundaries.values())).bit_length()))
    )
    boundary_reached = f"get(_cuts, _found + _stride - 1) <= struct({_format_column_list(ordering.order)})"
    search_sql = f"aggregate(array({strides}), 0, (_found, _stride) -> if({boundary_reached}, _found + _stride, _found))"
    joined_df = df.join(broadcast(lookup_df), list(ordering.keys), "left")
    return joined_df.selectExpr(
        "*", f"coalesce(if({IS_CUT}, {search_sql}, NULL), 0) AS {SPAN}"
    ).drop("_cuts")


def _lag_or_lead_sql(column: str, offset: int, window: str) -> str:
    return (
        f"{'lead' if offset > 0 else 'lag'}(`{column}`, {abs(offset)}) OVER ({window})"
    )


def _collect_boundary_rows(
    partitioned_df: DataFrame, ordering: Ordering, shifts: Mapping[str, Shift]
) -> DataFrame:
    """Return each span's size, its adjacent rows (``_before``, ``_after``) and its sequence's last rows (``_end``)."""
    window = ordering.window(partitioned_df)
    span_window = ordering.span_window()
    max_lag = max(1, *[-shift.offset for shift in shifts.values()])
    max_lead = max(1, *[shift.offset for shift in shifts.values()])
    row_struct = f"struct(_index, {_format_column_list(sorted({shift.column for shift in shifts.values()}))})"
    indexed_df = partitioned_df.selectExpr(
        "*",
        f"row_number() OVER ({window}) - 1 AS _index",
        f"lead(false, {max_lag}, true) OVER ({window}) AS _near_end",
    )
    spans_df = _aggregate_spans(
        indexed_df.where(f"_near_end OR _index < {max_lead}"),
        ordering,
        "max(_index) + 1 AS _size",
        f"sort_array(collect_list(if(_index < {max_lead}, {row_struct}, NULL))) AS _head",
        f"sort_array(collect_list(if(_near_end, {row_struct}, NULL))) AS _tail",
    )
    adjacent_df = spans_df.selectExpr(
        "*",
        f"flatten(collect_list(_tail) OVER ({span_window} ROWS BETWEEN {max_lag} PRECEDING AND 1 PRECEDING)) AS _before",
        f"flatten(collect_list(_head) OVER ({span_window} ROWS BETWEEN 1 FOLLOWING AND {max_lead} FOLLOWING)) AS _after",
    )
    return adjacent_df.selectExpr(
        "*",
        f"last(concat(_before, _tail)) OVER ({span_window} {_UNBOUNDED_FRAME}) AS _end",
    )


def _cross_span_shift_sql(name: str, shift: Shift) -> str:
    """Build SQL that reads a lag/lead value from adjacent spans when the offset falls outside the current span."""
    target_pos = f"position + {shift.offset}"
    if shift.offset < 0:
        return f"if({target_pos} < 0, try_element_at(_before, int({target_pos})).`{shift.column}`, {name})"
    return f"if({target_pos} >= _size, get(_after, int({target_pos} - _size)).`{shift.column}`, {name})"
