"""Parse tab-separated progress logs by column name, and build them from individual metric calls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_remove, expr, lit, regexp_replace, split

from lagline.operators.ordering import Ordering, number_rows
from lagline.operators.relational import first_per_key, join_statistics
from lagline.workspace import materialize

# Maps each progress log header to its output column name and data type.
LOG_COLUMNS = {
    "Time": ("elapsed", "double"),
    "Iteration": ("iteration", "bigint"),
    "Loss": ("loss", "double"),
    "AverageReturn": ("average_return", "double"),
    "StdReturn": ("std_return", "double"),
    "MaxReturn": ("max_return", "double"),
    "MinReturn": ("min_return", "double"),
    "EpLenMean": ("ep_len_mean", "double"),
    "EpLenStd": ("ep_len_std", "double"),
    "TimestepsThisBatch": ("timesteps_this_batch", "bigint"),
    "TimestepsSoFar": ("timesteps_so_far", "bigint"),
}
NUMBER_PATTERNS = {
    "bigint": r"^[0-9]+\z",
    "double": r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z",
}


def parse_logs(logs: DataFrame) -> DataFrame:
    """Parse each log's ``content`` into one row per line, with its ``line_no`` and the ``LOG_COLUMNS``.

    Each log uses its own header. Missing, non-numeric and non-finite cells become null; brackets are ignored.
    """
    with_lines = _split_complete_lines(logs).withColumn(
        "lines", array_remove("lines", "")
    )
    with_indices = with_lines.withColumn("places", _places("get(lines, 0)"))
    return _parse_log_columns(
        with_indices.selectExpr(
            *logs.drop("content").columns,
            "places",
            "posexplode(lines) AS (line_no, line)",
        )
    )


def parse_log_lines(lines: DataFrame, ordering: Ordering) -> DataFrame:
    """Like :func:`parse_logs`, but for logs of any size stored as one row per complete ``line``."""
    non_empty_lines = lines.withColumn(
        "line", regexp_replace("line", r"\r\z", "")
    ).where("line != ''")
    headers = first_per_key(non_empty_lines, ordering.keys, ordering.order).select(
        *ordering.keys, _places("line").alias("places")
    )
    numbered_lines = number_rows(non_empty_lines, ordering).selectExpr(
        *ordering.keys, "position AS line_no", "line"
    )
    return _parse_log_columns(join_statistics(numbered_lines, headers, ordering.keys))


def format_log(progress: DataFrame) -> DataFrame:
    """Build a tab-separated ``header`` and ``log_line`` from the ``LOG_COLUMNS`` present in ``progress``."""
    present_cols = {
        header: name
        for header, (name, _) in LOG_COLUMNS.items()
        if name in progress.columns
    }
    cells = ", ".join(f"coalesce(string({name}), '')" for name in present_cols.values())
    return progress.select(
        "run_id",
        "iteration",
        lit("\t".join(present_cols)).alias("header"),
        expr(rf"concat_ws('\t', {cells}) AS log_line"),
    )


def parse_calls(files: DataFrame) -> DataFrame:
    """Parse each run's ``content`` into rows of ``iteration``, ``key`` and ``value``, skipping malformed lines."""
    return (
        _split_complete_lines(files)
        .selectExpr("run_id", "posexplode(lines) AS (line_no, line)")
        .selectExpr("run_id", "line_no", r"split(line, '\t') AS cells")
        .where("size(cells) = 3")
        .selectExpr(
            "run_id",
            "line_no",
            f"try_cast(regexp_substr(cells[0], r'{NUMBER_PATTERNS['bigint']}') AS bigint) AS iteration",
            "cells[1] AS key",
            "cells[2] AS value",
        )
        .where("iteration IS NOT NULL")
    )


def pivot_calls(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one log line per run and iteration, and the counts of rejected calls by key and reason.

    A run's first iteration defines its schema. Unknown keys and repeat calls for a key in an iteration are rejected.
    """
    by_key = calls.groupBy("run_id", "iteration", "key").agg(
        expr(
            "struct(min(line_no) AS line_no, key, min_by(value, line_no) AS value, count(*) AS calls) AS entry"
        )
    )
    by_iteration = materialize(
        by_key.groupBy("run_id", "iteration").agg(
            expr("sort_array(collect_list(entry)) AS entries")
        )
    )
    headers = by_iteration.groupBy("run_id").agg(
        expr("min_by(entries.key, iteration) AS keys")
    )
    with_headers = join_statistics(by_iteration, headers, ["run_id"])

    def build_sum_expr(entry_expr: str) -> str:
        return f"aggregate(entries, 0L, (total, it) -> total + {entry_expr})"

    lines = with_headers.selectExpr(
        "*", "map_from_arrays(entries.key, entries.value) AS values"
    ).selectExpr(
        "run_id",
        "iteration",
        r"array_join(keys, '\t') AS header",
        r"array_join(transform(keys, key -> values[key]), '\t', '') AS log_line",
        f"{build_sum_expr('if(array_contains(keys, it.key), 0, it.calls)')} AS new_keys",
        f"{build_sum_expr('if(array_contains(keys, it.key), it.calls - 1, 0)')} AS repeated_keys",
    )
    rejected = with_headers.selectExpr(
        "run_id", "iteration", "keys", "inline(entries)"
    ).selectExpr(
        "run_id",
        "iteration",
        "key",
        "if(array_contains(keys, key), 'repeated_key', 'new_key') AS reason",
        "calls - int(array_contains(keys, key)) AS calls",
    )
    return lines, rejected.where("calls > 0")


def _places(header_expr: str) -> Column:
    """Return the zero-based index of each of the ``LOG_COLUMNS`` in a header line, or -1 if missing."""
    indices = ", ".join(
        f"int(array_position(names, '{name}')) - 1" for name in LOG_COLUMNS
    )
    return expr(
        rf"transform(array(split({header_expr}, '\t')), names -> array({indices}))[0]"
    )


def _parse_log_columns(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` after the header into the ``LOG_COLUMNS``, using the column indices in ``places``."""

    def build_cast_expr(index: int, name: str, data_type: str) -> str:
        cell = f"btrim(get(cells, places[{index}]), '[] ')"
        return f"try_cast(regexp_substr({cell}, r'{NUMBER_PATTERNS[data_type]}') AS {data_type}) AS {name}"

    cast_exprs = [
        build_cast_expr(index, *column)
        for index, column in enumerate(LOG_COLUMNS.values())
    ]
    return (
        lines.where("line_no > 0")
        .selectExpr("*", r"split(line, '\t') AS cells")
        .selectExpr(
            *lines.drop("places", "line_no", "line").columns,
            "bigint(line_no)",
            *cast_exprs,
        )
        .replace(
            [float("inf"), float("-inf")],
            None,
            [name for name, data_type in LOG_COLUMNS.values() if data_type == "double"],
        )
    )


def _split_complete_lines(files: DataFrame) -> DataFrame:
    """Split ``content`` into ``lines``, dropping any unterminated last line, which an active run may still be writing."""
    with_lines = files.withColumn("lines", split("content", r"\r?\n"))
    return with_lines.withColumn(
        "lines", expr("slice(lines, 1, array_size(lines) - 1)")
    )
