"""Audit how document filters interact: the rows each removes in every ordering, and its Shapley share of all removals.

A *coalition* is a set of filters, encoded as a bitmask, that removes the rows failing any of them. A single pass over
the data counts the removals of all coalitions, and every audit metric is a linear function of those counts.
"""

import json
import math
from collections.abc import Mapping
from fractions import Fraction
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    from_json,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    sort_array,
    unhex,
    when,
)

from lagline.functions.values import ColumnOrName, as_column
from lagline.llm.documents import deduplicate_by_id, text_or_empty
from lagline.workspace import materialize

# Auditing n filters produces n * n! rows per part: 35,280 at this limit.
MAX_FILTERS = 7
_RESERVED_COLUMNS = (
    "part",
    "filter_order",
    "step",
    "filter",
    "kept",
    "removed",
    "redundant",
    "unique_fails",
    "shapley",
)


def text_statistics(
    documents: DataFrame, part: ColumnOrName, symbols: str = "[#$%&*|]"
) -> DataFrame:
    """Compute the full-text statistics used by common heuristic filters, with each document's ``doc_id`` and ``part``.

    ``n_words`` and ``n_distinct`` count tokens delimited by ASCII whitespace, ``n_chars`` counts code points and
    ``n_capitals`` counts A to Z. ``has_symbol`` indicates whether the regex ``symbols`` matches, and ``is_copy``
    whether a document with a smaller id, in any part, has text with the same SHA-256 digest.

    Null text is treated as empty. Rows with a null id are dropped, and for duplicate ids the text that sorts last is
    used. Other columns are ignored. Texts are not shuffled; the task reading one uses about 100 bytes per word.
    """
    text = text_or_empty()
    features = deduplicate_by_id(documents).select(
        "doc_id",
        as_column(part).alias("part"),
        regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0).alias("words"),
        length(text).cast("long").alias("n_chars"),
        regexp_count(text, lit("[A-Z]")).cast("long").alias("n_capitals"),
        text.rlike(symbols).alias("has_symbol"),
        unhex(sha2(text, 256)).alias("digest"),
    )
    word_counts = {
        "n_words": expr("bigint(size(words))"),
        "n_distinct": expr("bigint(size(array_distinct(words)))"),
    }
    stats = materialize(features.withColumns(word_counts).drop("words"))
    # Join on the id rather than the digest to avoid skew from heavily duplicated texts.
    originals = (
        stats.groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"))
        .selectExpr("doc_id", "false AS is_copy")
    )
    return (
        stats.drop("digest").join(originals, "doc_id", "left").fillna({"is_copy": True})
    )


def audit_filters(
    df: DataFrame,
    failures: Mapping[str, ColumnOrName],
    part: ColumnOrName | None = None,
    losses: Mapping[str, ColumnOrName] | None = None,
    separator: str = "",
) -> DataFrame:
    """Evaluate the named filters in every order and compute per-step row counts, grouped by ``part``.

    ``failures`` maps each filter name to its condition for removing a row. The result has a row, zero counts included,
    for every ``part`` (cast to string, with null as empty), ``filter_order`` (names joined by ``separator``) and
    ``step`` (1-based):

    * ``filter``: the filter applied at this step. ``kept``: rows remaining after it. ``removed``: rows it removed.
    * ``redundant``: rows that fail it but were already removed. ``unique_fails``: rows that fail only this filter.
    * One column per name in ``losses``: rows removed at this step that match its condition.
    * ``shapley``: the filter's Shapley value times the number of orderings, i.e. ``removed`` summed over all of them.

    Duplicate rows are counted, null conditions are treated as false, and empty input gives an empty result. Nothing is
    collected to the driver, and each task shuffles one row per part and failure pattern, so parts may be numerous or
    very large.
    """
    names, losses = list(failures), dict(losses or {})
    if not 1 <= len(names) <= MAX_FILTERS:
        raise ValueError(
            f"Audit from 1 to {MAX_FILTERS} filters at a time, not {len(names)}"
        )
    if conflicts := set(losses) & set(_RESERVED_COLUMNS):
        raise ValueError(f"The audit has columns of its own named {sorted(conflicts)}")
    removal_counts = count_coalition_removals(
        df, list(failures.values()), part, [lit(True), *losses.values()]
    )
    shapley_exprs = [
        " + ".join(
            f"{weight} * removals[{coalition}][0]"
            for coalition, weight in enumerate(weights)
        )
        for weights in shapley_weights(len(names))
    ]
    with_shapley = removal_counts.selectExpr(
        "*", f"array({', '.join(shapley_exprs)}) AS shares"
    )
    filter_bit = expr("shiftleft(1, place)")
    grand_coalition = lit(2 ** len(names) - 1)

    def get_removals(coalition: Column, metric_index: int = 0) -> Column:
        return col("removals")[coalition][metric_index]

    def get_step_removals(metric_index: int = 0) -> Column:
        return get_removals(col("earlier") + filter_bit, metric_index) - get_removals(
            col("earlier"), metric_index
        )

    return with_shapley.select(
        "*", inline(_permutation_steps(names, separator))
    ).select(
        "part",
        "filter_order",
        "step",
        (col("total") - get_removals(col("earlier") + filter_bit)).alias("kept"),
        get_step_removals().alias("removed"),
        (get_removals(filter_bit) - get_step_removals()).alias("redundant"),
        (
            get_removals(grand_coalition) - get_removals(grand_coalition - filter_bit)
        ).alias("unique_fails"),
        *[
            get_step_removals(metric_index).alias(name)
            for metric_index, name in enumerate(losses, start=1)
        ],
        expr("shares[place] AS shapley"),
        lit(names)[col("place")].alias("filter"),
    )


def compute_order_costs(audit: DataFrame, costs: Mapping[str, float]) -> DataFrame:
    """Compute the ``cost`` of each ``filter_order`` in each ``part`` of an audit, given each filter's cost per row.

    All orderings keep the same rows, but a filter incurs cost only for its input rows. ``rank`` is 1 for a part's
    cheapest ordering, with ties broken by name. Filters missing from ``costs`` have zero cost, and an empty audit
    returns no rows.
    """
    row_cost = sum(
        (
            when(col("filter") == name, cost).otherwise(0)
            for name, cost in costs.items()
        ),
        lit(0.0),
    )
    step_costs = sort_array(collect_list(row_cost * expr("kept + removed")))
    # Sum in sorted order so that orderings with the same terms tie exactly despite floating-point rounding.
    totals = audit.groupBy("part", "filter_order").agg(
        aggregate(step_costs, lit(0.0), lambda acc, x: acc + x).alias("cost")
    )
    return totals.withColumn(
        "rank",
        expr("row_number() OVER (PARTITION BY part ORDER BY cost, filter_order)"),
    )


def count_coalition_removals(
    df: DataFrame,
    failures: list[ColumnOrName],
    part: ColumnOrName | None,
    metric_conditions: list[ColumnOrName],
) -> DataFrame:
    """Count each ``part``'s ``total`` rows and ``removals[c][i]``: rows removed by coalition c that match condition i."""
    failure_mask = sum(
        when(as_column(condition), 1 << i).otherwise(0)
        for i, condition in enumerate(failures)
    )
    part_name = (
        lit("") if part is None else coalesce(as_column(part).cast("string"), lit(""))
    )
    metric_counts = array(
        *[count_if(as_column(condition)) for condition in metric_conditions]
    )
    pattern_counts = df.groupBy(
        part_name.alias("part"), failure_mask.alias("pattern")
    ).agg(count("*").alias("total"), metric_counts.alias("counts"))

    def build_removals_sql(coalition: int) -> str:
        sums = [
            f"sum(if(pattern & {coalition} = 0, 0, counts[{i}]))"
            for i in range(len(metric_conditions))
        ]
        return f"array({', '.join(sums)})"

    removals = expr(
        f"array({', '.join(map(build_removals_sql, range(2 ** len(failures))))})"
    )
    return pattern_counts.groupBy("part").agg(
        F.sum("total").alias("total"), removals.alias("removals")
    )


def shapley_weights(num_players: int) -> list[list[int]]:
    """Return ``weights[i][c]``, the coefficient of coalition c in player i's Shapley value, scaled by ``num_players!``.

    The Shapley values are the additive game that best approximates the true game under the Shapley kernel, subject to
    summing to the value of the grand coalition (Charnes et al., 1988; Lundberg and Lee, 2017). With a Lagrange
    multiplier for that constraint, the normal equations are linear in the coalition values, so they are solved once, in
    rational arithmetic, with one right-hand side per coalition. The empty coalition has value zero.
    """
    grand_coalition = 2**num_players - 1
    players = range(num_players)
    kernel = [Fraction(0)] * (grand_coalition + 1)
    for coalition in range(1, grand_coalition):
        size = coalition.bit_count()
        kernel[coalition] = Fraction(
            num_players - 1, math.comb(num_players, size) * size * (num_players - size)
        )
    equations = []
    for player in players:
        rhs = [
            weight * (coalition >> player & 1)
            for coalition, weight in enumerate(kernel)
        ]
        coefficients = [
            sum(weight for mask, weight in enumerate(rhs) if mask >> other & 1)
            for other in players
        ]
        equations.append([*coefficients, 1, *rhs])
    equations.append([1] * num_players + [0] + [0] * grand_coalition + [1])
    return [
        [int(weight * math.factorial(num_players)) for weight in solution]
        for solution in _solve_linear_system(equations)[:num_players]
    ]


def _solve_linear_system(equations: list[list[Fraction | int]]) -> list[list[Fraction]]:
    """Solve a nonsingular system, augmented with any number of right-hand sides, by Gauss-Jordan elimination."""
    rows, size = [list(map(Fraction, row)) for row in equations], len(equations)
    for column in range(size):
        pivot_index = next(i for i in range(column, size) if rows[i][column])
        pivot_row = [value / rows[pivot_index][column] for value in rows[pivot_index]]
        rows[pivot_index] = rows[column]
        rows = [
            [
                value - row[column] * pivot_value
                for value, pivot_value in zip(row, pivot_row)
            ]
            for row in rows
        ]
        rows[column] = pivot_row
    return [row[size:] for row in rows]


def _permutation_steps(names: list[str], separator: str) -> Column:
    """List every step of every ordering, with its filter's index (``place``) and the coalition of ``earlier`` filters."""
    steps = [
        {
            "filter_order": separator.join(
                names[filter_index] for filter_index in order
            ),
            "step": step_index + 1,
            "place": order[step_index],
            "earlier": sum(1 << filter_index for filter_index in order[:step_index]),
        }
        for order in permutations(range(len(names)))
        for step_index in range(len(names))
    ]
    return from_json(
        lit(json.dumps(steps)),
        "array<struct<filter_order string, step int, place int, earlier int>>",
    )
