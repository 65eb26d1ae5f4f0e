"""Pack episodes into training batches and select the top episodes for replay.

Both operations depend on all earlier episodes in a run. To avoid processing a long run in a single task, the run
is split into sections. Each section is reduced to a state transition, the transitions are applied in order, and
all sections are then processed in parallel from their initial states.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, stddev_pop

from lagline.functions.batched import make_batch_udf
from lagline.operators.episodes import RUN
from lagline.operators.framing import collect_blocks
from lagline.operators.ordering import Ordering, fold_sections, add_running_aggregates
from lagline.workspace import materialize

BATCH_STEPS = 1000
ELITE_EPISODES = 40


def pack_batches(
    episodes: DataFrame, budget: int = BATCH_STEPS, section_episodes: int = 1024
) -> DataFrame:
    """Assign each episode a ``batch`` number. A batch closes as soon as its total ``n_steps`` exceeds ``budget``.

    Episodes in each run must be numbered consecutively from 0.
    """
    value_cols = episodes.drop("run_id").columns
    indexed_df = episodes.withColumn("position", col("episode"))
    sections_df = materialize(
        collect_blocks(indexed_df, RUN, value_cols, section_episodes, section_episodes)
    )

    def update_state(state: dict | None, section: dict) -> dict:
        step_count, batch = (state["_fill"], state["_batch"]) if state else (0, 0)
        return {
            "_fill": section["fills"][step_count],
            "_batch": batch + section["closed"][step_count],
        }

    transition_udf = make_batch_udf(
        partial(_compute_section_transitions, budget=budget),
        "fills array<bigint>, closed array<bigint>",
        chunk_rows=1,
    )
    complete_df = sections_df.where(f"size(n_steps) = {section_episodes}")
    transitions_df = complete_df.select(
        "run_id", "block", transition_udf("n_steps").alias("effect")
    ).select("run_id", "block", "effect.*")
    with_state_df = _with_entry_state(
        sections_df, transitions_df, update_state, "_fill bigint, _batch bigint"
    )
    batched_df = with_state_df.withColumn("batch", expr(_batch_number_sql(budget)))
    return batched_df.selectExpr(
        "run_id", f"inline(arrays_zip({', '.join(value_cols)}, batch))"
    )


def rank_elites(
    batched_df: DataFrame, keep: int = ELITE_EPISODES, section_batches: int = 128
) -> DataFrame:
    """Return each run's top ``keep`` episodes by ``total_reward`` as of each batch. Ties go to the earlier episode."""
    sections_df = materialize(
        batched_df.groupBy(
            "run_id", expr(f"batch div {section_batches}").alias("block")
        ).agg(
            expr(
                "sort_array(collect_list(struct(-total_reward AS deficit, episode, batch))) AS ranking"
            ),
            expr("sequence(min(batch), max(batch)) AS batches"),
        )
    )

    def update_state(state: dict | None, section: dict) -> dict:
        candidates = section["best"] + (state["earlier"] if state else [])
        return {
            "earlier": sorted(
                candidates, key=lambda entry: (entry["deficit"], entry["episode"])
            )[:keep]
        }

    complete_df = sections_df.where(f"size(batches) = {section_batches}")
    transitions_df = complete_df.selectExpr(
        "run_id", "block", f"slice(ranking, 1, {keep}) AS best"
    )
    state_schema = (
        "earlier array<struct<deficit: double, episode: bigint, batch: bigint>>"
    )
    return (
        _with_entry_state(sections_df, transitions_df, update_state, state_schema)
        .withColumn(
            "ranking", expr("coalesce(sort_array(concat(earlier, ranking)), ranking)")
        )
        .selectExpr("run_id", "ranking", "explode(batches) AS batch")
        .selectExpr(
            "*",
            f"posexplode(slice(filter(ranking, it -> it.batch <= batch), 1, {keep})) AS (at, elite)",
        )
        .selectExpr(
            "run_id",
            "batch",
            "at + 1 AS place",
            "elite.episode",
            "-elite.deficit AS total_reward",
            "elite.batch = batch AS is_new",
        )
    )


def summarize_batches(batched_df: DataFrame) -> DataFrame:
    """Compute episode return and length statistics and cumulative timesteps per run and ``iteration`` (batch)."""
    stats_df = batched_df.groupBy("run_id", col("batch").alias("iteration")).agg(
        avg("total_reward").alias("average_return"),
        stddev_pop("total_reward").alias("std_return"),
        F.max("total_reward").alias("max_return"),
        F.min("total_reward").alias("min_return"),
        avg("n_steps").alias("ep_len_mean"),
        stddev_pop("n_steps").alias("ep_len_std"),
        F.sum("n_steps").alias("timesteps_this_batch"),
    )
    ordering = Ordering(("run_id",), ("iteration",), has_copies=False)
    return add_running_aggregates(
        materialize(stats_df),
        ordering,
        sums={"timesteps_so_far": "timesteps_this_batch"},
    )


def _with_entry_state(
    sections_df: DataFrame,
    transitions_df: DataFrame,
    update_state: Callable,
    state_schema: str,
) -> DataFrame:
    """Join each section to the previous section's end state. State columns are null for a run's first section."""
    end_states_df = fold_sections(
        transitions_df, RUN, "block", update_state, state_schema
    )
    return sections_df.join(
        end_states_df.withColumn("block", col("block") + 1), [*RUN, "block"], "left"
    )


def _compute_section_transitions(
    lengths: np.ndarray, budget: int
) -> dict[str, np.ndarray]:
    """Build a section's transition table, indexed by the open batch's step count at the start of the section.

    ``fills`` is the open batch's step count at the end of the section; ``closed`` is the number of batches closed.
    """
    end_offsets = np.cumsum(lengths[0], dtype=np.int64)
    batch_starts = -np.arange(budget + 1)
    num_closed = np.zeros(budget + 1, dtype=np.int64)
    while (over_budget := batch_starts + budget < end_offsets[-1]).any():
        batch_starts[over_budget] = end_offsets[
            np.searchsorted(
                end_offsets, batch_starts[over_budget] + budget, side="right"
            )
        ]
        num_closed += over_budget
    return {"fills": (end_offsets[-1] - batch_starts)[None], "closed": num_closed[None]}


def _batch_number_sql(budget: int) -> str:
    """Build the SQL expression that assigns batch numbers to a section's episodes, given its initial state."""
    over_budget_sql = f"open.fill + length > {budget}"
    return f"""aggregate(
        n_steps,
        struct(coalesce(_fill, 0L) AS fill, coalesce(_batch, 0L) AS batch, cast(array() AS array<bigint>) AS numbers),
        (open, length) -> struct(if({over_budget_sql}, 0L, open.fill + length) AS fill, open.batch + int({over_budget_sql}) AS batch,
                                 concat(open.numbers, array(open.batch)) AS numbers)).numbers"""
