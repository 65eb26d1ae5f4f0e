"""Streaming equivalents of the batch jobs. Each takes a streaming DataFrame and a folder for its tables.

No job sets a watermark, because late rows must never be dropped. Rows are sorted in Spark's state store, which is
keyed by sequence and range to split up skewed runs. A late row changes the lags and transitions of neighbouring rows
only. It can shift all subsequent episodes and frames, so those are recomputed from per-range digests. In both cases,
the result matches the batch result regardless of arrival order, micro-batch boundaries or restarts.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, floor, lit
from pyspark.sql.streaming import StreamingQuery

from lagline.functions.arrays import argmax, softmax
from lagline.functions.values import has_bytes
from lagline.models.networks import Weights
from lagline.models.policy_gradient import POLICY_NETWORK
from lagline.operators.episodes import (
    EPISODE,
    MAX_EPISODE_STEPS,
    RECENT_GAMES,
    RUN,
    STEP,
    STEP_ORDERING,
    finished_games,
    add_rolling_mean_return,
)
from lagline.operators.frames import (
    ScreenFrameFormat,
    attach_frames,
    aggregate_step_blocks,
    explode_required_frames,
    build_stacked_transitions,
)
from lagline.operators.framing import lag_column_names
from lagline.operators.ordering import Shift, number_rows
from lagline.operators.relational import union_all
from lagline.operators.replay import REPLAY_CAPACITY
from lagline.plans.console_games import SCREEN_HISTORY, memory_steps
from lagline.plans.energy_series import (
    LAGS,
    READING_INTERVAL_MINUTES,
    READING_ORDERING,
    select_valid_readings,
)
from lagline.plans.policy_runs import has_valid_observation, network_output
from lagline.plans.retail_features import STORE_ITEM_KEYS, TrainingPeriod
from lagline.session import default_settings
from lagline.streaming import digests
from lagline.streaming.neighbours import shift_stream
from lagline.streaming.ranges import RANGE_KEYS, digest_ranges
from lagline.streaming.tables import KeyedTable
from lagline.workspace import log, materialize, scratch_scope

# State never expires, so default to off-heap RocksDB with bounded memory unless the session overrides these settings.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Each state range spans 2**bits steps.
STEP_RANGE_BITS, SCREEN_RANGE_BITS = 12, 7

# Output table schemas.
ITEM_MEANS_SCHEMA = (
    "store_nbr bigint, item_nbr bigint, n_rows bigint, av_sales double, last_date date"
)
POLICY_SCORES_SCHEMA = "run_id bigint, step bigint, probabilities array<double>, best_action int, agrees boolean"
INVALID_OBSERVATIONS_SCHEMA = "run_id bigint, step bigint, observation array<float>"
LAG_FEATURES_SCHEMA = "reading_id bigint, meter_id bigint, ts timestamp_ntz, energy double, lags array<double>"
TRANSITIONS_SCHEMA = """run_id bigint, step bigint, observation binary, action int, reward double, done boolean,
    next_step bigint, next_observation binary"""
STACKED_TRANSITIONS_SCHEMA = """run_id bigint, step bigint, observation binary, action int, reward double, done boolean,
    next_observation binary"""
EPISODES_SCHEMA = """run_id bigint, episode bigint, first_step bigint, last_step bigint, n_steps int, total_reward double,
    ending string"""
PROGRESS_SCHEMA = "run_id bigint, last_step bigint, games bigint, mean_return double, best_mean double"
REPLAY_STORE_SCHEMA = (
    "run_id bigint, step bigint, ram binary, action int, reward double, done boolean"
)


@dataclass(frozen=True)
class LiveTable:
    """A ``table`` maintained by calling ``update`` on each micro-batch of the streaming DataFrame ``feed``."""

    feed: DataFrame
    folder: str
    table: KeyedTable
    update: Callable[[DataFrame, int], None]

    def start(self, **trigger) -> StreamingQuery:
        """Run in the background, from wherever an earlier run in the same folder stopped."""
        writer = self.feed.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        with default_settings(self.feed.sparkSession, STATE_STORE_SETTINGS):
            return (
                (writer.trigger(**trigger) if trigger else writer)
                .foreachBatch(self._update_and_tidy)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the table's contents."""
        self.start(availableNow=True).awaitTermination()
        return self.table.read()

    def _update_and_tidy(self, rows: DataFrame, batch: int) -> None:
        with scratch_scope(self.feed.sparkSession):
            self.update(rows, batch)


def stream_item_means(
    sales: DataFrame, folder: str, season: TrainingPeriod = TrainingPeriod()
) -> LiveTable:
    """Maintain the row count, mean sales and latest sale date per store and item over the training period."""
    aggregations = [
        "count(*) AS n_rows",
        "avg(unit_sales) AS av_sales",
        "max(sale_date) AS last_date",
    ]
    means = season.sales(sales).groupBy(*STORE_ITEM_KEYS).agg(*map(expr, aggregations))
    return _build_upsert_stream(
        means, folder, ITEM_MEANS_SCHEMA, STORE_ITEM_KEYS, grows=False
    )


def stream_policy_scoring(steps: DataFrame, folder: str, weights: Weights) -> LiveTable:
    """Score each step that has an action with a discrete policy.

    Outputs the action probabilities and whether the most likely action matches the recorded one. Steps with invalid
    observations are quarantined in the table returned by :func:`open_invalid_observations_table`.
    """
    stream_df = steps.where("action IS NOT NULL").select(*STEP, "observation", "action")
    table = _open_output_table(stream_df, folder, POLICY_SCORES_SCHEMA, STEP)
    invalid_table = open_invalid_observations_table(stream_df.sparkSession, folder)

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        invalid_table.merge(batch, batch_df.where(~has_valid_observation()))
        log.info(
            "batch %d: %d unusable observations set aside",
            batch,
            invalid_table.upserted_by(batch).count(),
        )
        scored_df = (
            batch_df.where(has_valid_observation())
            .withColumn("logits", network_output(POLICY_NETWORK, weights))
            .withColumns(
                {"probabilities": softmax("logits"), "best_action": argmax("logits")}
            )
        )
        table.merge(batch, scored_df.selectExpr("*", "best_action = action AS agrees"))

    return LiveTable(stream_df, folder, table, process_batch)


def open_invalid_observations_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table of steps that :func:`stream_policy_scoring` quarantined in ``folder``."""
    return KeyedTable(
        spark, f"{folder}/unusable", INVALID_OBSERVATIONS_SCHEMA, STEP, grows=True
    )


def stream_lag_features(
    readings: DataFrame, folder: str, lags: int = LAGS
) -> LiveTable:
    """Maintain lag features for each meter reading. A late reading also corrects the lags of subsequent readings."""
    shifts = {
        name: Shift("energy", -lag)
        for lag, name in enumerate(lag_column_names("lag", lags), start=1)
    }
    epoch_minutes = expr(
        "timestampdiff(MINUTE, TIMESTAMP_NTZ '1970-01-01 00:00:00', ts)"
    )
    lagged_df = shift_stream(
        select_valid_readings(readings),
        READING_ORDERING,
        floor(epoch_minutes / READING_INTERVAL_MINUTES),
        shifts,
    )
    return _build_upsert_stream(
        lagged_df.withColumn("lags", array(*shifts)),
        folder,
        LAG_FEATURES_SCHEMA,
        ["reading_id"],
    )


def stream_transitions(steps: DataFrame, folder: str) -> LiveTable:
    """Pair each console RAM step with the next observation. A late step also corrects the preceding transition."""
    leads = {f"next_{name}": Shift(name, 1) for name in ("step", "observation")}
    transitions = shift_stream(
        memory_steps(steps).withColumnRenamed("ram", "observation"),
        STEP_ORDERING,
        None,
        leads,
    )
    return _build_upsert_stream(transitions, folder, TRANSITIONS_SCHEMA, STEP)


def stream_episodes(
    steps: DataFrame, folder: str, cap: int = MAX_EPISODE_STEPS
) -> LiveTable:
    """Maintain the length and total reward of every completed episode.

    Late steps can shift or add episodes but never reduce the episode count, so no deletes are needed.
    """
    rewards = steps.select(*STEP, "reward", "done")
    digest_fn = partial(digests.digest_episodes, cap=cap)
    changes = digest_ranges(
        rewards, STEP_RANGE_BITS, digest_fn, digests.EPISODE_DIGEST_SCHEMA
    )
    table = _open_output_table(changes, folder, EPISODES_SCHEMA, EPISODE)
    digest_table = _open_digest_table(changes, folder, RANGE_KEYS)

    def process_batch(changed: DataFrame, batch: int) -> None:
        summaries = _upsert_and_read_run_digests(digest_table, changed, batch).select(
            *RANGE_KEYS, "changed_in", *digests.RANGE_SUMMARY_COLUMNS
        )
        affected_ranges = materialize(
            digests.find_ranges_to_recompute(summaries, f"changed_in = {batch}", cap)
        )
        affected_digests = _read_digests_since(
            affected_ranges, digest_table, batch
        ).join(affected_ranges.hint("shuffle_hash"), [*RANGE_KEYS, "changed_in"])
        table.merge(batch, digests.assemble_completed_episodes(affected_digests, cap))

    return LiveTable(changes, folder, table, process_batch)


def stream_reward_monitor(
    steps: DataFrame, folder: str, window: int = RECENT_GAMES
) -> LiveTable:
    """Maintain one progress row per run with its game count, rolling mean return and best mean so far.

    A late step can lower the best mean, so each affected run is recomputed from its per-game returns.
    """
    rewards = steps.select(*STEP, "reward", "done")
    changes = digest_ranges(
        rewards, STEP_RANGE_BITS, digests.digest_games, digests.GAME_DIGEST_SCHEMA
    )
    table = _open_output_table(changes, folder, PROGRESS_SCHEMA, RUN, grows=False)
    digest_table = _open_digest_table(changes, folder, RANGE_KEYS)
    aggregations = [
        "max(step) AS last_step",
        "count(game) AS games",
        "max_by(mean_return, game) AS mean_return",
        f"max(if(game >= {window}, mean_return, NULL)) AS best_mean",
    ]

    def process_batch(changed: DataFrame, batch: int) -> None:
        segments = digests.explode_segments(
            _upsert_and_read_run_digests(digest_table, changed, batch)
        )
        segments = materialize(
            segments.selectExpr(*RUN, "last_step AS step", "reward", "done")
        )
        games_and_steps = union_all(
            [
                add_rolling_mean_return(finished_games(segments), window),
                segments.select(*STEP),
            ]
        )
        table.merge(batch, games_and_steps.groupBy(*RUN).agg(*map(expr, aggregations)))

    return LiveTable(changes, folder, table, process_batch)


def stream_stacked_transitions(
    steps: DataFrame, folder: str, depth: int = SCREEN_HISTORY
) -> LiveTable:
    """Maintain transitions between stacks of preprocessed screen frames.

    Frames are max-pooled and downsampled on arrival. Raw frames are retained only next to a gap or at a range boundary.
    A late step shifts all subsequent step blocks, so transitions are recomputed from the start of a game.
    """
    step_columns = [*STEP, "action", "reward", "lives", "done"]
    frame_format = ScreenFrameFormat()
    screens = steps.where(has_bytes(frame_format.column, frame_format.size)).select(
        *step_columns, frame_format.column
    )
    digest_fn = partial(digests.digest_frames, kind=frame_format)
    changes = digest_ranges(
        screens,
        SCREEN_RANGE_BITS,
        digest_fn,
        digests.FRAME_DIGEST_SCHEMA,
        bulky=[frame_format.column],
    )
    table = _open_output_table(changes, folder, STACKED_TRANSITIONS_SCHEMA, STEP)
    digest_table = _open_digest_table(changes, folder, STEP)

    def process_batch(changed: DataFrame, batch: int) -> None:
        run_steps = _upsert_and_read_run_digests(digest_table, changed, batch).select(
            *step_columns, "changed_in"
        )
        affected_steps = materialize(
            digests.find_game_steps_to_recompute(
                run_steps, digest_table.upserted_by(batch)
            )
        )
        required_frames = explode_required_frames(
            aggregate_step_blocks(affected_steps.select(*step_columns))
        ).hint("shuffle_hash")
        frames = _read_digests_since(affected_steps, digest_table, batch).selectExpr(
            *RUN, "step AS seen_at", "pooled", "seen"
        )
        agent_steps = materialize(attach_frames(required_frames, frames, frame_format))
        table.merge(
            batch, build_stacked_transitions(agent_steps, depth), deletes=affected_steps
        )

    return LiveTable(changes, folder, table, process_batch)


def stream_replay_store(
    steps: DataFrame, folder: str, capacity: int = REPLAY_CAPACITY
) -> LiveTable:
    """Maintain a replay buffer of each run's latest ``capacity`` console RAM steps, by step number.

    A late-arriving older step never evicts a newer one.
    """
    stream_df = memory_steps(steps)
    table = _open_output_table(
        stream_df, folder, REPLAY_STORE_SCHEMA, STEP, grows=False
    )

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        stored_keys = table.read(
            batch, among=batch_df.select(*RUN).distinct()
        ).selectExpr(*STEP, "true AS is_stored")
        candidate_keys = materialize(union_all([stored_keys, batch_df.select(*STEP)]))
        oldest_retained = number_rows(
            candidate_keys.select(*STEP), STEP_ORDERING
        ).where(f"position = length - {capacity}")
        cutoffs = materialize(oldest_retained.selectExpr("run_id", "step AS oldest"))
        upserts = batch_df.join(cutoffs, RUN, "left").where(
            "oldest IS NULL OR step >= oldest"
        )
        table.merge(
            batch,
            upserts,
            deletes=candidate_keys.join(cutoffs, RUN).where(
                "is_stored AND step < oldest"
            ),
        )

    return LiveTable(stream_df, folder, table, process_batch)


def _open_output_table(
    stream_df: DataFrame,
    folder: str,
    schema: str,
    key: Sequence[str],
    grows: bool = True,
) -> KeyedTable:
    return KeyedTable(
        stream_df.sparkSession, f"{folder}/table", schema, key, grows=grows
    )


def _build_upsert_stream(
    changes: DataFrame, folder: str, schema: str, key: Sequence[str], grows: bool = True
) -> LiveTable:
    """Build a streaming table that upserts the update-mode output of a stateful operator."""
    table = _open_output_table(changes, folder, schema, key, grows)
    return LiveTable(changes, folder, table, partial(_upsert, table))


def _upsert(table: KeyedTable, changed: DataFrame, batch: int) -> None:
    if table.has(batch):
        # A stateful operator commits state only when its output is consumed, so replayed batches must be evaluated too.
        changed.write.format("noop").mode("append").save()
    table.merge(batch, changed)


def _open_digest_table(
    changes: DataFrame, folder: str, key: Sequence[str]
) -> KeyedTable:
    schema = f"{changes.schema.toDDL()}, changed_in bigint"
    return KeyedTable(
        changes.sparkSession, f"{folder}/digests", schema, key, grows=True
    )


def _upsert_and_read_run_digests(
    table: KeyedTable, changed: DataFrame, batch: int
) -> DataFrame:
    """Upsert the ``changed`` digests and return all digests for the affected runs."""
    _upsert(table, changed.withColumn("changed_in", lit(batch).cast("long")), batch)
    return table.read(batch + 1, among=table.upserted_by(batch).select(*RUN).distinct())


def _read_digests_since(chosen: DataFrame, table: KeyedTable, batch: int) -> DataFrame:
    """Read the digests for the runs in ``chosen``, skipping files older than its earliest ``changed_in`` batch."""
    (earliest_batch,) = chosen.selectExpr(f"coalesce(min(changed_in), {batch})").first()
    return table.read(
        batch + 1, among=chosen.select(*RUN).distinct(), since=earliest_batch
    )
