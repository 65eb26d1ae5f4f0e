"""Parquet tables that streaming jobs write from ``foreachBatch``.

Each micro-batch writes a numbered directory followed by a commit marker, and never modifies earlier ones. A batch
replayed after a failure is skipped if already committed and rewritten otherwise, giving exactly-once semantics.

Superseded versions are deleted by the run that wrote them. The few left behind by a stopped run are never read again.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lagline.arrow import create_local_dataframe
from lagline.operators.relational import union_all
from lagline.workspace import Storage

COMMIT_MARKER = "_COMMITTED"


class _BatchStore:
    """A store of ``batch=<n>`` partitions. Only committed partitions are ever read."""

    def __init__(self, spark: SparkSession, base_path: str, schema: StructType):
        self._spark = spark
        self._folder = base_path
        self._storage = Storage(spark, base_path)
        self._schema = StructType(list(schema)).add("batch", "long")
        self._removers: dict[int, Callable[[], None]] = {}

    def committed(self, before: float = math.inf) -> list[int]:
        marker_paths = self._storage.glob(f"{self._folder}/batch=*/{COMMIT_MARKER}")
        batch_ids = (
            int(path.split("/")[-2].removeprefix("batch=")) for path in marker_paths
        )
        return sorted(batch_id for batch_id in batch_ids if batch_id < before)

    def has(self, batch_id: int) -> bool:
        return self._storage.exists(f"{self._folder}/batch={batch_id}/{COMMIT_MARKER}")

    def write(self, batch_id: int, df: DataFrame) -> None:
        if not self.has(batch_id):
            self._removers[batch_id] = self._storage.claim(
                f"{self._folder}/batch={batch_id}"
            )
            df.write.mode("overwrite").parquet(f"{self._folder}/batch={batch_id}")
            self._storage.write_text(
                f"{self._folder}/batch={batch_id}/{COMMIT_MARKER}", ""
            )

    def expire(self, before: int, keep: Sequence[int] = ()) -> None:
        """Delete partitions this instance created for batches earlier than ``before``, except those in ``keep``."""
        for batch_id in [
            batch_id
            for batch_id in self._removers
            if batch_id < before and batch_id not in keep
        ]:
            self._removers.pop(batch_id)()

    def read(self, batch_ids: Sequence[int]) -> DataFrame:
        if not batch_ids:
            return create_local_dataframe(self._spark, [], self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self._folder)
        return reader.parquet(
            *[f"{self._folder}/batch={batch_id}" for batch_id in batch_ids]
        )


class KeyedTable:
    """A merge-on-read table. Each micro-batch writes only its changes, and reads return the latest row per key.

    Every ``compact_every`` batches, changes are compacted into a snapshot without the superseded rows, and files
    superseded by the previous snapshot are deleted. Full compaction would repeatedly rewrite a table that only
    ``grows``, so its snapshots are merged in power-of-two tiers instead: each row is rewritten a logarithmic number
    of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        schema: str,
        key: Sequence[str],
        compact_every: int = 32,
        grows: bool = False,
    ):
        self._key = key
        self._columns = StructType.fromDDL(schema).names
        self._compact_every = compact_every
        self._grows = grows
        storage_schema = StructType.fromDDL(f"{schema}, _deleted boolean")
        self._changes = _BatchStore(spark, f"{base_path}/changes", storage_schema)
        self._snapshots = _BatchStore(spark, f"{base_path}/snapshots", storage_schema)

    def has(self, batch_id: int) -> bool:
        return self._changes.has(batch_id)

    def merge(
        self, batch_id: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``deletes``, then insert or replace the rows in ``upserts``."""
        change_dfs = [upserts.selectExpr(*self._columns, "false AS _deleted")]
        if deletes is not None:
            change_dfs.append(deletes.selectExpr(*self._key, "true AS _deleted"))
        self._changes.write(batch_id, union_all(change_dfs))
        if (batch_id + 1) % self._compact_every == 0:
            base_id = self._base_of(batch_id)
            previous_id = batch_id - self._compact_every
            merged_df = self._latest_versions(
                self._versions(batch_id + 1, after=base_id)
            )
            self._snapshots.write(
                batch_id, merged_df if base_id >= 0 else merged_df.where("NOT _deleted")
            )
            self._changes.expire(previous_id + 1)
            self._snapshots.expire(previous_id, keep=self._chain(previous_id))

    def upserted_by(self, batch_id: int) -> DataFrame:
        return (
            self._changes.read([batch_id]).where("NOT _deleted").select(*self._columns)
        )

    def read(
        self, before: float = math.inf, among: DataFrame | None = None, since: int = 0
    ) -> DataFrame:
        """Read the table as it was ``before`` a recent batch (default: latest), optionally only keys in ``among``.

        Rows that have not changed ``since`` a given batch may be omitted.
        """
        versions_df = self._versions(before, after=since - 1)
        if among is not None:
            versions_df = versions_df.join(among, among.columns, "left_semi")
        return self._latest_versions(versions_df).where("NOT _deleted").drop("_deleted")

    def _base_of(self, snapshot_id: int) -> int:
        """Return the ID of the base snapshot that this one builds on, or -1 for a full snapshot."""
        ordinal = (snapshot_id + 1) // self._compact_every
        return (
            snapshot_id - self._compact_every * (ordinal & -ordinal)
            if self._grows
            else -1
        )

    def _chain(self, snapshot_id: int) -> list[int]:
        return (
            [snapshot_id, *self._chain(self._base_of(snapshot_id))]
            if snapshot_id >= 0
            else []
        )

    def _versions(self, before: float, after: int = -1) -> DataFrame:
        latest_snapshot_id = max(self._snapshots.committed(before), default=-1)
        changes_df = self._changes.read(
            [
                batch_id
                for batch_id in self._changes.committed(before)
                if batch_id > max(latest_snapshot_id, after)
            ]
        )
        snapshot_ids = [
            snapshot_id
            for snapshot_id in self._chain(latest_snapshot_id)
            if snapshot_id > after
        ]
        return (
            changes_df.union(self._snapshots.read(snapshot_ids))
            if snapshot_ids
            else changes_df
        )

    def _latest_versions(self, df: DataFrame) -> DataFrame:
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(self._key)} ORDER BY batch DESC, _deleted) AS _age"
        return (
            df.selectExpr("*", rank_expr)
            .where("_age = 1")
            .select(*self._columns, "_deleted")
        )
