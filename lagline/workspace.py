"""Storage for intermediate tables and job outputs.

Everything is written to shared storage, so losing an executor never loses data.
"""

import json
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("lagline")

# Thread-local Spark property that holds the directory of the current scratch scope.
_SCRATCH_SCOPE_KEY = "lagline.scratchScope"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Storage:
    """Hadoop FileSystem wrapper for the file operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(base_path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path(pattern)) or []
        ]

    def make_folder(self, path: str) -> str:
        """Create a directory and return its fully qualified URI, which resolves the same way on every node."""
        self._files.mkdirs(self._path(path))
        return self._files.makeQualified(self._path(path)).toString()

    def write_text(self, path: str, text: str) -> None:
        stream = self._files.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def claim(self, path: str) -> Callable[[], None]:
        """Create a directory and return a callback that deletes it, or a no-op if ``path`` already existed."""
        if self.exists(path):
            return lambda: None
        hadoop_path = self._path(self.make_folder(path))
        return lambda: self._files.delete(hadoop_path, True)

    def make_scratch(self, parent_dir: str) -> tuple[str, Callable[[], None]]:
        """Create a subdirectory that is deleted on exit, and return it with a callback to delete it sooner."""
        scratch_dir = self.make_folder(f"{parent_dir}/scratch-{uuid.uuid4().hex}")
        hadoop_path = self._path(scratch_dir)
        self._files.deleteOnExit(hadoop_path)

        def cleanup() -> None:
            self._files.delete(hadoop_path, True)
            self._files.cancelDeleteOnExit(hadoop_path)

        return scratch_dir, cleanup


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = "file://" + tempfile.mkdtemp(prefix="lagline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Create a shared directory, deleted when the enclosing :func:`scratch_scope` (or else the application) exits."""
    if scope_dir := spark.sparkContext.getLocalProperty(_SCRATCH_SCOPE_KEY):
        return Storage(spark, scope_dir).make_folder(f"{scope_dir}/{uuid.uuid4().hex}")
    parent_dir = shared_folder(spark)
    return Storage(spark, parent_dir).make_scratch(parent_dir)[0]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit, so they do not accumulate in a long-running application."""
    sc = spark.sparkContext
    parent_dir = shared_folder(spark)
    outer_dir, (scope_dir, cleanup) = sc.getLocalProperty(_SCRATCH_SCOPE_KEY), Storage(
        spark, parent_dir
    ).make_scratch(parent_dir)
    sc.setLocalProperty(_SCRATCH_SCOPE_KEY, scope_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_SCOPE_KEY, outer_dir)
        cleanup()


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet, overwriting any existing table, and read it back."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    saved_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return saved_df.select(*df.columns) if partition_by else saved_df


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute ``df`` once and truncate its lineage.

    Unlike a checkpoint, the written table supports column pruning and has accurate size statistics, which Spark
    uses to decide whether to broadcast it.
    """
    return save_table(df, f"{scratch_folder(df.sparkSession)}/rows", partition_by)


def releases_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step job so that it runs eagerly and leaves only its result on disk.

    Shuffle files are deleted after each step, and intermediate tables when the job finishes. The
    job's first argument must be a SparkSession or a DataFrame.
    """

    @wraps(job)
    def wrapper(spark_or_df: SparkSession | DataFrame, *args, **kwargs) -> DataFrame:
        spark = (
            spark_or_df.sparkSession
            if isinstance(spark_or_df, DataFrame)
            else spark_or_df
        )
        result_path = f"{scratch_folder(spark)}/rows"
        previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            with scratch_scope(spark):
                return save_table(job(spark_or_df, *args, **kwargs), result_path)
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)

    return wrapper


class JobOutput:
    """The output directory for a job's tables and reports. Defaults to a new directory on shared storage."""

    def __init__(self, spark: SparkSession, output_dir: str | None, job: str):
        self.spark = spark
        self.folder = (
            output_dir or f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex}"
        ).rstrip("/")
        self._job = job
        if not output_dir:
            log.info("%s delivers to %s", job, self.folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def new_path(self, name: str) -> str:
        """Return a unique path for files that must not mix with those of earlier runs."""
        return self.path(f"{name}-{uuid.uuid4().hex[:8]}")

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write an output table and read it back."""
        return save_table(df, self.path(name), partition_by)

    def has(self, name: str) -> bool:
        """Whether an earlier run delivered this table completely."""
        return Storage(self.spark, self.folder).exists(self.path(f"{name}/_SUCCESS"))

    def load(self, name: str) -> DataFrame | None:
        """A table that an earlier run delivered here, or None unless it is complete."""
        return self.spark.read.parquet(self.path(name)) if self.has(name) else None

    def report(self, name: str, **metrics) -> None:
        """Log ``metrics`` and write them to ``<name>.json``."""
        metrics_json = json.dumps(metrics, sort_keys=True)
        log.info("%s %s: %s", self._job, name, metrics_json)
        Storage(self.spark, self.folder).write_text(
            self.path(f"{name}.json"), metrics_json + "\n"
        )

    def set_aside(self, name: str, rejected_df: DataFrame) -> int:
        """Write rejected rows to a quarantine table, then report and return their count."""
        row_count = self.save(name, rejected_df).count()
        self.report(name, rows=row_count)
        return row_count
