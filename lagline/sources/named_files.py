"""Write files with custom file names, which Spark's built-in writers do not support."""

import posixpath
import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_replace

from lagline.arrow import iter_rows
from lagline.workspace import Storage


def write_named_files(
    chunks_df: DataFrame, output_dir: str, whole_folders: bool = False
) -> int:
    """Write one file per relative ``path``, concatenating ``content`` in ``piece`` order, and return the file count.

    Executors stream each file to a hidden staging path and then move it into place, so readers never see a partial
    file, and task retries and reruns simply overwrite it. With ``whole_folders``, each directory that contains files
    is written by one task and committed as a unit. An existing directory of the same name is not deleted but archived
    under ``_superseded``, which Spark's readers ignore.
    """
    root = Storage(chunks_df.sparkSession, output_dir).make_folder(output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(root)
        files_written = 0
        for commit_unit, rows in groupby(iter_rows(batches), lambda row: row["unit"]):
            final_path = f"{base_path}/{commit_unit}"
            attempt_id = uuid.uuid4().hex
            staging_path = f"{posixpath.dirname(final_path)}/.{attempt_id}"
            for path, chunks in groupby(rows, lambda row: row["path"]):
                if ".." in path.split("/"):
                    raise ValueError(f"{path} leads out of {root}")
                filesystem.create_dir(
                    posixpath.dirname(
                        target := staging_path + path.removeprefix(commit_unit)
                    )
                )
                with filesystem.open_output_stream(
                    target, compression=None, buffer_size=2**20
                ) as stream:
                    for chunk in chunks:
                        stream.write(chunk["content"])
                files_written += 1
            if (
                whole_folders
                and filesystem.get_file_info(final_path).type == fs.FileType.Directory
            ):
                filesystem.create_dir(f"{base_path}/_superseded/{commit_unit}")
                _move(
                    filesystem,
                    final_path,
                    f"{base_path}/_superseded/{commit_unit}/{attempt_id}",
                )
            _move(filesystem, staging_path, final_path)
        yield pa.record_batch({"files": [files_written]})

    keyed_df = chunks_df.withColumn(
        "unit", regexp_replace("path", "/[^/]*$", "") if whole_folders else col("path")
    )
    sorted_df = keyed_df.repartition("unit").sortWithinPartitions(
        "unit", "path", "piece"
    )
    file_counts = sorted_df.select(
        "unit", "path", col("content").cast("binary")
    ).mapInArrow(write_partition, "files bigint")
    return sum(row["files"] for row in file_counts.collect())


def resolve_filesystem(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow filesystem and path."""
    scheme, _, path = qualified_path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")


def _move(filesystem: fs.FileSystem, source: str, target: str) -> None:
    """Move a file or directory. Object stores cannot rename directories, so their files are moved individually."""
    if (
        filesystem.type_name in ("local", "hdfs")
        or filesystem.get_file_info(source).is_file
    ):
        filesystem.move(source, target)
        return
    for file_info in filesystem.get_file_info(fs.FileSelector(source, recursive=True)):
        if file_info.is_file:
            filesystem.move(
                file_info.path, target + file_info.path.removeprefix(source)
            )
