"""Read and write labelled grayscale images as pairs of IDX files.

A split consists of ``<split>-images-idx3-ubyte`` and ``<split>-labels-idx1-ubyte``, or any number of sharded pairs
named ``<split>-<shard>-...``. Each file contains a big-endian magic number, its dimensions, and then unsigned bytes.
"""

import math
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lagline.arrow import iter_rows, to_arrow
from lagline.sources.named_files import resolve_filesystem, write_named_files

IMAGE_MAGIC, LABEL_MAGIC = 2051, 2049
IMAGE_SUFFIX = "-images-idx3-ubyte"
LABEL_SUFFIX = "-labels-idx1-ubyte"
LABEL_HEADER_BYTES = 8
_RANGES_PER_TASK = 16


def write_idx(
    numbered_df: DataFrame, output_dir: str, side: int, images_per_file: int = 4096
) -> int:
    """Write rows of ``split``, ``label`` and binary ``pixels`` as sharded IDX files and return the file count.

    Rows must already be numbered within their split, and are written in ``position`` order.
    """
    stem_sql = f"format_string('%s-%06d', split, position div {images_per_file})"
    count_sql = f"least(length - position, {images_per_file})"

    def build_chunk_sql(suffix: str, header_fields: list, body: str) -> str:
        header_sql = f"unhex(format_string('{'%08x' * len(header_fields)}', {', '.join(map(str, header_fields))}))"
        content_sql = f"if(position % {images_per_file} = 0, concat({header_sql}, {body}), {body})"
        return f"struct({stem_sql} || '{suffix}' AS path, position AS piece, {content_sql} AS content)"

    images_sql = build_chunk_sql(
        IMAGE_SUFFIX, [IMAGE_MAGIC, count_sql, side, side], "pixels"
    )
    labels_sql = build_chunk_sql(
        LABEL_SUFFIX, [LABEL_MAGIC, count_sql], "unhex(hex(label))"
    )
    return write_named_files(
        numbered_df.selectExpr(f"inline(array({images_sql}, {labels_sql}))"), output_dir
    )


def read_idx(
    spark: SparkSession, input_dir: str, side: int, images_per_range: int = 4096
) -> DataFrame:
    """Read IDX files into one row per image: ``split``, ``position``, ``label`` and ``pixels`` scaled to [0, 1].

    ``position`` is the image's index within its split, across all shards. Images have a fixed size, so each task reads
    its ranges directly by byte offset, regardless of file size. Fails on an unpaired file, an invalid magic number or
    file size, or mismatched image and label counts.
    """

    def list_files(suffix: str) -> DataFrame:
        pattern = f"r'([^/]+?)(-[0-9]+)?{suffix}$'"
        return spark.read.load(
            input_dir, "binaryFile", pathGlobFilter=f"*{suffix}"
        ).selectExpr(
            f"regexp_extract(path, {pattern}, 1) AS split",
            f"coalesce(-try_cast(regexp_extract(path, {pattern}, 2) AS bigint), 0) AS shard",
            "path",
            "length",
        )

    def decode_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            shard_name = f"shard {row['shard']} of split {row['split']}"
            item_slice = slice(row["start"], row["start"] + images_per_range)
            n_images, images = _read_items(
                row["path"],
                IMAGE_MAGIC,
                (side, side),
                item_slice,
                f"The image file for {shard_name}",
            )
            n_labels, labels = _read_items(
                row["label_path"],
                LABEL_MAGIC,
                (),
                item_slice,
                f"The label file for {shard_name}",
            )
            if n_images != n_labels:
                raise ValueError(
                    f"There are {n_images} images but {n_labels} labels in {shard_name}"
                )
            if n_images:
                yield pa.record_batch(
                    {
                        "split": pa.repeat(row["split"], len(labels)),
                        "position": row["end"]
                        - n_images
                        + row["start"]
                        + np.arange(len(labels)),
                        "label": labels.ravel().astype(np.int32),
                        "pixels": to_arrow(images / np.float32(255)),
                    }
                )

    image_files = list_files(IMAGE_SUFFIX)
    label_files = list_files(LABEL_SUFFIX)
    join_keys = ["split", "shard"]
    if (
        unpaired := image_files.union(label_files)
        .groupBy(*join_keys)
        .count()
        .where("count != 2")
        .first()
    ):
        raise ValueError(
            f"Shard {unpaired['shard']} of split {unpaired['split']} needs one image and one label file"
        )
    count_sql = f"length - {LABEL_HEADER_BYTES}"
    shard_ends = label_files.selectExpr(
        "*", f"sum({count_sql}) OVER (PARTITION BY split ORDER BY shard) AS end"
    )
    starts_sql = f"explode(sequence(0, greatest({count_sql} - 1, 0), {images_per_range})) AS start"
    ranges = image_files.join(
        shard_ends.selectExpr(*join_keys, "path AS label_path", "end", starts_sql),
        join_keys,
    )
    n_partitions = max(
        label_files.selectExpr(starts_sql).count() // _RANGES_PER_TASK,
        spark.sparkContext.defaultParallelism,
    )
    return ranges.repartition(n_partitions).mapInArrow(
        decode_ranges, "split string, position bigint, label int, pixels array<float>"
    )


def _read_items(
    path: str,
    magic: int,
    item_shape: tuple[int, ...],
    item_slice: slice,
    description: str,
) -> tuple[int, np.ndarray]:
    """Validate an IDX file and return its total item count and one row of bytes per item in ``item_slice``."""
    header = struct.Struct(f">{2 + len(item_shape)}I")
    item_bytes = math.prod(item_shape)
    filesystem, path = resolve_filesystem(path)
    with filesystem.open_input_file(path) as stream:
        raw_header = stream.read(header.size)
        if len(raw_header) < header.size or header.unpack(raw_header)[0] != magic:
            raise ValueError(
                f"{description} does not start with the magic number {magic} and a whole header"
            )
        _, count, *shape = header.unpack(raw_header)
        if (
            tuple(shape) != item_shape
            or stream.size() != header.size + count * item_bytes
        ):
            raise ValueError(
                f"{description} has the wrong size for {count} items of shape {item_shape}"
            )
        start, stop, _ = item_slice.indices(count)
        content = stream.read_at(
            (stop - start) * item_bytes, header.size + start * item_bytes
        )
    return count, np.frombuffer(content, np.uint8).reshape(-1, item_bytes)
