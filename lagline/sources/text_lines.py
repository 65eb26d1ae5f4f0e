"""Read text files of any size in parallel across file splits, with sort keys that preserve line order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
    when,
)

from lagline.operators.relational import join_statistics, union_all
from lagline.session import default_settings
from lagline.workspace import materialize

# Sort keys for a file's lines: the byte offset of the file split, and a row ID that increases within the task.
LINE_ORDER = ("offset", "place")
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Spark's default open cost adds 4 MB per file, which limits a task to 32 files no matter how small they are.
_OPEN_COST_BYTES = 2**17


def read_lines(spark: SparkSession, roots: Sequence[str], pattern: str) -> DataFrame:
    """Recursively read the files under ``roots`` whose names match the glob ``pattern``, one row per ``line``.

    Each row also has its ``root`` index, the file ``path``, the ``LINE_ORDER`` columns, and ``is_ended``, which is true
    if a line feed follows. Only line feeds terminate lines, and invalid UTF-8 bytes become replacement characters.
    """
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter=pattern, lineSep="\n"
    )
    file_keys = ["root", "path"]
    metadata_columns = [
        "_metadata.file_path AS path",
        "_metadata.file_size AS size",
        "_metadata.file_block_start AS offset",
    ]
    scans = (
        reader.text(root).selectExpr(f"{index} AS root", *metadata_columns, "value")
        for index, root in enumerate(roots)
    )
    small_file_settings = {
        "spark.sql.files.openCostInBytes": str(_OPEN_COST_BYTES),
        # Limit listing parallelism, or Spark launches one task per directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }
    with default_settings(spark, small_file_settings):
        lines = materialize(
            union_all(scans).withColumn("place", monotonically_increasing_id())
        )
    # The reader hides a missing trailing newline and strips the BOM. Detect both from total line length vs. file size.
    sort_key = struct(*LINE_ORDER)
    bom_bytes = len(_BYTE_ORDER_MARK.encode())
    excess_bytes = expr("sum(octet_length(value) + 1) - max(size) AS excess")
    file_stats = lines.groupBy(*file_keys).agg(
        excess_bytes, F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
    )
    is_unterminated = (sort_key == col("last")) & col("excess").isin(1, 1 - bom_bytes)
    bom_prefix = when(
        (sort_key == col("first")) & (col("excess") < 0), _BYTE_ORDER_MARK
    ).otherwise("")
    line = concat(bom_prefix, make_valid_utf8("value")).alias("line")
    return join_statistics(lines, file_stats, file_keys).select(
        *file_keys, *LINE_ORDER, line, (~is_unterminated).alias("is_ended")
    )
