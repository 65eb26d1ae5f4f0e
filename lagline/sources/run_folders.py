"""Read and write settings and logs in experiment folders laid out as ``<experiment>/<run>/<file>``.

The files are represented as a DataFrame of ``run_id``, ``file_name``, ``experiment`` and ``content``.
"""

import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, lit, min_by, struct

from lagline.operators.ordering import Ordering
from lagline.operators.relational import join_statistics, union_all
from lagline.sources.named_files import write_named_files
from lagline.sources.text_lines import LINE_ORDER, read_lines

LOG_FILE = "log.txt"
SETTINGS_FILE = "params.json"
CALLS_FILE = "calls.tsv"
WEIGHTS_FILE = "weights.json"

# Spark SQL type of each setting of a policy-gradient run.
SETTING_TYPES = {
    **dict.fromkeys(["exp_name", "env_name", "logdir"], "string"),
    **dict.fromkeys(
        ["n_iter", "min_timesteps_per_batch", "seed", "n_layers", "size"], "bigint"
    ),
    **dict.fromkeys(["gamma", "learning_rate", "max_path_length"], "double"),
    **dict.fromkeys(
        [
            "reward_to_go",
            "animate",
            "normalize_advantages",
            "nn_baseline",
            "store_rewards",
        ],
        "boolean",
    ),
}
# JSON value types accepted for each setting type, as reported by ``schema_of_variant``.
_JSON_TYPE_PATTERNS = {
    "string": "STRING",
    "bigint": "BIGINT",
    "double": "BIGINT|DECIMAL|DOUBLE",
    "boolean": "BOOLEAN",
}
LOG_LINE_ORDERING = Ordering(("run",), LINE_ORDER, has_copies=False)


class RunFolders(NamedTuple):
    """Discovered ``files`` and newline-terminated log ``lines``. Only settings files have ``content`` populated."""

    files: DataFrame
    lines: DataFrame


def read_run_folders(
    spark: SparkSession, roots: Sequence[str], legends: Sequence[str] | None = None
) -> RunFolders:
    """Recursively read the logs and settings under ``roots``. Logs are read line by line, so they can be any size.

    Run IDs may not be unique, so each file also has its ``folder``, a ``run`` key that is distinct even when the same
    folder is read under two roots, and its root's title as ``legend``.
    """
    if legends is not None and len(legends) != len(roots):
        raise ValueError(f"Got {len(legends)} legend titles for {len(roots)} folders")
    lines = read_lines(spark, roots, f"{{{LOG_FILE},{SETTINGS_FILE}}}").selectExpr(
        "*",
        "substring_index(path, '/', -1) AS file_name",
        "left(path, length(path) - length(file_name) - 1) AS folder",
        "root || ':' || folder AS run",
    )
    settings_lines_sql = f"collect_list(if(file_name = '{SETTINGS_FILE}', struct({', '.join(LINE_ORDER)}, line), NULL))"
    file_contents = lines.groupBy("root", "folder", "run", "file_name").agg(
        expr(rf"array_join(sort_array({settings_lines_sql}).line, '\n') AS content")
    )
    # Spark reports paths as URLs, so decode twice: once for the on-disk folder name, then for the experiment name.
    files = file_contents.withColumn(
        "folder", expr("url_decode(replace(folder, '+', '%2B'))")
    ).select(
        "*",
        expr("reverse(split(folder, '/')) AS parts"),
        get(lit(list(legends or [])).cast("array<string>"), "root").alias("legend"),
    )
    experiment_sql = "coalesce(try_url_decode(replace(parts[1], '+', '%2B')), nullif(parts[1], '%'), '') AS experiment"
    file_columns = [
        "run",
        "folder",
        "try_cast(parts[0] AS bigint) run_id",
        "file_name",
        experiment_sql,
        "content",
        "legend",
    ]
    log_lines = lines.where(f"file_name = '{LOG_FILE}' AND is_ended")
    return RunFolders(
        files.selectExpr(*file_columns), log_lines.select("run", *LINE_ORDER, "line")
    )


def folder_name(text: str) -> str:
    """Build a SQL expression that percent-encodes ``text`` as a safe folder name.

    Spark does not list folders that start with a dot or an underscore, so those leading characters are encoded too.
    An empty name is encoded as a single ``%``.
    """
    encoded_sql = f"replace(replace(coalesce(url_encode(nullif({text}, '')), '%'), '+', '%20'), '*', '%2A')"
    return f"regexp_replace(regexp_replace({encoded_sql}, '^[.]', '%2E'), '^_', '%5F')"


def write_run_folders(
    files: DataFrame, root: str, level_exprs: Sequence[str] = ("experiment",)
) -> int:
    """Write ``files`` under ``root``, with one folder level per entry in ``level_exprs`` and then one folder per run.

    ``level_exprs`` are SQL expressions over ``experiment``. Spark does not list empty files, so empty content is
    written as a blank line. All of a run's files are written to the same folder as its log.
    """
    run_experiment = min_by(
        "experiment", struct(col("file_name") != LOG_FILE, "file_name")
    ).alias("experiment")
    chunks = join_statistics(
        files.drop("experiment"),
        files.groupBy("run_id").agg(run_experiment),
        ["run_id"],
    ).selectExpr(
        f"concat_ws('/', {', '.join(map(folder_name, level_exprs))}, run_id, file_name) AS path",
        "0 AS piece",
        r"coalesce(nullif(content, ''), '\n') AS content",
    )
    return write_named_files(chunks, root)


def write_run_logs(
    lines: DataFrame, root: str, json_files: Mapping[str, DataFrame] | None = None
) -> int:
    """Write one folder per ``run_id``, building ``log.txt`` from rows of ``iteration``, ``header`` and ``log_line``.

    ``run_id`` may be any relative path. ``json_files`` maps additional file names to DataFrames with one row per run,
    whose other columns are serialized as a JSON object with sorted keys. Each run's folder is replaced as a whole.
    """

    def build_chunks(
        df: DataFrame, file_name: str, order_sql: str, content_sql: str
    ) -> DataFrame:
        return df.selectExpr(
            f"run_id || '/{file_name}' AS path",
            f"{order_sql} AS piece",
            rf"{content_sql} || '\n' AS content",
        )

    headers = lines.select("run_id", "header").distinct()
    chunks = [
        build_chunks(headers, LOG_FILE, "-1L", "header"),
        build_chunks(lines.dropna(), LOG_FILE, "iteration", "log_line"),
    ]
    for file_name, df in (json_files or {}).items():
        fields = ", ".join(sorted(df.drop("run_id").columns))
        chunks.append(
            build_chunks(
                df, file_name, "0L", f"to_json(struct({fields}), map('pretty', 'true'))"
            )
        )
    return write_named_files(union_all(chunks), root, whole_folders=True)


def parse_settings(
    content_sql: str, setting_names: Sequence[str] = tuple(SETTING_TYPES)
) -> Column:
    """Parse JSON settings into a struct with a ``valid`` flag and one field per requested setting.

    ``valid`` is true if the text is exactly one JSON object. Settings that are missing or have the wrong type are null.
    ``from_json`` ignores trailing text, so the object is parsed as the first element of an array whose second element
    is a random sentinel. Settings are read as variants to preserve their JSON types. For duplicate keys, the last
    value is used.
    """
    sentinel = f"end_{uuid.uuid4().hex}"
    fields = ", ".join(f"{name}: variant" for name in (*setting_names, sentinel))
    strict_options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    )
    parsed_sql = f"""from_json('[' || {content_sql} || ',{{"{sentinel}":0}}]', 'array<struct<{fields}>>', {strict_options})"""
    is_valid = f"array_size(pair) = 2 AND get(pair, 1).{sentinel} IS NOT NULL"
    typed_fields = [
        f"if(schema_of_variant(it.{name}) RLIKE '^({_JSON_TYPE_PATTERNS[SETTING_TYPES[name]]})', it.{name}::{SETTING_TYPES[name]}, NULL)"
        f" AS {name}"
        for name in setting_names
    ]
    validated_sql = (
        f"transform(array({parsed_sql}), pair -> if({is_valid}, pair[0], NULL))"
    )
    return expr(
        f"transform({validated_sql}, it -> struct(it IS NOT NULL AS valid, {', '.join(typed_fields)}))[0]"
    )
