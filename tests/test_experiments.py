import math
import re
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import count_distinct

from lagline.arrow import create_local_dataframe
from lagline.operators.logs import LOG_COLUMNS, parse_logs
from lagline.plans import experiments
from lagline.sources.run_folders import write_run_folders
from lagline.sources.tables import read_table
from lagline.sources.text_lines import read_lines
from tests.support import (
    assert_rows_equal,
    query_reference_rows,
    collect_rows,
    group_sorted_rows,
    read_table_rows,
)


def load_run_files(data_dir: str, file_name: str) -> list[dict]:
    return [
        row
        for row in read_table_rows(data_dir, "run_files")
        if row["file_name"] == file_name
    ]


def parse_complete_lines(content: str | None) -> list[list[str]]:
    lines = [line.removesuffix("\r") for line in (content or "").split("\n")[:-1]]
    return [line.split("\t") for line in lines if line]


def number(field: str, kind: str):
    field = field.strip("[] ")
    if kind == "bigint":
        return int(field) if field.isdigit() and int(field) < 2**63 else None
    return (
        float(field)
        if re.fullmatch(r"[-+.\deE]+", field) and math.isfinite(float(field))
        else None
    )


@pytest.fixture(scope="module")
def log_lines(tables):
    exp_names = {
        row["run_id"]: row["exp_name"]
        for row in query_reference_rows(tables, "run_params_table")
    }
    rows = []
    for experiment, logs in group_sorted_rows(
        load_run_files(tables, "log.txt"), "experiment", "run_id"
    ).items():
        for unit, log in enumerate(logs):
            condition = (
                experiment
                if exp_names.get(log["run_id"]) is None
                else exp_names[log["run_id"]]
            )
            run = {
                "run_id": log["run_id"],
                "experiment": experiment,
                "unit": unit,
                "condition_name": condition,
            }
            lines = parse_complete_lines(log["content"])
            for line_no, line in enumerate(lines[1:], start=1):
                fields = dict(reversed(list(zip(lines[0], line))))
                values = {
                    name: number(fields.get(header, ""), kind)
                    for header, (name, kind) in LOG_COLUMNS.items()
                }
                rows.append({**run, "line_no": line_no, **values})
    return rows


def test_scan_discovers_and_parses_all_logs(spark, tables, log_lines, tmp_path):
    write_run_folders(
        read_table(spark, tables, "run_files"), f"{tmp_path}/root/deep/data"
    )
    assert_rows_equal(
        experiments.experiment_log_scan(spark, f"{tmp_path}/root", f"{tmp_path}/out"),
        log_lines,
    )
    validity_by_run = {
        row["run_id"]: row["valid"]
        for row in query_reference_rows(tables, "run_params_table")
    }
    run_ids = [log["run_id"] for log in load_run_files(tables, "log.txt")]
    problems_df = spark.read.parquet(f"{tmp_path}/out/settings_problems").select(
        "run_id", "problem"
    )
    assert dict(problems_df.collect()) == {
        run_id: "broken" if run_id in validity_by_run else "missing"
        for run_id in run_ids
        if not validity_by_run.get(run_id)
    }


def test_log_split_across_partitions_matches_whole_file_parse(spark, tmp_path):
    """Use synthetic logs to cover edge cases: mixed line endings, blank lines, BOMs and other special characters."""
    body = "".join(
        f"{i}\té\r{i}\t[{i / 8}]" + ["\n", "\r\n", "\n\r\n\n"][i % 3]
        for i in range(3000)
    )
    header = "Iteration\tNote\tLoss\n"
    texts = [
        f"\n{header}{body}3000\tcut",
        header + body,
        f"\ufeff{header}{body}",
        f"\ufeff{header}1\t\t2\n3",
        "\n",
    ]
    for run_id, text in enumerate(texts):
        (tmp_path / f"a b+c%25/{run_id}").mkdir(parents=True)
        (tmp_path / f"a b+c%25/{run_id}/log.txt").write_bytes(text.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", 9001)
    try:
        split_counts = (
            read_lines(spark, [str(tmp_path)], "log.txt")
            .groupBy("path")
            .agg(count_distinct("offset"))
            .collect()
        )
        actual = collect_rows(
            experiments.experiment_log_scan(spark, str(tmp_path)).drop(
                "unit", "condition_name"
            )
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    whole_files = [
        {"run_id": run_id, "experiment": "a b+c%", "content": text}
        for run_id, text in enumerate(texts)
    ]
    assert max(count for _, count in split_counts) > 5 and len(actual) == 9001
    assert_rows_equal(
        parse_logs(
            create_local_dataframe(
                spark, whole_files, "run_id bigint, experiment string, content string"
            )
        ),
        actual,
    )


def test_learning_curve_means_and_bootstrap_intervals(spark, tables, log_lines):
    points = defaultdict(dict)
    for line in log_lines:
        if None not in (line["iteration"], line["average_return"]):
            points[line["condition_name"], line["iteration"]][line["run_id"]] = line[
                "average_return"
            ]
    actual = collect_rows(experiments.learning_curves(spark, tables))
    assert len(actual) == len(points)
    rng = np.random.default_rng(1)
    for row in actual:
        values = list(points[row["condition_name"], row["iteration"]].values())
        assert (row["runs"], row["mean_return"]) == (
            len(values),
            pytest.approx(np.mean(values)),
        )
        bounds = np.percentile(
            rng.choice(values, (10_000, len(values))).mean(axis=1), [10, 22, 78, 90]
        )
        assert bounds[0] - 1e-9 <= row["band_low"] <= bounds[1] + 1e-9
        assert bounds[2] - 1e-9 <= row["band_high"] <= bounds[3] + 1e-9


def test_computes_one_curve_per_diagnostic_metric(spark, tables, log_lines):
    points = defaultdict(dict)
    for line, metric in product(log_lines, experiments.DIAGNOSTIC_METRICS):
        if None not in (line["iteration"], value := line[LOG_COLUMNS[metric][0]]):
            points[line["condition_name"], line["iteration"], metric][
                line["run_id"]
            ] = value
    expected = [
        dict(
            zip(["condition_name", "iteration", "metric"], key),
            runs=len(runs),
            mean=np.mean(list(runs.values())),
        )
        for key, runs in points.items()
    ]
    assert_rows_equal(
        experiments.run_metric_curves(spark, tables).drop("band_low", "band_high"),
        expected,
    )


def test_comparison_labels_directories_with_legend_titles(spark, tmp_path):
    for root, seed, value in [("old", 1, 10), ("old", 11, 20), ("new", 1, 50)]:
        (tmp_path / root / str(seed)).mkdir(parents=True)
        (tmp_path / root / str(seed) / "log.txt").write_text(
            f"Iteration\tLoss\tEpLenMean\n0\t[{value}]\t7\n"
        )
    roots = [f"{tmp_path}/old", f"{tmp_path}/new"]
    curves_df = experiments.compare_experiments(
        spark, roots, ["Before", "After"], ["Loss", "EpLenMean"]
    )
    assert sorted(
        map(tuple, curves_df.select("legend", "metric", "runs", "mean_value").collect())
    ) == [
        ("After", "EpLenMean", 1, 7),
        ("After", "Loss", 1, 50),
        ("Before", "EpLenMean", 2, 7),
        ("Before", "Loss", 2, 15),
    ]
    with pytest.raises(ValueError, match="1 legend titles for 2 folders"):
        experiments.compare_experiments(spark, roots, ["Before"])


def test_metric_calls_are_written_to_log_files(spark, tables, tmp_path):
    actual_df = experiments.metrics_log_write(spark, tables, str(tmp_path))
    expected = []
    for file in load_run_files(tables, "calls.tsv"):
        calls = defaultdict(list)
        for fields in parse_complete_lines(file["content"]):
            if len(fields) == 3 and fields[0].isdigit():
                calls[int(fields[0])].append(fields[1:])
        if not calls:
            continue
        columns = list(dict(calls[min(calls)]))
        lines = ["\t".join(columns)]
        for iteration, iteration_calls in sorted(calls.items()):
            known_calls = [call for call in iteration_calls if call[0] in columns]
            accepted = dict(reversed(known_calls))
            lines.append("\t".join(accepted.get(key, "") for key in columns))
            rejected = {
                "new_keys": len(iteration_calls) - len(known_calls),
                "repeated_keys": len(known_calls) - len(accepted),
            }
            expected.append(
                {
                    "run_id": file["run_id"],
                    "iteration": iteration,
                    "header": lines[0],
                    "log_line": lines[-1],
                    **rejected,
                }
            )
        assert (tmp_path / f"runs/{file['run_id']}/log.txt").read_text() == "\n".join(
            lines
        ) + "\n"
    assert_rows_equal(actual_df, expected)
    rejected_counts_df = (
        spark.read.parquet(f"{tmp_path}/rejected_calls").groupBy("reason").sum("calls")
    )
    assert all(
        calls == sum(row[f"{reason}s"] for row in expected)
        for reason, calls in rejected_counts_df.collect()
    )


def test_confidence_intervals_are_independent_of_root_path(spark, tmp_path):
    def run_comparison(root: str):
        for run_id in range(12):
            (run_dir := tmp_path / root / "trial" / str(run_id)).mkdir(parents=True)
            (run_dir / "log.txt").write_text(
                f"Iteration\tAverageReturn\n0\t{1.7**run_id}\n"
            )
        return experiments.compare_experiments(spark, str(tmp_path / root), ["trial"])

    assert_rows_equal(run_comparison("here"), collect_rows(run_comparison("there")))
