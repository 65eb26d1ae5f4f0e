"""Small input tables covering edge cases. All data, including the malformed files, is synthetic."""

import json
from datetime import date, datetime, timedelta
from itertools import pairwise
from math import inf, nan
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from lagline.operators.logs import LOG_COLUMNS
from lagline.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
    "array<int>": pa.list_(pa.int32()),
}
FLAG_VALUES = ["True", "False", "False", "true", " True", "", None]


def write_table(output_dir: Path, name: str, rows: list[tuple]) -> None:
    schema = pa.schema(
        (column, ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(","))
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table, output_dir / f"{name}.parquet")


def write_edge_case_tables(output_dir: Path) -> str:
    rng = Random(7)
    log_generators = {
        "meter_readings": _generate_readings,
        "policy_steps": _generate_policy_steps,
        "game_steps": _generate_game_steps,
        "expert_steps": _generate_expert_steps,
    }
    other_generators = {
        "run_files": _generate_run_files,
        "digit_images": _generate_digit_images,
        "model_weights": _generate_model_weights,
    }
    tables = _generate_retail_tables(rng) | {
        name: list(generate(rng))
        for name, generate in (log_generators | other_generators).items()
    }
    for name, rows in tables.items():
        if name in log_generators:
            rows += rng.sample(rows, len(rows) // 20) + [rows[10]] * (len(rows) // 10)
        rng.shuffle(rows)
        write_table(output_dir, name, rows)
    return str(output_dir)


def _maybe_inject_edge_case(rng: Random, value, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.04 else value


def _generate_vector(rng: Random, size: int, nullable: bool = True):
    values = [rng.randint(-64, 64) / 64 for _ in range(size)]
    invalid_vectors = [
        values[:-1] + [invalid_value] for invalid_value in (nan, inf, -inf, None)
    ]
    return _maybe_inject_edge_case(
        rng,
        values,
        *invalid_vectors,
        values[:-1],
        values + [1.0],
        None if nullable else [],
        [],
    )


def _generate_retail_tables(rng: Random) -> dict[str, list[tuple]]:
    days = [date(2015, 8, 1) + timedelta(offset) for offset in range(750)]
    summer_days = [day for day in days if 6 <= day.month <= 9]
    day_store_pairs = [
        (
            rng.choice(summer_days if rng.random() < 0.9 else days),
            rng.choice([1, 1, 1, 2, 3, 9]),
        )
        for _ in range(3000)
    ]
    sales = [
        (
            day,
            store,
            rng.randrange(300 if store == 1 else 12),
            _maybe_inject_edge_case(
                rng, rng.randrange(24) / 4, None, nan, inf, -3.0, 1e6
            ),
        )
        for day, store in day_store_pairs
    ]
    sales += [(date(2016, 8, 5), 4, 1, 2.0), (date(2017, 7, 1), 5, 1, 3.0)]
    sales += [(date(2017, 6, 1 + item), 6, item % 4, 2.5) for item in range(12)]
    requests = [
        (
            date(2017, 8, 21) + timedelta(rng.randrange(16)),
            rng.randrange(1, 10),
            rng.randrange(320),
        )
        for _ in range(400)
    ]
    families = [
        "BREAD",
        "bread",
        "BREAD ",
        "",
        "CAFÉ",
        'SOAP, "BAR"',
        "TWO\nLINES",
        "\\",
        "\U0001f34e",
        "Ａ",
        None,
    ]
    return {
        "daily_sales": [
            (row_id, *sale, rng.choice(FLAG_VALUES))
            for row_id, sale in enumerate(sales)
        ],
        "forecast_requests": [
            (row_id, *request, rng.choice(FLAG_VALUES))
            for row_id, request in enumerate(requests)
        ],
        "catalog_items": [
            (
                item,
                rng.choice(families),
                rng.choice([7, None]),
                rng.choice([0, 1, 1, 2, None]),
            )
            for item in range(5, 310)
        ],
        "store_sites": [
            (1, "Ayo", "North", "A", 3),
            (2, " ayo", None, "B", None),
            (3, "Égo, Alto", "North", None, 1),
        ],
        "holiday_events": [
            (
                rng.choice(summer_days[-40:] + [date(2017, 8, 24)] * 4),
                "town",
                "Fair",
                flag,
            )
            for flag in FLAG_VALUES * 5
        ],
    }


def _generate_readings(rng: Random):
    lengths = [1500, 320, 160, 110, 90, 80, 54, 22, 9, 8, 3, 1]
    reading_ids = iter(rng.sample(range(10_000), sum(lengths)))
    for meter_id, length in enumerate(lengths):
        # The series cross the daylight saving gap, an hour that does not exist in the session time zone.
        timestamp = datetime(2016, 3, 13, 1)
        for _ in range(length):
            timestamp += timedelta(
                seconds=_maybe_inject_edge_case(
                    rng, rng.choice([0, 30, 600]), 2_000_000
                )
            )
            energy = (
                0.1
                if meter_id == 2
                else _maybe_inject_edge_case(
                    rng, rng.uniform(20, 400), None, nan, inf, -5.0
                )
            )
            temperature = (
                4.25
                if meter_id == 3
                else _maybe_inject_edge_case(rng, rng.uniform(-5, 25), None, nan)
            )
            yield next(reading_ids), meter_id, timestamp, energy, temperature


def _generate_policy_steps(rng: Random):
    run_configs = [
        (6000, 0.03),
        (1500, 0.002),
        (1250, 0.0),
        (1100, 0.9),
        (300, 0.02),
        (200, 0.0),
        (40, 0.0),
        (1, 1.0),
        (30, 0.2),
    ]
    for run_id, (length, done_prob) in enumerate(run_configs):
        step = rng.choice([-50, 0, 10**12])
        for _ in range(length):
            step += _maybe_inject_edge_case(rng, 1, 2, 100_000)
            is_discrete = run_id % 2 == 0 or rng.random() < 0.1
            action = (
                _maybe_inject_edge_case(rng, rng.randrange(2), 2, -1)
                if is_discrete
                else None
            )
            observation = None if run_id == 8 else _generate_vector(rng, 4)
            reward = 1.0 if run_id == 2 else rng.randint(-4, 8) / 4
            timestamp = datetime(2018, 2, 6) + timedelta(seconds=rng.randrange(80_000))
            yield run_id, step, timestamp, "Toy-v0", observation, action, _generate_vector(
                rng, 2
            ), reward, rng.random() < done_prob


def _generate_game_steps(rng: Random):
    run_configs = [
        (1500, 0.1, 999_500),
        (300, 0.02, 4_999_900),
        (120, 0.0, -20),
        (33, 0.1, 0),
        (1, 1.0, 5),
        (110, 0.06, 0),
        (9, 0.0, 7),
    ]
    for run_id, (length, done_prob, step) in enumerate(run_configs):
        lives = 3
        for _ in range(length):
            step += _maybe_inject_edge_case(rng, 1, 3)
            frame_size = 100_800 if run_id >= 5 else 128
            frame = (
                bytes([137]) * frame_size
                if run_id == 6
                else _maybe_inject_edge_case(
                    rng,
                    rng.randbytes(frame_size),
                    None,
                    b"",
                    rng.randbytes(frame_size - 1),
                )
            )
            lives = max(lives - (rng.random() < 0.12), 0)
            done = rng.random() < done_prob
            timestamp = datetime(2018, 2, 6) + timedelta(seconds=rng.randrange(80_000))
            frames = (None, frame) if run_id >= 5 else (frame, None)
            action = _maybe_inject_edge_case(rng, rng.randrange(6), 6, -1)
            reward = rng.choice([0.0, 0.0, 1.0, -1.0, 7.0])
            yield run_id, step, timestamp, *frames, action, reward, _maybe_inject_edge_case(
                rng, lives, None
            ), done
            lives = rng.choice([1, 3, 5]) if done else lives


def _generate_expert_steps(rng: Random):
    rollout_configs = [
        ("strider", 1030),
        ("biped", 30),
        ("strider", 150),
        ("Strider", 5),
        ("biped", 20),
        ("a/b é", 4),
        ("", 1),
    ]
    for rollout_id, (task, length) in enumerate(rollout_configs):
        dims = (376, 17) if task == "biped" else (17, 6)
        for step in range(length):
            observation = [0.1, float(step > 700)] + _generate_vector(
                rng, dims[0] - 2, nullable=False
            )
            yield rollout_id, step, task, observation if task else [], _generate_vector(
                rng, dims[1]
            ), rng.randrange(40) / 8


def _generate_run_files(rng: Random):
    edge_case_params = [
        None,
        "",
        '{"gamma": 0.5',
        '[{"gamma": 0.5}]',
        '{"gamma": 0.5} x',
        '{"gamma": NaN}',
        "{'gamma': 0.5}",
        '{"exp_name": 3, "gamma": "0.5", "seed": 1.0, "size": 1e2, "n_iter": true, "animate": 1, "Logdir": "x"}',
        '{"exp_name": "old", "exp_name": " gr\\u00f6\\n", "seed": -4, "size": 99999999999999999999, "gamma": 1}',
        '{"logdir": {"exp_name": "inner"}, "n_layers": 2, "n_layers": null}',
        " {\r\n} ",
    ]
    for run_id, gamma in enumerate([0.99, 0, 0.001, 1.5, "0.5"]):
        yield run_id, "params.json", "live", json.dumps(
            {"exp_name": "live", "gamma": gamma}, indent=1
        )
    edge_case_cells = [
        "",
        "nan",
        "inf",
        "1e999",
        " 2.5 ",
        "1e2",
        "-3",
        "0x1f",
        "1d",
        ".5",
        "[7]",
        "99999999999999999999",
    ]
    for run_id in range(100, 130):
        experiment = ["plain", "plain", "Plain", "größe 1+1", "_a/b:c*%41", "..", ""][
            run_id % 7
        ]
        if run_id < 128:
            params_json = (
                edge_case_params[run_id - 100]
                if run_id - 100 < len(edge_case_params)
                else json.dumps({"exp_name": "AB"[run_id % 2]})
            )
            yield run_id, "params.json", experiment, params_json
        headers = rng.sample(list(LOG_COLUMNS), rng.choice([10, 11, 11])) + rng.choice(
            [[], ["AverageReturn", "time"]]
        )
        lines = ["\t".join(headers)]
        for iteration in [0, 1, 2, 2, 3, 4]:
            cells = [
                (
                    str(iteration)
                    if name == "Iteration"
                    else _maybe_inject_edge_case(
                        rng, str(rng.randrange(90)), *edge_case_cells
                    )
                )
                for name in headers
            ]
            lines += ["\t".join(cells)] + _maybe_inject_edge_case(
                rng, [], [""], [" "], ["1\t2"]
            )
        newline = rng.choice(["\n", "\r\n"])
        log_text = (
            rng.choice(["", newline])
            + newline.join(lines)
            + rng.choice([newline, newline, ""])
        )
        yield run_id, "log.txt", experiment, {120: None, 121: "", 122: lines[0]}.get(
            run_id, log_text
        )
    calls_tsv = (
        "1\tb\tx\n0\tb\t2\n0\ta\t[1]\r\n00\ta\t9\nstray\n1\tA\t3\n1\tA\t4\n"
        "-2\ta\t1\n2\ta\t\n3\ta\t1\t2\n10\tc\t5\n11\ta\t1"
    )
    for run_id, content in enumerate([calls_tsv, None, "", "5\t\t\n"], start=200):
        yield run_id, "calls.tsv", "plain", content


def _generate_digit_images(rng: Random):
    duplicate_image = rng.randbytes(784)
    edge_case_images = [
        None,
        b"",
        rng.randbytes(783),
        bytes(784),
        duplicate_image,
        duplicate_image,
        duplicate_image,
    ]
    for index in range(150):
        pixels = (
            edge_case_images[index // 10]
            if index % 10 == 3 and index < 70
            else rng.randbytes(784)
        )
        split = rng.choice(["train"] * 6 + ["test"] * 3 + ["Train"])
        yield index**3, split, _maybe_inject_edge_case(
            rng, rng.randrange(10), None, 10, -1
        ), pixels


def _generate_model_weights(rng: Random):
    def build_dense_shapes(*layer_sizes):
        return {
            f"w{layer}": shape
            for layer, shape in enumerate(pairwise(layer_sizes), start=1)
        }

    model_shapes = {
        "energy_mlp": build_dense_shapes(87, 30, 30, 20, 1),
        "policy_discrete": build_dense_shapes(4, 32, 2),
        "policy_gaussian": build_dense_shapes(4, 32, 2) | {"scale": (1,)},
        "value_baseline": build_dense_shapes(4, 32, 1),
        "q_ram": build_dense_shapes(128, 128, 64, 32, 6),
        "clone_strider": build_dense_shapes(17, 50, 50, 6),
        "energy_rnn": build_dense_shapes(1, 150, 1) | {"u1": (150, 150)},
        "digit_cnn": {
            "w1": (5, 5, 1, 4),
            "w2": (5, 5, 4, 12),
            "w3": (4, 4, 12, 26),
            "w4": (26, 10),
        },
        "digit_coder": {
            "w1": (3, 3, 1, 10),
            "w2": (3, 3, 10, 10),
            "w3": (3, 3, 10, 10),
            "c1": (1,),
            "c2": (10,),
            "c3": (10,),
        },
    }
    np_rng = np.random.default_rng(rng.randrange(100))
    for model, shapes in model_shapes.items():
        bias_shapes = {
            f"b{name[1:]}": shape[-1:]
            for name, shape in shapes.items()
            if name.startswith("w")
        }
        for step in (90, 500, 1000):
            for name, shape in (shapes | bias_shapes).items():
                values = np_rng.normal(
                    0, 0.1 if len(shape) == 1 else np.prod(shape[:-1]) ** -0.5, shape
                )
                yield model, step, name, list(shape), (
                    [-0.6] if name == "scale" else values.ravel().tolist()
                )
