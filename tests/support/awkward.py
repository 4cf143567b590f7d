"""Small edge-case tables: missing values, ties, duplicates, skewed keys, date gaps and boundary values.

All data, including the malformed JSON, is synthetic.
"""

from __future__ import annotations

import json
import math
import random
from collections.abc import Callable
from datetime import datetime, timedelta
from decimal import Decimal

from modelvane.plans.catch_model import CONTINUOUS_COLS

MISSING_VALUES = [None, math.nan, math.inf, -math.inf]
STADIUMS = (
    ["North Park"] * 6
    + ["South Yard"] * 3
    + ["north park", "North Park ", "Peña", "Pen\u0303a", "", None]
)
POSITIONS = ["CF"] * 4 + ["LF"] * 3 + ["SS", "SS", "cf", "", None]
MODELS = ["glove_v1"] * 5 + ["glove_v2"] * 4 + ["Glove_v1", "\U0001f9e4", "\uff47love"]
SENSORS = [7] * 4 + [8, 9, 10, -3, 2**62, None]
CLASS_SCORES = [
    None,
    [],
    [None],
    [0.2, 0.8],
    [0.2] * 5,
    [0.1] * 6,
    [1.0, 0.0, 0.0, 0.0, 0.0],
]
CLASS_SCORES += [
    [0.1, 0.3, 0.5, 0.1, last] for last in (0.0, 0.05, 0.3, None, math.nan, 1.5)
]
TIMES_OF_DAY = [
    timedelta(0),
    timedelta(hours=1),
    timedelta(hours=2, microseconds=1),
    timedelta(1, microseconds=-1),
]

# Non-contiguous dates spanning the rollout, the last load and a month boundary, plus dates around the Unix epoch.
LOG_DAYS = [datetime(2025, 5, day) for day in (20, 26, 27, 28, 29, 31)]
LOG_DAYS += [datetime(2025, 6, day) for day in (1, 4, 5, 6)]
RARE_DAYS = [datetime(1969, 12, 31), datetime(1970, 1, 1)]
BASELINE_DAYS = [datetime(2025, 4, day) for day in (21, 22, 23, 25, 26)]

CONSTANT_VALUES = {
    "launch_speed": 88.1,
    "hang_time": None,
    "spray_angle": math.nan,
    "actual_caught": None,
    "stadium": None,
}
EXTREME_VALUES = {
    "hit_distance": [1e15, -1e12],
    "predicted_caught": [2**31 - 1, -(2**31)],
    "event_timestamp": [datetime(1899, 12, 31, 23), datetime(2100, 3, 1)],
    "stadium": ["it's", "a\\b", "x" * 5_000, ":all", "null", "${a}", "\0"],
}


def generate_edge_case_tables(
    seed: int = 1, size: int = 1_200
) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    log = _make_log(rng, size)
    return {
        "inference_log": log,
        "baseline_log": [_make_baseline_play(rng, index) for index in range(size // 3)],
        "label_updates": _make_label_updates(rng, log),
        "landing_lines": _make_landing_lines(rng, log),
        "trajectory_log": _make_trajectories(rng, size // 3),
        "sensor_calibrations": [
            _make_calibration(rng, calibration_id)
            for calibration_id in rng.sample(range(999), size // 20)
        ],
        "monitor_specs": _make_monitor_specs(),
        "alert_rules": _make_alert_rules(),
        "column_rules": _make_column_rules(),
        "lineitem": [_make_line_item(rng) for _ in range(size // 4)],
    }


def generate_degenerate_tables() -> dict[str, dict[str, list[dict]]]:
    """Return named variants of the edge-case tables with missing, constant or extreme data."""
    rng = random.Random(5)

    def make_variant(
        seed: int, size: int, get_overrides: Callable[[dict], dict]
    ) -> dict[str, list[dict]]:
        tables = generate_edge_case_tables(seed, size)
        return tables | {
            name: [row | get_overrides(row) for row in tables[name]]
            for name in ("inference_log", "baseline_log")
        }

    def sample_extreme_values(_: dict) -> dict:
        outliers = {
            name: rng.choice(values)
            for name, values in EXTREME_VALUES.items()
            if rng.random() < 0.02 * len(values)
        }
        return outliers | {"spray_angle": rng.gauss(0, 1e-12)}

    small_tables = generate_edge_case_tables(2, 300)
    return {
        "few_rows": {name: rows[:9] for name, rows in small_tables.items()},
        "copies": small_tables
        | {"inference_log": small_tables["inference_log"][:1] * 200},
        "log_only": {"inference_log": small_tables["inference_log"]},
        "no_log": small_tables | {"inference_log": []},
        "undated": make_variant(3, 300, lambda _: {"event_timestamp": None}),
        "constant": make_variant(4, 400, lambda _: CONSTANT_VALUES),
        "extreme": make_variant(8, 900, sample_extreme_values),
    }


def _random_timestamp(rng: random.Random, days: list[datetime]) -> datetime:
    day = rng.choice(days)
    return day + (
        rng.choice(TIMES_OF_DAY)
        if rng.random() < 0.3
        else timedelta(minutes=rng.randrange(1440))
    )


def _make_play(rng: random.Random, play_id: str, days: list[datetime]) -> dict:
    angle = rng.gauss(22, 14)
    speed = rng.gauss(88, 14)
    start_distance = rng.lognormvariate(3.2, 0.6)
    hang_time = 0.06 * angle + 0.015 * speed + rng.gauss(0, 0.4)
    score = 1 / (
        1 + math.exp(0.09 * (start_distance - 26) - 1.4 * (hang_time - 2.8) - 0.5)
    )
    play = {
        "play_id": play_id,
        "event_timestamp": (
            _random_timestamp(rng, days) if rng.random() < 0.97 else None
        ),
        "model_version": rng.choice(MODELS),
        "launch_speed": speed,
        "launch_angle": float(round(angle)),
        "hang_time": round(hang_time, 1),
        "spray_angle": rng.choice([-0.0, 0.0, -50.0, 50.0, round(rng.gauss(0, 30), 1)]),
        "hit_distance": (
            9999.0
            if rng.random() < 0.01
            else float(round(3 * speed + angle + rng.gauss(-90, 25)))
        ),
        "fielder_position": rng.choice(POSITIONS),
        "fielder_start_distance": round(start_distance, 1),
        "stadium": rng.choice(STADIUMS),
        "caught_probability": (
            round(score, 2)
            if rng.random() < 0.93
            else rng.choice([0.0, 1.0, 0.29, 1.5, -0.1])
        ),
        "predicted_caught": (
            int(score >= 0.5)
            if rng.random() < 0.95
            else rng.choice([None, None, 2, -1])
        ),
        "actual_caught": (
            int(score >= 0.5)
            if rng.random() < 0.8
            else rng.choice([None, None, None, 0, 1, 2])
        ),
        "sensor_id": rng.choice(SENSORS),
    }
    return play | {
        name: rng.choice(MISSING_VALUES)
        for name in CONTINUOUS_COLS
        if rng.random() < 0.02
    }


def _make_baseline_play(rng: random.Random, index: int) -> dict:
    play = _make_play(rng, f"B{index}", BASELINE_DAYS) | {
        "model_version": rng.choice(["glove_v1", "glove_v0"])
    }
    if play["stadium"] == "north park":
        play["stadium"] = "Old Ground"
    if play["sensor_id"] == 10:
        play["sensor_id"] = 11
    if play["sensor_id"] == 9:
        play["spray_angle"] = 0.1
    return play


def _make_log(rng: random.Random, size: int) -> list[dict]:
    log = []
    for index in range(size):
        play_id = "hot" if rng.random() < 0.1 else f"P{rng.randrange(size)}"
        play = _make_play(rng, play_id, RARE_DAYS if index % 200 == 199 else LOG_DAYS)
        event_time = play["event_timestamp"] or LOG_DAYS[0]
        play["ingested_at"] = event_time + timedelta(
            seconds=rng.choice([0, 0, 0.25, -30, 86_400, rng.randrange(700_000)])
        )
        if event_time.day == 27:
            play |= {"hang_time": None, "spray_angle": 0.1}
        if event_time.day == 31 and play["model_version"] == "glove_v2":
            play["actual_caught"] = None
        if event_time >= datetime(2025, 5, 29) and play["launch_speed"] is not None:
            play["launch_speed"] += 14 if event_time < datetime(2025, 6, 4) else 6
        if play["stadium"] == "South Yard" and play["fielder_position"] == "LF":
            play["predicted_caught"] = 1
        if play["sensor_id"] == 9:
            play["spray_angle"] = 0.1
        log.append(play)
    for play in rng.sample(log, size // 8):
        reingested_at = play["ingested_at"] + timedelta(days=rng.choice([0, 0, 3]))
        log.append(
            play
            | {
                "ingested_at": reingested_at,
                "actual_caught": rng.choice([play["actual_caught"], None, 0, 1]),
            }
        )
    log += [log[0]] * (size // 6) + [
        log[1] | {"spray_angle": zero} for zero in (0.0, -0.0)
    ]
    rng.shuffle(log)
    return log


def _make_label_updates(rng: random.Random, log: list[dict]) -> list[dict]:
    label_delays = [
        timedelta(hours=hours, microseconds=offset)
        for hours in (0, 5, 72)
        for offset in (-1, 0, 1)
    ]
    update_ids = iter(rng.sample(range(-50, 10 * len(log)), len(log)))
    updates = []
    for play in rng.sample(log, len(log) // 5):
        labeled_at = (play["event_timestamp"] or LOG_DAYS[0]) + rng.choice(label_delays)
        play_id = (
            play["play_id"] if rng.random() < 0.95 else play["play_id"].lower() + "?"
        )
        base_update = {"play_id": play_id, "labeled_at": labeled_at}
        for label in rng.sample([0, 1, None], rng.choice([1, 1, 2])):
            updates.append(
                base_update | {"update_id": next(update_ids), "actual_caught": label}
            )
    return updates + updates[::7]


def _make_landing_lines(rng: random.Random, log: list[dict]) -> list[dict]:
    def make_json_line(extra_fields: str) -> str:
        return f'{{"play_id": "N{rng.randrange(40)}", "model_version": "glove_v2", {extra_fields}}}'

    timestamps = """2025-06-06T01:02:03Z 2025-06-06T01:02:03.456789+05:30 2025-06-06T01:02Z 2025-06-06T01:02:03-0600
        2025-06-06T01:02:03,5+01 2025-06-06T01:02:03 2025-06-06 2025-02-30T00:00:00Z 2025-06-06T25:00:00Z
        2025-06-06T01:02:03Z\\n 2025-06-06\\u002001:02:03Z 2025-6-6T01:02:03Z 2025-06-06T01:02:03UTC now
        20250606T010203Z 20250606T0102-0330 20250606T010203,25+01 20250606T010203 20250230T000000Z""".split()
    literals = """1 -0 1.0 1e0 1E+2 0.1 2147483648 9223372036854775807 9223372036854775808 "1" true null [1] {"a":1}
        0.30000000000000004441 123456789012345678901234567890123456789012345 01 +1 .5 1. NaN Infinity""".split()
    bodies = [make_json_line(f'"event_timestamp": "{text}"') for text in timestamps]
    for name in (
        "launch_speed",
        "predicted_caught",
        "sensor_id",
        "stadium",
        "event_timestamp",
    ):
        bodies += [make_json_line(f'"{name}": {text}') for text in literals]
    valid_line = make_json_line('"hang_time": 2.5')
    bodies += [
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "{}",
        f"[{valid_line}]",
        valid_line[:-1],
    ]
    bodies += [valid_line + suffix for suffix in (valid_line, " x", ",5", "]", ", 0]")]
    bodies += [
        f" \n{valid_line}\t\r\n",
        "\ufeff" + valid_line,
        valid_line[:-1] + ",}",
        valid_line.replace('"', "'"),
    ]
    bodies += [
        '{"play_id": "", "model_version": "glove_v2", "hang_time": "late"}',
        '{"play_id": null, "model_version": "glove_v2"}',
        '{"PLAY_ID": "N1", "model_version": "glove_v2"}',
        '{"play_id": 5, "model_version": "glove_v2"}',
        '{"play_id": [], "model_version": ""}',
        '{"model_version": " ", "play\\u005fid": " \\u00f1\\ud83e\\udde4 ", "stadium": ""}',
        make_json_line(
            '"Hang_Time": "x", "a.b": {"hang_time": "x"}, "": false, "tags": [{"deep": null}]'
        ),
        make_json_line('"stadium": "raw\ttab"'),
    ]
    for play in [
        {"play_id": "hot", "model_version": "glove_v1"},
        *rng.sample(log, len(log) // 50),
    ] * 2:
        key = {"play_id": play["play_id"], "model_version": play["model_version"]}
        event_time = _random_timestamp(rng, LOG_DAYS).isoformat() + "Z"
        bodies.append(
            json.dumps(
                key
                | {"event_timestamp": event_time, "hit_distance": rng.randrange(400)}
            )
        )
    return [
        {
            "line_id": line_id,
            "received_at": rng.choice(LOG_DAYS[:3]),
            "source_file": "a.jsonl",
            "body": body,
        }
        for line_id, body in zip(rng.sample(range(9_999), len(bodies)), bodies)
    ]


def _make_trajectories(rng: random.Random, size: int) -> list[dict]:
    records = [
        {
            "record_id": record_id,
            "scored_at": (
                _random_timestamp(rng, LOG_DAYS) if rng.random() < 0.95 else None
            ),
            "model_id": rng.choice(["arc_a", "arc_b"]),
            "sensor_id": rng.choice(SENSORS),
            "exit_speed": rng.choice(
                [*MISSING_VALUES, *(rng.gauss(90, 9) for _ in range(8))]
            ),
            "apex_height": rng.choice(
                [None, Decimal("99999.99"), Decimal(rng.randrange(9_000)) / 100]
            ),
            "spin_rpm": rng.choice([None, 2**31 - 1, -(2**31), rng.randrange(3_000)]),
            "is_night": rng.choice([None, True, False]),
            "surface": rng.choice([None, "", "grass", "grass", "Grass"]),
            "weather": rng.choice(
                [
                    None,
                    {"temp_c": None, "wind_kph": None},
                    {"temp_c": 20.0, "wind_kph": math.nan},
                ]
            ),
            "class_scores": rng.choice(CLASS_SCORES),
            "scout_note": rng.choice(
                [None] * 30 + ["", "two\nlines ", "\U0001f9e4" * 12]
            ),
            "predicted_type": rng.choice([None, "fly", "fly", "liner", "popup"]),
            "actual_type": rng.choice([None, "fly", "fly", "liner", "Fly", "bunt"]),
        }
        for record_id in [-(2**63), -5, 12_345_678, *range(size)]
    ]
    return records + records[::9]


def _make_calibration(rng: random.Random, calibration_id: int) -> dict:
    calibrated_at = rng.choice([*LOG_DAYS, *BASELINE_DAYS]) + rng.choice(
        TIMES_OF_DAY[:2]
    )
    return {
        "calibration_id": calibration_id,
        "sensor_id": rng.choice([7, 7, 7, 8, -3, 99]),
        "calibrated_at": calibrated_at if rng.random() < 0.9 else None,
        "firmware": rng.choice(["1.0", "2.0", None]),
    }


def _make_line_item(rng: random.Random) -> dict:
    ship_dates = [
        datetime(1995, 12, 31, 23, 59),
        datetime(1996, 1, 1),
        datetime(1996, 2, 29),
        datetime(1996, 4, 1),
        None,
    ]
    keys = {
        name: rng.choice([1, 2, None])
        for name in ("l_orderkey", "l_partkey", "l_suppkey", "l_linenumber")
    }
    measures = {
        "l_quantity": rng.choice([*MISSING_VALUES, *range(30)]),
        "l_extendedprice": rng.random(),
        "l_discount": 0.05,
    }
    flags = {
        "l_returnflag": rng.choice(["A", "a", "", None]),
        "l_linestatus": rng.choice(["F", "O", None]),
    }
    return keys | measures | flags | {"l_shipdate": rng.choice(ship_dates)}


def _make_monitor_specs() -> list[dict]:
    base_spec = {
        "table_name": "inference_log",
        "timestamp_col": "event_timestamp",
        "model_id_col": "model_version",
        "prediction_col": "predicted_caught",
        "label_col": "actual_caught",
        "granularities": ["1 day"],
    }
    trajectory_spec = {
        "table_name": "trajectory_log",
        "timestamp_col": "scored_at",
        "prediction_col": "predicted_type",
    }
    overrides_by_monitor = {
        "By stadium!": {
            "model_id_col": "stadium",
            "timestamp_col": "ingested_at",
            "slice_cols": ["stadium"] * 2,
        },
        "by stadium!": {
            "granularities": ["1 month", "1 week", "1 month"],
            "baseline_table": "nowhere",
        },
        "arcs": trajectory_spec
        | {
            "model_id_col": "is_night",
            "label_col": None,
            "slice_cols": ["sensor_id", "is_night"],
        },
        "mixed_classes": {
            "table_name": "baseline_log",
            "label_col": "stadium",
            "slice_cols": [],
        },
        "wrong_case": {"model_id_col": "Model_Version"},
        "double_slice": {"slice_cols": ["hang_time"]},
        "null_slice": {"slice_cols": [None]},
        "text_time": {"timestamp_col": "play_id"},
        "odd_granularity": {"granularities": ["1 day", None]},
        "no_granularity": {"granularities": []},
        "other_table": {"table_name": "label_updates"},
    }
    return [
        base_spec | overrides | {"monitor_name": name}
        for name, overrides in overrides_by_monitor.items()
    ]


def _make_alert_rules() -> list[dict]:
    rules = [
        ("accuracy_score", ":table", "below", 0.75),
        ("count", ":table", "above", 50.0),
        ("percent_null", "hang_time", "above", 100.0),
        ("avg", "hang_time", "below", 2.5),
        ("avg", "spray_angle", "above", 0.1),
        ("max", "sensor_id", "above", math.inf),
        ("count", "actual_caught", "below", math.nan),
        ("min", "launch_angle", "below", None),
        ("min", "launch_angle", "Below", 0.0),
        ("avg", ":table", "above", 0.0),
        ("accuracy_score", "hang_time", "above", 0.0),
        ("count", "stadium", "above", 0.0),
        ("median", "hang_time", "above", 0.0),
    ]
    fields = "metric", "column_name", "direction", "threshold"
    return [
        dict(zip(fields, rule), rule_name=f"rule {index}")
        for index, rule in enumerate(rules)
    ]


def _make_column_rules() -> list[dict]:
    rules = [
        ("event_timestamp", True, 0.0, 1.0, ["x"]),
        ("launch_speed", True, 50.0, 122.0, ["x"]),
        ("launch_angle", False, math.nan, 50.0, None),
        ("hang_time", True, 1.0, 7.0, None),
        ("spray_angle", False, -50.0, 50.0, None),
        ("hit_distance", False, 50.0, math.inf, None),
        ("actual_caught", False, 0.0, 1.0, None),
        ("sensor_id", True, -0.5, math.nan, None),
        ("stadium", False, 0.0, 1.0, ["North Park", "South Yard", "Peña", None]),
        ("Fielder_Position", True, None, None, []),
    ]
    fields = "column_name", "is_required", "min_value", "max_value", "allowed_values"
    return [dict(zip(fields, rule)) for rule in rules]
