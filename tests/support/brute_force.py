"""Row-by-row reference implementations of exact jobs that plain SQL cannot express. Each is named after its job."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime

import numpy as np

from modelvane.plans.catch_model import (
    LABEL,
    LOADED,
    MEASUREMENT_COLS,
    MODEL,
    PLAY,
    PREDICTION,
    SCORE,
    TIME,
)
from modelvane.sources.tables import PREDICTION_FIELDS, SCHEMAS
from tests.support.tables import load

JSON_KINDS = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def is_complete(row: dict, columns: Sequence[str] = MEASUREMENT_COLS) -> bool:
    return all(is_finite(row[name]) for name in columns)


def has_valid_score(row: dict) -> bool:
    return row[SCORE] is not None and 0 <= row[SCORE] <= 1


def to_matrix(
    rows: Iterable[dict], columns: Sequence[str] = MEASUREMENT_COLS
) -> np.ndarray:
    """Return `columns` as a float matrix, dropping rows where any of them is null or non-finite."""
    values = [
        [row[name] for name in columns] for row in rows if is_complete(row, columns)
    ]
    return np.array(values, float).reshape(-1, len(columns))


def load_daily_log(data_dir: str) -> list[dict]:
    return [
        row | {"day": row[TIME].date()}
        for row in load(data_dir, "inference_log")
        if row[TIME]
    ]


def group_by_keys(rows: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return dict(groups)


def only(row: dict, *columns: str) -> dict:
    return {name: row[name] for name in columns}


def fit_logistic_regression(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit an unregularized logistic regression and return the intercept followed by the coefficients."""
    design = np.column_stack([np.ones(len(labels)), inputs])
    weights = np.zeros(design.shape[1])
    for _ in range(200):
        p = np.exp(-np.logaddexp(0, -design @ weights))
        weights += (
            0.5
            * np.linalg.lstsq(
                design.T * (p * (1 - p)) @ design, design.T @ (labels - p)
            )[0]
        )
    return weights


def ingest_landing_lines(data_dir: str) -> list[dict]:
    return [
        only(line, "line_id", "status", *PREDICTION_FIELDS)
        for line in _read_landing_lines(data_dir)
    ]


def _merged_plays(data_dir: str) -> list[dict]:
    valid_lines = [
        line | {LOADED: line["received_at"]}
        for line in _read_landing_lines(data_dir)
        if line["status"] == "ok"
    ]
    merged = group_by_keys(
        (row | {"action": "kept"} for row in load(data_dir, "inference_log")),
        PLAY,
        MODEL,
    )
    for key, lines in group_by_keys(valid_lines, PLAY, MODEL).items():
        latest_line = max(
            lines, key=lambda line: (line["received_at"], line["line_id"])
        )
        merged[key] = [
            latest_line | {"action": "updated" if key in merged else "inserted"}
        ]
    return [row for rows in merged.values() for row in rows]


def upsert_landed_plays(data_dir: str) -> list[dict]:
    columns = (
        PLAY,
        MODEL,
        "action",
        TIME,
        "hang_time",
        "hit_distance",
        PREDICTION,
        LABEL,
        LOADED,
    )
    return [only(row, *columns) for row in _merged_plays(data_dir)]


def nightly_corrections_run(data_dir: str) -> list[dict]:
    updates = sorted(
        load(data_dir, "label_updates"),
        key=lambda update: (update["labeled_at"], update["update_id"]),
    )
    latest_labels = {update[PLAY]: update[LABEL] for update in updates}
    corrected = [
        row | {LABEL: latest_labels.get(row[PLAY], row[LABEL])}
        for row in _merged_plays(data_dir)
    ]
    stages = {"before": load(data_dir, "inference_log"), "after": corrected}
    timestamped_rows = [
        (stage, row) for stage, rows in stages.items() for row in rows if row[TIME]
    ]
    plays = [
        row | {"stage": stage, "day": row[TIME].date()}
        for stage, row in timestamped_rows
    ]
    report = []
    for rows in group_by_keys(plays, "stage", "day", MODEL).values():
        is_correct = [
            row[PREDICTION] == row[LABEL]
            for row in rows
            if is_complete(row, [PREDICTION, LABEL])
        ]
        accuracy = _mean(is_correct)
        distances = to_matrix(rows, ["hit_distance"]).ravel().tolist()
        report.append(
            only(rows[0], "stage", "day", MODEL)
            | {
                "count": len(rows),
                "accuracy_score": accuracy,
                "triggered": accuracy < 0.85 if is_correct else None,
            }
            | {"hang_time_count": len(to_matrix(rows, ["hang_time"]))}
            | {
                "avg_hit_distance": _mean(distances),
                "max_hit_distance": max(distances, default=None),
            }
        )
    return report


def concept_drift(data_dir: str) -> list[dict]:
    def filter_valid_rows(rows: list[dict]) -> list[dict]:
        return [row for row in rows if is_complete(row) and row[LABEL] in (0, 1)]

    def compute_metrics(rows: list[dict]) -> dict:
        metric_names = "expected_rate", "brier_score", "expected_brier"
        if weights is None:
            return dict.fromkeys(metric_names)
        q = np.exp(-np.logaddexp(0, -weights[0] - to_matrix(rows) @ weights[1:]))
        actual = to_matrix(rows, [LABEL]).ravel()
        return dict(zip(metric_names, map(np.mean, (q, (q - actual) ** 2, q - q * q))))

    baseline = filter_valid_rows(load(data_dir, "baseline_log"))
    labels = to_matrix(baseline, [LABEL]).ravel()
    weights = (
        fit_logistic_regression(to_matrix(baseline), labels)
        if len(set(labels)) == 2
        else None
    )
    return [
        only(rows[0], "day", MODEL)
        | {"n": len(rows), "actual_rate": _mean(row[LABEL] for row in rows)}
        | {"pred_catch_rate": _mean(to_matrix(rows, [PREDICTION]).ravel())}
        | compute_metrics(rows)
        | {"baseline_brier": compute_metrics(baseline)["brier_score"]}
        for rows in group_by_keys(
            filter_valid_rows(load_daily_log(data_dir)), "day", MODEL
        ).values()
    ]


def correct_sensor_shift(data_dir: str) -> list[dict]:
    calibrations = group_by_keys(
        (row for row in load(data_dir, "sensor_calibrations") if row["calibrated_at"]),
        "sensor_id",
    )
    baseline_speeds = to_matrix(
        load(data_dir, "baseline_log"), ["launch_speed"]
    ).ravel()
    log = []
    for row in load(data_dir, "inference_log"):
        sensor_calibrations = (
            calibrations.get((row["sensor_id"],), []) if row[TIME] else []
        )
        prior_calibrations = [
            cal for cal in sensor_calibrations if cal["calibrated_at"] <= row[TIME]
        ]
        latest = max(
            prior_calibrations,
            key=lambda cal: (cal["calibrated_at"], cal["calibration_id"]),
            default={},
        )
        firmware = latest.get("firmware")
        is_corrected = (
            firmware is not None
            and is_finite(row["launch_speed"])
            and len(baseline_speeds) > 0
        )
        correction_fields = {
            "firmware": firmware,
            "is_corrected": is_corrected,
            "corrected_speed": row["launch_speed"],
        }
        log.append(only(row, PLAY, MODEL, LOADED, "launch_speed") | correction_fields)
    for rows in group_by_keys(
        (row for row in log if row["is_corrected"]), "firmware"
    ).values():
        speeds = to_matrix(rows, ["launch_speed"]).ravel()
        percentile_ranks = [
            (np.mean(speeds < speed) + np.mean(speeds <= speed)) / 2 for speed in speeds
        ]
        for row, speed in zip(rows, np.quantile(baseline_speeds, percentile_ranks)):
            row["corrected_speed"] = speed
    return log


def landing_schema_changes(data_dir: str) -> list[dict]:
    parsed = [
        (_parse_json_object(line["body"]), line["received_at"])
        for line in load(data_dir, "landing_lines")
    ]
    objects = [
        (payload, received_at) for payload, received_at in parsed if payload is not None
    ]
    occurrences = defaultdict(list)
    for payload, received_at in objects:
        for name, value in payload.items():
            occurrences[name, JSON_KINDS.get(type(value), "null")].append(received_at)
    return [
        {
            "field_name": name,
            "kind": json_type,
            "n_lines": len(timestamps),
            "share": len(timestamps) / len(objects),
        }
        | {
            "first_seen": min(timestamps),
            "last_seen": max(timestamps),
            "is_known": name in SCHEMAS["inference_log"],
        }
        for (name, json_type), timestamps in occurrences.items()
    ]


def change_points(data_dir: str) -> list[dict]:
    def find_splits(days: np.ndarray, values: np.ndarray, depth: int) -> list[dict]:
        gains = {}
        for day in sorted(set(days))[1:]:
            before = values[days < day]
            after = values[days >= day]
            gains[day] = (
                len(before)
                * len(after)
                / len(values)
                * (before.mean() - after.mean()) ** 2
            )
        day = min(
            (
                day
                for day, gain in gains.items()
                if gain >= max(gains.values()) * (1 - 1e-9)
            ),
            default=None,
        )
        if day is None or gains[day] <= 1e-9 + 15 * values.var():
            return []
        left = days < day
        split = {"change_day": day, "depth": depth}
        split |= {
            "mean_before": values[left].mean(),
            "mean_after": values[~left].mean(),
        }
        return [
            split,
            *find_splits(days[left], values[left], depth + 1),
            *find_splits(days[~left], values[~left], depth + 1),
        ]

    results, log = [], load_daily_log(data_dir)
    for name in ("launch_speed", PREDICTION):
        rows = [row for row in log if is_finite(row[name])]
        slices = {(None, None): rows} | {
            ("stadium", *key): group
            for key, group in group_by_keys(rows, "stadium").items()
        }
        for (key, value), group in slices.items():
            splits = find_splits(
                np.array([row["day"] for row in group]),
                to_matrix(group, [name])[:, 0],
                1,
            )
            results += [
                {"column_name": name, "slice_key": key, "slice_value": value} | split
                for split in splits
            ]
    return results


def robust_value_ranges(data_dir: str) -> list[dict]:
    ranges = []
    for (stadium,), rows in group_by_keys(
        load(data_dir, "inference_log"), "stadium"
    ).items():
        for name in MEASUREMENT_COLS:
            values = inliers = to_matrix(rows, [name])[:, 0]
            if not len(values):
                continue
            iterations = 0
            while (
                is_outlier := np.abs(inliers - inliers.mean())
                > 3 * inliers.std() + 1e-9
            ).any():
                inliers = inliers[~is_outlier]
                iterations = iterations + 1
            counts = {
                "stadium": stadium,
                "column_name": name,
                "n": len(values),
                "n_kept": len(inliers),
                "rounds": iterations,
            }
            ranges.append(
                counts
                | {
                    "mean": inliers.mean(),
                    "stddev": inliers.std(),
                    "low": inliers.min(),
                    "high": inliers.max(),
                }
            )
    return ranges


def reweighted_accuracy(data_dir: str) -> list[dict]:
    baseline = load(data_dir, "baseline_log")
    marginal_counts = {
        column: Counter(row[column] for row in baseline)
        for column in ("stadium", "fielder_position")
    }
    labeled = [
        row
        for row in load_daily_log(data_dir)
        if None not in (row[PREDICTION], row[LABEL])
    ]
    valid_rows = [
        row
        for row in labeled
        if all(row[column] in marginal_counts[column] for column in marginal_counts)
    ]
    results = []
    for (day, model), rows in group_by_keys(valid_rows, "day", MODEL).items():
        is_correct = np.array([row[PREDICTION] == row[LABEL] for row in rows])
        weights = np.ones(len(rows))
        targets = []
        for column, counts in marginal_counts.items():
            values = {row[column] for row in rows}
            total = sum(counts[value] for value in values)
            targets += [
                (
                    np.array([row[column] == value for row in rows]),
                    counts[value] / total,
                )
                for value in values
            ]
        for mask, target in targets * 20:
            weights[mask] *= target / weights[mask].sum()
        results.append(
            {"day": day, MODEL: model, "n": len(rows), "accuracy": is_correct.mean()}
            | {
                "weighted_accuracy": np.average(is_correct, weights=weights),
                "effective_n": 1 / (weights**2).sum(),
            }
        )
    return results


def impute_hang_time(data_dir: str) -> list[dict]:
    feature_cols = "launch_angle", "launch_speed"
    baseline = to_matrix(load(data_dir, "baseline_log"), [*feature_cols, "hang_time"])
    weights, _, rank, _ = np.linalg.lstsq(
        np.column_stack([np.ones(len(baseline)), baseline[:, :2]]), baseline[:, 2]
    )

    def predict_hang_time(row: dict) -> float | None:
        if rank == 3 and is_complete(row, feature_cols):
            return float(
                np.clip(weights @ [1, *(row[name] for name in feature_cols)], 1, 7)
            )
        return None

    rows_to_impute = [
        row
        for row in load(data_dir, "inference_log")
        if not is_finite(row["hang_time"])
    ]
    return [
        only(row, PLAY, MODEL, LOADED) | {"filled_hang_time": predict_hang_time(row)}
        for row in rows_to_impute
    ]


def anomaly_scores(data_dir: str) -> list[dict]:
    baseline = to_matrix(load(data_dir, "baseline_log"))
    is_full_rank = (
        len(baseline) > 6
        and np.ptp(baseline, axis=0).all()
        and np.linalg.matrix_rank(np.corrcoef(baseline.T)) == 6
    )
    if is_full_rank:
        mean = baseline.mean(axis=0)
        stddev = baseline.std(axis=0, ddof=1)
        precision = np.linalg.inv(np.corrcoef(baseline.T))
    scores = []
    for row in load(data_dir, "inference_log"):
        score = {"distance_sq": None, "is_anomaly": None}
        if is_full_rank and is_complete(row):
            z_scores = (to_matrix([row])[0] - mean) / stddev
            score = {
                "distance_sq": z_scores @ precision @ z_scores,
                "is_anomaly": z_scores @ precision @ z_scores > 22.458,
            }
        scores.append(only(row, PLAY, MODEL, LOADED) | score)
    return scores


def estimate_unlabeled_accuracy(data_dir: str) -> list[dict]:
    labeled = [
        row
        for row in load(data_dir, "inference_log")
        if has_valid_score(row) and row[LABEL] in (0, 1)
    ]
    curves = {
        model: fit_isotonic_regression(rows)
        for (model,), rows in group_by_keys(labeled, MODEL).items()
    }
    unlabeled = [
        row
        for row in load_daily_log(data_dir)
        if has_valid_score(row) and row[LABEL] is None and row[PREDICTION] in (0, 1)
    ]
    results = []
    for (day, model), rows in group_by_keys(unlabeled, "day", MODEL).items():
        estimates = {"estimated_catch_rate": None, "estimated_accuracy": None}
        if model in curves:
            rates = np.interp([row[SCORE] for row in rows], *curves[model])
            prob_correct = np.where([row[PREDICTION] for row in rows], rates, 1 - rates)
            estimates = {
                "estimated_catch_rate": rates.mean(),
                "estimated_accuracy": prob_correct.mean(),
            }
        results.append({"day": day, MODEL: model, "n_unlabeled": len(rows)} | estimates)
    return results


def fit_isotonic_regression(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct scores and fitted rates, repeatedly pooling the remaining prefix with the lowest mean label."""
    scores, score_indices = np.unique([row[SCORE] for row in rows], return_inverse=True)
    counts = np.bincount(score_indices)
    positives = np.bincount(score_indices, [row[LABEL] for row in rows])
    rates: list[float] = []
    while len(rates) < len(scores):
        means = np.cumsum(positives[len(rates) :]) / np.cumsum(counts[len(rates) :])
        rates += [means.min()] * (means.argmin() + 1)
    return scores, np.array(rates)


def _parse_json_object(body: str | None) -> dict | None:
    def reject_constant(token: str) -> None:
        raise ValueError(token)

    try:
        parsed = json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def _cast_value(value, data_type: str):
    if value is None or (data_type == "string" and type(value) is str):
        return value
    if data_type == "double" and type(value) in (int, float):
        return float(value)
    limit = {"int": 2**31, "bigint": 2**63}.get(data_type, 0)
    if type(value) is int and -limit <= value < limit:
        return value
    if (
        data_type == "timestamp"
        and type(value) is str
        and re.fullmatch(r"[\d-]+T.+(Z|[+-][\d:]+)", value)
    ):
        return datetime.fromisoformat(value).astimezone(UTC).replace(tzinfo=None)
    raise ValueError(value)


def _mean(values: Iterable[float]) -> float | None:
    values = list(values)
    return sum(values) / len(values) if values else None


def _read_landing_lines(data_dir: str) -> list[dict]:
    def validate_and_cast(payload: dict | None) -> dict:
        if payload is None:
            return {"status": "malformed"}
        if any(payload.get(name) in (None, "") for name in (PLAY, MODEL)):
            return {"status": "missing_key"}
        try:
            values = {
                name: _cast_value(payload.get(name), data_type)
                for name, data_type in PREDICTION_FIELDS.items()
            }
        except ValueError:
            return {"status": "bad_type"}
        return {"status": "ok"} | values

    null_fields = dict.fromkeys(PREDICTION_FIELDS)
    return [
        line | null_fields | validate_and_cast(_parse_json_object(line["body"]))
        for line in load(data_dir, "landing_lines")
    ]
