"""Column roles and shared job settings for the catch model."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelvane.functions.statistics import sigmoid
from modelvane.functions.values import round_half_up
from modelvane.functions.windows import parse_timestamp
from modelvane.monitor import Monitor, MonitorSpec, alerts
from modelvane.operators.groups import by_day
from modelvane.sources.catalog import Namespace
from modelvane.sources.tables import PUBLISHED_FIELDS, read_table

LOG = "inference_log"
BASELINE_LOG = "baseline_log"

PLAY = "play_id"
TIME = "event_timestamp"
MODEL = "model_version"
LOADED = "ingested_at"
SCORE = "caught_probability"
PREDICTION = "predicted_caught"
LABEL = "actual_caught"

MONITORED_COLS = tuple(
    name for name in PUBLISHED_FIELDS if name not in (PLAY, TIME, MODEL)
)
CONTINUOUS_COLS = tuple(
    name for name in MONITORED_COLS if PUBLISHED_FIELDS[name] == "double"
)
MEASUREMENT_COLS = tuple(name for name in CONTINUOUS_COLS if name != SCORE)
SLICE_COLS = ("fielder_position", "stadium")

# Minimum and maximum values reported by a correctly functioning sensor.
VALID_RANGES = {
    "launch_speed": (50, 122),
    "hang_time": (1, 7),
    "spray_angle": (-50, 50),
    "hit_distance": (50, 450),
    "fielder_start_distance": (-math.inf, 130),
}

# The two data quality issues that indicate a bad batch. NaN matches neither predicate.
NO_HANG_TIME = "hang_time IS NULL"
NEGATIVE_ANGLE = "launch_angle < 0"
BATCH_FAULTS = {"hang_time_nulls": NO_HANG_TIME, "bad_launch_angle": NEGATIVE_ANGLE}

ACCURACY_THRESHOLD = alerts.MIN_ACCURACY
DRIFT_THRESHOLD = alerts.MAX_DRIFT

# Rollout date of the second model version.
ROLLOUT_DATE = "2025-05-29"

# Start dates of the second and third loads of the log.
LATER_LOAD_DATES = ("2025-05-29", "2025-06-05")

DAILY_MONITOR = MonitorSpec(
    LOG, TIME, MODEL, PREDICTION, LABEL, slices=SLICE_COLS, columns=MONITORED_COLS
)

# Key and free-text columns of each log, which are not features.
KEY_COLS = {
    LOG: (PLAY, "sensor_id"),
    BASELINE_LOG: (PLAY, "sensor_id"),
    "trajectory_log": ("record_id", "sensor_id"),
}
TEXT_COLS = {"trajectory_log": ("scout_note",)}


def read_daily_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inference log and add `day`, dropping rows with a null event time."""
    return by_day(read_table(spark, data_dir, LOG), TIME)


def resolve_monitor_spec(
    namespace: Namespace,
    spec: MonitorSpec | Mapping | None,
    default: MonitorSpec = DAILY_MONITOR,
) -> MonitorSpec:
    """Resolve a job's monitor spec. A `MonitorSpec` is used as is; a mapping overrides the saved or default spec."""
    if isinstance(spec, MonitorSpec):
        return spec
    saved_monitor = Monitor.find(
        namespace, replace(default, **(spec or {})).monitor_name
    )
    return replace(saved_monitor.spec if saved_monitor else default, **(spec or {}))


def open_monitor(
    spark: SparkSession,
    data_dir: str,
    catalog: str | None,
    schema: str | None,
    spec: MonitorSpec | Mapping | None = None,
    refresh: bool = True,
    **spec_defaults: object,
) -> Monitor:
    """Open the monitor shared by all jobs in a schema, so that no job erases what another has saved.

    The monitor reads its input tables from `data_dir`. `spec_defaults` fills in settings that are unset in its
    definition, such as a baseline. With `refresh=False`, the saved monitor is loaded without changes.
    """
    namespace = Namespace.open(spark, catalog, schema)
    spec = resolve_monitor_spec(namespace, spec)
    if not refresh:
        return Monitor.load(namespace, spec.monitor_name)
    spec = replace(
        spec,
        **{
            name: value
            for name, value in spec_defaults.items()
            if not getattr(spec, name)
        },
    )
    monitor = Monitor(
        namespace, spec, *Monitor(namespace, spec, data_dir=data_dir).inputs(), data_dir
    )
    monitor.define()
    return monitor


def played_since(start_time: str) -> Column:
    """Return whether the play is at or after `start_time` (ISO 8601, UTC by default); null if it has no event time."""
    return F.col(TIME) >= F.lit(parse_timestamp(start_time))


def catch_log_odds(hang_time_col: str, start_distance_col: str) -> Column:
    """Return the log-odds of a catch, which increase with hang time and decrease with distance from the fielder."""
    return (
        0.5
        + 1.4 * (F.col(hang_time_col) - 2.8)
        - 0.09 * (F.col(start_distance_col) - 26)
    )


def reported_score(log_odds: Column) -> Column:
    """Return the rounded probability as logged by the scoring service.

    Predicted classes are derived by thresholding this value, not the exact probability.
    """
    return round_half_up(sigmoid(log_odds), 4)
