"""Alert evaluation, backtesting, incident grouping and root cause analysis.

An alert refreshes the monitor from its saved definition, which `spec` can select or override as in the monitor jobs.
With `refresh=False`, the alert is evaluated on the existing metric table in the schema.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelvane.functions.values import holds, is_complete, is_numeric
from modelvane.functions.windows import to_utc_date
from modelvane.learning.causes import RootCauseAnalysis
from modelvane.monitor import MonitorSpec, alerts
from modelvane.monitor.metrics import profile_metrics
from modelvane.operators.classification import outcome_counts
from modelvane.operators.groups import SLICE_KEYS, Slices
from modelvane.operators.joins import lookup_join
from modelvane.operators.series import merge_consecutive_days
from modelvane.operators.verdicts import with_final_label
from modelvane.plans.catch_model import (
    ACCURACY_THRESHOLD,
    BASELINE_LOG,
    DAILY_MONITOR,
    DRIFT_THRESHOLD,
    LABEL,
    LOG,
    MEASUREMENT_COLS,
    MODEL,
    NEGATIVE_ANGLE,
    PLAY,
    PREDICTION,
    SLICE_COLS,
    TIME,
    read_daily_log,
    open_monitor,
)
from modelvane.session import materialize
from modelvane.sources.tables import read_table


def accuracy_alert(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
    spec: MonitorSpec | Mapping | None = None,
    refresh: bool = True,
    threshold: float = ACCURACY_THRESHOLD,
) -> DataFrame:
    """Refresh the profile table, and alert if the lowest model accuracy on the latest day is below the threshold."""
    monitor = open_monitor(spark, data_dir, catalog, schema, spec, refresh)
    profile = monitor.refresh_profile() if refresh else monitor.profile.read()
    latest = alerts.latest_accuracy(profile, monitor.spec.granularities[0])
    return alerts.evaluate_threshold(latest, "latest_accuracy", alerts.BELOW, threshold)


def prediction_drift_alert(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
    spec: MonitorSpec | Mapping | None = None,
    refresh: bool = True,
    column: str | None = None,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Refresh the drift table, and alert if prediction drift on the latest day exceeds the threshold.

    Labels are not required. `triggered` covers any model or slice; `overall_triggered` covers all rows combined.
    """
    monitor = open_monitor(spark, data_dir, catalog, schema, spec, refresh)
    column = column or monitor.spec.prediction_col
    monitored_cols = (
        monitor.spec.distributed_cols(monitor.log) if refresh else monitor.spec.columns
    )
    if monitored_cols is not None and column not in monitored_cols:
        raise ValueError(f"column {column!r} is not monitored for drift")
    drift = monitor.refresh_drift() if refresh else monitor.drift.read()
    latest = alerts.latest_drift(drift, column, monitor.spec.granularities[0])
    return alerts.evaluate_threshold(
        latest, "js_distance", alerts.ABOVE, threshold
    ).select(
        "window_start",
        F.col("js_distance").alias(f"{column}_js_distance"),
        "threshold",
        "triggered",
        "overall_js_distance",
        alerts.breaches_threshold("overall_js_distance", alerts.ABOVE, threshold).alias(
            "overall_triggered"
        ),
    )


def baseline_drift_alert(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
    spec: MonitorSpec | Mapping | None = None,
    refresh: bool = True,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Refresh the baseline drift metrics, and alert on each column that exceeds the threshold on the latest day.

    A day-over-day alert clears one day after a persistent shift. This alert keeps firing until the shift ends.
    """
    monitor = open_monitor(
        spark, data_dir, catalog, schema, spec, refresh, baseline_table=BASELINE_LOG
    )
    if not monitor.spec.baseline_table:
        raise ValueError(f"the monitor of {monitor.spec.table} has no baseline")
    drift = monitor.refresh_baseline_drift() if refresh else monitor.drift.read()
    latest = alerts.latest_baseline_drift(drift, monitor.spec.granularities[0])
    return alerts.evaluate_threshold(latest, "js_distance", alerts.ABOVE, threshold)


def significant_drift_alert(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
    spec: MonitorSpec | Mapping | None = None,
    refresh: bool = True,
    fdr_level: float = 0.05,
) -> DataFrame:
    """Refresh the drift table, and list the days, models and slices with statistically significant prediction drift.

    A fixed distance threshold fires on small slices every day. This alert accounts for sample size and
    multiple comparisons, with `fdr_level` as the target false discovery rate.
    """
    monitor = open_monitor(spark, data_dir, catalog, schema, spec, refresh)
    drift = monitor.refresh_drift() if refresh else monitor.drift.read()
    spec = monitor.spec
    return alerts.significant_drift(
        drift, spec.model_col, spec.prediction_col, fdr_level, spec.granularities[0]
    )


def backtest_alert_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the alert rules on every day, to show which fire now and how often each would have fired."""
    log = read_table(spark, data_dir, LOG)
    numeric_cols = [field.name for field in log.schema if is_numeric(field)]
    profile = materialize(
        profile_metrics(log, replace(DAILY_MONITOR, slices=(), columns=numeric_cols))
    )
    results = alerts.backtest(
        profile, read_table(spark, data_dir, "alert_rules"), numeric_cols
    )
    return results.withColumn(
        "window_start", to_utc_date("window_start")
    ).withColumnRenamed("window_start", "day")


def alert_episodes(
    spark: SparkSession, data_dir: str, *, threshold: float = ACCURACY_THRESHOLD
) -> DataFrame:
    """Group consecutive days of low accuracy into incidents per model version and slice.

    An incident is open if it lasts until the log's last day.
    """
    counts = outcome_counts(PREDICTION, LABEL)
    daily_df = materialize(
        Slices.of(*SLICE_COLS).totals(
            read_daily_log(spark, data_dir), ["day", MODEL], counts
        )
    )
    accuracy = F.try_divide("correct", "labeled")
    aggregates = {
        "worst_accuracy": F.min(accuracy),
        "errors": F.expr("sum(labeled - correct)"),
    }
    episodes = merge_consecutive_days(
        daily_df.filter(accuracy < threshold), [MODEL, *SLICE_KEYS], aggregates
    )
    return episodes.withColumn(
        "is_open", F.col("last_day") == daily_df.agg(F.max("day")).scalar()
    )


def explain_alert(
    spark: SparkSession, data_dir: str, *, threshold: float = ACCURACY_THRESHOLD
) -> DataFrame:
    """Rank the likely root causes by accuracy loss for each day and model version with an accuracy alert.

    The causes are a model rollout, sensor recalibration, a bad batch, the traffic mix and label
    changes; see `modelvane.learning.causes`. A sensor counts as recalibrated from its first
    calibration after the baseline period. A row is faulty if a measurement is missing or its angle is negative.
    """
    baseline = read_table(spark, data_dir, BASELINE_LOG)
    recalibrations = (
        read_table(spark, data_dir, "sensor_calibrations")
        .filter(F.col("calibrated_at") > baseline.agg(F.max(TIME)).scalar())
        .groupBy("sensor_id")
        .agg(F.min("calibrated_at").alias("recalibrated_at"))
    )
    log = with_final_label(
        read_daily_log(spark, data_dir),
        read_table(spark, data_dir, "label_updates"),
        PLAY,
        LABEL,
    )
    log = lookup_join(log, recalibrations, ["sensor_id"]).withColumns(
        {
            "is_faulty": ~holds(
                is_complete(MEASUREMENT_COLS) & ~F.expr(NEGATIVE_ANGLE)
            ),
            "is_recalibrated": holds(F.col(TIME) >= F.col("recalibrated_at")),
        }
    )
    return RootCauseAnalysis(
        MODEL, PREDICTION, LABEL, MEASUREMENT_COLS, SLICE_COLS
    ).rank(log, baseline, threshold)
