"""Refreshing, reading, rebuilding and deleting monitors.

Jobs in the same schema share the monitor's saved definition. `spec` replaces it or, if it is a mapping, overrides
individual settings; its `name` or `table` selects the monitor. With `refresh=False`, history jobs read the existing
metric table in the schema.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelvane.functions.values import column, named
from modelvane.monitor import Monitor, MonitorSpec, alerts, history
from modelvane.monitor.fleet import Fleet, MonitoredLog
from modelvane.monitor.incremental import IncrementalMonitor, daily_profile
from modelvane.monitor.metrics import CONSECUTIVE, INPUT, TABLE_ROW
from modelvane.operators.groups import SLICE_KEYS
from modelvane.operators.histograms import fit_bin_specs
from modelvane.operators.profile import METRICS
from modelvane.operators.validation import bin_specs_from_rules
from modelvane.plans.catch_model import (
    ACCURACY_THRESHOLD,
    BASELINE_LOG,
    CONTINUOUS_COLS,
    DAILY_MONITOR,
    DRIFT_THRESHOLD,
    KEY_COLS,
    LATER_LOAD_DATES,
    LOADED,
    LOG,
    MODEL,
    PREDICTION,
    SCORE,
    TEXT_COLS,
    TIME,
    open_monitor,
    resolve_monitor_spec,
)
from modelvane.plans.logs.publishing import publish_log
from modelvane.session import create_small_df
from modelvane.sources.catalog import Namespace
from modelvane.sources.partitioned import PartitionedTable
from modelvane.sources.tables import PUBLISHED_FIELDS, read_table

logger = logging.getLogger(__name__)


def refresh_profile_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
    spec: MonitorSpec | Mapping | None = None,
) -> DataFrame:
    """Fully refresh the profile table: column statistics and accuracy per day, model and slice."""
    monitor = open_monitor(spark, data_dir, catalog, schema, spec)
    profile_df = history.with_window_bounds(monitor.refresh_profile()).filter(
        F.col("log_type") == INPUT
    )
    window_cols = "window_start", "window_end", "granularity"
    return profile_df.select(
        *window_cols,
        "log_type",
        *_group_columns(monitor.spec),
        *METRICS,
        "accuracy_score",
    )


def refresh_drift_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
    spec: MonitorSpec | Mapping | None = None,
) -> DataFrame:
    """Refresh the drift table and return each column's day-over-day drift per model and slice."""
    monitor = open_monitor(spark, data_dir, catalog, schema, spec)
    return _flatten_drift(
        monitor.refresh_drift().filter(F.col("drift_type") == CONSECUTIVE), monitor.spec
    )


def refresh_baseline_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
    spec: MonitorSpec | Mapping | None = None,
) -> DataFrame:
    """Refresh the drift metrics that compare each day, model and slice with a fixed baseline."""
    monitor = open_monitor(
        spark, data_dir, catalog, schema, spec, baseline_table=BASELINE_LOG
    )
    return _flatten_drift(monitor.refresh_baseline_drift(), monitor.spec).drop(
        "chi_sq_statistic", "chi_sq_dof"
    )


def profile_baseline(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
    spec: MonitorSpec | Mapping | None = None,
) -> DataFrame:
    """Profile the baseline overall and per slice, and save the result with the monitor's daily profiles."""
    monitor = open_monitor(
        spark, data_dir, catalog, schema, spec, baseline_table=BASELINE_LOG
    )
    return monitor.refresh_baseline_profile().select(
        "log_type", *SLICE_KEYS, "column_name", *METRICS, "accuracy_score"
    )


def refresh_configured_monitors(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Refresh the profile and drift of every valid monitor in `monitor_specs`, and return their volume and accuracy.

    Invalid monitors are listed with a reason in `rejected_monitors`.
    """
    logs = {
        name: MonitoredLog(
            read_table(spark, data_dir, name), keys, TEXT_COLS.get(name, ())
        )
        for name, keys in KEY_COLS.items()
    }
    settings_df = read_table(spark, data_dir, "monitor_specs")
    fleet = Fleet.from_settings(
        Namespace.open(spark, catalog, schema), settings_df, logs, data_dir
    )
    fleet.refresh()
    return fleet.quality()


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
    cutoffs: Sequence[str] = LATER_LOAD_DATES,
) -> DataFrame:
    """Incrementally refresh the daily profile, overwriting only the days affected by new or late-arriving rows.

    Rows are split into batches by ingestion time at each of `cutoffs`, with a final batch for the rest. A scheduled
    run on a named schema needs no cutoffs: it resumes from the previous run, using the next load number.
    """
    table = Namespace.open(spark, catalog, schema).table(f"{LOG}_daily_profile")
    profile = daily_profile(table, TIME, MODEL, LOADED, CONTINUOUS_COLS)
    log_df = read_table(spark, data_dir, LOG)
    for load_number, cutoff in enumerate((*cutoffs, None), start=1):
        profile.refresh(log_df, cutoff, load=load_number if cutoffs else None)
    return table.read().select("day", MODEL, "column_name", *METRICS, "last_load")


def incremental_drift_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
    cutoffs: Sequence[str] = (),
) -> DataFrame:
    """Incrementally refresh a monitor's profile and drift tables from the rows ingested since its last run.

    Bin edges are fixed by the column rules, falling back to the baseline's range where the rules define none.
    `cutoffs` split a long backfill into batches that are saved separately. Returns the drift metrics.
    """
    bin_specs = bin_specs_from_rules(
        read_table(spark, data_dir, "column_rules"), CONTINUOUS_COLS
    )
    if cols_without_bins := [name for name in CONTINUOUS_COLS if name not in bin_specs]:
        bin_specs |= fit_bin_specs(
            read_table(spark, data_dir, BASELINE_LOG), cols_without_bins
        )
    spec = replace(DAILY_MONITOR.pinned_to(bin_specs), name=f"{LOG}_pinned")
    incremental = IncrementalMonitor(
        Monitor(Namespace.open(spark, catalog, schema), spec, data_dir=data_dir), LOADED
    )
    for cutoff in cutoffs:
        incremental.take_in(cutoff)
    incremental.refresh()
    drift_df = history.with_window_bounds(incremental.monitor.drift.read())
    return drift_df.select(
        "window_start", *_group_columns(spec), "n_current", "n_compared", "js_distance"
    )


def model_quality_history(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
    spec: MonitorSpec | Mapping | None = None,
    refresh: bool = True,
) -> DataFrame:
    """Refresh the profile table and return each model version's daily accuracy and volume."""
    monitor = open_monitor(spark, data_dir, catalog, schema, spec, refresh)
    profile_df = monitor.refresh_profile() if refresh else monitor.profile.read()
    return history.quality_history(
        profile_df, monitor.spec.model_col, monitor.spec.granularities[0]
    )


def class_score_history(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
    spec: MonitorSpec | Mapping | None = None,
    refresh: bool = True,
) -> DataFrame:
    """Refresh the profile table with class scores, and return each model's daily precision, recall and F1."""
    monitor = open_monitor(
        spark, data_dir, catalog, schema, spec, refresh, class_scores=True
    )
    profile_df = monitor.refresh_profile() if refresh else monitor.profile.read()
    return history.class_score_history(
        profile_df, monitor.spec.model_col, monitor.spec.granularities[0]
    )


def profile_change_history(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
    spec: MonitorSpec | Mapping | None = None,
    refresh: bool = True,
) -> DataFrame:
    """Refresh the profile table and return the metric deltas per model and slice.

    Each day is compared with the previous day and the baseline. Includes quantile deltas if the spec sets `quantiles`.
    """
    monitor = open_monitor(
        spark, data_dir, catalog, schema, spec, refresh, baseline_table=BASELINE_LOG
    )
    profile_df = monitor.refresh_profile() if refresh else monitor.profile.read()
    changes_df = history.profile_changes(
        profile_df, monitor.spec.model_col, monitor.spec.granularities[0]
    )
    return changes_df if monitor.spec.quantiles else changes_df.drop("quantile_deltas")


def column_profile_history(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
    spec: MonitorSpec | Mapping | None = None,
    refresh: bool = True,
    columns: Sequence[str] = ("launch_speed", PREDICTION, "hang_time", "launch_angle"),
) -> DataFrame:
    """Refresh the profile table and return the daily count, null percentage, mean and range of `columns`."""
    monitor = open_monitor(spark, data_dir, catalog, schema, spec, refresh)
    profile_df = monitor.refresh_profile() if refresh else monitor.profile.read()
    return history.profile_history(
        profile_df, monitor.spec.model_col, columns, monitor.spec.granularities[0]
    )


def drift_history(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
    spec: MonitorSpec | Mapping | None = None,
    refresh: bool = True,
    columns: Sequence[str] = ("launch_speed", PREDICTION, SCORE, "fielder_position"),
) -> DataFrame:
    """Refresh the drift table and return the day-over-day drift of `columns`."""
    monitor = open_monitor(spark, data_dir, catalog, schema, spec, refresh)
    drift_df = monitor.refresh_drift() if refresh else monitor.drift.read()
    return history.drift_history(
        drift_df, monitor.spec.model_col, columns, monitor.spec.granularities[0]
    )


def monitor_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
    spec: MonitorSpec | Mapping | None = None,
    min_accuracy: float = ACCURACY_THRESHOLD,
    max_drift: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Publish and validate the log, refresh its monitor, evaluate the alerts and return the daily scorecard.

    The alerts are saved as `<table>_alerts`. Every step overwrites its table, so the job is idempotent
    and safe to rerun after an interruption.
    """
    namespace = Namespace.open(spark, catalog, schema)
    log_df = read_table(spark, data_dir, LOG)
    spec = resolve_monitor_spec(namespace, spec)
    baseline_df = (
        read_table(spark, data_dir, spec.baseline_table)
        if spec.baseline_table
        else None
    )
    spec.validate(
        log_df.drop(*set(log_df.columns).difference(PUBLISHED_FIELDS)), baseline_df
    )
    monitor = Monitor(namespace, spec)
    monitor.tallies.drop()
    publish_log(
        log_df.select(*PUBLISHED_FIELDS),
        PartitionedTable.by_day_of(monitor.source, TIME),
    )
    if baseline_df is not None:
        namespace.table(spec.baseline_table).replace(baseline_df)
    monitor.refresh()
    alerts_df = monitor.alerts.replace(
        alerts.standard_alerts(monitor, min_accuracy, max_drift)
    )
    for row in alerts_df.filter("triggered").collect():
        logger.warning(
            "%s of %s: %.4f is beyond %s",
            row.alert,
            row.column_name,
            row.value,
            row.threshold,
        )
    alert_cols = {
        "accuracy_alert": alerts.breaches_threshold(
            "lowest_accuracy", alerts.BELOW, min_accuracy
        ),
        "drift_alert": alerts.breaches_threshold(
            "prediction_js", alerts.ABOVE, max_drift
        ),
    }
    return _headline_metrics(monitor).drop("accuracy_score").withColumns(alert_cols)


def rebuild_and_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
    loads: Sequence[str] = (BASELINE_LOG, LOG),
) -> DataFrame:
    """Overwrite the monitored table with each of `loads` in turn, refreshing its monitor to clear stale metrics.

    Returns the daily volume, accuracy and prediction drift from the final metric tables.
    """
    monitor = Monitor(Namespace.open(spark, catalog, schema), DAILY_MONITOR)
    for table_name in loads:
        monitor.rebuild(read_table(spark, data_dir, table_name))
    scorecard_df = _headline_metrics(monitor)
    return scorecard_df.selectExpr(
        "window_start", "n AS count", "accuracy_score", "prediction_js AS js_distance"
    )


def teardown_monitor(
    spark: SparkSession, data_dir: str, *, catalog: str | None = None
) -> DataFrame:
    """Test a teardown: delete a monitor, then its source, then both again, and report table state after each stage.

    Runs on a copy of the log in a new schema. Use `delete_monitor` to delete a real monitor.
    """
    monitor = Monitor(Namespace.open(spark, catalog), DAILY_MONITOR)
    stages = {
        "refreshed": lambda: monitor.rebuild(read_table(spark, data_dir, LOG)),
        "monitor_deleted": monitor.delete,
        "source_dropped": monitor.source.drop,
        "repeated": lambda: monitor.delete(drop_source=True),
    }
    report_rows = []
    for stage, run_stage in stages.items():
        run_stage()
        source_count = (
            monitor.source.read().count() if monitor.source.exists() else None
        )
        report_rows.append(
            (stage, source_count, monitor.profile.exists(), monitor.drift.exists())
        )
    return create_small_df(
        spark,
        report_rows,
        "stage string, source_rows bigint, has_profile boolean, has_drift boolean",
    )


def _group_columns(spec: MonitorSpec) -> list[Column | str]:
    return [column(spec.model_col), *SLICE_KEYS, "column_name"]


def _flatten_drift(drift_df: DataFrame, spec: MonitorSpec) -> DataFrame:
    chi_sq_cols = (
        F.col(f"chi_squared_test.{field}").alias(f"chi_sq_{field}")
        for field in ("statistic", "dof", "pvalue")
    )
    metric_cols = "drift_type", "n_current", "n_compared", "js_distance", *chi_sq_cols
    return history.with_window_bounds(drift_df).select(
        "window_start", *_group_columns(spec), *metric_cols
    )


def _headline_metrics(monitor: Monitor) -> DataFrame:
    """Read summary metrics per window from the monitor's saved tables, at its first granularity."""

    def pooled_metric(column_name: str, metric: str) -> Column:
        return F.max(
            F.when(
                F.col("is_pooled") & (F.col("column_name") == column_name),
                F.col(metric),
            )
        )

    metrics = {
        "n": pooled_metric(TABLE_ROW, "count"),
        "accuracy_score": pooled_metric(TABLE_ROW, "accuracy_score"),
        "lowest_accuracy": F.min("accuracy_score"),
        "avg_launch_speed": pooled_metric("launch_speed", "avg"),
        "min_launch_angle": pooled_metric("launch_angle", "min"),
        "hang_time_percent_null": pooled_metric("hang_time", "percent_null"),
    }
    granularity = monitor.spec.granularities[0]
    profile_df = history.filter_by_granularity(
        monitor.profile.read(), granularity
    ).filter("slice_key IS NULL")
    drift_df = (
        history.filter_by_granularity(monitor.drift.read(), granularity)
        .filter(history.OVERALL_FILTER)
        .filter(
            (F.col("column_name") == monitor.spec.prediction_col)
            & (F.col("drift_type") == CONSECUTIVE)
        )
        .selectExpr("window_start", "js_distance AS prediction_js")
    )
    return (
        profile_df.groupBy("window_start")
        .agg(*named(metrics))
        .join(drift_df, "window_start", "left")
    )
