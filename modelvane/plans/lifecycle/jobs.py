"""Monitor lifecycle jobs: custom tables, incremental loads, configuration changes and data corrections."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelvane.functions.values import column, null
from modelvane.functions.windows import (
    DAY,
    HOUR,
    MONTH,
    WEEK,
    parse_timestamp,
    to_utc_date,
)
from modelvane.monitor import Monitor, MonitorSpec, alerts, commands, history
from modelvane.monitor.incremental import IncrementalMonitor
from modelvane.monitor.metrics import BASELINE, CONSECUTIVE, INPUT, TABLE_ROW
from modelvane.monitor.revision import refresh_changed_days
from modelvane.monitor.store import monitor_tables
from modelvane.operators.groups import SLICE_KEYS
from modelvane.operators.joins import join_on
from modelvane.operators.profile import METRICS
from modelvane.operators.quantiles import PERCENTILES
from modelvane.plans.catch_model import (
    ACCURACY_THRESHOLD,
    BASELINE_LOG,
    DAILY_MONITOR,
    DRIFT_THRESHOLD,
    LABEL,
    LATER_LOAD_DATES,
    LOADED,
    LOG,
    MODEL,
    PLAY,
    SLICE_COLS,
    TIME,
    resolve_monitor_spec,
)
from modelvane.plans.ingest.landing import ingest_raw_lines
from modelvane.session import run_concurrently, create_small_df
from modelvane.sources.catalog import Namespace
from modelvane.sources.merges import merge_labels, upsert_corrections
from modelvane.sources.partitioned import AppendOnlyTable, RewritableTable
from modelvane.sources.tables import CATALOG_PREFIX, read_table

LINEITEM_MONITOR = MonitorSpec(
    table="lineitem",
    name="mine",
    timestamp_col="l_shipdate",
    granularities=(MONTH,),
    slices=("l_returnflag",),
    key_cols=("l_orderkey", "l_partkey", "l_suppkey", "l_linenumber"),
)

PERCENTILE_MONITOR = replace(
    DAILY_MONITOR,
    name=f"{LOG}_percentiles",
    granularities=(DAY, WEEK),
    quantiles=tuple(PERCENTILES.values()),
    class_scores=True,
)

CORRECTED_LOG = "corrected_log"

_STAGE_REPORT_SCHEMA = (
    "stage string, source_rows bigint, has_state boolean, n_groups bigint, consecutive_pairs bigint, "
    "baseline_slices bigint, baseline_pairs bigint, latest_accuracy double"
)


def monitor_own_table(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
    spec: MonitorSpec | Mapping | None = None,
    copy: bool = True,
) -> DataFrame:
    """Monitor any table using its own schema, with or without a model, and return each column's profile and drift.

    `spec` defines the table (or a Parquet path plus a `name`) and its column roles. The default spec, named `mine`,
    monitors `lineitem` by month. If `copy` is set, file sources are first saved as a table under the monitor's
    name. Catalog tables are always read in place.
    """
    if not isinstance(spec, MonitorSpec):
        spec = (
            MonitorSpec(**spec)
            if spec and "table" in spec
            else replace(LINEITEM_MONITOR, **(spec or {}))
        )
    monitor = Monitor(Namespace.open(spark, catalog, schema), spec, data_dir=data_dir)
    if copy and not data_dir.startswith(CATALOG_PREFIX):
        monitor = monitor.copied_into_schema()
    monitor.refresh()

    keys = [
        "granularity",
        "window",
        spec.model_col,
        "is_pooled",
        *SLICE_KEYS,
        "column_name",
    ]
    profile = monitor.profile.read().filter(
        f"log_type = '{INPUT}' AND column_name != '{TABLE_ROW}'"
    )
    drift = (
        monitor.drift.read()
        .filter(f"drift_type = '{CONSECUTIVE}'")
        .select(*map(column, keys), "js_distance")
    )
    start = F.col("window.start")
    group_cols = [
        (start if HOUR in spec.granularities else to_utc_date(start)).alias(
            "window_start"
        )
    ]
    group_cols += ["granularity"] if len(spec.distinct_granularities) > 1 else []
    group_cols += [column(spec.model_col)] if spec.model_id_col else []
    return join_on(profile, drift, keys, "left").select(
        *group_cols, *SLICE_KEYS, "column_name", *METRICS, "js_distance"
    )


def percentile_history(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
    cutoffs: Sequence[str] = LATER_LOAD_DATES,
) -> DataFrame:
    """Incrementally update the percentiles in a monitor's saved profile and return their changes between windows.

    The monitor is refreshed up to each ingestion time in `cutoffs`, then once more for the remaining rows. It reads
    only new rows and keeps a bounded-size sketch per group, so percentiles may have a rank error of 0.5%.
    """
    monitor = Monitor(
        Namespace.open(spark, catalog, schema), PERCENTILE_MONITOR, data_dir=data_dir
    )
    for cutoff in (*cutoffs, None):
        IncrementalMonitor(monitor, LOADED).refresh(cutoff)
    return history.percentile_history(
        monitor.profile.read(), MODEL, list(PERCENTILES), shifts=("p05", "p50", "p95")
    )


def saved_monitor_lifecycle(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Run the full monitor lifecycle on a copy of the log and report the persisted state after each stage.

    The monitor is defined once, then backfilled, refreshed after an append, updated with another slice and a baseline,
    checked for alerts, and deleted twice. Each stage uses the same commands as a production monitor.
    """
    namespace = Namespace.open(spark, catalog, schema)
    name = "rehearsal_log"
    log = read_table(spark, data_dir, LOG)
    monitor_kwargs = {
        "catalog": namespace.catalog,
        "schema": namespace.schema,
        "name": name,
    }
    source = AppendOnlyTable.by_day_of(namespace.table(name), TIME)
    is_initial_load = F.col(LOADED) < parse_timestamp(LATER_LOAD_DATES[-1])

    def backfill() -> None:
        source.replace(log.filter(is_initial_load))
        spec = replace(DAILY_MONITOR, table=name, slices=SLICE_COLS[:1])
        commands.define_monitor(
            spark, catalog=namespace.catalog, schema=namespace.schema, spec=spec
        )
        commands.refresh_monitor(spark, **monitor_kwargs)

    def append_and_refresh() -> None:
        source.append(log.filter(~is_initial_load))
        commands.refresh_monitor(spark, **monitor_kwargs)

    def update_spec() -> None:
        baseline = namespace.table("rehearsal_baseline")
        baseline.replace(read_table(spark, data_dir, BASELINE_LOG))
        commands.edit_monitor(
            spark,
            **monitor_kwargs,
            changes={"slices": SLICE_COLS, "baseline_table": baseline.name},
        )

    stages = {
        "backfilled": backfill,
        "grown": append_and_refresh,
        "edited": update_spec,
        "alerted": lambda: commands.alert_on_monitor(spark, **monitor_kwargs),
        "deleted": lambda: [
            commands.delete_monitor(spark, **monitor_kwargs) for _ in range(2)
        ],
    }
    report, cache = [], {}
    for stage, run_stage in stages.items():
        run_stage()
        has_state = any(table.exists() for table in monitor_tables(namespace, name))
        df = source.read()
        monitor = Monitor.find(namespace, name)
        report.append(
            (
                stage,
                _cached_read(cache, df.count, df),
                has_state,
                *_saved_counts(monitor, cache),
            )
        )
    return create_small_df(spark, report, _STAGE_REPORT_SCHEMA)


def nightly_corrections_run(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
    spec: MonitorSpec | Mapping | None = None,
    min_accuracy: float = ACCURACY_THRESHOLD,
    max_drift: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Merge landed predictions and late labels into the monitored log, and refresh the affected metrics and alerts.

    The log is stored as `corrected_log`. Daily metrics from before and after the corrections are written to
    `corrected_log_report` and returned. Every step is idempotent, and a rerun reuses the existing 'before'
    snapshot as long as the input row counts are unchanged.
    """
    namespace = Namespace.open(spark, catalog, schema)
    spec = replace(
        resolve_monitor_spec(
            namespace, spec, replace(DAILY_MONITOR, table=CORRECTED_LOG)
        ),
        table=CORRECTED_LOG,
    )
    log, lines, label_updates = (
        read_table(spark, data_dir, name)
        for name in (LOG, "landing_lines", "label_updates")
    )
    baseline = (
        read_table(spark, data_dir, spec.baseline_table)
        if spec.baseline_table
        else None
    )
    spec.validate(log, baseline)
    monitor = Monitor(namespace, spec, baseline=baseline)
    merged_table = RewritableTable.by_day_of(monitor.source.beside("plays"), TIME)
    corrected_table = RewritableTable.by_day_of(monitor.source, TIME)
    report = RewritableTable(
        namespace, f"{CORRECTED_LOG}_report", "stage", F.col("stage"), gather=False
    )

    def refresh_monitor() -> None:
        monitor.define()
        refresh_changed_days(monitor, corrected_table)
        monitor.alerts.replace(alerts.standard_alerts(monitor, min_accuracy, max_drift))

    def run_stage(stage: str, plays: DataFrame, labels: DataFrame) -> DataFrame:
        merged_df = upsert_corrections(
            merged_table, log, plays, [PLAY, MODEL], LOADED, sparse=True
        )
        unmatched_df = merge_labels(
            corrected_table,
            merged_df,
            labels,
            PLAY,
            LABEL,
            watched=[MODEL, LOADED, "correction_id"],
        )
        run_concurrently(
            spark,
            lambda: corrected_table.beside("unmatched_labels").replace(unmatched_df),
            refresh_monitor,
        )
        return _daily_report(monitor, min_accuracy).withColumn("stage", F.lit(stage))

    def ensure_before_snapshot() -> None:
        input_counts = {"rows": [df.count() for df in (log, lines, label_updates)]}
        if report.marks() != input_counts:
            empty_corrections = log.withColumn("correction_id", null("bigint")).limit(0)
            report.replace(
                run_stage("before", empty_corrections, label_updates.limit(0)),
                input_counts,
            )

    _, (landed_df, _) = run_concurrently(
        spark, ensure_before_snapshot, lambda: ingest_raw_lines(lines, namespace)
    )
    report.rewrite(
        run_stage(
            "after",
            landed_df.withColumnRenamed("line_id", "correction_id"),
            label_updates,
        ),
        ["after"],
    )
    return report.read().selectExpr("stage", "* EXCEPT (stage)")


def _daily_report(monitor: Monitor, min_accuracy: float) -> DataFrame:
    metrics = {
        "count": (TABLE_ROW, "count"),
        "accuracy_score": (TABLE_ROW, "accuracy_score"),
        "hang_time_count": ("hang_time", "count"),
        "avg_hit_distance": ("hit_distance", "avg"),
        "max_hit_distance": ("hit_distance", "max"),
    }
    profile = monitor.profile.read().filter(
        F.col("granularity") == monitor.spec.granularities[0]
    )
    count_col, accuracy_col, *other_cols = metrics
    triggered = alerts.breaches_threshold(
        accuracy_col, alerts.BELOW, min_accuracy
    ).alias("triggered")
    return history.pivot_metrics(
        profile.filter("slice_key IS NULL"), monitor.spec.model_col, metrics
    ).select(
        to_utc_date("window_start").alias("day"),
        column(monitor.spec.model_col),
        count_col,
        accuracy_col,
        triggered,
        *other_cols,
    )


def _saved_counts(monitor: Monitor | None, cache: dict) -> tuple:
    """Return the group counts, comparison counts and latest accuracy from a monitor's tables."""
    if monitor is None:
        return ()
    profile = monitor.profile.read()
    drift = monitor.drift.read()

    def collect_stats() -> tuple:
        groups = dict(
            profile.filter(F.col("column_name") == TABLE_ROW)
            .groupBy("log_type")
            .count()
            .collect()
        )
        prediction_drift = drift.filter(
            F.col("column_name") == monitor.spec.prediction_col
        )
        pairs = dict(prediction_drift.groupBy("drift_type").count().collect())
        counts = (
            groups.get(INPUT, 0),
            pairs.get(CONSECUTIVE, 0),
            groups.get(BASELINE, 0),
            pairs.get(BASELINE, 0),
        )
        return *counts, alerts.latest_accuracy(profile).first().latest_accuracy

    return _cached_read(cache, collect_stats, profile, drift)


def _cached_read(
    cache: dict, read_fn: Callable[[], int | tuple], *dfs: DataFrame
) -> int | tuple:
    """Return the result of `read_fn`, cached by the input files of `dfs`. This is safe as data files are immutable."""
    cache_key = tuple(frozenset(df.inputFiles()) for df in dfs)
    if cache_key not in cache:
        cache[cache_key] = read_fn()
    return cache[cache_key]
