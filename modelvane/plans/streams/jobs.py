"""Streaming jobs that incrementally update tables as predictions arrive.

Each job processes the available files, `files_per_batch` per micro-batch, and returns its output table.
Rerunning a job on the same schema processes only new files. The output is independent of arrival
order, batch boundaries and restarts.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelvane.functions.values import named
from modelvane.functions.windows import to_utc_date
from modelvane.operators import divergence
from modelvane.operators.classification import is_correct, outcome_counts
from modelvane.operators.groups import SLICE_KEYS, SPLIT_KEYS, Slices, by_day
from modelvane.operators.histograms import bucket_counts
from modelvane.operators.profile import profile
from modelvane.operators.reports import fault_counts
from modelvane.operators.validation import bin_specs_from_rules
from modelvane.plans.catch_model import (
    ACCURACY_THRESHOLD,
    BASELINE_LOG,
    BATCH_FAULTS,
    CONTINUOUS_COLS,
    DRIFT_THRESHOLD,
    LABEL,
    LOADED,
    LOG,
    MODEL,
    MONITORED_COLS,
    PLAY,
    PREDICTION,
    TIME,
)
from modelvane.session import materialize
from modelvane.sources.catalog import Namespace
from modelvane.sources.partitioned import RewritableTable, TimeOrderedTable
from modelvane.sources.tables import read_stream, read_table
from modelvane.streaming.bursts import build_burst_writer
from modelvane.streaming.drift import build_drift_writer
from modelvane.streaming.matching import IntervalJoinRule, build_match_writer
from modelvane.streaming.sinks import (
    build_dedup_append_writer,
    run_available_now,
    small_state_session,
    build_upsert_writer,
)

DRIFT_MEASURES = ("n_current", "n_compared", "js_distance")


def stream_ingest_once(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate redelivered predictions and append each to `streamed_log` exactly once."""
    records = read_stream(spark, data_dir, LOG, files_per_batch).drop(LOADED)
    table = TimeOrderedTable.by_day_of(
        Namespace.open(spark, catalog, schema).table("streamed_log"), TIME
    )
    run_available_now(build_dedup_append_writer(records, table))
    return table.read().select(*records.columns)


def stream_daily_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert daily column profiles per model version into `live_profile` to surface bad batches immediately."""
    metrics = profile(
        _read_daily_log_stream(spark, data_dir, files_per_batch),
        ["day", MODEL],
        MONITORED_COLS,
    )
    table = RewritableTable.by_month_of(
        Namespace.open(spark, catalog, schema).table("live_profile"), F.col("day")
    )
    run_available_now(
        build_upsert_writer(metrics, table, ["day", MODEL, "column_name"])
    )
    return table.read().select(*metrics.columns)


def stream_accuracy_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
    files_per_batch: int | None = None,
    threshold: float = ACCURACY_THRESHOLD,
) -> DataFrame:
    """Upsert per-model accuracy and alerts into `live_accuracy_alerts`, using 24-hour windows with a 6-hour slide."""
    accuracy = F.try_divide("correct", "labeled")
    alerts = (
        _read_daily_log_stream(spark, data_dir, files_per_batch)
        .groupBy(F.window(TIME, "24 hours", "6 hours"), MODEL)
        .agg(*named(outcome_counts(PREDICTION, LABEL)))
        .withColumns({"accuracy_score": accuracy, "triggered": accuracy < threshold})
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "* EXCEPT (window, correct)",
        )
    )
    table = Namespace.open(spark, catalog, schema).table("live_accuracy_alerts")
    run_available_now(
        build_upsert_writer(
            alerts,
            RewritableTable.by_month_of(table, to_utc_date("window_start")),
            ["window_start", MODEL],
        )
    )
    return table.read().select(*alerts.columns)


def stream_prediction_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
    files_per_batch: int | None = None,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Update `live_prediction_drift` with day-over-day prediction drift alerts, overall and per stadium."""
    log = _read_daily_log_stream(spark, data_dir, files_per_batch).filter(
        F.isnotnull(PREDICTION)
    )
    stadium_slices = Slices.of("stadium")
    keys = ["day", *SLICE_KEYS]

    def compute_drift(counts: DataFrame) -> DataFrame:
        drift = divergence.compare_pairs(
            divergence.pair_with_previous_days(stadium_slices.widen(counts), keys), keys
        )
        return drift.select(
            *keys,
            *DRIFT_MEASURES,
            (F.col("js_distance") > threshold).alias("triggered"),
        )

    counts = bucket_counts(
        stadium_slices.split(log), ["day", *SPLIT_KEYS], [PREDICTION]
    )
    table = Namespace.open(spark, catalog, schema).table("live_prediction_drift")
    run_available_now(
        build_drift_writer(counts, table, keys, compute_drift, lookback=1)
    )
    return table.read().select(*keys, *DRIFT_MEASURES, "triggered")


def stream_baseline_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update `live_baseline_drift` with each model version's daily drift from the baseline.

    Bin edges are fixed by the column rules. If their bounds change, run the job in a new schema.
    """
    bin_specs = bin_specs_from_rules(
        read_table(spark, data_dir, "column_rules"), CONTINUOUS_COLS
    )
    baseline = materialize(
        bucket_counts(
            read_table(spark, data_dir, BASELINE_LOG), [], list(bin_specs), bin_specs
        )
    )
    keys = ["day", MODEL, "column_name"]

    def compute_drift(counts: DataFrame) -> DataFrame:
        drift = divergence.compare_with_baseline(
            counts, baseline, keys, ["column_name"]
        )
        return drift.filter("js_distance IS NOT NULL").select(*keys, *DRIFT_MEASURES)

    log = _read_daily_log_stream(spark, data_dir, files_per_batch)
    table = Namespace.open(spark, catalog, schema).table("live_baseline_drift")
    run_available_now(
        build_drift_writer(
            bucket_counts(log, ["day", MODEL], list(bin_specs), bin_specs),
            table,
            keys,
            compute_drift,
        )
    )
    return table.read().select(*keys, *DRIFT_MEASURES)


def stream_label_join(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
    files_per_batch: int | None = None,
    within_hours: int = 72,
) -> DataFrame:
    """Join predictions to labels assigned within `within_hours` after the play and append to `live_labeled_plays`."""
    log = read_stream(spark, data_dir, LOG, files_per_batch)
    updates = read_stream(spark, data_dir, "label_updates", files_per_batch)
    predictions = log.filter(F.isnotnull(PREDICTION)).select(
        PLAY, MODEL, TIME, PREDICTION
    )
    labels = updates.filter(F.isnotnull(LABEL)).drop("label_source")
    join_rule = IntervalJoinRule(
        PLAY, TIME, "labeled_at", timedelta(hours=within_hours)
    )

    def add_is_correct(matches: DataFrame) -> DataFrame:
        return matches.withColumn("is_correct", is_correct(PREDICTION, LABEL))

    table = Namespace.open(spark, catalog, schema).table("live_labeled_plays")
    run_available_now(
        build_match_writer(predictions, labels, join_rule, table, add_is_correct)
    )
    return table.read().select(
        "update_id", MODEL, TIME, PREDICTION, PLAY, "labeled_at", LABEL, "is_correct"
    )


def stream_fault_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
    files_per_batch: int | None = None,
    gap_minutes: int = 60,
) -> DataFrame:
    """Sessionize faulty readings per sensor into `live_fault_bursts` to show when a bad batch started and ended."""
    log = read_stream(spark, data_dir, LOG, files_per_batch)
    faulty_readings = log.filter("sensor_id IS NOT NULL").filter(
        " OR ".join(BATCH_FAULTS.values())
    )
    count_exprs = {"n": F.count("*"), **fault_counts(BATCH_FAULTS)}
    table = Namespace.open(spark, catalog, schema).table("live_fault_bursts")
    run_available_now(
        build_burst_writer(
            faulty_readings,
            table,
            ["sensor_id"],
            TIME,
            timedelta(minutes=gap_minutes),
            count_exprs,
        )
    )
    return table.read().select("sensor_id", "first_at", "last_at", *count_exprs)


def _read_daily_log_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    """Stream the log rows that have a timestamp, adding a `day` column, for use in stateful aggregations."""
    return by_day(
        read_stream(small_state_session(spark), data_dir, LOG, files_per_batch), TIME
    )
