"""Inference log publishing and inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelvane.functions.values import finite, holds, named
from modelvane.operators import reports
from modelvane.operators.classification import accuracy
from modelvane.operators.deliveries import delay_stats
from modelvane.operators.groups import SLICE_KEYS, SPLIT_KEYS, Slices, by_day
from modelvane.operators.series import find_date_gaps
from modelvane.plans.catch_model import (
    ACCURACY_THRESHOLD,
    BATCH_FAULTS,
    CONTINUOUS_COLS,
    LABEL,
    LOADED,
    LOG,
    MODEL,
    PREDICTION,
    TIME,
    read_daily_log,
)
from modelvane.plans.logs.publishing import HEALTH_FAULTS, TREND_MEANS, publish_log
from modelvane.session import materialize
from modelvane.sources.catalog import Namespace
from modelvane.sources.tables import PUBLISHED_FIELDS, read_table


def publish_inference_log(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Publish the log as a catalog table and summarize the saved rows per model version.

    Also sets the session's current schema, so the table can be read by its unqualified name.
    """
    namespace = Namespace.open(spark, catalog, schema)
    namespace.make_current()
    stats = publish_log(
        read_table(spark, data_dir, LOG).select(*PUBLISHED_FIELDS), namespace.table(LOG)
    )
    summary = stats.select(
        MODEL,
        "rows",
        "pred_catch_rate",
        "actual_catch_rate",
        "accuracy",
        "avg_launch_speed",
    )
    return summary.orderBy(MODEL)


def log_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of the log's null hang times, negative launch angles and time range."""
    return reports.table_health(read_table(spark, data_dir, LOG), TIME, HEALTH_FAULTS)


def preview_log(spark: SparkSession, data_dir: str, *, rows: int = 20) -> DataFrame:
    """Return up to `rows` arbitrary log rows without a full scan."""
    return read_table(spark, data_dir, LOG).limit(rows)


def daily_model_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily volume, mean launch speed, and predicted vs. actual catch rate per model version.

    Rows with a null timestamp are grouped under a null day.
    """
    return reports.daily_trend(
        read_table(spark, data_dir, LOG), TIME, MODEL, TREND_MEANS
    )


def daily_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, null hang times and negative launch angles per day to detect bad batches.

    Rows with a null timestamp are grouped under a null day.
    """
    return reports.daily_quality(read_table(spark, data_dir, LOG), TIME, BATCH_FAULTS)


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion latency of each day's predictions to show when that day's metrics become reliable."""
    return delay_stats(read_daily_log(spark, data_dir), ["day"], TIME, LOADED)


def missing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges with no records, overall and per model, stadium and sensor."""
    slices = Slices.of(MODEL, "stadium", "sensor_id")
    active_days = slices.widen(
        slices.split(read_daily_log(spark, data_dir))
        .select("day", *SPLIT_KEYS)
        .distinct()
    )
    return find_date_gaps(
        active_days.filter("slice_key IS NULL OR slice_value IS NOT NULL"), SLICE_KEYS
    )


def build_healthy_baseline(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
    model: str = "glove_v1",
    min_accuracy: float = ACCURACY_THRESHOLD,
    max_percent_missing: float = 5,
) -> DataFrame:
    """Write a model's rows to `healthy_baseline` for the days that meet the accuracy and completeness thresholds.

    Returns the health check result and saved baseline row count for each of the model's days.
    """
    model_log = read_daily_log(spark, data_dir).filter(F.col(MODEL) == model)
    row_count = F.count("*")
    accuracy_score = accuracy(PREDICTION, LABEL)
    max_missing_count = F.greatest(
        *(F.count_if(finite(name).isNull()) for name in CONTINUOUS_COLS)
    )
    is_healthy = holds(
        (accuracy_score >= min_accuracy)
        & (max_missing_count * 100 <= row_count * max_percent_missing)
    )
    health_aggs = {
        "n": row_count,
        "accuracy_score": accuracy_score,
        "most_missing": max_missing_count,
        "is_healthy": is_healthy,
    }
    daily_health = materialize(model_log.groupBy("day").agg(*named(health_aggs)))
    healthy_days = [row.day for row in daily_health.filter("is_healthy").collect()]
    target = Namespace.open(spark, catalog, schema).table("healthy_baseline")
    baseline = target.replace(
        model_log.filter(F.col("day").isin(healthy_days)).drop("day")
    )
    baseline_counts = (
        by_day(baseline, TIME).groupBy("day").agg(row_count.alias("baseline_rows"))
    )
    return daily_health.join(baseline_counts, "day", "left").fillna(
        {"baseline_rows": 0}
    )
