"""Inference log ingestion, validation and correction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelvane.functions.values import named
from modelvane.operators import validation
from modelvane.operators.deliveries import latest_per_key
from modelvane.plans.catch_model import (
    LABEL,
    LOADED,
    LOG,
    MODEL,
    PLAY,
    PREDICTION,
    TIME,
)
from modelvane.plans.ingest.landing import ingest_raw_lines
from modelvane.session import run_concurrently
from modelvane.sources import json_lines
from modelvane.sources.catalog import Namespace
from modelvane.sources.merges import merge_labels, upsert_corrections
from modelvane.sources.partitioned import RewritableTable
from modelvane.sources.tables import PREDICTION_FIELDS, SCHEMAS, read_table


def ingest_landing_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Ingest raw JSON lines into `landed_plays` and quarantine invalid ones in `rejected_lines` with a reason.

    Previously ingested lines are skipped. Returns every saved line with its status and parsed values.
    """
    landed_df, rejected_df = ingest_raw_lines(
        read_table(spark, data_dir, "landing_lines"),
        Namespace.open(spark, catalog, schema),
    )
    lines = landed_df.withColumn("status", F.lit(json_lines.OK)).unionByName(
        rejected_df, allowMissingColumns=True
    )
    return lines.select("line_id", "status", *PREDICTION_FIELDS)


def upsert_landed_plays(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Upsert newly landed and corrected predictions into `merged_log`, a corrected copy of the log.

    The latest valid line per play and model version replaces all matching rows, or is inserted if none match.
    """
    namespace = Namespace.open(spark, catalog, schema)
    landed_df, _ = ingest_raw_lines(
        read_table(spark, data_dir, "landing_lines"), namespace
    )
    target = RewritableTable.by_day_of(namespace.table("merged_log"), TIME)
    log = read_table(spark, data_dir, LOG)
    upsert_corrections(
        target,
        log,
        landed_df.withColumnRenamed("line_id", "correction_id"),
        [PLAY, MODEL],
        LOADED,
    )
    action = F.col("merge_action").alias("action")
    return target.read().select(
        PLAY,
        MODEL,
        action,
        TIME,
        "hang_time",
        "hit_distance",
        PREDICTION,
        LABEL,
        LOADED,
    )


def landing_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in the raw lines: new, renamed and retyped fields, with first and last seen times."""
    fields = json_lines.profile_json_fields(
        read_table(spark, data_dir, "landing_lines"), "body", "received_at"
    )
    return fields.withColumn("is_known", F.col("field_name").isin(*SCHEMAS[LOG]))


def validate_and_quarantine(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Split the log into `clean_log` and `quarantined_log` using the column rules, and return the violations.

    Rules that reference columns missing from the log are written to `unknown_column_rules`.
    """
    log = read_table(spark, data_dir, LOG)
    rules = read_table(spark, data_dir, "column_rules")
    valid_df, invalid_df = validation.split_by_rules(
        log, validation.collect_column_rules(rules, log.columns)
    )
    namespace = Namespace.open(spark, catalog, schema)
    quarantined_df, *_ = run_concurrently(
        spark,
        lambda: namespace.table("quarantined_log").replace(invalid_df),
        lambda: namespace.table("clean_log").replace(valid_df),
        lambda: namespace.table("unknown_column_rules").replace(
            validation.rules_for_unknown_columns(rules, log.columns)
        ),
    )
    return quarantined_df.select(PLAY, MODEL, LOADED, "n_faults", "faults")


def compact_redeliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Deduplicate the log into `compacted_log`, keeping the latest record per play and model version."""
    is_partly_labeled = F.count(LABEL).between(1, F.count("*") - 1)
    delivery_aggs = {
        "deliveries": F.count("*"),
        "first_ingested_at": F.min(LOADED),
        "label_changed": is_partly_labeled | ~F.min(LABEL).eqNullSafe(F.max(LABEL)),
    }
    log = read_table(spark, data_dir, LOG)
    latest_df = latest_per_key(
        log, [PLAY, MODEL], [LOADED, TIME, PREDICTION, LABEL], *named(delivery_aggs)
    )
    compacted_df = (
        Namespace.open(spark, catalog, schema).table("compacted_log").replace(latest_df)
    )
    return compacted_df.select(
        PLAY, MODEL, TIME, PREDICTION, LABEL, LOADED, *delivery_aggs
    )


def merge_late_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Merge late-arriving, corrected and retracted labels into `relabeled_log`, a corrected copy of the log.

    Updates with no matching play in the log are written to `unmatched_label_updates`.
    """
    namespace = Namespace.open(spark, catalog, schema)
    target = RewritableTable.by_day_of(namespace.table("relabeled_log"), TIME)
    log = read_table(spark, data_dir, LOG)
    unmatched_df = merge_labels(
        target,
        log,
        read_table(spark, data_dir, "label_updates"),
        PLAY,
        LABEL,
        watched=[LOADED],
    )
    namespace.table("unmatched_label_updates").replace(unmatched_df)
    return target.read().select(
        PLAY,
        MODEL,
        LOADED,
        F.col("logged_label").alias("old_label"),
        LABEL,
        "update_id",
    )
