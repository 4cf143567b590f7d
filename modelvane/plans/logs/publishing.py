"""Publish an inference log as a catalog table and validate the written data."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from modelvane.operators.groups import sums
from modelvane.operators.reports import health_aggregates, model_summary
from modelvane.plans.catch_model import (
    LABEL,
    MODEL,
    NEGATIVE_ANGLE,
    NO_HANG_TIME,
    PREDICTION,
    TIME,
)
from modelvane.sources.catalog import Table
from modelvane.sources.partitioned import PartitionedTable

logger = logging.getLogger(__name__)

# Means used to detect sensor shift and model bias, as alias -> (source column, decimal places).
TREND_MEANS = {
    "avg_launch_speed": ("launch_speed", 1),
    "pred_catch_rate": (PREDICTION, 3),
    "actual_catch_rate": (LABEL, 3),
}
HEALTH_FAULTS = {"hang_time_nulls": NO_HANG_TIME, "neg_launch_angle": NEGATIVE_ANGLE}


def publish_log(log_df: DataFrame, table: Table) -> DataFrame:
    """Overwrite `table` with `log_df`, validate the saved rows, and return the validation results per model.

    The results are saved as `<table>_validation`. Raises `RuntimeError` if the table's row count does not
    match the number of rows written.
    """
    if isinstance(table, PartitionedTable) and table.gather:
        # Count rows after the shuffle, where retried tasks are not double-counted.
        log_df = table.gathered(log_df)
        table = replace(table, gather=False)
    observation = Observation()
    log_df = log_df.observe(observation, F.count("*").alias("rows"))
    health_aggs = health_aggregates(TIME, HEALTH_FAULTS)
    summary_df = model_summary(
        table.replace(log_df), MODEL, PREDICTION, LABEL, TREND_MEANS, *health_aggs
    )
    validation_df = table.beside("validation").replace(summary_df)
    time_range = F.min("min_ts").cast("string").alias("from"), F.max("max_ts").cast(
        "string"
    ).alias("to")
    totals = validation_df.agg(*sums("rows", *HEALTH_FAULTS), *time_range).first()
    logger.info("published %s: %s", table, totals.asDict())
    if (actual_count := totals.rows or 0) != (
        expected_count := observation.get.get("rows", 0)
    ):
        raise RuntimeError(
            f"{table} holds {actual_count} rows instead of {expected_count}"
        )
    return validation_df
