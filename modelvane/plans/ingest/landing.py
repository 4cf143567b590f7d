"""Idempotent ingestion of raw JSON lines into typed rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelvane.operators.joins import join_on, lookup_join
from modelvane.plans.catch_model import LOADED, MODEL, PLAY
from modelvane.session import materialize, run_concurrently
from modelvane.sources import json_lines
from modelvane.sources.catalog import Namespace
from modelvane.sources.partitioned import DAY_COL, AppendOnlyTable
from modelvane.sources.tables import PREDICTION_FIELDS, SCHEMAS


def ingest_raw_lines(
    raw_df: DataFrame, namespace: Namespace
) -> tuple[DataFrame, DataFrame]:
    """Append valid lines to `landed_plays` and invalid lines to `rejected_lines`, and return both tables in full.

    Lines whose `line_id` already exists in either table are skipped before parsing.
    """
    landed_table = AppendOnlyTable.by_day_of(namespace.table("landed_plays"), LOADED)
    rejected_table = AppendOnlyTable.by_day_of(
        namespace.table("rejected_lines"), "received_at"
    )
    raw_df = raw_df.select(*SCHEMAS["landing_lines"])
    if tables := [table for table in (landed_table, rejected_table) if table.recover()]:
        partitions = rejected_table.partitions_of(raw_df)
        existing_ids = reduce(
            DataFrame.union,
            (table.read_partitions(partitions).select("line_id") for table in tables),
        )
        new_ids = join_on(
            raw_df.select("line_id"), existing_ids, ["line_id"], "left_anti"
        )
        raw_df = lookup_join(raw_df, new_ids, ["line_id"], "left_semi")

    is_valid = F.col("status") == json_lines.OK
    parsed_df = json_lines.read_records(
        raw_df, "body", PREDICTION_FIELDS, required=[PLAY, MODEL]
    )
    lines = materialize(parsed_df.withColumn("body", F.when(~is_valid, F.col("body"))))
    valid_df = lines.filter(is_valid).select(
        *PREDICTION_FIELDS, F.col("received_at").alias(LOADED), "line_id"
    )
    invalid_df = lines.filter(~is_valid).select(*SCHEMAS["landing_lines"], "status")
    run_concurrently(
        namespace.spark,
        lambda: landed_table.append(valid_df),
        lambda: rejected_table.append(invalid_df),
    )
    return landed_table.read().drop(DAY_COL), rejected_table.read().drop(DAY_COL)
