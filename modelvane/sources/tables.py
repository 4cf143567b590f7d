"""Readers for input tables at `<data_dir>/<name>.parquet`, each a single file or a directory of files.

If `data_dir` is `catalog:[<catalog>.]<schema>`, tables are read from that schema instead, which lets one job
read another's output.

Batch jobs can read any table using its actual schema, and fail if a required column is missing. The schemas
below document what the jobs expect, and are applied only when reading streams and raw JSON lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelvane.sources.catalog import Namespace

CATALOG_PREFIX = "catalog:"

PUBLISHED_FIELDS = {
    "play_id": "string",
    "event_timestamp": "timestamp",
    "model_version": "string",
    "launch_speed": "double",
    "launch_angle": "double",
    "hang_time": "double",
    "spray_angle": "double",
    "hit_distance": "double",
    "fielder_position": "string",
    "fielder_start_distance": "double",
    "stadium": "string",
    "caught_probability": "double",
    "predicted_caught": "int",
    "actual_caught": "int",
}
PREDICTION_FIELDS = {**PUBLISHED_FIELDS, "sensor_id": "bigint"}

SCHEMAS = {
    "inference_log": {**PREDICTION_FIELDS, "ingested_at": "timestamp"},
    "baseline_log": PREDICTION_FIELDS,
    "label_updates": {
        "update_id": "bigint",
        "play_id": "string",
        "labeled_at": "timestamp",
        "actual_caught": "int",
        "label_source": "string",
    },
    "landing_lines": {
        "line_id": "bigint",
        "received_at": "timestamp",
        "source_file": "string",
        "body": "string",
    },
    "trajectory_log": {
        "record_id": "bigint",
        "scored_at": "timestamp",
        "model_id": "string",
        "sensor_id": "bigint",
        "exit_speed": "double",
        "apex_height": "decimal(7,2)",
        "spin_rpm": "int",
        "is_night": "boolean",
        "surface": "string",
        "weather": "struct<temp_c:double,wind_kph:double>",
        "class_scores": "array<double>",
        "scout_note": "string",
        "predicted_type": "string",
        "actual_type": "string",
    },
    "sensor_calibrations": {
        "calibration_id": "bigint",
        "sensor_id": "bigint",
        "calibrated_at": "timestamp",
        "firmware": "string",
    },
    "monitor_specs": {
        "monitor_name": "string",
        "table_name": "string",
        "timestamp_col": "string",
        "model_id_col": "string",
        "prediction_col": "string",
        "label_col": "string",
        "granularities": "array<string>",
        "slice_cols": "array<string>",
        "baseline_table": "string",
    },
    "alert_rules": {
        "rule_name": "string",
        "metric": "string",
        "column_name": "string",
        "direction": "string",
        "threshold": "double",
    },
    "column_rules": {
        "column_name": "string",
        "is_required": "boolean",
        "min_value": "double",
        "max_value": "double",
        "allowed_values": "array<string>",
    },
}


def get_schema_ddl(name: str) -> str:
    return ", ".join(
        f"{field} {data_type}" for field, data_type in SCHEMAS[name].items()
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` from `data_dir`. A name containing a slash is treated as a standalone Parquet path."""
    if "/" in name:
        return spark.read.parquet(name)
    if data_dir.startswith(CATALOG_PREFIX):
        catalog, _, schema = (
            data_dir.removeprefix(CATALOG_PREFIX).replace("`", "").rpartition(".")
        )
        return Namespace.open(spark, catalog or None, schema).table(name).read()
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table as a file stream that also picks up files added later."""
    if data_dir.startswith(CATALOG_PREFIX):
        raise ValueError(
            "a stream needs a folder, since it would count the rows of a rewritten table again"
        )
    reader = spark.readStream.schema(get_schema_ddl(name))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # File streams accept only a directory or a glob. This glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
