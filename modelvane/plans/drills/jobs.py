"""Synthetic data generation and fault injection for testing monitors.

Random values depend only on `seed` and the row key, so they are reproducible and independent of other rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelvane.functions.draws import RandomGenerator
from modelvane.functions.statistics import logit, threshold_class
from modelvane.functions.values import holds, is_finite
from modelvane.functions.windows import to_utc_date
from modelvane.operators import faults
from modelvane.operators.divergence import compare_with_baseline
from modelvane.operators.faults import Timeline
from modelvane.operators.groups import by_day
from modelvane.operators.histograms import BinSpec, bucket_counts
from modelvane.plans.catch_model import (
    BASELINE_LOG,
    DRIFT_THRESHOLD,
    LABEL,
    LOG,
    MODEL,
    PLAY,
    SCORE,
    TIME,
    VALID_RANGES,
    played_since,
    reported_score,
)
from modelvane.plans.drills import scenario
from modelvane.plans.drills.scenario import TIMELINE
from modelvane.plans.logs.publishing import publish_log
from modelvane.session import materialize
from modelvane.sources.catalog import Namespace
from modelvane.sources.partitioned import PartitionedTable
from modelvane.sources.tables import read_table

# Midpoint of the two-week baseline period.
CHANGE_POINT = "2025-04-23"


def generate_inference_log(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
    table: str = "synthetic_log",
    rows: int | None = None,
    start: str = TIMELINE.start,
    days: int = TIMELINE.days,
    change_day: int = TIMELINE.change_day,
    bad_day: int = TIMELINE.bad_day,
    seed: int = 0,
) -> DataFrame:
    """Generate, save and validate a synthetic log containing a sensor shift, a biased rollout and a bad batch.

    The row count defaults to that of the real log, so monitors are tested under a realistic load.
    """
    rows = read_table(spark, data_dir, LOG).count() if rows is None else rows
    target = PartitionedTable.by_day_of(
        Namespace.open(spark, catalog, schema).table(table), TIME
    )
    publish_log(
        scenario.synthetic_log(
            spark, rows, Timeline(start, days, change_day, bad_day), seed
        ),
        target,
    )
    return target.read().drop(target.partition_col)


def add_synthetic_columns(
    spark: SparkSession, data_dir: str, *, seed: int = 0
) -> DataFrame:
    """Generate a formatted key and uniform, normal, correlated and weighted test columns per trajectory record."""
    rng = RandomGenerator("record_id", seed)
    keyed_df = read_table(spark, data_dir, "trajectory_log").select(
        "record_id",
        scenario.play_key("record_id").alias("row_key"),
        rng.uniform("u").alias("u"),
        rng.integer("day", TIMELINE.days).alias("day_index"),
    )
    return scenario.with_flight_features(keyed_df, rng)


def retime_into_scenario(
    spark: SparkSession, data_dir: str, *, seed: int = 0
) -> DataFrame:
    """Distribute baseline plays over the 35-day test timeline and tag each with its regime and model version."""
    plays = read_table(spark, data_dir, BASELINE_LOG).select(PLAY)
    return TIMELINE.spread(plays, RandomGenerator(PLAY, seed), "scenario_time", MODEL)


def inject_feature_shift(
    spark: SparkSession,
    data_dir: str,
    *,
    since: str = CHANGE_POINT,
    shift: float = scenario.SPEED_SHIFT,
) -> DataFrame:
    """Simulate a sensor recalibration by increasing baseline launch speeds from `since` onward."""
    is_shifted = holds(played_since(since) & is_finite("launch_speed"))
    speed = faults.inject_covariate_drift(
        "launch_speed", is_shifted, shift, scenario.SPEED_CAP
    )
    injected_cols = is_shifted.alias("is_shifted"), speed.alias("new_launch_speed")
    return read_table(spark, data_dir, BASELINE_LOG).select(
        PLAY, TIME, "launch_speed", *injected_cols
    )


def inject_label_noise(
    spark: SparkSession,
    data_dir: str,
    *,
    rate: float = scenario.LABEL_NOISE,
    seed: int = 0,
) -> DataFrame:
    """Flip a random fraction of the baseline labels to test how quality metrics respond."""
    noisy_label = faults.flipped(
        LABEL, RandomGenerator(PLAY, seed).chance("label", rate)
    )
    injected_cols = holds(noisy_label != F.col(LABEL)).alias(
        "is_flipped"
    ), noisy_label.alias("new_label")
    return read_table(spark, data_dir, BASELINE_LOG).select(PLAY, LABEL, *injected_cols)


def inject_score_bias(
    spark: SparkSession,
    data_dir: str,
    *,
    since: str = CHANGE_POINT,
    bias: float = scenario.SCORE_BIAS,
    seed: int = 0,
) -> DataFrame:
    """Simulate a miscalibrated rollout by adding noise to all baseline scores and a bias from `since` onward."""
    is_biased = holds(played_since(since))
    noise = RandomGenerator(PLAY, seed).normal("score", sd=scenario.SCORE_NOISE)
    score = reported_score(
        faults.inject_logit_bias(logit(SCORE) + noise, is_biased, bias)
    )
    injected_cols = (
        is_biased.alias("is_biased"),
        noise.alias("noise"),
        score.alias("new_probability"),
    )
    scored_df = read_table(spark, data_dir, BASELINE_LOG).select(
        PLAY, SCORE, *injected_cols
    )
    return scored_df.withColumn("new_prediction", threshold_class("new_probability"))


def inject_bad_batch(
    spark: SparkSession, data_dir: str, *, day: str = "2025-04-26", seed: int = 0
) -> DataFrame:
    """Simulate a bad batch on one baseline day by nulling some hang times and corrupting some launch angles."""
    in_batch = to_utc_date(TIME) == date.fromisoformat(day)
    df = scenario.with_bad_batch(
        read_table(spark, data_dir, BASELINE_LOG), in_batch, RandomGenerator(PLAY, seed)
    )
    return df.select(
        PLAY, "in_batch", "is_blanked", "is_corrupted", "hang_time", "launch_angle"
    )


def drift_sensitivity_drill(
    spark: SparkSession,
    data_dir: str,
    *,
    shifts: Sequence[int] = (1, 2, 4, 8),
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Shift each baseline day's launch speeds by several amounts and flag results above the drift threshold.

    Each day is compared with the unshifted previous day. Triggered rows with shift 0 are false positives.
    """
    baseline = by_day(
        read_table(spark, data_dir, BASELINE_LOG).filter(is_finite("launch_speed")),
        TIME,
    )
    trials = baseline.withColumn("shift", F.explode(F.lit(sorted({0, *shifts}))))
    trials = trials.withColumn("speed", F.col("launch_speed") + F.col("shift"))
    keys = ["shift", "day"]
    counts = materialize(
        bucket_counts(
            trials, keys, ["speed"], {"speed": BinSpec(*VALID_RANGES["launch_speed"])}
        )
    )
    previous_day_counts = counts.filter("shift = 0").withColumn(
        "day", F.date_add("day", 1)
    )
    drift = compare_with_baseline(counts, previous_day_counts, keys, ["day"])
    triggered = (F.col("js_distance") > threshold).alias("triggered")
    return drift.select(*keys, "n_current", "n_compared", "js_distance", triggered)
