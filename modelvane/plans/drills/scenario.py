"""Synthetic batted-ball data and an inference log with an injected sensor shift, model bias and bad batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelvane.functions.draws import RandomGenerator
from modelvane.functions.statistics import threshold_class
from modelvane.functions.values import (
    clamp,
    format_id,
    holds,
    linear_combination,
    round_half_up,
)
from modelvane.operators import faults
from modelvane.operators.faults import Timeline
from modelvane.plans.catch_model import (
    LABEL,
    MODEL,
    PLAY,
    PREDICTION,
    SCORE,
    TIME,
    catch_log_odds,
    reported_score,
)
from modelvane.session import with_codegen_barrier
from modelvane.sources.tables import PUBLISHED_FIELDS

TIMELINE = Timeline("2025-05-07", days=35, change_day=22, bad_day=28)

# Ground-truth flight parameters: the (mean, stddev) of each normal distribution, the coefficients of derived
# features, and the ranges used to clamp outliers. The fielder's start distance is lognormal.
ANGLE_MEAN_STDDEV = (25, 12)
SPEED, SPEED_RANGE = (88, 12), (50, 120)
HANG = (0, 0.4)
HANG_WEIGHTS = {"angle": 0.06, "speed": 0.015}
HANG_RANGE = (1, 7)
SPRAY, SPRAY_RANGE = (0, 20), (-50, 50)
CARRY = (-3.2 * 40, 25)
CARRY_WEIGHTS = {"speed": 3.2, "angle": 1.5}
CARRY_RANGE = (50, 450)
START_DISTANCE = (3.2, 0.5)
START_DISTANCE_CAP = 130

# Percentage of plays per fielder position and per fictional stadium.
POSITION_WEIGHTS = {
    "CF": 22,
    "LF": 20,
    "RF": 20,
    "SS": 10,
    "2B": 8,
    "3B": 7,
    "1B": 7,
    "P": 3,
    "C": 3,
}
STADIUM_WEIGHTS = {
    "Alderglen Field": 40,
    "Bramblecote Park": 15,
    "Corriemoor Yard": 15,
    "Dunmarrow Bowl": 15,
    "Elverstone Dome": 10,
    "Foxhallow Diamond": 5,
}

# Fault injection parameters: launch speed shift and cap (mph), model bias and noise (logits),
# and the fractions of labels flipped, hang times set to null and angles set to an invalid value.
SPEED_SHIFT, SPEED_CAP = 4.0, 122.0
SCORE_BIAS, SCORE_NOISE = 1.2, 0.1
LABEL_NOISE = 0.05
BLANKED_SHARE = 0.4
CORRUPTED_SHARE = 0.1
INVALID_ANGLE = -15.0

_ROWS_PER_TASK = 4_000_000


def play_key(id_col: str) -> Column:
    return format_id(id_col, "PLAY-", 7)


def with_flight_features(df: DataFrame, rng: RandomGenerator) -> DataFrame:
    """Add the ball's ground-truth `angle`, `speed` and `hang`, and the fielder's `start_distance` and `position`."""
    launch_cols = {
        "angle": rng.normal("angle", *ANGLE_MEAN_STDDEV),
        "speed": clamp(rng.normal("speed", *SPEED), *SPEED_RANGE),
    }
    return df.withColumns(launch_cols).withColumns(
        {
            "hang": clamp(
                linear_combination(HANG_WEIGHTS) + rng.normal("hang", *HANG),
                *HANG_RANGE,
            ),
            "start_distance": rng.lognormal(
                "start_distance", *START_DISTANCE, START_DISTANCE_CAP
            ),
            "position": rng.category("position", POSITION_WEIGHTS),
        }
    )


def with_bad_batch(log: DataFrame, in_batch: Column, rng: RandomGenerator) -> DataFrame:
    """Set some of the batch's hang times to null and, independently, corrupt some of its launch angles."""
    in_batch = holds(in_batch)
    is_nulled = in_batch & rng.chance("blanked", BLANKED_SHARE)
    is_corrupted = in_batch & rng.chance("corrupted", CORRUPTED_SHARE)
    return log.withColumns(
        {
            "in_batch": in_batch,
            "is_blanked": is_nulled,
            "is_corrupted": is_corrupted,
            "hang_time": faults.inject_invalid_value("hang_time", is_nulled, None),
            "launch_angle": faults.inject_invalid_value(
                "launch_angle", is_corrupted, INVALID_ANGLE
            ),
        }
    )


def synthetic_log(
    spark: SparkSession, num_rows: int, timeline: Timeline = TIMELINE, seed: int = 0
) -> DataFrame:
    """Generate a labeled log of `num_rows` plays. All columns derive from the row ID, so no shuffle is needed."""
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_TASK
    )
    rng = RandomGenerator("id", seed)
    is_after_change = F.col("is_late")
    plays = timeline.spread(
        spark.range(num_rows, numPartitions=num_partitions), rng, TIME, MODEL
    )
    plays = with_codegen_barrier(with_flight_features(plays, rng))
    true_logit = catch_log_odds("hang", "start_distance")
    hit_distance = linear_combination(CARRY_WEIGHTS) + rng.normal("carry", *CARRY)
    log_cols = {
        PLAY: play_key("id"),
        "launch_speed": round_half_up(
            faults.inject_covariate_drift(
                "speed", is_after_change, SPEED_SHIFT, SPEED_CAP
            ),
            1,
        ),
        "launch_angle": round_half_up("angle", 1),
        "hang_time": round_half_up("hang", 2),
        "spray_angle": round_half_up(
            clamp(rng.normal("spray", *SPRAY), *SPRAY_RANGE), 1
        ),
        "hit_distance": round_half_up(clamp(hit_distance, *CARRY_RANGE)),
        "fielder_position": F.col("position"),
        "fielder_start_distance": round_half_up("start_distance", 1),
        "stadium": rng.category("stadium", STADIUM_WEIGHTS),
        SCORE: reported_score(
            faults.inject_logit_bias(true_logit, is_after_change, SCORE_BIAS)
            + rng.normal("score", sd=SCORE_NOISE)
        ),
        LABEL: faults.flipped(
            threshold_class(true_logit, 0.0), rng.chance("label", LABEL_NOISE)
        ),
    }
    scored_df = plays.withColumns(log_cols).withColumn(
        PREDICTION, threshold_class(SCORE)
    )
    return with_bad_batch(scored_df, F.col("is_bad_day"), rng).select(*PUBLISHED_FIELDS)
