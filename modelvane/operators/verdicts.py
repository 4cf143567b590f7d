"""Late-arriving labels for logged predictions.

A verdict is a label update with a key, a label, `labeled_at` and `update_id`. The latest verdict for a key
takes precedence, with ties broken by the highest `update_id`. A null label retracts the logged label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelvane.functions.values import column, named_struct
from modelvane.functions.windows import to_utc_date
from modelvane.operators.joins import lookup_join


def verdict(label_col: str) -> Column:
    """Return a row's verdict as a struct that sorts by precedence."""
    return named_struct(labeled_at="labeled_at", update_id="update_id", label=label_col)


def get_latest_verdicts(verdicts: DataFrame, key: str, label_col: str) -> DataFrame:
    """Return the latest `verdict` for each key."""
    return verdicts.groupBy(key).agg(F.max(verdict(label_col)).alias("verdict"))


def with_first_labeled_at(
    log: DataFrame, verdicts: DataFrame, key: str, label_col: str
) -> DataFrame:
    """Add `first_labeled_at`: the time of the key's earliest verdict with a non-null label, or null if none."""
    labeled_df = verdicts.filter(column(label_col).isNotNull())
    return lookup_join(
        log,
        labeled_df.groupBy(key).agg(F.min("labeled_at").alias("first_labeled_at")),
        [key],
    )


def count_overturned_verdicts(
    verdicts: DataFrame, key: str, label_col: str, source_col: str
) -> DataFrame:
    """Count distinct verdicts per source, and how many were superseded or overturned by a different final label."""
    joined_df = lookup_join(
        verdicts.distinct(), get_latest_verdicts(verdicts, key, label_col), [key]
    )
    superseded_count = F.count_if(F.col("update_id") != F.col("verdict.update_id"))
    overturned_count = F.count_if(~column(label_col).eqNullSafe(F.col("verdict.label")))
    return joined_df.groupBy(source_col).agg(
        F.count("*").alias("verdicts"),
        F.count_if(column(label_col).isNull()).alias("withdrawals"),
        superseded_count.alias("superseded"),
        overturned_count.alias("overturned"),
        F.try_divide(overturned_count, superseded_count).alias("overturn_rate"),
    )


def with_final_label(
    log: DataFrame, verdicts: DataFrame, key: str, label_col: str
) -> DataFrame:
    """Add `final_label`: the latest verdict's label, or the logged label if there is no verdict."""
    joined_df = lookup_join(log, get_latest_verdicts(verdicts, key, label_col), [key])
    return joined_df.withColumn("final_label", _effective_label(label_col)).drop(
        "verdict"
    )


def with_known_labels(
    log: DataFrame, verdicts: DataFrame, key: str, label_col: str, as_of_dates: Column
) -> DataFrame:
    """Explode `as_of_dates` into `known_on`, and add `known_label`: the label as of the end of that UTC day.

    Verdicts are first deduplicated to the latest per key and day, so the array stays small even for a
    frequently updated key.
    """
    daily_latest = verdicts.groupBy(key, to_utc_date("labeled_at")).agg(
        F.max(verdict(label_col)).alias("verdict")
    )
    verdict_history = daily_latest.groupBy(key).agg(
        F.collect_list("verdict").alias("verdicts")
    )
    as_of_verdict = F.array_max(
        F.filter("verdicts", lambda v: to_utc_date(v.labeled_at) <= F.col("known_on"))
    )
    return (
        lookup_join(log, verdict_history, [key])
        .withColumn("known_on", F.explode(as_of_dates))
        .withColumn("verdict", as_of_verdict)
        .withColumn("known_label", _effective_label(label_col))
        .drop("verdicts", "verdict")
    )


def _effective_label(label_col: str) -> Column:
    return F.when(F.isnull("verdict"), column(label_col)).otherwise(
        F.col("verdict.label")
    )
