"""Threshold alerts on a monitor's metric tables.

Comparisons are strict. Missing data yields null rather than false, because it does not imply a healthy model.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelvane.functions.exact_tests import fisher_pvalue
from modelvane.functions.values import ColumnOrName, column, named, null, named_struct
from modelvane.functions.windows import DAY
from modelvane.monitor.history import OVERALL_FILTER, filter_by_granularity
from modelvane.monitor.metrics import BASELINE, CONSECUTIVE, TABLE_ROW
from modelvane.monitor.store import Monitor
from modelvane.operators.groups import SLICE_KEYS
from modelvane.operators.joins import join_on, lookup_join
from modelvane.operators.ordered import running_total
from modelvane.operators.profile import METRICS
from modelvane.session import materialize

BELOW, ABOVE = "below", "above"

TABLE_METRICS = ("count", "accuracy_score")

# Default thresholds for accuracy and Jensen-Shannon distance.
MIN_ACCURACY, MAX_DRIFT = 0.85, 0.10


def breaches_threshold(
    value: ColumnOrName, direction: str, threshold: float | Column
) -> Column:
    """Return whether `value` is strictly 'below' or 'above' the threshold, or null if either is null or NaN."""
    if direction not in (BELOW, ABOVE):
        raise ValueError(
            f"the direction must be {BELOW!r} or {ABOVE!r}, not {direction!r}"
        )
    value = F.nanvl(column(value), null())
    threshold = F.nanvl(F.lit(threshold), null())
    return value < threshold if direction == BELOW else value > threshold


def evaluate_threshold(
    df: DataFrame, value_col: str, direction: str, threshold: float
) -> DataFrame:
    """Compare `value_col` with the threshold and add the `threshold` and `triggered` columns."""
    alert_cols = {
        "threshold": F.lit(float(threshold)),
        "triggered": breaches_threshold(value_col, direction, threshold),
    }
    return df.withColumns(alert_cols)


def latest_accuracy(profile: DataFrame, granularity: str = DAY) -> DataFrame:
    """Return one row with the latest `window_start` and that window's lowest model accuracy as `latest_accuracy`."""
    model_metrics = filter_by_granularity(profile, granularity).filter(
        f"column_name = '{TABLE_ROW}' AND slice_key IS NULL"
    )
    return _aggregate_latest_window(
        model_metrics, latest_accuracy=F.min("accuracy_score")
    )


def latest_drift(
    drift: DataFrame, column_name: str, granularity: str = DAY
) -> DataFrame:
    """Return one row with a column's maximum window-over-window `js_distance` across the latest window's groups.

    The maximum can come from a tiny slice, so `overall_js_distance` also reports the distance over all rows.
    """
    condition = (column("column_name") == column_name) & (
        column("drift_type") == CONSECUTIVE
    )
    overall_distance = F.max(F.when(F.expr(OVERALL_FILTER), column("js_distance")))
    column_drift = filter_by_granularity(drift, granularity).filter(condition)
    return _aggregate_latest_window(
        column_drift,
        js_distance=F.max("js_distance"),
        overall_js_distance=overall_distance,
    )


def latest_baseline_drift(drift: DataFrame, granularity: str = DAY) -> DataFrame:
    """Return each column's `js_distance` from the baseline, over all rows of the latest window."""
    overall = (
        filter_by_granularity(drift, granularity)
        .filter(OVERALL_FILTER)
        .filter(column("drift_type") == BASELINE)
    )
    latest = overall.filter(
        column("window_start") == overall.agg(F.max("window_start")).scalar()
    )
    return latest.select("window_start", "column_name", "n_current", "js_distance")


def significant_drift(
    drift: DataFrame,
    model_col: str,
    column_name: str,
    false_discovery_rate: float = 0.05,
    granularity: str = DAY,
) -> DataFrame:
    """Return the groups where a categorical column has statistically significant drift from the previous window.

    Groups of every size are tested, using Fisher's exact test for two categories and otherwise the chi-squared
    test, which overstates significance for small samples. `test` records which was used. Testing many slices
    produces some small p-values by chance, so each window's `tests` share one cutoff that limits the expected
    share of false discoveries to about `false_discovery_rate` (Benjamini and Hochberg 1995).
    """
    is_exact = F.col("chi_squared_test.dof") == 1
    counts = F.col("mode_counts")
    exact_pvalue = fisher_pvalue(
        counts.current, column("n_current"), counts.compared, column("n_compared")
    )
    test_cols = {
        "test": F.when(is_exact, "exact").otherwise("chi_squared"),
        "pvalue": F.when(is_exact, exact_pvalue).otherwise(
            F.col("chi_squared_test.pvalue")
        ),
    }
    metric_cols = "n_current", "n_compared", "js_distance"
    test_results = materialize(
        filter_by_granularity(drift, granularity)
        .filter(
            (column("column_name") == column_name)
            & (column("drift_type") == CONSECUTIVE)
        )
        .filter("chi_squared_test.dof > 0")
        .select(
            "window_start",
            column(model_col),
            *SLICE_KEYS,
            *metric_cols,
            *named(test_cols),
        )
    )
    pvalue = column("pvalue")
    window_keys = ["window_start"]
    ranked = running_total(
        test_results.groupBy(*window_keys, "pvalue").count(),
        window_keys,
        "pvalue",
        "count",
        "place",
    )
    cutoffs = (
        ranked.join(
            test_results.groupBy(*window_keys).agg(F.count("*").alias("tests")),
            window_keys,
        )
        .filter(pvalue <= false_discovery_rate * column("place") / column("tests"))
        .groupBy(*window_keys, "tests")
        .agg(F.max(pvalue).alias("cutoff"))
    )
    return (
        lookup_join(test_results, cutoffs, window_keys, "inner")
        .filter("pvalue <= cutoff")
        .drop("cutoff")
    )


def standard_alerts(
    monitor: Monitor, min_accuracy: float = MIN_ACCURACY, max_drift: float = MAX_DRIFT
) -> DataFrame:
    """Evaluate the standard alerts on the saved metrics for the latest window of the monitor's first granularity.

    The result has one 'accuracy' row, one 'prediction_drift' row if the monitor has a prediction column, and
    one 'baseline_drift' row per column if it has a baseline.
    """
    granularity = monitor.spec.granularities[0]
    prediction_col = monitor.spec.prediction_col
    drift = monitor.drift.read()

    def evaluate_alert(
        alert: str,
        df: DataFrame,
        name: Column,
        value_col: str,
        direction: str,
        threshold: float,
    ) -> DataFrame:
        values = df.select(F.lit(alert), name, "window_start", value_col)
        return evaluate_threshold(
            values.toDF("alert", "column_name", "window_start", "value"),
            "value",
            direction,
            threshold,
        )

    accuracy = latest_accuracy(monitor.profile.read(), granularity)
    results = [
        evaluate_alert(
            "accuracy",
            accuracy,
            F.lit(TABLE_ROW),
            "latest_accuracy",
            BELOW,
            min_accuracy,
        )
    ]
    if prediction_col:
        prediction_drift = latest_drift(drift, prediction_col, granularity)
        results.append(
            evaluate_alert(
                "prediction_drift",
                prediction_drift,
                F.lit(prediction_col),
                "js_distance",
                ABOVE,
                max_drift,
            )
        )
    if monitor.spec.baseline_table or monitor.baseline is not None:
        baseline_drift = latest_baseline_drift(drift, granularity)
        results.append(
            evaluate_alert(
                "baseline_drift",
                baseline_drift,
                column("column_name"),
                "js_distance",
                ABOVE,
                max_drift,
            )
        )
    return reduce(DataFrame.union, results)


def backtest(
    profile: DataFrame,
    rules: DataFrame,
    numeric_cols: Sequence[str],
    granularity: str = DAY,
) -> DataFrame:
    """Evaluate every rule on every window, using the minimum across models for 'below' and the maximum for 'above'.

    A rule has `rule_name`, `metric`, `column_name`, `direction` and `threshold`. A rule that references neither
    a table-level metric nor a metric of `numeric_cols` gets a null `value` in every window.
    """
    model_metrics = filter_by_granularity(profile, granularity).filter(
        "slice_key IS NULL AND NOT is_pooled"
    )
    metric_names = dict.fromkeys([*METRICS, *TABLE_METRICS])
    metric_structs = [
        named_struct(metric=F.lit(name), value=column(name).cast("double"))
        for name in metric_names
    ]
    # Add a null placeholder to each window so that rules on unknown metrics still match in the join.
    metric_structs.append(named_struct(metric=null("string"), value=null()))
    metric_ranges = (
        model_metrics.select(
            "window_start", "column_name", F.inline(F.array(*metric_structs))
        )
        .groupBy("window_start", "column_name", "metric")
        .agg(F.min("value").alias("lowest"), F.max("value").alias("highest"))
    )
    name, metric, direction = map(column, ("column_name", "metric", "direction"))
    is_known = ((name == TABLE_ROW) & metric.isin(*TABLE_METRICS)) | (
        name.isin(*numeric_cols) & metric.isin(*METRICS)
    )
    normalized_rules = rules.withColumns(
        {
            "column_name": F.when(is_known, name).otherwise(TABLE_ROW),
            "metric": F.when(is_known, metric),
        }
    )
    value = F.when(direction == BELOW, column("lowest")).when(
        direction == ABOVE, column("highest")
    )
    rounded_value = F.round(value, 9)
    threshold = column("threshold")
    breaches = (
        F.when(direction == d, breaches_threshold(rounded_value, d, threshold))
        for d in (BELOW, ABOVE)
    )
    return join_on(normalized_rules, metric_ranges, ["column_name", "metric"]).select(
        "rule_name",
        "window_start",
        value.alias("value"),
        "threshold",
        F.coalesce(*breaches).alias("triggered"),
        (
            column("window_start") == model_metrics.agg(F.max("window_start")).scalar()
        ).alias("is_latest"),
    )


def _aggregate_latest_window(metrics: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate the latest window into exactly one row, which is all null for empty input.

    This takes one scan, whereas finding the window with a subquery would take two.
    """
    per_window = metrics.groupBy("window_start").agg(*named(aggregates))
    return per_window.agg(
        F.max(F.struct("window_start", *aggregates)).alias("latest")
    ).select("latest.*")
