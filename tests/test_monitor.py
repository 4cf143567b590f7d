"""Monitor tests on a small custom table, with results that can be verified by hand."""

import math
import re
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from modelvane.functions.windows import (
    DAY,
    HOUR,
    MONTH,
    WEEK,
    parse_timestamp,
    to_utc_date,
)
from modelvane.monitor import InvalidMonitor, Monitor, MonitorSpec, alerts, history
from modelvane.monitor.incremental import IncrementalMonitor
from modelvane.monitor.metrics import compute_tallies, drift_metrics, profile_metrics
from modelvane.monitor.store import monitor_tables
from modelvane.session import materialize, create_small_df
from tests.support.tables import assert_same_rows, collect_rows

MONITOR_SPEC = MonitorSpec("loans", "at", "model name", "guess", "truth")


def loans(spark, *rows):
    """Build a log from (day of January 2025, overrides) pairs. Override keys: model, region, amount, guess, truth."""
    defaults = {"model": "m1", "region": "north", "amount": 1.0, "guess": 1, "truth": 1}
    values = [
        (parse_timestamp(f"2025-01-{day:02}"), *(defaults | overrides).values())
        for day, overrides in rows
    ]
    schema = "at timestamp, `model name` string, region string, `net.amount` double, guess int, truth int"
    return create_small_df(spark, values, schema)


def collect_overall_metrics(metrics_df, column_name):
    return (
        metrics_df.filter(history.OVERALL_FILTER)
        .filter(F.col("column_name") == column_name)
        .orderBy("window")
        .collect()
    )


def test_profile_treats_null_nan_and_infinity_as_missing(spark):
    amounts = [1.0, 3.0, None, math.nan, math.inf]
    predictions = [1, 0, 0, 0, 1]
    labels = [1, 1, 0, 0, None]
    log_df = loans(
        spark,
        *(
            (1, dict(zip(("amount", "guess", "truth"), row)))
            for row in zip(amounts, predictions, labels)
        ),
    )
    profile_df = profile_metrics(
        log_df, replace(MONITOR_SPEC, quantiles=(0, 1), class_scores=True)
    )
    (amount_row,), (table_row,) = collect_overall_metrics(
        profile_df, "net.amount"
    ), collect_overall_metrics(profile_df, ":table")
    assert [
        amount_row[name] for name in ("count", "percent_null", "avg", "min", "max")
    ] == [2, 60, 2, 1, 3]
    assert amount_row.quantiles == [1, 3]
    assert (table_row["count"], table_row.accuracy_score, table_row.f1.macro) == (
        5,
        0.75,
        pytest.approx((2 / 3 + 4 / 5) / 2),
    )


def test_drift_matches_known_values_and_skips_non_consecutive_windows(spark):
    regions_by_day = {
        1: "aaaaabbbbb",
        2: "aaaaaaaabb",
        3: "aaaab",
        4: "cd",
        5: [None],
        7: "a",
    }
    log_df = loans(
        spark,
        *(
            (day, {"region": region})
            for day, regions in regions_by_day.items()
            for region in regions
        ),
    )
    drift_df = drift_metrics(log_df, MONITOR_SPEC)
    changed, unchanged, disjoint, empty = collect_overall_metrics(drift_df, "region")
    assert changed.js_distance == pytest.approx(0.270378, abs=1e-6)
    assert tuple(changed.chi_squared_test) == pytest.approx(
        (1.978022, 1, 0.159599), abs=1e-6
    )
    assert (unchanged.js_distance, *unchanged.chi_squared_test) == (0, 0, 1, 1)
    assert (disjoint.js_distance, disjoint.chi_squared_test.dof) == (
        pytest.approx(1),
        3,
    )
    assert (
        empty.n_current,
        empty.n_compared,
        empty.js_distance,
        empty.chi_squared_test,
    ) == (0, 2, None, None)
    assert {
        (row.js_distance, row.chi_squared_test)
        for row in collect_overall_metrics(drift_df, "net.amount")
    } == {(0, None)}


def test_fixed_bin_bounds_prevent_outlier_from_masking_drift(spark):
    log_df = loans(
        spark, (1, {"amount": 1.0}), (2, {"amount": 9.0}), (9, {"amount": 1e6})
    )
    auto_bins_df, fixed_bins_df = (
        drift_metrics(log_df, replace(MONITOR_SPEC, bounds=bounds))
        for bounds in ({}, {"net.amount": (0, 10)})
    )
    assert (
        collect_overall_metrics(auto_bins_df, "net.amount")[0].js_distance,
        collect_overall_metrics(fixed_bins_df, "net.amount")[0].js_distance,
    ) == (0, 1)


def test_each_granularity_is_compared_with_its_own_previous_window(spark):
    log_df = loans(spark, (5, {}), (6, {"guess": 0}), (12, {})).withColumn(
        "at", F.expr("convert_timezone('UTC', at)")
    )
    assert dict(log_df.dtypes)["at"] == "timestamp_ntz"
    drift_df = history.with_window_bounds(
        drift_metrics(
            log_df,
            replace(MONITOR_SPEC, granularities=(DAY, WEEK, MONTH), columns=["guess"]),
        )
    )
    comparisons = collect_rows(
        drift_df.filter(history.OVERALL_FILTER).select(
            "granularity", "window_start", "window_end", "n_current"
        )
    )
    assert sorted(tuple(row.values()) for row in comparisons) == [
        (DAY, datetime(2025, 1, 6), datetime(2025, 1, 7), 1),
        (WEEK, datetime(2025, 1, 6), datetime(2025, 1, 13), 2),
    ]


def test_model_named_all_does_not_collide_with_rollup(spark):
    profile_df = profile_metrics(
        loans(spark, (1, {"model": ":all"}), (1, {"model": None, "guess": 0})),
        MONITOR_SPEC,
    )
    model_rows = history.quality_history(profile_df, "model name").collect()
    assert {
        (row["model name"], row.accuracy_score, row["count"]) for row in model_rows
    } == {(":all", 1, 1), (None, 0, 1)}


@pytest.mark.parametrize(
    ("truths", "accuracy", "triggered"),
    [(17, 0.85, False), (16, 0.8, True), (None, None, None)],
)
def test_accuracy_alert_uses_strict_threshold_and_latest_day_only(
    spark, truths, accuracy, triggered
):
    latest_rows = [(2, {"truth": truths and int(i < truths)}) for i in range(20)]
    profile_df = profile_metrics(
        loans(spark, (1, {"guess": 0}), *latest_rows), MONITOR_SPEC
    )
    alert = alerts.evaluate_threshold(
        alerts.latest_accuracy(profile_df), "latest_accuracy", alerts.BELOW, 0.85
    ).first()
    assert (alert.latest_accuracy, alert.triggered) == (accuracy, triggered)


def test_significant_drift_accounts_for_sample_size_and_multiple_comparisons(spark):
    # Positive predictions out of 100 on day 2, compared with 50 on day 1. Two small regions flip from all 0 to all 1.
    positives_by_region = {
        "moved": 85,
        "lucky": 65,
        **{f"calm {i}": 48 for i in range(20)},
    }
    rows = [
        (day, {"region": "tiny", "guess": day - 1}) for day in (1, 2) for _ in range(10)
    ]
    rows += [
        (day, {"region": "three rows", "guess": day - 1})
        for day in (1, 2)
        for _ in range(3)
    ]
    for region, day2_positives in positives_by_region.items():
        for day, count in ((1, 50), (2, day2_positives)):
            rows += [
                (day, {"region": region, "guess": int(i < count)}) for i in range(100)
            ]
    drift_df = drift_metrics(
        loans(spark, *rows), replace(MONITOR_SPEC, slices=["region"], columns=["guess"])
    )
    candidate_slices = {
        row.slice_value
        for row in drift_df.filter("chi_squared_test.pvalue < 0.05").collect()
    }
    assert candidate_slices == {"moved", "lucky", "tiny", "three rows"}
    significant_rows = alerts.significant_drift(
        drift_df, "model name", "guess"
    ).collect()
    assert {(row.slice_value, row.test) for row in significant_rows} == {
        ("moved", "exact"),
        ("tiny", "exact"),
    }


@pytest.mark.parametrize("n_ones", [1, 19, 20])
def test_prediction_flip_is_significant_at_any_sample_size(spark, n_ones):
    log_df = loans(spark, *[(1, {"guess": 0})] * 5_000, *[(2, {})] * n_ones)
    drift_df = drift_metrics(log_df, replace(MONITOR_SPEC, columns=["guess"]))
    pvalues = [
        row.pvalue
        for row in alerts.significant_drift(drift_df, "model name", "guess").collect()
    ]
    assert pvalues == pytest.approx(
        [1 / math.comb(5_000 + n_ones, n_ones)] * 2, rel=1e-6, abs=0
    )


def test_key_and_text_columns_are_only_counted(spark):
    log_df = loans(
        spark, (1, {}), (1, {"region": None}), (2, {"amount": math.nan})
    ).withColumn("at", to_utc_date("at"))
    spec = MonitorSpec("loans", "at", key_cols=["net.amount"], text_cols=["region"])
    profile_df = profile_metrics(log_df, spec)
    stats = [
        (row["count"], row.avg)
        for name in ("net.amount", "region")
        for row in collect_overall_metrics(profile_df, name)
    ]
    assert stats == [(2, None), (0, None), (1, None), (1, None)]
    tallies = compute_tallies(log_df, spec)
    assert {row.column_name for row in tallies.categories.collect()} == {"model name"}
    assert {row.column_name for row in tallies.bins.collect()} == {"guess", "truth"}


@pytest.mark.parametrize(
    ("change", "problem"),
    [
        ({"label_col": "Truth"}, "unknown column 'Truth'"),
        (
            {"exclude": ["id"], "granularities": ["1 year"]},
            "unknown column 'id'; unknown granularity '1 year'",
        ),
        ({"slices": ["country"]}, "unknown column 'country'"),
        ({"slices": {"large": "size > 5"}}, "slice 'size > 5' is not valid"),
        ({"slices": {"broken": "guess >"}}, "slice 'guess >' is not valid"),
        ({"timestamp_col": "region"}, "not a timestamp"),
        ({"kinds": {"region": "continuous"}}, "cannot be continuous"),
        ({"bounds": {"guess": (0, 1)}}, "no bins to pin"),
        ({"label_col": None, "class_scores": True}, "need a label"),
    ],
)
def test_invalid_spec_is_rejected_before_any_write(spark, namespace, change, problem):
    with pytest.raises(InvalidMonitor, match=problem):
        Monitor(
            namespace, replace(MONITOR_SPEC, **change), loans(spark, (1, {}))
        ).refresh()
    assert not spark.catalog.listTables(namespace.schema)


def test_baseline_schema_must_match_monitored_columns(spark):
    log_df = loans(spark, (1, {}))
    MONITOR_SPEC.validate(log_df, log_df.drop("at", "model name"))
    with pytest.raises(InvalidMonitor, match="baseline: unknown column 'region'"):
        MONITOR_SPEC.validate(log_df, log_df.drop("region"))
    with pytest.raises(
        InvalidMonitor, match="baseline: column 'region' is of another kind"
    ):
        MONITOR_SPEC.validate(log_df, log_df.withColumn("region", F.lit(1)))


def test_incremental_refresh_reads_only_new_rows_and_matches_full_refresh(
    spark, namespace
):
    def create_batch(load_day, *rows):
        return loans(spark, *rows).withColumn(
            "loaded", F.lit(parse_timestamp(f"2025-02-{load_day:02}"))
        )

    def assert_equals_full_refresh(spec, source_df):
        monitor = Monitor(namespace, spec, source_df, baseline=first_batch)
        IncrementalMonitor(monitor, "loaded").refresh()
        full_monitor = Monitor(
            namespace,
            replace(spec, name="full"),
            first_batch.union(second_batch),
            baseline=first_batch,
        )
        full_monitor.refresh()
        assert_same_rows(monitor.profile.read(), full_monitor.profile.read())
        assert_same_rows(monitor.drift.read(), full_monitor.drift.read())
        full_monitor.delete()

    first_batch = create_batch(1, (5, {}), (6, {"amount": 9.0}), (6, {"region": None}))
    second_batch = create_batch(
        2, (5, {"guess": 0}), (7, {"model": "m2", "amount": math.nan})
    )
    spec = replace(
        MONITOR_SPEC,
        slices=["region"],
        granularities=(DAY, WEEK),
        bounds={"net.amount": (0, 10)},
    )
    IncrementalMonitor(Monitor(namespace, spec, first_batch), "loaded").take_in()
    assert_equals_full_refresh(spec, second_batch)
    assert_equals_full_refresh(
        replace(spec, slices=["guess"], bins=2), first_batch.union(second_batch)
    )
    Monitor(namespace, spec).delete()
    assert not spark.catalog.listTables(namespace.schema)


def test_incremental_refresh_rewrites_only_affected_partitions(spark, namespace):
    def create_batch(load_day, *day_offsets):
        df = loans(
            spark,
            *(
                (1, {"amount": float(day % 7), "guess": day % 2})
                for day in day_offsets
                for _ in range(2)
            ),
        )
        offset = F.lit([day for day in day_offsets for _ in range(2)])[
            F.row_number().over(Window.orderBy(F.lit(0))) - 1
        ]
        shifted_df = df.withColumn(
            "at", F.timestamp_seconds(F.unix_seconds("at") + offset * 86_400)
        )
        return materialize(
            shifted_df.withColumn(
                "loaded", F.lit(parse_timestamp(f"2026-01-0{load_day}"))
            )
        )

    def refresh_and_list_files(log_df):
        monitor = Monitor(namespace, spec, log_df)
        IncrementalMonitor(monitor, "loaded").refresh()
        tables = [
            table for table in monitor_tables(namespace, "loans") if table.exists()
        ]
        return {path for table in tables for path in table.read().inputFiles()}

    spec = replace(
        MONITOR_SPEC,
        granularities=(HOUR, DAY, WEEK, MONTH),
        quantiles=(0, 1),
        class_scores=True,
    )
    first_batch = create_batch(1, 0, 6, 29, 31, 57, 59, 66, 100, 130)
    files_before = refresh_and_list_files(first_batch)
    assert refresh_and_list_files(first_batch) == files_before
    combined_df = first_batch.union(
        create_batch(2, 58).withColumn("net.amount", F.lit(1e6))
    )
    rewritten_partitions = {
        re.search("partition_(.*?)/", path)[1]
        for path in refresh_and_list_files(combined_df) ^ files_before
    }
    assert rewritten_partitions == {
        "day=2025-02-28",
        "month=2025-02-01",
        "month=2025-03-01",
    }

    saved_monitor = Monitor.load(namespace, "loans")
    assert saved_monitor.spec.bounds == {"net.amount": [0, 6]}
    full_monitor = Monitor(
        namespace, replace(saved_monitor.spec, name="full"), combined_df
    )
    full_monitor.refresh()
    assert_same_rows(saved_monitor.profile.read(), full_monitor.profile.read())
    assert_same_rows(saved_monitor.drift.read(), full_monitor.drift.read())


def test_incremental_refresh_reprocesses_rebuilt_log(spark, namespace):
    monitor = Monitor(namespace, replace(MONITOR_SPEC, columns=["guess"]))
    monitor.source.replace(loans(spark, (9, {})))
    IncrementalMonitor(monitor, "at").take_in()
    monitor.rebuild(loans(spark, (2, {})))
    IncrementalMonitor(monitor, "at").refresh()
    (daily_row,) = collect_rows(
        history.quality_history(monitor.profile.read(), "model name")
    )
    assert daily_row["window_start"] == datetime(2025, 1, 2)


def test_monitor_lifecycle(spark, namespace):
    monitor = Monitor(
        namespace,
        replace(
            MONITOR_SPEC,
            baseline_table="usual",
            quantiles=[0.5],
            columns=["net.amount"],
        ),
    )
    namespace.table("usual").replace(loans(spark, (1, {})))
    monitor.rebuild(loans(spark, (1, {}), (2, {"amount": 4.0})))
    assert (
        dict(monitor.drift.read().dtypes)["window"]
        == "struct<start:timestamp,end:timestamp>"
    )
    changes = (
        history.profile_changes(monitor.profile.read(), "model name")
        .filter("avg_delta > 0")
        .collect()
    )
    assert {(row.drift_type, *row.quantile_deltas) for row in changes} == {
        ("CONSECUTIVE", 3),
        ("BASELINE", 3),
    }

    namespace.table("usual").replace(loans(spark, (1, {"amount": 4.0})))
    monitor.refresh_baseline_profile()
    monitor.refresh_baseline_drift()
    drift_rows = collect_overall_metrics(
        monitor.drift.read().filter("window.start > '2025-01-01 12:00:00Z'"),
        "net.amount",
    )
    assert sorted((row.drift_type, row.js_distance) for row in drift_rows) == [
        ("BASELINE", 0),
        ("CONSECUTIVE", 1),
    ]

    saved_rows = collect_rows(monitor.profile.read())
    failing_df = monitor.source.read().withColumn(
        "guess", F.raise_error("unreadable").cast("int")
    )
    with pytest.raises(Exception, match="unreadable"):
        replace(monitor, log=failing_df).refresh_profile()
    assert_same_rows(monitor.profile.read(), saved_rows)
    assert_same_rows(monitor.refresh_profile(), saved_rows)

    monitor.delete()
    assert {table.name for table in spark.catalog.listTables(namespace.schema)} == {
        "loans",
        "usual",
    }
    monitor.delete(drop_source=True)
    assert {table.name for table in spark.catalog.listTables(namespace.schema)} == {
        "usual"
    }
