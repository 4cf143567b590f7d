"""Tests that monitors sharing log scans write the same metrics as when refreshed independently."""

import math
from dataclasses import replace
from unittest.mock import patch

import pytest

from modelvane.functions.windows import DAY, HOUR, MONTH, WEEK, parse_timestamp
from modelvane.monitor import Monitor, MonitorSpec
from modelvane.monitor.fleet import Fleet
from modelvane.session import run_concurrently, create_small_df
from modelvane.sources.partitioned import RewritableTable
from tests.support.tables import assert_same_rows

MONITOR_SPEC = MonitorSpec(
    "loans", "at", "model", "guess", "truth", slices=["region", "guess"]
)

LOANS_SCHEMA = "at timestamp, model string, region string, amount double, rate double, guess int, truth int"

# The first field is a day of January 2025. Includes duplicates, missing values and a null timestamp.
LOANS = [
    (4, "m1", "north", 1.0, 0.5, 1, 1),
    (4, "m1", "north", 1.0, 0.5, 1, 1),
    (5, "m1", None, math.nan, 0.25, 0, 1),
    (5, None, "south", 4.0, None, None, 0),
    (6, "m1", "north", 9.0, 0.75, 1, None),
    (6, None, "south", 2.0, math.inf, 0, 0),
    (7, "m1", None, 8.0, 0.5, 1, 0),
    (None, "m1", "north", -99.0, 0.5, 1, 1),
]


def loans(spark, rows):
    return create_small_df(
        spark,
        [
            (day and parse_timestamp(f"2025-01-{day:02}"), *values)
            for day, *values in rows
        ],
        LOANS_SCHEMA,
    )


@pytest.mark.parametrize("rows", [LOANS, []], ids=["odd rows", "no rows"])
def test_shared_refresh_avoids_rescanning_log_and_matches_standalone_refresh(
    spark, namespace, rows
):
    log_df = namespace.table("loans").replace(loans(spark, rows))
    namespace.table("usual").replace(
        loans(spark, [(1, "m1", "north", 500.0, 0.5, 1, 1)])
    )
    overrides_by_name = {
        "weekly": {"granularities": [WEEK], "slices": []},
        "compared": {
            "granularities": [WEEK, MONTH],
            "slices": ["guess"],
            "baseline_table": "usual",
        },
        "daily": {},
    }
    monitors = {
        name: Monitor(namespace, replace(MONITOR_SPEC, name=name, **overrides), log_df)
        for name, overrides in overrides_by_name.items()
    }
    with patch.object(
        RewritableTable, "replace", autospec=True, side_effect=RewritableTable.replace
    ) as replace_spy:
        Fleet(namespace, monitors).refresh()
    writes = (call.args for call in replace_spy.call_args_list)
    tables_scanning_log = {
        table.name
        for table, metrics_df in writes
        if set(log_df.inputFiles()) & set(metrics_df.inputFiles())
    }
    # The baseline widens the bins for `amount`, so its histogram must be recomputed from the log.
    assert tables_scanning_log == {"compared_drift_metrics"}

    def assert_matches_standalone(monitor):
        standalone = replace(
            monitor, spec=replace(monitor.spec, name=f"{monitor.spec.name}_alone")
        )
        standalone.refresh()
        assert (
            Monitor.load(namespace, monitor.spec.name).spec.to_json()
            == monitor.spec.to_json()
        )
        assert_same_rows(monitor.profile.read(), standalone.profile.read())
        flatten_exprs = "* EXCEPT (chi_squared_test)", "chi_squared_test.*"
        assert_same_rows(
            monitor.drift.read().selectExpr(*flatten_exprs),
            standalone.drift.read().selectExpr(*flatten_exprs),
        )

    run_concurrently(
        spark,
        *(
            lambda monitor=monitor: assert_matches_standalone(monitor)
            for monitor in monitors.values()
        ),
    )


@pytest.mark.parametrize(
    ("granularity", "change"),
    [
        (DAY, {"granularities": [HOUR]}),
        (WEEK, {"granularities": [MONTH]}),
        (DAY, {"slices": ["truth"]}),
        (DAY, {"slices": {"region": "amount > 1"}}),
        (DAY, {"label_col": None}),
        (DAY, {"table": "other"}),
    ],
)
def test_shared_refresh_rejects_monitor_requiring_different_aggregates(
    namespace, granularity, change
):
    monitor = Monitor(namespace, replace(MONITOR_SPEC, granularities=[granularity]))
    with pytest.raises(ValueError, match="only monitors that it covers"):
        monitor.refresh(Monitor(namespace, replace(MONITOR_SPEC, **change)))
