"""Trace a bad model rollout from the raw log to the alert. Run with `python -m examples.bad_rollout`.

The log is synthetic. On day 22 the sensors start reading 4 mph too high and a model that overpredicts
catches is deployed. On day 28 a bad batch arrives.
"""

from pyspark.sql import DataFrame, SparkSession

from modelvane.monitor import Monitor
from modelvane.plans.alerts import jobs as alerts
from modelvane.plans.catch_model import DAILY_MONITOR, LOG
from modelvane.plans.drift import jobs as drift
from modelvane.plans.drills import jobs as drills
from modelvane.plans.logs import jobs as logs
from modelvane.plans.monitors import jobs as monitors
from modelvane.session import build_session
from modelvane.sources.catalog import Namespace

OVERALL_FILTER = "model_version = ':all' AND slice_key IS NULL"


def run_demo(spark: SparkSession, rows: int = 120_000) -> None:
    namespace = Namespace.open(spark)
    source = f"catalog:{namespace}"
    read_options = {"schema": namespace.schema, "refresh": False}

    drills.generate_inference_log(
        spark, source, schema=namespace.schema, table=LOG, rows=rows
    )
    show("A few of the logged plays", logs.preview_log(spark, source, rows=5))
    show(
        "The second model predicts more catches than there are",
        namespace.table(f"{LOG}_validation").read(),
    )
    show(
        "Speed and predictions step up together", logs.daily_model_trend(spark, source)
    )
    show(
        "One day lacks many hang times",
        logs.daily_data_quality(spark, source).filter("hang_time_nulls > 0"),
    )
    show(
        "When the steps happened",
        drift.change_points(spark, source).filter("slice_key IS NULL"),
    )

    monitor = Monitor(namespace, DAILY_MONITOR)
    monitor.refresh()
    show(
        "The monitor sees accuracy fall",
        monitors.model_quality_history(spark, source, **read_options),
    )
    profiles_df = monitors.column_profile_history(spark, source, **read_options)
    show(
        "It sees the bad batch",
        profiles_df.filter(f"{OVERALL_FILTER} AND percent_null > 0"),
    )
    drift_df = monitors.drift_history(spark, source, **read_options)
    show(
        "It sees the day of the rollout",
        drift_df.filter(f"{OVERALL_FILTER} AND js_distance > 0.1"),
    )
    show(
        "The accuracy alert fires", alerts.accuracy_alert(spark, source, **read_options)
    )

    monitor.delete(drop_source=True)


def show(title: str, rows: DataFrame) -> None:
    print(title)
    rows.show(40, truncate=False)


if __name__ == "__main__":
    run_demo(build_session())
