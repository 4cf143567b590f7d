"""Monitor lifecycle jobs. Each identifies the monitor by catalog, schema and name, so it can run in a new process."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from modelvane.monitor import alerts, history
from modelvane.monitor.incremental import IncrementalMonitor
from modelvane.monitor.spec import InvalidMonitor, MonitorSpec
from modelvane.monitor.store import Monitor, monitor_tables
from modelvane.session import create_small_df
from modelvane.sources.catalog import Namespace


def define_monitor(
    spark: SparkSession,
    *,
    schema: str,
    spec: MonitorSpec | Mapping,
    catalog: str | None = None,
    data_dir: str | None = None,
) -> DataFrame:
    """Validate a monitor's spec against its source table, save it, and return the names of the monitor's tables.

    The source and baseline tables are read from the same schema, unless `data_dir` names a directory or another schema.
    """
    spec = spec if isinstance(spec, MonitorSpec) else MonitorSpec(**spec)
    namespace = Namespace.open(spark, catalog, schema)
    Monitor(namespace, spec, data_dir=data_dir).define()
    return _list_tables(namespace, spec.monitor_name)


def refresh_monitor(
    spark: SparkSession,
    *,
    schema: str,
    name: str,
    catalog: str | None = None,
    loaded_col: str | None = None,
) -> DataFrame:
    """Refresh a saved monitor's profile and drift tables, and return each window's row count and accuracy.

    If the ingestion time column `loaded_col` is given, the refresh is incremental and reads only new rows.
    """
    monitor = Monitor.load(Namespace.open(spark, catalog, schema), name)
    (IncrementalMonitor(monitor, loaded_col) if loaded_col else monitor).refresh()
    return history.overview(monitor.profile.read())


def edit_monitor(
    spark: SparkSession,
    *,
    schema: str,
    name: str,
    changes: Mapping,
    catalog: str | None = None,
) -> DataFrame:
    """Update a saved monitor's spec and run a full refresh so that the changes apply to all history."""
    monitor = Monitor.load(Namespace.open(spark, catalog, schema), name)
    if changes.get("name", name) != name:
        raise InvalidMonitor("a monitor cannot be renamed; define another one")
    replace(monitor, spec=replace(monitor.spec, **{**changes, "name": name})).define()
    return refresh_monitor(spark, catalog=catalog, schema=schema, name=name)


def alert_on_monitor(
    spark: SparkSession,
    *,
    schema: str,
    name: str,
    catalog: str | None = None,
    min_accuracy: float = alerts.MIN_ACCURACY,
    max_drift: float = alerts.MAX_DRIFT,
) -> DataFrame:
    """Evaluate a saved monitor's accuracy, prediction drift and baseline drift alerts, and save the results.

    The metric tables are not modified.
    """
    monitor = Monitor.load(Namespace.open(spark, catalog, schema), name)
    return monitor.alerts.replace(
        alerts.standard_alerts(monitor, min_accuracy, max_drift)
    )


def delete_monitor(
    spark: SparkSession,
    *,
    schema: str,
    name: str,
    catalog: str | None = None,
    drop_source: bool = False,
) -> DataFrame:
    """Delete a monitor's definition and output tables if they exist, and return their names.

    With `drop_source`, also drop the monitored table if it is in the same schema.
    """
    namespace = Namespace.open(spark, catalog, schema)
    deleted_tables = _list_tables(namespace, name)
    monitor = Monitor.find(namespace, name)
    if drop_source and monitor and monitor.data_dir is None:
        monitor.delete(drop_source=True)
    for table in monitor_tables(namespace, name):
        table.drop()
    return deleted_tables


def _list_tables(namespace: Namespace, name: str) -> DataFrame:
    table_names = [
        (table.name,) for table in monitor_tables(namespace, name) if table.exists()
    ]
    return create_small_df(namespace.spark, table_names, "table_name string")
