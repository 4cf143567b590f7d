"""Schemas and Parquet tables in Spark's catalog."""

from __future__ import annotations

import re
import secrets
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import dropwhile

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from modelvane.functions.values import quoted, text_literal
from modelvane.session import get_shared_dir
from modelvane.sources.manifest import Manifest

_TABLE_NAME = re.compile(r"\w+", re.ASCII)

# Table property that records the manifest version last synced to the catalog.
_VERSION = "modelvane.version"

_trial_namespaces: ContextVar[list[Namespace]] = ContextVar("trials")


@contextmanager
def dropping_trials() -> Iterator[None]:
    """On exit, drop the temporary schemas created inside the block for jobs that did not specify a schema."""
    token = _trial_namespaces.set(created_namespaces := [])
    try:
        yield
    finally:
        _trial_namespaces.reset(token)
        for namespace in created_namespaces:
            namespace.spark.sql(f"DROP SCHEMA {namespace} CASCADE")
            if namespace.spark.catalog.currentDatabase() == namespace.schema:
                namespace.spark.catalog.setCurrentDatabase("default")


@dataclass(frozen=True)
class Namespace:
    """A catalog schema that holds a job's tables and streaming checkpoints."""

    spark: SparkSession
    catalog: str
    schema: str

    @classmethod
    def open(
        cls, spark: SparkSession, catalog: str | None = None, schema: str | None = None
    ) -> Namespace:
        """Strip whitespace from the names and create the schema if it does not exist.

        `catalog` defaults to the current catalog. If `schema` is omitted, a temporary schema is created in
        the shared directory, so a trial run cannot modify existing tables.
        """
        catalog = spark.catalog.currentCatalog() if catalog is None else catalog
        location_clause = ""
        if schema is None:
            schema = f"modelvane_{uuid.uuid4().hex[:16]}"
            location_clause = "LOCATION " + text_literal(
                f"{get_shared_dir(spark)}/{schema}"
            )
        namespace = cls(spark, catalog.strip(), schema.strip())
        if not (namespace.catalog and namespace.schema):
            raise ValueError("catalog and schema names must not be blank")
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace} {location_clause}")
        if location_clause:
            _trial_namespaces.get([]).append(namespace)
        return namespace

    def __str__(self) -> str:
        return f"{quoted(self.catalog)}.{quoted(self.schema)}"

    def make_current(self) -> None:
        """Set the session's current catalog and schema so that unqualified table names resolve to this namespace."""
        self.spark.catalog.setCurrentCatalog(self.catalog)
        self.spark.catalog.setCurrentDatabase(quoted(self.schema))

    def table(self, name: str) -> Table:
        return Table(self, name)

    @cached_property
    def location(self) -> str:
        return dict(self.spark.sql(f"DESCRIBE SCHEMA {self}").collect())["Location"]


@dataclass(frozen=True)
class Table:
    """A managed Parquet table that may not exist yet. Concurrent writers are not supported.

    Every change writes new directories, commits them to the table's `Manifest`, and only then drops the old
    ones through the catalog. This keeps changes atomic even if the writer is interrupted at any point.
    """

    namespace: Namespace
    name: str

    def __str__(self) -> str:
        return f"{self.namespace}.{quoted(self.name)}"

    @property
    def spark(self) -> SparkSession:
        return self.namespace.spark

    def beside(self, suffix: str) -> Table:
        """Return the table `<name>_<suffix>` in the same schema."""
        return Table(self.namespace, f"{self.name}_{suffix}")

    def exists(self) -> bool:
        """Return whether the table exists, re-registering it from its manifest if it is missing from the catalog."""
        if self._is_listed():
            return True
        if manifest := self._manifest():
            self._register(manifest)
        return manifest is not None

    def read(self) -> DataFrame:
        """Refresh and read the table, including writes from other sessions or earlier processes."""
        if self.exists():
            self.spark.catalog.refreshTable(str(self))
        return self.spark.table(str(self))

    def marks(self) -> Mapping:
        """Return the progress metadata committed with the data, such as a log's read offset."""
        manifest = self.recover()
        return manifest.marks if manifest else {}

    def location(self) -> str:
        return self._location_of("")

    def replace(self, rows: DataFrame, marks: Mapping | None = None) -> DataFrame:
        """Overwrite the data, schema and `marks`, and return the saved rows. `rows` may be derived from this table."""
        if not _TABLE_NAME.fullmatch(self.name):
            raise ValueError(
                f"a table may be named only with letters, digits and _, not {self.name!r}"
            )
        manifest = self._write(rows, secrets.token_hex(8))
        self._catch_up(self._commit(replace(manifest, marks=marks or {})))
        return self.read()

    def drop(self) -> None:
        """Drop the table, its manifest and any orphaned files from interrupted writes."""
        if self.recover():
            self.spark.sql(
                f"ALTER TABLE {self} SET LOCATION {text_literal(self._folder)}"
            )
        self.spark.sql(f"DROP TABLE IF EXISTS {self}")

    def recover(self) -> Manifest | None:
        """Complete any change that was interrupted after its manifest was committed, and return the manifest."""
        manifest = self._manifest()
        if manifest and self._listed_version() != str(manifest.version):
            self._catch_up(manifest)
        return manifest

    @property
    def _folder(self) -> str:
        # Avoid the catalog's default table location, which must be empty whenever the table is re-registered.
        return f"{self.namespace.location}/{self.name.lower()}.table"

    def _manifest(self) -> Manifest | None:
        return (
            Manifest.load(self.spark, self._folder)
            if _TABLE_NAME.fullmatch(self.name)
            else None
        )

    def _commit(self, manifest: Manifest) -> Manifest:
        return manifest.save(self.spark, self._folder)

    def _write(self, rows: DataFrame, generation: str) -> Manifest:
        rows.write.parquet(f"{self._folder}/{generation}")
        return Manifest(generation, rows.schema.toNullable().toDDL())

    def _catch_up(self, manifest: Manifest) -> None:
        """Sync the catalog with the manifest. DROP deletes files, so only unreferenced data is dropped."""
        if self._is_listed():
            if not self.location().endswith(manifest.generation):
                self.spark.sql(f"DROP TABLE {self}")
            elif manifest.partition_col:
                catalog_partitions = (
                    row[0].partition("=")[2]
                    for row in self.spark.sql(f"SHOW PARTITIONS {self}").collect()
                )
                self._drop_partitions(
                    manifest,
                    [
                        name
                        for name in catalog_partitions
                        if not self._is_current(manifest, name)
                    ],
                )
        self._register(manifest)

    def _register(self, manifest: Manifest) -> None:
        partition_clause = (
            f"PARTITIONED BY ({quoted(manifest.partition_col)})"
            if manifest.partition_col
            else ""
        )
        try:
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self} ({manifest.columns}) USING parquet {partition_clause}"
            )
        except PySparkException as error:
            if error.getCondition() != "LOCATION_ALREADY_EXISTS":
                raise
            raise FileExistsError(
                f"{self} has files from another writer, but the catalog does not list it. To come back to such a "
                "table in a later session, use a catalog that outlives the session, such as a Hive metastore."
            ) from error
        self.spark.sql(
            f"ALTER TABLE {self} SET LOCATION {text_literal(f'{self._folder}/{manifest.generation}')}"
        )
        self._add_partitions(manifest, manifest.partitions)

    def _drop_partitions(self, manifest: Manifest, partitions: Collection[str]) -> None:
        if partitions:
            self.spark.sql(
                f"ALTER TABLE {self} DROP IF EXISTS {', '.join(_partition_spec(manifest, name) for name in partitions)}"
            )

    def _add_partitions(self, manifest: Manifest, partitions: Collection[str]) -> None:
        """Register the partitions and record the manifest version in the catalog, as the last step of every change."""
        locations = {
            name: f"{self._folder}/{manifest.generation}/{manifest.partitions[name]}"
            for name in partitions
        }
        if specs := [
            f"{_partition_spec(manifest, name)} LOCATION {text_literal(path)}"
            for name, path in locations.items()
        ]:
            self.spark.sql(f"ALTER TABLE {self} ADD IF NOT EXISTS {' '.join(specs)}")
        self.spark.sql(
            f"ALTER TABLE {self} SET TBLPROPERTIES ('{_VERSION}' = '{manifest.version}')"
        )

    def _is_listed(self) -> bool:
        return self.spark.catalog.tableExists(str(self))

    def _listed_version(self) -> str | None:
        return (
            dict(self.spark.sql(f"SHOW TBLPROPERTIES {self}").collect()).get(_VERSION)
            if self._is_listed()
            else None
        )

    def _is_current(self, manifest: Manifest, partition: str) -> bool:
        partition_dir = manifest.partitions.get(partition)
        return partition_dir is not None and self._location_of(
            _partition_spec(manifest, partition)
        ).endswith(partition_dir)

    def _location_of(self, partition_spec: str) -> str:
        describe_rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self} {partition_spec}"
        ).collect()
        metadata_rows = dropwhile(
            lambda row: not row.col_name.startswith("# Detailed"), describe_rows
        )
        return next(
            (row.data_type for row in metadata_rows if row.col_name == "Location"), ""
        )


def _partition_spec(manifest: Manifest, partition: str) -> str:
    return f"PARTITION ({quoted(manifest.partition_col)} = {text_literal(partition)})"
