"""Table manifests: small metadata files, stored with the data, that track a table's current directories.

Spark's default in-memory catalog loses its tables on exit. The manifest lets a later process re-register a
table and resume from the progress committed with its data.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from contextlib import closing
from dataclasses import asdict, dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from modelvane.session import resolve_hadoop_path

# Writes alternate between two files, so an interrupted write leaves the previous version intact.
_MANIFEST_FILES = ("_manifest_even.json", "_manifest_odd.json")

# Reading a partially written file either returns truncated JSON or raises one of these exceptions.
_PARTIAL_WRITE_EXCEPTIONS = (
    "org.apache.hadoop.fs.ChecksumException",
    "java.io.EOFException",
)


@dataclass(frozen=True)
class Manifest:
    """Metadata for one version of a table.

    generation: the data directory. Replacing the table creates a new generation.
    columns: the schema as DDL.
    partitions: the directory for each `partition_col` value, relative to the generation directory.
    marks: the writer's progress metadata.
    """

    generation: str
    columns: str
    partition_col: str | None = None
    partitions: Mapping[str, str] = field(default_factory=dict)
    marks: Mapping = field(default_factory=dict)
    version: int = 0

    @classmethod
    def load(cls, spark: SparkSession, table_dir: str) -> Manifest | None:
        """Return the current manifest, or None if the table was never saved or its data has been dropped."""
        latest = _latest(spark, table_dir)
        if latest is None:
            return None
        fs, generation_path = resolve_hadoop_path(
            spark, f"{table_dir}/{latest.generation}"
        )
        return latest if fs.exists(generation_path) else None

    def save(self, spark: SparkSession, table_dir: str) -> Manifest:
        """Commit this manifest as the current version and return it with its assigned version number."""
        latest = _latest(spark, table_dir)
        new_manifest = replace(
            self, version=0 if latest is None else latest.version + 1
        )
        fs, path = resolve_hadoop_path(
            spark, f"{table_dir}/{_MANIFEST_FILES[new_manifest.version % 2]}"
        )
        with closing(fs.create(path, True)) as stream:
            stream.write(json.dumps(asdict(new_manifest)).encode())
        return new_manifest


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    fs, path = resolve_hadoop_path(spark, directory)
    return [entry.getPath().getName() for entry in fs.listStatus(path)]


def _latest(spark: SparkSession, table_dir: str) -> Manifest | None:
    manifests = (_read(spark, f"{table_dir}/{name}") for name in _MANIFEST_FILES)
    return max(
        filter(None, manifests), key=lambda manifest: manifest.version, default=None
    )


def _read(spark: SparkSession, uri: str) -> Manifest | None:
    fs, path = resolve_hadoop_path(spark, uri)
    if not fs.exists(path):
        return None
    try:
        with closing(fs.open(path)) as stream:
            return Manifest(**json.loads(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getName() in _PARTIAL_WRITE_EXCEPTIONS:
            return None
        raise
