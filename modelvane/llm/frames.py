"""How the operators meet a table of documents: bounded Arrow batches, and joins that no name can clash with."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelvane.functions.values import ColumnOrName, column, named
from modelvane.llm.arrays import lengths_to_offsets, pieces
from modelvane.operators.joins import Lookup

# The text that a task works on at a time. Its arrays take some tens of times as much memory.
CHUNK_BYTES = 2**20

# Spark's own limit of 64 MiB suits narrow rows. Texts reach it, and each batch is buffered several times off the heap.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * CHUNK_BYTES

# Marks a document's own columns while an operator works beside them.
_PACKED_PREFIX = "own:"


def sanitize_text(text: ColumnOrName) -> Column:
    """The text as the operators see it: null is empty, and bytes that are no UTF-8 become U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(text).cast("string")), F.lit(""))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Have the session send texts to Python BATCH_BYTES at a time, unless it has a limit of its own choice."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def map_texts(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    returns: str,
) -> DataFrame:
    configure_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(function, returns)


def split_into_chunks(columns: Sequence[pa.Array]) -> Iterator[list[pa.Array]]:
    """The columns of a batch, cut between rows into pieces with about PIECE_BYTES of text."""
    sizes = np.ones(len(columns[0]), np.int64)
    for values in columns:
        if values.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(values).fill_null(0).to_numpy()
    for start, stop in pieces(lengths_to_offsets(sizes), CHUNK_BYTES):
        yield [values[start:stop] for values in columns]


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    return (piece for batch in batches for piece in split_into_chunks(batch.columns))


def chunked_arrow_udf(
    function: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """A column function that calls `function` on Arrow arrays, one piece of rows at a time."""

    def on_batch(*columns):
        return pa.concat_arrays(
            [function(*piece) for piece in split_into_chunks(columns)]
        )

    on_batch.__name__ = function.__name__
    configure_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(on_batch, returns)


def pack_columns(rows: DataFrame, **values: Column) -> DataFrame:
    """The rows with their own columns put aside under marked names, beside `values` that are computed from them."""
    return rows.select(
        *(column(name).alias(_PACKED_PREFIX + name) for name in rows.columns),
        *named(values),
    )


def unpack_columns(rows: DataFrame, **values: Column) -> DataFrame:
    """The columns that were put aside, with `values` added or put in the place of their namesakes."""
    own = {
        name.removeprefix(_PACKED_PREFIX): column(name)
        for name in rows.columns
        if name.startswith(_PACKED_PREFIX)
    }
    columns = {
        name.lower(): value.alias(name)
        for name, value in (*own.items(), *values.items())
    }
    return rows.select(*columns.values())


def evaluate_once(value: Column) -> Column:
    """`value` as a generator, which Spark computes once instead of copying it into each later filter."""
    return F.explode(F.array(value))


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns."""
    both = pack_columns(rows, added=evaluate_once(struct))
    return unpack_columns(
        both,
        **{name: F.col("added")[name] for name in both.schema["added"].dataType.names},
    )


def join_lookup_table(
    rows: DataFrame,
    keys: Mapping[str, Column],
    table: DataFrame,
    how: str,
    row_keys: DataFrame | None = None,
) -> DataFrame:
    """The packed rows, joined with a materialized `table` that has one row for each value of `keys`.

    The texts stay where they are if the table is measured to be small. Otherwise hot keys are salted. With the
    `row_keys` at hand, the texts need not be read an extra time to find those.
    """
    return Lookup(table, list(keys)).join(pack_columns(rows, **keys), how, row_keys)


def binary_search_floor(ascending: Column, value: Column) -> Column:
    """By binary search, the position of the last element that is not above `value`; 0 if there is none."""
    highest_bit = F.floor(F.log2(F.greatest(F.array_size(ascending), F.lit(1)))).cast(
        "int"
    )

    def advance(position: Column, bit: Column) -> Column:
        further = position + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(ascending, further) <= value, further).otherwise(position)

    return F.aggregate(F.sequence(highest_bit, F.lit(0)), F.lit(0), advance)
