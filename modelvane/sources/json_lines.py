"""Strict parsing of JSON lines.

`from_json` coerces numbers to strings, accepts quoted numbers and does not report why a line failed. Lines
are therefore parsed once into Spark's VARIANT type, which preserves each value's JSON type.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelvane.functions.values import all_of, column, named
from modelvane.session import with_codegen_barrier, materialize

OK = "ok"
MALFORMED = "malformed"
MISSING_KEY = "missing_key"
BAD_TYPE = "bad_type"

# Maps VARIANT type prefixes to JSON types. Any other VARIANT type is a number.
_JSON_KINDS = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}

# ISO 8601 timestamps in extended and basic format, with optional seconds and a required time zone.
_ISO_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
_BASIC_ISO_TIME = r"^\d{8}T\d{4}(\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"


def parse_json_objects(lines: DataFrame, body_col: str) -> DataFrame:
    """Parse the body into a VARIANT column `object`, which is null unless the body is exactly one valid JSON object.

    Spark's parser ignores trailing content after the first value. Parsing `[body, sentinel]` forces it
    to consume the whole body. The sentinel is the body's own hash, so the input cannot spoof it.
    """
    body = column(body_col)
    sentinel = F.xxhash64(body)
    wrapped_json = F.concat(
        F.lit("["), body, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    parsed_df = lines.withColumn(
        "object", F.when(body.rlike(r"^\s*\{"), F.try_parse_json(wrapped_json))
    )
    is_fully_parsed = (
        F.try_variant_get("object", "$[1]", "bigint") == sentinel
    ) & _get_variant_field("$[2]").isNull()
    return parsed_df.withColumn(
        "object", F.when(is_fully_parsed, _get_variant_field("$[0]"))
    )


def read_records(
    lines: DataFrame, body_col: str, fields: Mapping[str, str], required: Sequence[str]
) -> DataFrame:
    """Add a `status` column and one typed column per field, populated only when the status is 'ok'.

    `fields` maps exact field names to string, double, int, bigint or timestamp; other fields are ignored.
    The status is the first that applies: 'malformed', 'missing_key' (a required field is absent, null
    or empty), 'bad_type' (a value does not match its declared type), otherwise 'ok'.
    """
    type_cols = {name: f"_kind{index}" for index, name in enumerate(fields)}
    typed_df = (
        with_codegen_barrier(parse_json_objects(lines, body_col))
        .withColumns({name: _get_variant_field(f'$["{name}"]') for name in fields})
        .withColumns(
            {
                type_cols[name]: F.coalesce(
                    F.schema_of_variant(column(name)), F.lit("VOID")
                )
                for name in fields
            }
        )
        .withColumns(
            {
                name: _cast_variant(column(name), column(type_cols[name]), fields[name])
                for name in fields
            }
        )
    )
    is_missing = {name: column(type_cols[name]) == "VOID" for name in fields}
    has_required = all_of(
        ~is_missing[name] & ~column(name).cast("string").eqNullSafe("")
        for name in required
    )
    has_valid_types = all_of(
        is_missing[name] | column(name).isNotNull() for name in fields
    )
    status = (
        F.when(F.isnull("object"), MALFORMED)
        .when(~has_required, MISSING_KEY)
        .when(~has_valid_types, BAD_TYPE)
    )
    is_ok = F.col("status") == OK
    value_cols = named({name: F.when(is_ok, column(name)) for name in fields})
    return (
        with_codegen_barrier(typed_df)
        .withColumn("status", status.otherwise(OK))
        .select(*lines.columns, "status", *value_cols)
    )


def profile_json_fields(lines: DataFrame, body_col: str, time_col: str) -> DataFrame:
    """Return the count, share and first/last seen times of well-formed lines per top-level field and JSON type."""
    parsed_df = parse_json_objects(lines, body_col).select(
        column(time_col).alias("seen_at"), "object"
    )
    exploded_df = parsed_df.lateralJoin(
        lines.sparkSession.tvf.variant_explode_outer(F.col("object").outer())
    )
    type_cases = (
        F.when(F.col("type").startswith(prefix), type_name)
        for prefix, type_name in _JSON_KINDS.items()
    )
    json_type = F.coalesce(*type_cases, F.lit("number"))
    # The outer explode yields exactly one first row per object, even an empty one, so these rows give the line count.
    is_first_row = F.col("object").isNotNull() & (F.coalesce("pos", F.lit(0)) == 0)
    field_stats = materialize(
        exploded_df.withColumn("type", F.schema_of_variant("value"))
        .groupBy(F.col("key").alias("field_name"), json_type.alias("kind"))
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(is_first_row).alias("lines_opened"),
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
        )
    )
    share = F.col("n_lines") / field_stats.agg(F.sum("lines_opened")).scalar()
    return field_stats.dropna(subset="field_name").select(
        "field_name", "kind", "n_lines", share.alias("share"), "first_seen", "last_seen"
    )


def _get_variant_field(path: str) -> Column:
    return F.try_variant_get("object", path, "variant")


def _cast_variant(value: Column, variant_type: Column, data_type: str) -> Column:
    """Cast a VARIANT to `data_type`, returning null on a type mismatch or an out-of-range value."""
    if data_type == "timestamp":
        return _parse_iso_timestamp(_cast_variant(value, variant_type, "string"))
    if data_type == "string":
        is_compatible = variant_type == "STRING"
    elif data_type in ("int", "bigint"):
        is_compatible = variant_type == "BIGINT"
    elif data_type == "double":
        is_compatible = variant_type.isin("BIGINT", "DOUBLE") | variant_type.startswith(
            "DECIMAL"
        )
    else:
        raise ValueError(f"JSON fields cannot be read as {data_type}")
    return F.when(is_compatible, value.try_cast(data_type))


def _parse_iso_timestamp(text: Column) -> Column:
    with_seconds = F.regexp_replace(
        F.replace(text, F.lit(","), F.lit(".")), r"(T\d\d:?\d\d)(?=[Z+-])", "$1:00"
    )
    extended_format = F.regexp_replace(
        with_seconds, r"^(\d{4})(\d\d)(\d\dT\d\d)(\d\d):?", "$1-$2-$3:$4:"
    )
    return F.when(
        text.rlike(f"{_ISO_TIME}|{_BASIC_ISO_TIME}"),
        extended_format.try_cast("timestamp_ltz"),
    )
