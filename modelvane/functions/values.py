"""Helpers for naming columns, building literals, and cleaning and clamping values.

Throughout the library a value is *missing* if it is null, NaN or infinite, and *present* otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Format `text` as a SQL string literal, escaped to prevent Spark's `${variable}` substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def number_literal(number: float) -> str:
    """Format `number` as a SQL double. Long expressions are built as SQL so they reach Spark in a single call."""
    return (
        f"({float(number)!r}D)"
        if math.isfinite(number)
        else f"double('{float(number)}')"
    )


def column(value: ColumnOrName) -> Column:
    """Reference a column by its exact name, treating dots literally. A Column is returned unchanged."""
    return F.expr(quoted(value)) if isinstance(value, str) else value


def named(exprs: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key."""
    return [expr.alias(name) for name, expr in exprs.items()]


def named_struct(**fields: ColumnOrName) -> Column:
    """Build a struct with the given fields."""
    return F.struct(*(column(value).alias(name) for name, value in fields.items()))


def literal_at(values: Sequence[str] | Sequence[float], index: ColumnOrName) -> Column:
    """Return the literal at the zero-based `index`, or null if the index is null."""
    literals = (
        text_literal(value) if isinstance(value, str) else number_literal(value)
        for value in values
    )
    return F.get(F.expr(f"array({', '.join(literals)})"), column(index))


def null(data_type: str = "double") -> Column:
    return F.expr(f"CAST(NULL AS {data_type})")


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the expressions."""
    return reduce(add, terms, F.lit(0))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def holds(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return condition.eqNullSafe(True)


def finite_test(name: str) -> str:
    """Build the SQL predicate for `is_finite`. Spark sorts NaN above infinity, so one comparison excludes both."""
    return f"abs(double({quoted(name)})) < double('inf')"


def is_finite(name: str) -> Column:
    """Check that the value is neither NaN nor infinite. Null input gives null."""
    return F.expr(finite_test(name))


def is_complete(columns: Sequence[str]) -> Column:
    """Check that all the columns are finite."""
    return F.expr(" AND ".join(map(finite_test, columns)) or "true")


def finite(name: str) -> Column:
    """Cast the column to double, replacing missing values with null."""
    return F.expr(f"if({finite_test(name)}, double({quoted(name)}), NULL)")


def is_numeric(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType)


def is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, DoubleType | FloatType)


def is_present(field: StructField) -> Column:
    return (
        finite(field.name) if is_floating(field) else column(field.name)
    ).isNotNull()


def category(field: StructField) -> Column:
    """Return the column's exact value as a string, or null if it is missing. Adding 0 normalizes -0.0 to 0.0."""
    value = finite(field.name) + 0.0 if is_floating(field) else column(field.name)
    return value.cast("string")


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as a percentage (0 to 100), or null if `denominator` is 0."""
    return F.try_divide(column(numerator) * 100.0, column(denominator))


def clamp(
    value: ColumnOrName, low: float = -math.inf, high: float = math.inf
) -> Column:
    """Clamp the value to [low, high]. Null and NaN give null, whereas `least` alone would return a bound."""
    value = column(value)
    return F.when(
        value <= math.inf,
        F.greatest(F.lit(float(low)), F.least(F.lit(float(high)), value)),
    )


def round_half_up(value: ColumnOrName, decimals: int = 0) -> Column:
    """Round a finite value, with ties rounded up. Much cheaper than `round`, which converts via a decimal string."""
    scale = 10.0**decimals
    return F.floor(column(value) * scale + 0.5) / scale


def linear_combination(weights: Mapping[str, float], intercept: float = 0.0) -> Column:
    """Return `intercept` plus the weighted sum of the named columns."""
    terms = [
        f"{number_literal(weight)} * {quoted(name)}" for name, weight in weights.items()
    ]
    return F.expr(" + ".join([number_literal(intercept), *terms]))


def format_id(number: ColumnOrName, prefix: str, width: int) -> Column:
    """Format an id as `prefix` plus the digits zero-padded to `width`. Longer numbers are never truncated."""
    number = column(number)
    digits = F.replace(number.cast("string"), F.lit("-"))
    padded = F.lpad(digits, F.greatest(F.lit(width), F.length(digits)), "0")
    return F.concat(F.when(number < 0, prefix + "-").otherwise(prefix), padded)
