"""Row validation against a table of column rules.

A rule has a unique `column_name`, `is_required`, inclusive bounds `min_value` and `max_value` for numeric
columns, and `allowed_values` for string columns. A null or NaN bound, or a null list, disables that check.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from modelvane.functions.values import (
    any_of,
    column,
    holds,
    is_finite,
    is_floating,
    is_numeric,
    total,
)
from modelvane.operators.histograms import BinSpec
from modelvane.session import with_codegen_barrier


@dataclass(frozen=True)
class ColumnRule:
    column_name: str
    is_required: bool = False
    min_value: float | None = None
    max_value: float | None = None
    allowed_values: Sequence[str | None] | None = None

    def checks(self, field: StructField) -> dict[str, Column]:
        """Map each applicable violation type to the condition that detects it, in order of precedence."""
        value, checks = column(field.name), {}
        if self.is_required:
            checks["missing"] = value.isNull()
        if is_floating(field):
            checks["not_finite"] = ~is_finite(field.name)
        if is_numeric(field) and _is_set(self.min_value):
            checks["low"] = value < self.min_value
        if is_numeric(field) and _is_set(self.max_value):
            checks["high"] = value > self.max_value
        if isinstance(field.dataType, StringType) and self.allowed_values is not None:
            allowed = [item for item in self.allowed_values if item is not None]
            checks["not_allowed"] = value.isNotNull() & ~value.isin(allowed)
        return checks

    def grid(self) -> BinSpec | None:
        """Return a bin spec spanning the bounds, or None unless both are finite and `min_value < max_value`."""
        low, high = self.min_value, self.max_value
        return (
            BinSpec(low, high)
            if _is_set(low) and _is_set(high) and -math.inf < low < high < math.inf
            else None
        )


def collect_column_rules(rules: DataFrame, columns: Sequence[str]) -> list[ColumnRule]:
    """Collect the rules for `columns`, sorted by name. There is at most one per column, so they fit in memory."""
    rows = rules.filter(column("column_name").isin(list(columns))).collect()
    return sorted(
        (ColumnRule(**row.asDict()) for row in rows), key=lambda rule: rule.column_name
    )


def rules_for_unknown_columns(rules: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rules.filter(~column("column_name").isin(list(columns)))


def bin_specs_from_rules(
    rules: DataFrame, columns: Sequence[str]
) -> dict[str, BinSpec]:
    """Return fixed bin specs, unaffected by new data, for the columns whose rule defines a range."""
    return {
        rule.column_name: bin_spec
        for rule in collect_column_rules(rules, columns)
        if (bin_spec := rule.grid())
    }


def split_by_rules(
    df: DataFrame, rules: Sequence[ColumnRule]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into valid and invalid rows, adding `n_faults` and `faults` ('column:fault,...') to the latter."""
    checks_by_column = {
        rule.column_name: rule.checks(df.schema[rule.column_name]) for rule in rules
    }
    is_invalid = any_of(
        condition
        for checks in checks_by_column.values()
        for condition in checks.values()
    )
    violations = [
        F.coalesce(
            *(
                F.when(condition, f"{name}:{check_name}")
                for check_name, condition in checks.items()
            )
        )
        for name, checks in checks_by_column.items()
        if checks
    ]
    violation_cols = {
        "n_faults": total(v.isNotNull().cast("int") for v in violations),
        "faults": F.concat_ws(",", *violations),
    }
    return df.filter(~holds(is_invalid)), with_codegen_barrier(
        df.filter(is_invalid)
    ).withColumns(violation_cols)


def _is_set(bound: float | None) -> bool:
    return bound is not None and not math.isnan(bound)
