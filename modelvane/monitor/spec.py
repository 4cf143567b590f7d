"""Monitor configuration and its validation against a table schema."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from modelvane.functions.windows import DAY, GRANULARITIES
from modelvane.operators.histograms import BINS, BinSpec
from modelvane.operators.profile import (
    CATEGORICAL,
    CONTINUOUS,
    NESTED,
    infer_column_kinds,
)

# Column names used by the metric tables. The model id column must not collide with them.
RESERVED_NAMES = frozenset(
    """window granularity log_type drift_type is_pooled slice_key slice_value column_name count percent_null
    avg min max accuracy_score quantiles precision recall f1 n_current n_compared js_distance chi_squared_test
    mode_counts partition_month""".split()
)

# Column kind for keys and free text. Like nested columns, they are only counted and have no distribution.
OPAQUE = "opaque"

_TIMESTAMP_TYPES = (TimestampType, TimestampNTZType, DateType)


class InvalidMonitor(ValueError):
    """Raised when a spec is invalid for its table. The message lists every validation error."""


@dataclass(frozen=True)
class MonitorSpec:
    """Configuration for monitoring one log table.

    table: the log's name. Its metric tables are `<table>_profile_metrics` and `<table>_drift_metrics`.
    name: replaces `table` in those names, allowing several monitors on one log.
    timestamp_col: a timestamp or date column. Values without a time zone are interpreted as UTC.
    model_id_col: if omitted, only the pooled group is computed.
    prediction_col, label_col: both are required for model quality metrics.
    granularities: any of '1 hour', '1 day', '1 week' and '1 month'.
    slices: column names or SQL expressions, as a list or a mapping keyed by slice name.
    columns, exclude: the columns to profile or skip. Defaults to all but timestamps, dates and the model id.
    key_cols, text_cols: key and free-text columns, for which only missing values are counted. Their
        distributions would be uninformative and as large as the log.
    kinds: overrides for inferred column kinds. The prediction and label default to categorical.
    bins, bounds: continuous columns get `bins` bins between their min and max, unless `bounds` pins the range.
    quantiles: probabilities, such as 0.5, whose approximate quantiles are included in the profile.
    class_scores: whether to include precision, recall and F1 score in the profile.
    baseline_table: a static reference table that every window is also compared with.
    """

    table: str
    timestamp_col: str
    model_id_col: str | None = None
    prediction_col: str | None = None
    label_col: str | None = None
    granularities: Sequence[str] = (DAY,)
    slices: Sequence[str] | Mapping[str, str] = ()
    columns: Sequence[str] | None = None
    exclude: Sequence[str] = ()
    kinds: Mapping[str, str] = field(default_factory=dict)
    bins: int = BINS
    bounds: Mapping[str, tuple[float, float]] = field(default_factory=dict)
    quantiles: Sequence[float] = ()
    class_scores: bool = False
    baseline_table: str | None = None
    name: str | None = None
    key_cols: Sequence[str] = ()
    text_cols: Sequence[str] = ()

    @classmethod
    def from_json(cls, text: str) -> MonitorSpec:
        return cls(**json.loads(text))

    def to_json(self) -> str:
        return json.dumps(vars(self), default=dict)

    @property
    def monitor_name(self) -> str:
        return self.name or self.table

    @property
    def model_col(self) -> str:
        """The name of the model id column in the metric tables."""
        return self.model_id_col or "model_id"

    @property
    def distinct_granularities(self) -> list[str]:
        return list(dict.fromkeys(self.granularities))

    @property
    def slice_expressions(self) -> dict[str, str]:
        return (
            dict(self.slices)
            if isinstance(self.slices, Mapping)
            else {expr: expr for expr in self.slices}
        )

    @property
    def class_cols(self) -> list[str]:
        return [
            name for name in (self.prediction_col, self.label_col) if name is not None
        ]

    def pinned_to(self, bin_specs: Mapping[str, BinSpec]) -> MonitorSpec:
        """Return a copy of this spec with its bounds set to the ranges of `bin_specs`."""
        return replace(
            self,
            bounds={
                name: (bin_spec.low, bin_spec.high)
                for name, bin_spec in bin_specs.items()
            },
        )

    def monitored_kinds(self, log: DataFrame) -> dict[str, str]:
        """Return the kind of each monitored column."""
        kinds = infer_column_kinds(
            log.schema,
            self.exclude,
            {**dict.fromkeys(self.class_cols, CATEGORICAL), **self.kinds},
        )
        kinds |= {
            name: OPAQUE for name in (*self.key_cols, *self.text_cols) if name in kinds
        }
        if self.columns is not None:
            return {name: kinds[name] for name in self.columns if name in kinds}
        time_cols = [
            field.name
            for field in log.schema
            if isinstance(field.dataType, _TIMESTAMP_TYPES)
        ]
        return {
            name: kind
            for name, kind in kinds.items()
            if name not in (*time_cols, self.model_id_col)
        }

    def continuous_cols(self, log: DataFrame) -> list[str]:
        return [
            name
            for name, kind in self.monitored_kinds(log).items()
            if kind == CONTINUOUS
        ]

    def distributed_cols(self, log: DataFrame) -> list[str]:
        """Return the monitored columns that have a distribution and therefore support drift metrics."""
        return [
            name
            for name, kind in self.monitored_kinds(log).items()
            if kind not in (NESTED, OPAQUE)
        ]

    def validate(self, log: DataFrame, baseline: DataFrame | None = None) -> None:
        """Raise InvalidMonitor if the spec is invalid for the log or baseline. Only schemas are read."""
        errors = list(self._problems(log))
        if baseline is not None and not errors:
            errors = [
                f"baseline: {error}" for error in self._baseline_problems(log, baseline)
            ]
        if errors:
            raise InvalidMonitor("; ".join(errors))

    def _problems(self, log: DataFrame) -> Iterator[str]:
        required_cols = [
            self.timestamp_col,
            *self.class_cols,
            *self.key_cols,
            *self.text_cols,
        ]
        required_cols += [] if self.model_id_col is None else [self.model_id_col]
        column_errors = list(
            _unknown_column_errors(
                [
                    *required_cols,
                    *(self.columns or ()),
                    *self.exclude,
                    *self.kinds,
                    *self.bounds,
                ],
                log,
            )
        )
        yield from column_errors
        yield from self._slice_problems(log)
        yield from (
            f"unknown granularity {grain!r}"
            for grain in self.granularities
            if grain not in GRANULARITIES
        )
        if not self.granularities:
            yield "no granularity"
        if self.model_col.lower() in RESERVED_NAMES:
            yield f"the model id column must not be named {self.model_id_col!r}"
        if self.class_scores and len(self.class_cols) < 2:
            yield "class scores need a label and a prediction column"
        if self.bins < 1 or not all(0 <= quantile <= 1 for quantile in self.quantiles):
            yield "bins must be positive and quantiles lie from 0 to 1"
        if column_errors:
            return
        if not isinstance(log.schema[self.timestamp_col].dataType, _TIMESTAMP_TYPES):
            yield f"column {self.timestamp_col!r} is not a timestamp"
        try:
            kinds = self.monitored_kinds(log)
        except ValueError as error:
            yield str(error)
        else:
            yield from (
                f"column {name!r} has no bins to pin"
                for name in self.bounds
                if kinds.get(name) != CONTINUOUS
            )

    def _baseline_problems(self, log: DataFrame, baseline: DataFrame) -> Iterator[str]:
        required_cols = list(
            dict.fromkeys([*self.monitored_kinds(log), *self.class_cols])
        )
        yield from _unknown_column_errors(required_cols, baseline)
        yield from self._slice_problems(baseline)
        log_kinds = infer_column_kinds(log.schema)
        baseline_kinds = infer_column_kinds(baseline.schema)
        for name in required_cols:
            if name in baseline_kinds and baseline_kinds[name] != log_kinds[name]:
                yield f"column {name!r} is of another kind"

    def _slice_problems(self, df: DataFrame) -> Iterator[str]:
        for expr in self.slice_expressions.values():
            if expr in df.columns:
                continue
            if expr.isidentifier():
                yield f"unknown column {expr!r}"
                continue
            try:
                df.selectExpr(expr)
            except AnalysisException as error:
                yield f"slice {expr!r} is not valid: {error.getCondition()}"


def _unknown_column_errors(names: Sequence[str], df: DataFrame) -> Iterator[str]:
    return (
        f"unknown column {name!r}"
        for name in dict.fromkeys(names)
        if name not in df.columns
    )
