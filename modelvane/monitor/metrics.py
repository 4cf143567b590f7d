"""Build a monitor's profile and drift DataFrames from its log. This module does not write any tables.

Both outputs are keyed by granularity, window, model, slice and `column_name`. The model ':all' pools
every model: a rollout changes the model and the data together, which is visible only in that group.
Each measure scans the log once, regardless of the number of columns, slices and granularities.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType

from modelvane.functions.statistics import chi_squared_pvalue
from modelvane.functions.values import (
    category,
    column,
    is_numeric,
    is_present,
    null,
    named_struct,
)
from modelvane.functions.windows import (
    common_granularity,
    utc_midnight,
    time_window_per_row,
    window_start,
)
from modelvane.monitor.spec import OPAQUE, MonitorSpec
from modelvane.monitor.tallies import FINE_KEYS, FINE_START, Tallies
from modelvane.operators import binned, divergence
from modelvane.operators.classification import (
    CLASS_SCORES,
    averaged_scores,
    class_scores,
    is_correct,
)
from modelvane.operators.groups import POOLED, SLICE_KEYS, Slices, sums, with_pooled
from modelvane.operators.histograms import (
    BinSpec,
    bucket_counts,
    min_max_from_summaries,
    fit_bin_specs,
)
from modelvane.operators.joins import join_on
from modelvane.operators.profile import (
    CONTINUOUS,
    merge_summaries,
    summarize,
    with_metrics,
)
from modelvane.operators.sketches import estimate_quantiles, quantile_sketches

INPUT = "INPUT"
BASELINE = "BASELINE"
CONSECUTIVE = "CONSECUTIVE"

# The `column_name` of profile rows that hold group-level metrics: row count and model quality.
TABLE_ROW = ":table"

# Grouping keys used to roll up the fine-grained tallies.
_GROUP_KEYS = (FINE_START, *SLICE_KEYS, "_model", "is_pooled", "granularity")

# Data types of the optional profile metrics, which are null unless enabled in the spec.
_OPTIONAL_METRICS = {"quantiles": "array<double>"} | dict.fromkeys(
    CLASS_SCORES, "struct<macro:double,weighted:double>"
)


def event_time(log: DataFrame, spec: MonitorSpec) -> Column:
    """Return the log's event time as a timestamp. Dates and timezone-naive timestamps are interpreted as UTC."""
    time = column(spec.timestamp_col)
    data_type = log.schema[spec.timestamp_col].dataType
    if isinstance(data_type, TimestampNTZType):
        return F.timestamp_micros(
            F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01'"), time)
        )
    return utc_midnight(time) if isinstance(data_type, DateType) else time


def profile_tallies(log: DataFrame, spec: MonitorSpec) -> Tallies:
    """Compute the partial aggregates needed for profile metrics."""
    return _LogSource(log, spec).profile_tallies(spec.monitored_kinds(log))


def compute_tallies(log: DataFrame, spec: MonitorSpec) -> Tallies:
    """Compute the partial aggregates for profile and drift. They are mergeable across logs if the bins are pinned."""
    drift_tallies = _LogSource(log, spec).drift_tallies(
        spec.distributed_cols(log), monitor_grids(log, spec)
    )
    return replace(
        profile_tallies(log, spec),
        categories=drift_tallies.categories,
        bins=drift_tallies.bins,
    )


def profile_metrics(
    log: DataFrame,
    spec: MonitorSpec,
    baseline: DataFrame | None = None,
    tallies: Tallies | None = None,
) -> DataFrame:
    """Compute profile metrics for every window, model and slice, and for the baseline if given.

    Rows with a null timestamp are excluded. Pass precomputed `tallies` to avoid scanning the log.
    """
    spec.validate(log, baseline)
    profile_df = _build_profile(
        _LogSource(log, spec), tallies or profile_tallies(log, spec), INPUT
    )
    return (
        profile_df
        if baseline is None
        else profile_df.unionByName(baseline_profile_metrics(log, spec, baseline))
    )


def baseline_profile_metrics(
    log: DataFrame, spec: MonitorSpec, baseline: DataFrame
) -> DataFrame:
    """Compute profile metrics for each baseline slice, pooled over time and models. The window is null."""
    spec.validate(log, baseline)
    source = _BaselineSource(baseline, spec)
    return _build_profile(
        source, source.profile_tallies(spec.monitored_kinds(log)), BASELINE
    )


def monitor_grids(
    log: DataFrame,
    spec: MonitorSpec,
    baseline: DataFrame | None = None,
    summaries: DataFrame | None = None,
) -> dict[str, BinSpec]:
    """Return a bin spec per continuous column, from pinned bounds or the min/max of dated log rows and the baseline.

    Pass the log's `summaries` or its profile to avoid scanning it.
    """
    unpinned_cols = [
        name for name in spec.continuous_cols(log) if name not in spec.bounds
    ]
    dated_df = log.filter(column(spec.timestamp_col).isNotNull())
    values_df = (
        dated_df.select(*map(column, unpinned_cols))
        if summaries is None
        else min_max_from_summaries(summaries, unpinned_cols)
    )
    if baseline is not None:
        values_df = values_df.unionByName(baseline.select(*map(column, unpinned_cols)))
    return fit_bin_specs(values_df, unpinned_cols, spec.bins) | {
        name: BinSpec(*bounds, spec.bins) for name, bounds in spec.bounds.items()
    }


def drift_metrics(
    log: DataFrame,
    spec: MonitorSpec,
    baseline: DataFrame | None = None,
    tallies: Tallies | None = None,
    consecutive: bool = True,
) -> DataFrame:
    """Compute each group's drift from the immediately preceding window, and from the baseline if given.

    If all bins are pinned, precomputed `tallies` can be passed to avoid scanning the log.
    """
    if baseline is None and not consecutive:
        raise ValueError("there is nothing to compare the log with")
    spec.validate(log, baseline)
    tally_args = spec.distributed_cols(log), monitor_grids(log, spec, baseline)
    log_source = _LogSource(log, spec)
    baseline_source = None if baseline is None else _BaselineSource(baseline, spec)
    current_tallies = log_source.per_group(
        tallies or log_source.drift_tallies(*tally_args)
    )
    baseline_tallies = baseline_source and baseline_source.per_group(
        baseline_source.drift_tallies(*tally_args)
    )
    next_window_start = _window(spec)["end"] if consecutive else None
    comparisons = _comparisons(
        current_tallies, baseline_tallies, next_window_start, spec.bins
    )
    comparison_dfs = (
        df.withColumn("drift_type", F.lit(drift_type)) for drift_type, df in comparisons
    )
    drift_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), comparison_dfs
    )

    statistic = column("chi_sq_statistic")
    dof = column("chi_sq_dof")
    pvalue = chi_squared_pvalue(statistic, dof)
    test_result = F.when(
        statistic.isNotNull(), named_struct(statistic=statistic, dof=dof, pvalue=pvalue)
    )
    metric_cols = (
        "n_current",
        "n_compared",
        "js_distance",
        test_result.alias("chi_squared_test"),
        "mode_counts",
    )
    return drift_df.select(*_output_keys(spec), *metric_cols, "drift_type")


def _comparisons(
    current: Tallies,
    baseline: Tallies | None,
    next_window_start: Column | None,
    n_bins: int,
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the drift type and DataFrame of each requested comparison, for categorical and binned columns."""
    keys = [*_GROUP_KEYS, "column_name"]
    join_keys = [*SLICE_KEYS, "column_name"]
    categories_df = current.categories
    if baseline:
        categories_df = categories_df.groupBy(*keys, "value").agg(*sums("n"))
        expected_df = baseline.categories.groupBy(*join_keys, "value").agg(*sums("n"))
        yield BASELINE, divergence.compare_with_baseline(
            categories_df, expected_df, keys, join_keys
        )
    if next_window_start is not None:
        pairs_df = divergence.pair_with_earlier(
            categories_df, keys, FINE_START, next_window_start
        )
        yield CONSECUTIVE, divergence.compare_pairs(pairs_df, keys)
    if current.bins is None:
        return
    bins_df = binned.sum_bin_counts(current.bins, keys, n_bins)
    if baseline:
        yield BASELINE, binned.compare_with_baseline(
            bins_df,
            binned.sum_bin_counts(baseline.bins, join_keys, n_bins),
            keys,
            join_keys,
        )
    if next_window_start is not None:
        yield CONSECUTIVE, binned.compare_with_earlier(
            bins_df, keys, FINE_START, next_window_start
        )


@dataclass(frozen=True)
class _GroupedSource(ABC):
    """An input DataFrame and the logic that assigns its rows to a monitor's groups."""

    rows: DataFrame
    spec: MonitorSpec

    @abstractmethod
    def widen(self, summary_df: DataFrame) -> DataFrame:
        """Replicate each fine-grained summary row for every group it rolls up into."""

    def split(self) -> DataFrame:
        """Return the rows with their fine-grained keys, and with `_prediction` and `_label` in compatible types."""
        return self._slices.split(self._keyed().withColumns(self._classes()))

    def profile_tallies(self, kinds: Mapping[str, str]) -> Tallies:
        df = self.split()
        correct = is_correct("_prediction", "_label")
        opaque_fields = (
            df.schema[name] for name, kind in kinds.items() if kind == OPAQUE
        )
        value_exprs = {
            field.name: F.when(is_present(field), True) for field in opaque_fields
        }
        # Accuracy is the mean of a 0/1 indicator, so summarize it as a regular column named TABLE_ROW.
        value_exprs[TABLE_ROW] = correct.cast("int")
        tallies = Tallies(
            summarize(df.withColumns(value_exprs), FINE_KEYS, [*kinds, TABLE_ROW])
        )
        if self.spec.quantiles and (
            continuous_cols := [
                name for name, kind in kinds.items() if kind == CONTINUOUS
            ]
        ):
            tallies = replace(
                tallies, sketches=quantile_sketches(df, FINE_KEYS, continuous_cols)
            )
        if self.spec.class_scores:
            grouped = df.filter(correct.isNotNull()).groupBy(
                *FINE_KEYS, "_prediction", "_label"
            )
            tallies = replace(tallies, confusion=grouped.agg(F.count("*").alias("n")))
        return tallies

    def drift_tallies(
        self, columns: Sequence[str], bin_specs: Mapping[str, BinSpec]
    ) -> Tallies:
        categories_df = bucket_counts(
            self.split(), FINE_KEYS, [name for name in columns if name not in bin_specs]
        )
        return Tallies(
            categories=categories_df,
            bins=(
                binned.bin_counts(self.split(), FINE_KEYS, bin_specs)
                if bin_specs
                else None
            ),
        )

    def per_group(self, tallies: Tallies) -> Tallies:
        return tallies.transformed(lambda _, df: self.widen(df))

    @abstractmethod
    def _keyed(self) -> DataFrame:
        """Return the rows to aggregate, with window start and model columns added."""

    @property
    def _slices(self) -> Slices:
        exprs = self.spec.slice_expressions.items()
        return Slices(
            {
                key: column(expr) if expr in self.rows.columns else F.expr(expr)
                for key, expr in exprs
            }
        )

    def _classes(self) -> dict[str, Column]:
        if len(self.spec.class_cols) < 2:
            return {"_prediction": null("string"), "_label": null("string")}
        prediction, label = (self.rows.schema[name] for name in self.spec.class_cols)
        if prediction.dataType == label.dataType or (
            is_numeric(prediction) and is_numeric(label)
        ):
            return {
                "_prediction": column(prediction.name),
                "_label": column(label.name),
            }
        return {"_prediction": category(prediction), "_label": category(label)}


class _BaselineSource(_GroupedSource):
    """Baseline rows, grouped by slice only."""

    def widen(self, summary_df: DataFrame) -> DataFrame:
        return self._slices.widen(summary_df).withColumns(
            {"granularity": null("string"), "is_pooled": F.lit(True)}
        )

    def _keyed(self) -> DataFrame:
        return self.rows.withColumns(
            {FINE_START: null("timestamp_ltz"), "_model": F.lit(POOLED)}
        )


class _LogSource(_GroupedSource):
    """Log rows, grouped by slice, window and model, plus a pooled group per slice and window."""

    def widen(self, summary_df: DataFrame) -> DataFrame:
        pooled_df = self._slices.widen(summary_df).withColumn("is_pooled", F.lit(True))
        if self.spec.model_id_col:
            pooled_df = with_pooled(pooled_df, "_model")
        granularities = self.spec.distinct_granularities
        if len(granularities) == 1:
            return pooled_df.withColumn("granularity", F.lit(granularities[0]))
        exploded_df = pooled_df.withColumn(
            "granularity", F.explode(F.lit(granularities))
        )
        return exploded_df.withColumn(FINE_START, _window(self.spec)["start"])

    def _keyed(self) -> DataFrame:
        dated_df = self.rows.filter(column(self.spec.timestamp_col).isNotNull())
        start = window_start(
            event_time(dated_df, self.spec),
            common_granularity(self.spec.distinct_granularities),
        )
        model = (
            column(self.spec.model_id_col).cast("string")
            if self.spec.model_id_col
            else F.lit(POOLED)
        )
        return dated_df.withColumns({FINE_START: start, "_model": model})


def _window(spec: MonitorSpec) -> Column:
    return time_window_per_row(FINE_START, "granularity", spec.distinct_granularities)


def _output_keys(spec: MonitorSpec) -> list[Column | str]:
    model = column("_model").alias(spec.model_col)
    window = F.when(F.isnotnull(FINE_START), _window(spec))
    return [
        window.alias("window"),
        "granularity",
        model,
        "is_pooled",
        *SLICE_KEYS,
        "column_name",
    ]


def _build_profile(
    source: _GroupedSource, tallies: Tallies, log_type: str
) -> DataFrame:
    profile_df = with_metrics(
        merge_summaries(source.widen(tallies.summaries), _GROUP_KEYS)
    )
    join_keys = [*_GROUP_KEYS, "column_name"]
    if tallies.sketches is not None:
        quantiles_df = estimate_quantiles(
            source.widen(tallies.sketches), _GROUP_KEYS, source.spec.quantiles
        )
        profile_df = join_on(profile_df, quantiles_df, join_keys, "left")
    if tallies.confusion is not None:
        profile_df = join_on(
            profile_df,
            _class_scores(source.widen(tallies.confusion)),
            join_keys,
            "left",
        )
    optional_cols = (
        name if name in profile_df.columns else null(dtype).alias(name)
        for name, dtype in _OPTIONAL_METRICS.items()
    )
    is_table_row = column("column_name") == TABLE_ROW
    return profile_df.select(
        *_output_keys(source.spec),
        F.when(is_table_row, column("rows")).otherwise(column("count")).alias("count"),
        *(
            F.when(~is_table_row, column(name)).alias(name)
            for name in ("percent_null", "avg", "min", "max")
        ),
        F.when(is_table_row, column("avg")).alias("accuracy_score"),
        *optional_cols,
        F.lit(log_type).alias("log_type"),
    )


def _class_scores(confusion_df: DataFrame) -> DataFrame:
    scores_df = averaged_scores(
        class_scores(confusion_df, _GROUP_KEYS, "_prediction", "_label"), _GROUP_KEYS
    )
    means = (
        named_struct(macro=f"macro_{name}", weighted=f"weighted_{name}").alias(name)
        for name in CLASS_SCORES
    )
    return scores_df.select(*_GROUP_KEYS, F.lit(TABLE_ROW).alias("column_name"), *means)
