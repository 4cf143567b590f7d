"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis 2006).

Each source's target size is first filled with full epochs. For the remainder, each document gets a sort key:
an exponential random variate divided by its quality. Documents are selected in key order until their
cumulative size reaches the target, so higher-quality documents are more likely to be sampled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelvane.functions.draws import RandomGenerator
from modelvane.functions.values import (
    ColumnOrName,
    column,
    finite,
    named,
    literal_at,
    named_struct,
)
from modelvane.llm.arrays import as_structs, flatten_binary, row_sums
from modelvane.llm.frames import (
    join_lookup_table,
    evaluate_once,
    chunked_arrow_udf,
    unpack_columns,
    sanitize_text,
)
from modelvane.operators.joins import Lookup, join_on
from modelvane.operators.ordered import running_total
from modelvane.session import materialize

_WHITE_SPACE = b" \t\n\v\f\r"
_IS_SPACE = np.array([byte in _WHITE_SPACE for byte in range(256)])
_IS_PLAIN = np.array([byte > 127 or chr(byte).islower() for byte in range(256)])

_KEYS = ("source", "doc_id", "text_hash")


@dataclass(frozen=True)
class Mix:
    """Configuration for a training data mix.

    weights: a DataFrame of `source` and `weight`. Null is a valid source, and weights of duplicate sources are
        summed. Sources that are missing, or whose weight is not a positive number, are not sampled.
    budget: the mix size as a multiple of the corpus size.
    max_epochs: caps each source's target at this multiple of its size. The excess is redistributed by weight.
    size_col: the document size, such as a token count. Defaults to the whitespace-delimited word count.
    quality_col: the document's sampling weight. Defaults to the fraction of non-whitespace bytes that are
        lowercase or non-ASCII, which is low for markup, tables and all-caps text. Documents whose
        quality is not a positive number are sampled last.
    seed: the random seed. The same seed and documents produce the same mix.
    """

    weights: DataFrame
    budget: float = 1.0
    max_epochs: float = 4.0
    id_col: ColumnOrName = "doc_id"
    text_col: ColumnOrName = "text"
    source_col: ColumnOrName = "source"
    size_col: ColumnOrName | None = None
    quality_col: ColumnOrName | None = None
    seed: int = 0

    def manifest(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `source`, `size`, `quality`, `source_size`, `target` and the number of `copies` per row.

        The document that crosses the target is included if it brings the running total closer to the target,
        so each source is within half a document of its target. Null and empty texts have size 0 and no
        copies. Sort key ties are broken by ID. Rows with the same source, ID and text are sampled together.

        Only keys and metrics are shuffled, not text. The running total is computed over key ranges, so it
        handles both skewed sources and any number of sources.
        """
        manifest_df = _explode_repeats(self._draw(docs))
        return manifest_df.select(
            "doc_id", "source", "size", "quality", "source_size", "target", "copies"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, repeating each row per the `manifest` with a zero-based `epoch` for each copy."""
        copies_df = self._draw(docs)
        selected_keys_df = materialize(
            copies_df.filter("copies > 0").select(*_KEYS, "copies")
        )
        sampled_df = join_lookup_table(
            docs, self._keys(), selected_keys_df, "inner", _explode_repeats(copies_df)
        )
        return unpack_columns(
            sampled_df, epoch=F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
        )

    def _keys(self) -> dict[str, Column]:
        return dict(
            zip(
                _KEYS,
                (
                    column(self.source_col),
                    column(self.id_col),
                    F.xxhash64(column(self.text_col)),
                ),
            )
        )

    def _measured(self, docs: DataFrame) -> DataFrame:
        """Return one row per distinct document, with its `size`, `quality` and row count (`repeats`)."""
        metrics = chunked_arrow_udf(_size_and_quality, "size bigint, quality double")(
            sanitize_text(self.text_col)
        )
        size = (
            metrics["size"]
            if self.size_col is None
            else F.greatest(column(self.size_col).cast("long"), F.lit(0))
        )
        quality = (
            metrics["quality"]
            if self.quality_col is None
            else column(self.quality_col).cast("double")
        )
        metrics_df = docs.select(
            *named(self._keys()),
            evaluate_once(named_struct(size=size, quality=quality)).alias("measures"),
        )
        return (
            metrics_df.select(*_KEYS, "measures.*")
            .groupBy(*_KEYS)
            .agg(
                F.max("size").alias("size"),
                F.max(finite("quality")).alias("quality"),
                F.count("*").alias("repeats"),
            )
            .withColumn("mass", F.col("size") * F.col("repeats"))
        )

    def _targets(self, metrics_df: DataFrame) -> DataFrame:
        """Compute `source_size` and `target` for each source."""
        weight = finite("weight")
        weights = (
            self.weights.filter(weight > 0)
            .groupBy("source")
            .agg(F.sum(weight).alias("weight"))
        )
        sizes = metrics_df.groupBy("source").agg(F.sum("mass").alias("source_size"))
        sources = materialize(
            join_on(sizes, weights.hint("merge"), ["source"], "left").fillna(
                {"weight": 0.0}
            )
        )
        cap = F.col("source_size") * float(self.max_epochs)
        scale = _solve_weight_scale(sources, cap, self.budget)
        return sources.select(
            "source",
            "source_size",
            F.least(F.col("weight") * scale, cap).alias("target"),
        )

    def _draw(self, docs: DataFrame) -> DataFrame:
        metrics_df = materialize(self._measured(docs))
        uniform = RandomGenerator(F.struct("doc_id", "text_hash"), self.seed).uniform(
            "mix"
        )
        sort_key = F.when(
            F.col("quality") > 0, -F.ln(uniform) / F.col("quality")
        ).otherwise(float("inf"))
        keyed_df = metrics_df.withColumn(
            "order", F.struct(sort_key.alias("key"), "doc_id", "text_hash")
        )
        cumulative_df = materialize(
            running_total(keyed_df, ["source"], "order", "mass", "reached").drop(
                "order"
            )
        )

        full_epochs = F.floor(F.col("target") / F.col("source_size"))
        remainder = F.col("target") - full_epochs * F.col("source_size")
        is_sampled = F.col("reached") - F.col("mass") / 2 <= remainder
        copies = F.when(
            F.col("size") > 0, full_epochs + is_sampled.cast("long")
        ).otherwise(0)
        return (
            Lookup(self._targets(metrics_df), ["source"])
            .join(cumulative_df)
            .withColumn("copies", copies)
        )


def round_robin_weights(
    docs: DataFrame, weights: Sequence[float], source_col: ColumnOrName = "source"
) -> DataFrame:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last, for use in a `Mix`."""
    sources = docs.select(column(source_col).alias("source")).distinct()
    keyed_df = sources.withColumns(
        {
            "order": F.struct(F.isnull("source"), "source"),
            "one": F.lit(1),
            "all": F.lit(0),
        }
    )
    ranked_df = running_total(keyed_df, ["all"], "order", "one", "rank")
    return ranked_df.select(
        "source",
        literal_at(weights, ((F.col("rank") - 1) % len(weights)).cast("int")).alias(
            "weight"
        ),
    )


def _explode_repeats(docs: DataFrame) -> DataFrame:
    return docs.withColumn("repeats", F.explode(F.sequence(F.lit(1), "repeats")))


def _solve_weight_scale(sources: DataFrame, cap: Column, budget: float) -> float:
    """Find the size per unit of weight at which the capped targets sum to the budget, or all sources are capped.

    Uses water-filling: each iteration splits the remaining budget among uncapped sources, until no more hit the cap.
    """
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale > cap
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        (next_scale,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()
        if next_scale is None or next_scale <= scale:
            return scale
        scale = next_scale


def _size_and_quality(texts: pa.Array) -> pa.Array:
    text_bytes, offsets = flatten_binary(texts)
    is_space = _IS_SPACE[text_bytes]
    follows_space = np.append(True, is_space)
    follows_space[offsets] = True
    n_non_space = np.diff(offsets) - row_sums(is_space, offsets)
    return as_structs(
        size=row_sums(follows_space[:-1] & ~is_space, offsets),
        quality=row_sums(_IS_PLAIN[text_bytes], offsets) / np.maximum(n_non_space, 1),
    )
