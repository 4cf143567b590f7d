"""Cluster near-duplicate documents and deduplicate a corpus to one document per cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelvane.functions.values import ColumnOrName, column, named
from modelvane.llm.frames import join_lookup_table, unpack_columns, sanitize_text
from modelvane.llm.near_duplicates.linking import linked_components
from modelvane.llm.near_duplicates.settings import Similarity
from modelvane.llm.near_duplicates.shingles import weighted_vectors
from modelvane.operators.joins import Lookup, lookup_join
from modelvane.session import materialize


def near_duplicate_classes(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_col: ColumnOrName = "doc_id",
    text_col: ColumnOrName = "text",
) -> DataFrame:
    """Return each row's `doc_id` with the minimum id (`class_id`) and row count (`class_size`) of its class.

    A class contains identical texts and all transitively linked near duplicates; see `Similarity`. Case and
    punctuation are ignored. Null text is treated as empty, and a text without words matches only exact duplicates.
    Rows with null or duplicate ids are classified by their own text. `class_id` is null if all ids in the class are.
    """
    classified = _assign_duplicate_classes(docs, similarity, id_col, text_col)
    return classified.select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_col: ColumnOrName = "doc_id",
    text_col: ColumnOrName = "text",
) -> DataFrame:
    """Keep exactly one unmodified row, the one with the smallest id, from each of the `near_duplicate_classes`.

    Null ids sort last. Ties are broken by row content, so the result is deterministic across runs.
    """
    duplicates = materialize(
        _assign_duplicate_classes(docs, similarity, id_col, text_col).filter(
            "class_size > 1"
        )
    )
    keep_counts = duplicates.groupBy("doc_id", "digest").agg(
        F.count_if(_preference_order() == F.col("first")).alias("n_kept")
    )
    excluded_keys = materialize(keep_counts.filter("n_kept != 1"))
    join_keys = _keys(id_col, text_col)
    retained = unpack_columns(
        join_lookup_table(
            docs, join_keys, excluded_keys.drop("n_kept"), "left_anti", duplicates
        )
    )

    tied_keys = excluded_keys.filter("n_kept > 1")
    if tied_keys.isEmpty():
        return retained
    ties = unpack_columns(
        join_lookup_table(docs, join_keys, tied_keys, "left_semi", duplicates)
    ).select(*named(join_keys), F.struct("*").alias("row"))
    return retained.union(
        ties.groupBy(*join_keys)
        .agg(F.min_by("row", F.md5(F.to_json("row"))).alias("row"))
        .select("row.*")
    )


def _keys(id_col: ColumnOrName, text_col: ColumnOrName) -> dict[str, Column]:
    return {"doc_id": column(id_col), "digest": F.unhex(F.md5(sanitize_text(text_col)))}


def _preference_order() -> Column:
    """Return the sort key used to choose the representative row of a class."""
    return F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", "digest")


def _assign_duplicate_classes(
    docs: DataFrame,
    similarity: Similarity,
    id_col: ColumnOrName,
    text_col: ColumnOrName,
) -> DataFrame:
    """Return each row's `doc_id`, `digest` and `class_size`, and the sort key of its class representative (`first`)."""
    keyed = docs.select(
        *named(_keys(id_col, text_col)), sanitize_text(text_col).alias("text")
    )
    doc_keys = materialize(
        keyed.select("doc_id", "digest", F.octet_length("text").alias("n_bytes"))
    )
    aggregations = (
        F.min(_preference_order()).alias("first"),
        F.count("*").alias("class_size"),
        F.max("n_bytes").alias("n_bytes"),
    )
    texts = materialize(doc_keys.groupBy("digest").agg(*aggregations))
    n_texts, n_bytes = texts.agg(F.count("*"), F.sum("n_bytes")).first()

    vectors = materialize(weighted_vectors(keyed, n_texts, n_bytes or 0, similarity))
    components = vectors.select("digest", "node").join(
        linked_components(vectors, similarity).hint("merge"), "node"
    )
    texts = texts.join(components.hint("merge"), "digest", "left").filter(
        "component IS NOT NULL OR class_size > 1"
    )
    texts = materialize(texts.select("digest", "component", "first", "class_size"))

    near_duplicates = texts.filter("component IS NOT NULL")
    exact_duplicates = texts.filter("component IS NULL")
    classes = near_duplicates.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("class_size").alias("class_size")
    )
    class_by_digest = lookup_join(
        near_duplicates.select("digest", "component"), classes, ["component"]
    ).unionByName(exact_duplicates)
    return (
        Lookup(materialize(class_by_digest.drop("component")), ["digest"])
        .join(doc_keys.drop("n_bytes"))
        .withColumns(
            {
                "first": F.coalesce("first", _preference_order()),
                "class_size": F.coalesce("class_size", F.lit(1)),
            }
        )
    )
