"""Job entry points `(spark, data_dir, **settings)` that run each operator on the tables `<data_dir>/<name>.parquet`:

    documents   doc_id, text, lang, source, n_chars
    benchmark   item_id, text
    pages       page_id, url

Each job returns one row per row of `documents` or `pages`. Run a job with `python -m modelvane.llm`.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelvane.llm import boilerplate, decontamination, languages
from modelvane.llm.fingerprints import fingerprint
from modelvane.llm.license_templates import MENTIONS
from modelvane.llm.licenses import license_score, scan_licenses
from modelvane.llm.mixing import Mix, round_robin_weights
from modelvane.llm.near_duplicates import Similarity, near_duplicate_classes
from modelvane.llm.pseudonyms import pseudonymize
from modelvane.llm.token_counts import Vocabulary, count_tokens
from modelvane.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from modelvane.session import create_small_df
from modelvane.sources.tables import read_table

logger = logging.getLogger(__name__)

VOCABULARY_FILE = "byte_bpe_50k.json"

# Spark redacts the values of config keys that contain 'secret'.
SECRET_CONFIG_KEY = "spark.modelvane.pseudonymSecret"
_DEMO_KEY = "known to everyone"

# Default URL rules as (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

# Mix defaults: round-robin source weights, size relative to the corpus, and maximum epochs per source.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2.0


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    vocabulary: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a context length of `limit` tokens.

    `vocabulary` is the path to a tokenizer file and defaults to $TOKENIZER_DIR/byte_bpe_50k.json.
    """
    if vocabulary is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a vocabulary file, or its folder in TOKENIZER_DIR")
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), Vocabulary.load(path)
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return counts_df.select(
        "doc_id", n_bytes, "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def language_predictions(
    spark: SparkSession, data_dir: str, *, profile_size: int = languages.PROFILE_SIZE
) -> DataFrame:
    """Fit language profiles on two thirds of the documents and predict the language of every document.

    `held_out` flags the remaining third, which can be used to measure accuracy.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn(
        "held_out", (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    )
    profiles = languages.fit_language_profiles(
        docs.filter("NOT held_out"), size=profile_size
    )
    return languages.identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, *, window: int = decontamination.WINDOW_WORDS
) -> DataFrame:
    """For each document, count the words that overlap a benchmark passage and the benchmark items matched.

    `items_sha256` is the hash of the matched item IDs, sorted as strings and joined with commas.
    """
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    n_hit = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return decontamination.find_contamination(docs, benchmark, window=window).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.array_size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            _join_sorted_distinct(F.col("item_ids").cast("array<string>")), 256
        ).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with format-preserving pseudonyms, and count the replacements.

    The key is read from the session config spark.modelvane.pseudonymSecret. If it is unset, the job falls back
    to a public demo key that provides no protection.
    """
    key = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not key:
        logger.warning(
            "%s is not set, so anyone can restore the values behind these pseudonyms",
            SECRET_CONFIG_KEY,
        )
    return pseudonymize(
        read_table(spark, data_dir, "documents"), key or _DEMO_KEY
    ).select(
        "doc_id",
        "text",
        F.array_size("pseudonyms").cast("long").alias("n_replaced"),
        _join_sorted_distinct(F.col("pseudonyms.kind")).alias("kinds"),
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    rules_table: str | None = None,
    default: str = ALLOW,
) -> DataFrame:
    """Allow or block each page according to the longest rule that matches its URL.

    `rules_table` names a table of `host`, `path` and `verdict` that replaces the built-in rules.
    """
    if rules_table:
        rules = read_table(spark, data_dir, rules_table)
    else:
        rules = create_small_df(
            spark, URL_RULES, "host string, path string, verdict string"
        )
    verdicts_df = apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"),
        rules,
        default=default,
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document's full text, for exact deduplication or change detection between crawls."""
    return read_table(spark, data_dir, "documents").select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    budget: float = MIX_BUDGET,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words each document contributes to a training mix, including repeats.

    Sources are assigned `weights` round-robin and share a total of `budget` times the corpus word count.
    """
    docs = read_table(spark, data_dir, "documents")
    manifest = Mix(
        round_robin_weights(docs, weights), budget, max_epochs, seed=seed
    ).manifest(docs)
    return manifest.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses that each document mentions or is released under.

    The `base` columns cover mentions of a license family, and `first_word` and `last_word` are the start offsets
    of the first and last mention. `labels` also includes specific licenses whose notice or text was matched.
    """
    scanned_df = scan_licenses(read_table(spark, data_dir, "documents"))
    mentions = F.filter(
        "licenses", lambda match: match.label.isin([label for label, _ in MENTIONS])
    )
    return scanned_df.withColumn("mentions", mentions).select(
        "doc_id",
        "n_words",
        F.array_size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"),
        _join_sorted_distinct(F.col("mentions.label")).alias("base_labels"),
        _join_sorted_distinct(F.col("licenses.label")).alias("labels"),
        license_score().alias("score"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, *, similarity: Similarity = Similarity()
) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by its smallest document ID."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"), similarity)


def documents_without_boilerplate(
    spark: SparkSession,
    data_dir: str,
    *,
    max_ratio: float = boilerplate.MAX_RATIO,
    min_pages: int = boilerplate.MIN_PAGES,
) -> DataFrame:
    """Remove lines that appear in more than `max_ratio` of the documents from the same source."""
    docs = read_table(spark, data_dir, "documents")
    cleaned_df = boilerplate.remove_boilerplate(
        docs, max_ratio=max_ratio, min_pages=min_pages
    )
    return cleaned_df.select("doc_id", "source", "text", "n_lines", "n_dropped")


def _join_sorted_distinct(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")
