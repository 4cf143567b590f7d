"""URL allowlists and blocklists, using a broadcast trie over reversed host labels and path segments."""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelvane.functions.values import ColumnOrName, null
from modelvane.llm.frames import (
    join_lookup_table,
    evaluate_once,
    pack_columns,
    chunked_arrow_udf,
    unpack_columns,
    sanitize_text,
)
from modelvane.operators.joins import estimate_size_bytes
from modelvane.session import materialize

ALLOW, BLOCK = "allow", "block"

# Limit on the estimated size of the rules in one trie. As Python objects they take about ten times as much memory.
MAX_TRIE_BYTES = 16 * 2**20

# The greater match takes precedence: the longer rule first, then 'block' over 'allow'.
_MATCH_DDL = "struct<length:int,verdict:string,rule:string>"
_MATCH_TYPE = pa.struct(
    {"length": pa.int32(), "verdict": pa.string(), "rule": pa.string()}
)

_SEGMENT = re.compile("[^/]*/")

# A trie node maps host labels and path segments (with trailing slash) to child nodes. Rules ending at a node are
# stored under this key as {suffix length: {suffix: match}}, where the suffix is the path after the last slash.
_SUFFIXES_KEY = None


def url_host(url: ColumnOrName) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, and lowercase A-Z. Empty without a `://`."""
    host = F.regexp_extract(sanitize_text(url), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty without a `://`."""
    return F.regexp_extract(sanitize_text(url), "://[^/?#]*([^?#]*)", 1)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    url_col: ColumnOrName = "url",
    default: str = ALLOW,
    max_trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Add each URL's `host` and `path`, its best matching `rule` and the `verdict`.

    `rules` has the columns `host`, `path` and `verdict` ('allow' or 'block'). A rule matches its host and all
    subdomains if its path is a prefix of the URL's path; a null host or path is a wildcard. A rule's name is its
    host and path concatenated. The longest name takes precedence, and ties go to 'block'. Rules with any other
    verdict are ignored. If no rule matches, as for a null or malformed URL, `rule` is null and the verdict
    is `default`. Duplicate rows are preserved.

    If the estimated size of the rules fits in one trie, no shuffle is required. Larger rule sets are
    hash-partitioned into several tries, and the distinct URLs are matched against each in turn.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW!r} or {BLOCK!r}")
    rules = rules.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
        url_host(F.concat(F.lit("://"), "host")).alias("host"),
        sanitize_text("path").alias("path"),
        "verdict",
    )
    url_parts = {"host": url_host(url_col), "path": url_path(url_col)}
    n_tries = math.ceil(estimate_size_bytes(rules) / max_trie_bytes)
    if n_tries <= 1:
        matched = pack_columns(pages, **url_parts).withColumn(
            "match", evaluate_once(_best_match(rules))
        )
    else:
        urls = (
            pack_columns(pages, **url_parts)
            .select(*url_parts)
            .distinct()
            .withColumn("match", null(_MATCH_DDL))
        )
        for shard_id in range(n_tries):
            shard_rules = rules.filter(
                F.pmod(F.xxhash64("host", "path"), F.lit(n_tries)) == shard_id
            )
            urls = materialize(
                urls.withColumn("match", F.greatest("match", _best_match(shard_rules)))
            )
        matched = join_lookup_table(pages, url_parts, urls, "left")
    verdict = F.coalesce("match.verdict", F.lit(default))
    return unpack_columns(
        matched,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("match.rule"),
        verdict=verdict,
    )


def _best_match(rules: DataFrame) -> Column:
    """Return the best match for the `host` and `path` columns. The caller must check the size of `rules`."""
    entries = zip(*(values.to_pylist() for values in rules.toArrow().columns))
    trie = rules.sparkSession.sparkContext.broadcast(_build_trie(entries))

    def longest_match(hosts, paths):
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            [max(_matches(trie.value, *url_parts), default=None) for url_parts in urls],
            _MATCH_TYPE,
        )

    return chunked_arrow_udf(longest_match, _MATCH_DDL)("host", "path")


def _reversed_host_labels(host: str) -> list[str]:
    return host.split(".")[::-1] if host else []


def _build_trie(rules: Iterable[tuple[str, str, str]]) -> dict:
    root = {}
    for host, path, verdict in rules:
        directory, slash, suffix = path.rpartition("/")
        node = root
        for key in (*_reversed_host_labels(host), *_SEGMENT.findall(directory + slash)):
            node = node.setdefault(key, {})
        matches_by_suffix = node.setdefault(_SUFFIXES_KEY, {}).setdefault(
            len(suffix), {}
        )
        match = (len(host + path), verdict, host + path)
        matches_by_suffix[suffix] = max(match, matches_by_suffix.get(suffix, match))
    return root


def _matches(root: dict, host: str, path: str) -> Iterator[tuple[int, str, str]]:
    """Yield every matching rule by traversing the host labels and matching the path from each node."""
    node = root
    yield from _path_matches(node, path)
    for label in _reversed_host_labels(host):
        if (node := node.get(label)) is None:
            return
        yield from _path_matches(node, path)


def _path_matches(node: dict | None, path: str) -> Iterator[tuple[int, str, str]]:
    position = 0
    while node is not None:
        for length, matches_by_suffix in node.get(_SUFFIXES_KEY, {}).items():
            if match := matches_by_suffix.get(path[position : position + length]):
                yield match
        if not (segment := _SEGMENT.match(path, position)):
            return
        node = node.get(segment[0])
        position = segment.end()
