"""Remove boilerplate lines that repeat across a site's pages, such as menus, footers and cookie notices.

Detection is per site, so a line removed from one site is kept on another where it is rare. Text is split on
line feeds, and lines are compared by a 64-bit hash after trimming whitespace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelvane.functions.values import ColumnOrName, column, null
from modelvane.llm.frames import (
    binary_search_floor,
    evaluate_once,
    pack_columns,
    unpack_columns,
)
from modelvane.operators.joins import Lookup
from modelvane.session import materialize

MAX_RATIO = 0.01
MIN_PAGES = 5

_WHITE_SPACE = " \t\v\f\r"


def find_boilerplate(
    pages_df: DataFrame,
    *,
    site_col: ColumnOrName = "source",
    text_col: str = "text",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return `site`, `line_hash`, `n_pages` and `ratio` for each line on more than `max_ratio` of a site's pages.

    A line must also appear on at least `min_pages` pages, otherwise a small site would lose every line. Lines
    are counted once per page, blank lines are ignored, and null sites form their own group. Every row counts
    as a page, including duplicates and rows with null text. For crawled pages, use `url_filter.url_host` as
    the site.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("the boilerplate ratio must be above 0 and at most 1")
    hashes = F.array_distinct(
        F.array_compact(F.transform(_split_lines(column(text_col)), _line_hash))
    )
    # Append a null sentinel to each page so the same aggregation also counts pages per site.
    line_hash = F.explode(F.array_append(F.coalesce(hashes, F.array()), null("bigint")))
    counts = pages_df.select(
        column(site_col).alias("site"), line_hash.alias("line_hash")
    ).groupBy("site", "line_hash")
    counts = materialize(
        counts.count().filter(F.isnull("line_hash") | (F.col("count") >= min_pages))
    )

    totals_df = counts.filter("line_hash IS NULL").selectExpr(
        "site", "count AS site_pages"
    )
    lines_df = Lookup(totals_df, ["site"]).join(
        counts.filter("line_hash IS NOT NULL"), "inner"
    )
    ratios_df = lines_df.selectExpr(
        "site", "line_hash", "count AS n_pages", "count / site_pages AS ratio"
    )
    return ratios_df.filter(F.col("ratio") > max_ratio)


def remove_boilerplate(
    pages_df: DataFrame,
    *,
    site_col: ColumnOrName = "source",
    text_col: str = "text",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove the lines found by `find_boilerplate`, and add `n_lines` (the original count) and `n_dropped`.

    Remaining lines keep their order and content, and no rows are dropped. A line exactly at `max_ratio` is
    kept. A page containing only boilerplate becomes empty. Null text stays null and has zero lines.

    Counts are partially aggregated before the shuffle, and lines are never regrouped into pages: each page
    binary-searches its site's sorted list of boilerplate hashes. Regardless of the site's page count, the
    size of that list is bounded by its average lines per page divided by `max_ratio`.
    """
    boilerplate_df = find_boilerplate(
        pages_df,
        site_col=site_col,
        text_col=text_col,
        max_ratio=max_ratio,
        min_pages=min_pages,
    )
    lookup_df = materialize(
        boilerplate_df.groupBy("site").agg(
            F.sort_array(F.collect_list("line_hash")).alias("common")
        )
    )
    joined_df = Lookup(lookup_df, ["site"]).join(
        pack_columns(pages_df, site=column(site_col), text=column(text_col))
    )
    split_df = joined_df.withColumn("lines", evaluate_once(_split_lines(F.col("text"))))
    hashed_df = split_df.withColumn(
        "hashes", evaluate_once(F.transform("lines", _line_hash))
    )
    common_hashes = F.col("common")

    def should_keep(_: Column, index: Column) -> Column:
        line_hash = F.get("hashes", index)
        return F.coalesce(
            F.get(common_hashes, binary_search_floor(common_hashes, line_hash))
            != line_hash,
            F.lit(True),
        )

    cleaned_df = hashed_df.withColumn(
        "kept", evaluate_once(F.filter("lines", should_keep))
    )
    n_lines, n_kept = (
        F.coalesce(F.array_size(name), F.lit(0)).cast("long")
        for name in ("lines", "kept")
    )
    return unpack_columns(
        cleaned_df,
        **{text_col: F.array_join("kept", "\n")},
        n_lines=n_lines,
        n_dropped=n_lines - n_kept,
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_hash(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if it is blank."""
    trimmed = F.btrim(line, F.lit(_WHITE_SPACE))
    return F.when(trimmed != "", F.xxhash64(trimmed))
