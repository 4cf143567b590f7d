"""Detect license text in documents by matching templates with optional and variable regions."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelvane.functions.values import ColumnOrName, column
from modelvane.llm.arrays import as_lists, as_structs, row_indices_at
from modelvane.llm.frames import chunked_arrow_udf, sanitize_text, with_struct_fields
from modelvane.llm.license_automata import Automaton
from modelvane.llm.license_templates import TEMPLATES
from modelvane.llm.words import TokenizedTexts

# A match with this many literal words is clearly a license notice, whereas two words may be just a mention.
FULL_CONFIDENCE_WORDS = 20

_SCAN_SCHEMA = "n_words bigint, licenses array<struct<label:string,start:bigint,end:bigint,n_wording:bigint>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    *,
    text_col: ColumnOrName = "text",
) -> DataFrame:
    """Add `n_words` and `licenses`, an array of all matches of the (label, template) pairs.

    Each match has a `label`, a zero-based `start` word offset, an exclusive `end`, and `n_wording`, the number of
    literal (non-wildcard) words matched. Matches are sorted by start, then by template order, and matches of
    different templates may overlap. Null and empty texts have no words or matches. Requires no shuffle and
    preserves duplicate rows.
    """
    if not templates:
        raise ValueError("a license scan needs a template")
    labels = [label for label, _ in templates]
    automata = [Automaton.compile(template) for _, template in templates]

    def match_templates(texts):
        words = TokenizedTexts.of(texts)
        results = [automaton.search(words) for automaton in automata]
        runs = np.concatenate(results)
        template_ids = np.repeat(np.arange(len(results)), list(map(len, results)))
        order = np.argsort(runs["start"], kind="stable")
        starts, ends, n_wording = (runs[field][order] for field in runs.dtype.names)
        doc_starts = words.offsets[row_indices_at(starts, words.offsets)]
        matches = as_structs(
            label=pa.array(labels).take(template_ids[order]),
            start=starts - doc_starts,
            end=ends - doc_starts,
            n_wording=n_wording,
        )
        return as_structs(
            n_words=words.counts,
            licenses=as_lists(matches, np.searchsorted(starts, words.offsets)),
        )

    return with_struct_fields(
        docs, chunked_arrow_udf(match_templates, _SCAN_SCHEMA)(sanitize_text(text_col))
    )


def license_score(licenses: ColumnOrName = "licenses") -> Column:
    """Return a document's license confidence: its largest `n_wording` / FULL_CONFIDENCE_WORDS, capped at 1."""
    max_literal_words = F.coalesce(F.array_max(column(licenses)["n_wording"]), F.lit(0))
    return F.least(max_literal_words / FULL_CONFIDENCE_WORDS, F.lit(1.0))
