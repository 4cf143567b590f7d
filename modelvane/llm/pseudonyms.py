"""Format-preserving pseudonymization of PII, using only built-in Spark functions.

Each value that passes format validation is encoded as symbols, which are permuted by a keyed Feistel network.
The pseudonym preserves the value's length and validity, and equal values map to equal pseudonyms across
documents and runs that use the same key. No mapping table is stored and no shuffle is required.

Anyone with the key can restore the original values. The key is a literal in the query plan, so protect
query plans and event logs as you would the key itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelvane.functions.values import column, literal_at, named_struct
from modelvane.llm.feistel import let, permute
from modelvane.llm.frames import with_struct_fields
from modelvane.llm.personal_formats import FORMATS, PiiFormat, interleave


def pseudonymize(
    docs: DataFrame,
    key: str,
    *,
    text_col: str = "text",
    formats: Sequence[PiiFormat] = FORMATS,
    restore: bool = False,
) -> DataFrame:
    """Replace PII in the text and add a `pseudonyms` array with the `kind` and new `value` of each replacement.

    The default formats are email addresses, access keys, assigned secrets, IBANs, card numbers, IPv4 addresses,
    social security numbers, phone numbers and dates. Matches that fail validation, such as sixteen digits that
    fail the Luhn check, are left unchanged. Null and empty texts are unchanged and get an empty array.
    Duplicate rows are preserved. With `restore`, pseudonyms are converted back to their original values.
    Ambiguous dates are parsed month first.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    key_digest = hashlib.sha256(key.encode()).hexdigest()
    text = column(text_col).cast("string")
    pattern = _combined_pattern(formats)
    matches = F.coalesce(F.regexp_extract_all(text, F.lit(pattern), 0), F.array())
    replacements = F.transform(
        matches, lambda match: _replace_match(match, formats, key_digest, restore)
    )

    def build_result(entries: Column) -> Column:
        joined = interleave(
            F.split(text, pattern),
            F.transform(entries, lambda x: F.concat(x.label, x.value)),
        )
        rewritten = F.when(F.array_size(entries) == 0, text).otherwise(joined)
        pseudonyms = F.transform(
            F.filter(entries, lambda x: x.kind.isNotNull()),
            lambda x: x.dropFields("label"),
        )
        return named_struct(**{text_col: rewritten, "pseudonyms": pseudonyms})

    return with_struct_fields(docs, let(replacements, build_result))


def _combined_pattern(formats: Sequence[PiiFormat]) -> str:
    """Build one regex for all formats. Adjacent formats with the same prefix and suffix patterns share them."""
    return "|".join(
        f"{prefix}(?:{'|'.join(fmt.pattern for fmt in group)}){suffix}"
        for (prefix, suffix), group in groupby(
            formats, lambda fmt: (fmt.before + fmt.label, fmt.after)
        )
    )


def _replace_match(
    match: Column, formats: Sequence[PiiFormat], key: str, restore: bool
) -> Column:
    """Return a match's `kind`, `label` and new `value`. An invalid match gets a null kind and keeps its value."""
    label_pattern = "|".join(fmt.label for fmt in formats if fmt.label)
    value = F.regexp_replace(match, f"^(?:{label_pattern})", "")
    return let(
        value,
        lambda value: _replace_labelled_match(match, value, formats, key, restore),
    )


def _replace_labelled_match(
    match: Column, value: Column, formats: Sequence[PiiFormat], key: str, restore: bool
) -> Column:
    label = F.left(match, F.length(match) - F.length(value))
    candidate_indices = (
        F.when(
            match.rlike(f"^{fmt.label}(?:{fmt.pattern})$"),
            F.when(fmt.is_valid(value), i),
        )
        for i, fmt in enumerate(formats)
    )

    def build_replacement(format_index: Column) -> Column:
        def dispatch_by_format(build_expr: Callable[[PiiFormat], Column]) -> Column:
            return F.coalesce(
                *(
                    F.when(format_index == i, build_expr(fmt))
                    for i, fmt in enumerate(formats)
                )
            )

        def permute_symbols(encoded: Column) -> Column:
            tweak = F.concat_ws(",", F.lit(key), kind, encoded[1].cast("array<string>"))
            return permute(encoded[0], encoded[1], tweak, restore)

        kind = literal_at([fmt.kind for fmt in formats], format_index)
        symbols = let(
            dispatch_by_format(lambda fmt: F.array(*fmt.encode(value))), permute_symbols
        )
        pseudonym = let(
            symbols,
            lambda symbols: dispatch_by_format(lambda fmt: fmt.decode(value, symbols)),
        )
        return named_struct(
            kind=kind,
            label=label,
            value=F.when(format_index.isNull(), value).otherwise(pseudonym),
        )

    return let(F.coalesce(*candidate_indices), build_replacement)
