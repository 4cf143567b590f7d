"""PII format definitions: how each kind of value is detected, validated, encoded and decoded."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelvane.llm.feistel import let

# A number must not be part of a word or of a longer dotted number. A date may be followed by a time.
# Checking the first character up front rejects most positions early.
_START_BOUNDARY = r"(?=[0-9A-Z(+])(?<![0-9A-Za-z])(?<![0-9]\.)"
_END_BOUNDARY = r"(?:(?![0-9A-Za-z]|\.[0-9])|(?=T[0-9]))"

# The prefixes of AWS access key ids, GitHub tokens and Stripe keys.
_KEY_PREFIX = "(?:AKIA|ASIA|gh[oprsu]_|[rs]k_(?:live|test)_)"
_ACCESS_KEY = _KEY_PREFIX + "[0-9A-Za-z]{16,}+"

# Each character is replaced by one from the same alphabet, preserving case, so hexadecimal secrets stay
# hexadecimal and base32 keys stay base32.
_SECRET_ALPHABETS = (string.digits, "abcdef", "ghijklmnopqrstuvwxyz")
_KEY_ALPHABETS = ("0189", "234567", string.ascii_lowercase)
_NAME_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
)

# Dates are permuted within the years 1900 to 2099, which span 17 * 4,297 days.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4_297)
_YEAR = "(?:19|20)[0-9]{2}"


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one `kind` of PII.

    pattern, before, after: regular expressions for the value and its required boundaries.
    label: a regular expression for the label that must precede the value. The label is left unchanged.
    is_valid: checks whether a matched value is valid.
    encode: converts a valid value to two arrays: its symbols and their radices.
    decode: rebuilds the value from replacement symbols.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    encode: Callable[[Column], tuple[Column, Column]]
    decode: Callable[[Column, Column], Column]
    before: str = _START_BOUNDARY
    after: str = _END_BOUNDARY
    label: str = ""


def interleave(segments: Column, insertions: Column) -> Column:
    """Concatenate `segments`, placing one element of `insertions` between each adjacent pair."""
    return F.array_join(
        F.zip_with(
            segments,
            insertions,
            lambda segment, insertion: F.concat_ws("", segment, insertion),
        ),
        "",
    )


def _card_format() -> PiiFormat:
    """Build the payment card format, which preserves Luhn validity and the first digit (the card network)."""

    def luhn_remainder(digits: Column) -> Column:
        doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
        terms = F.transform(
            F.reverse(digits),
            lambda digit, i: F.when(i % 2 == 0, digit).otherwise(doubled[digit]),
        )
        return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10

    def decode(value: Column, symbols: Column) -> Column:
        payload = F.concat(F.slice(_extract_digits(value), 1, 1), symbols)
        return _replace_digits(
            value,
            F.array_append(
                payload, F.pmod(-luhn_remainder(F.array_append(payload, 0)), 10)
            ),
        )

    return PiiFormat(
        "card",
        "[0-9]{14,19}|4[0-9]{12}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}",
        lambda value: luhn_remainder(_extract_digits(value)) == 0,
        lambda value: _with_decimal_radices(
            F.slice(_extract_digits(value), 2, F.array_size(_extract_digits(value)) - 2)
        ),
        decode,
    )


def _iban_format() -> PiiFormat:
    """Build the IBAN format, which preserves mod-97 validity, the country code and all letters."""

    def compute_check_digits(value: Column) -> Column:
        compact = F.replace(value, F.lit(" "))
        rotated = F.concat(
            F.substr(compact, F.lit(5)), F.substring(compact, 1, 2), F.lit("00")
        )
        numbers = F.transform(
            _extract_characters(rotated),
            lambda character: F.conv(character, 36, 10).cast("int"),
        )
        return 98 - F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
        )

    def decode(value: Column, symbols: Column) -> Column:
        without_checksum = _replace_digits(value, F.concat(F.lit([0, 0]), symbols))
        return let(
            without_checksum,
            lambda text: F.overlay(
                text, F.format_string("%02d", compute_check_digits(text)), 3
            ),
        )

    return PiiFormat(
        "iban",
        "[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9]{1,3})?",
        lambda value: F.substring(value, 3, 2).cast("int")
        == compute_check_digits(value),
        lambda value: _with_decimal_radices(_extract_digits(F.substr(value, F.lit(5)))),
        decode,
    )


def _phone_format() -> PiiFormat:
    """Build the format for phone numbers with 8 to 15 digits.

    Only the last ten digits change, so a number maps consistently with and without its country code.
    """

    def count_preserved_digits(value: Column) -> Column:
        return F.greatest(
            F.array_size(_extract_digits(value)) - 10, value.startswith("+").cast("int")
        )

    north_american = (
        r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}"
    )
    international = r"\+[1-9][0-9]{0,2}(?: ?\([0-9]{1,4}\))?(?:[ -]?[0-9]){5,12}"
    return PiiFormat(
        "phone",
        f"{north_american}|{international}",
        lambda value: F.array_size(_extract_digits(value)).between(8, 15),
        lambda value: _with_decimal_radices(
            F.slice(_extract_digits(value), count_preserved_digits(value) + 1, 10)
        ),
        lambda value, symbols: _replace_digits(
            value,
            F.concat(
                F.slice(_extract_digits(value), 1, count_preserved_digits(value)),
                symbols,
            ),
        ),
    )


def _ssn_format() -> PiiFormat:
    """Build the SSN format. All fields must be nonzero, and the area number must be below 900 and not 666."""

    def is_valid(value: Column) -> Column:
        fields = _extract_numbers(value)
        return (F.array_min(fields) > 0) & (fields[0] < 900) & (fields[0] != 666)

    def encode(value: Column) -> tuple[Column, Column]:
        area, group, serial = (
            _extract_numbers(value)[position] - 1 for position in range(3)
        )
        return F.array(area - (area > 665).cast("int"), group, serial), F.lit(
            [898, 99, 9_999]
        )

    def decode(_: Column, symbols: Column) -> Column:
        area, group, serial = (symbols[position] + 1 for position in range(3))
        return F.format_string(
            "%03d-%02d-%04d", area + (area > 665).cast("int"), group, serial
        )

    return PiiFormat("ssn", "[0-9]{3}-[0-9]{2}-[0-9]{4}", is_valid, encode, decode)


def _ip_address_format() -> PiiFormat:
    """Build the IPv4 address format. Each octet is at most 255 and keeps its digit count."""

    def lookup_by_length(value: Column, lookup: list[int]) -> Column:
        return F.transform(
            F.split(value, r"\."), lambda octet: F.lit(lookup)[F.length(octet) - 1]
        )

    def encode(value: Column) -> tuple[Column, Column]:
        symbols = F.zip_with(
            _extract_numbers(value),
            lookup_by_length(value, [0, 10, 100]),
            lambda octet, offset: octet - offset,
        )
        return symbols, lookup_by_length(value, [10, 90, 156])

    def decode(value: Column, symbols: Column) -> Column:
        octets = F.zip_with(
            symbols,
            lookup_by_length(value, [0, 10, 100]),
            lambda symbol, offset: symbol + offset,
        )
        return F.array_join(octets.cast("array<string>"), ".")

    octet_pattern = "(?:0|[1-9][0-9]{0,2})"
    return PiiFormat(
        "ip",
        rf"{octet_pattern}(?:\.{octet_pattern}){{3}}",
        lambda value: F.array_max(_extract_numbers(value)) < 256,
        encode,
        decode,
    )


def _date_format(layout: str) -> PiiFormat:
    """Build the calendar date format for `layout`. The same date gets the same pseudonym in every layout."""
    low_radix = _DAY_RADICES[1]

    def parse_date(value: Column) -> Column:
        fields = (
            F.substring(value, layout.index(field) + 1, len(field))
            for field in ("yyyy", "MM", "dd")
        )
        return F.concat_ws("-", *fields).try_cast("date")

    def encode(value: Column) -> tuple[Column, Column]:
        day_offset = F.datediff(parse_date(value), F.lit(_FIRST_DAY))
        return F.array(
            F.floor(day_offset / low_radix).cast("int"), day_offset % low_radix
        ), F.lit(list(_DAY_RADICES))

    def decode(_: Column, symbols: Column) -> Column:
        iso_date = F.date_add(
            F.lit(_FIRST_DAY), symbols[0] * low_radix + symbols[1]
        ).cast("string")
        replacement = (
            layout.replace("yyyy", "$1").replace("MM", "$2").replace("dd", "$3")
        )
        return F.regexp_replace(iso_date, "(.{4})-(..)-(..)", replacement)

    pattern = (
        layout.replace(".", r"\.")
        .replace("yyyy", _YEAR)
        .replace("MM", "[01][0-9]")
        .replace("dd", "[0-3][0-9]")
    )
    return PiiFormat(
        "date", pattern, lambda value: parse_date(value).isNotNull(), encode, decode
    )


def _email_format() -> PiiFormat:
    """Build the email address format, which preserves punctuation, case and the top-level domain."""

    def strip_tld(value: Column) -> Column:
        return F.regexp_extract(value, r"(.*)\.", 1)

    def decode(value: Column, symbols: Column) -> Column:
        return F.concat_ws(
            ".",
            _decode_symbols(strip_tld(value), symbols, _NAME_ALPHABETS),
            F.substring_index(value, ".", -1),
        )

    return PiiFormat(
        "email",
        r"[\p{L}0-9_][\p{L}0-9._%+-]{0,63}+@(?:[\p{L}0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}+",
        lambda value: F.length(value) <= 254,
        lambda value: _encode_symbols(strip_tld(value), _NAME_ALPHABETS),
        decode,
        before="(?<![0-9A-Za-z])",
        after="",
    )


def _access_key_format() -> PiiFormat:
    """Build the access key format. Keys are detected by their issuer prefix, which is preserved."""

    def strip_prefix(value: Column) -> Column:
        return F.regexp_replace(value, f"^{_KEY_PREFIX}", "")

    def decode(value: Column, symbols: Column) -> Column:
        return F.concat(
            F.regexp_extract(value, _KEY_PREFIX, 0),
            _decode_symbols(strip_prefix(value), symbols, _KEY_ALPHABETS),
        )

    return PiiFormat(
        "access_key",
        _ACCESS_KEY,
        lambda _: F.lit(True),
        lambda value: _encode_symbols(strip_prefix(value), _KEY_ALPHABETS),
        decode,
        before="(?<![0-9A-Za-z])",
        after="",
    )


def _secret_format() -> PiiFormat:
    """Build the format for values assigned to a token, key, secret or password, excluding access keys and emails.

    To avoid matching ordinary words, a value needs at least eight characters and a digit, or at least twenty characters.
    """
    return PiiFormat(
        "secret",
        f"(?!{_ACCESS_KEY})(?=[A-Za-z]{{0,19}}[0-9]|[A-Za-z]{{20}})[0-9A-Za-z]{{8}}[0-9A-Za-z_/+-]*+",
        lambda _: F.lit(True),
        lambda value: _encode_symbols(value, _SECRET_ALPHABETS),
        lambda value, symbols: _decode_symbols(value, symbols, _SECRET_ALPHABETS),
        before="",
        after=r"(?![\p{L}0-9._%+-]{0,63}+@[\p{L}0-9-]{1,63}+\.)",
        label=r"""(?i:token|key|secret|passw(?:or)?d)["']? {0,3}[:=] {0,3}["']?""",
    )


def _extract_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("."), 0)


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<int>")


def _extract_numbers(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]+"), 0).cast("array<int>")


def _with_decimal_radices(digits: Column) -> tuple[Column, Column]:
    return digits, F.array_repeat(F.lit(10), F.array_size(digits))


def _replace_digits(value: Column, digits: Column) -> Column:
    return interleave(F.split(value, "[0-9]"), digits.cast("array<string>"))


def _find_alphabet(character: Column, alphabets: Sequence[str]) -> Column:
    """Return the alphabet containing `character`, falling back to the character itself so that it stays unchanged."""
    matches = F.filter(
        F.lit(list(alphabets)), lambda alphabet: alphabet.contains(F.lower(character))
    )
    return F.coalesce(F.get(matches, 0), character)


def _encode_symbols(text: Column, alphabets: Sequence[str]) -> tuple[Column, Column]:
    def encode_character(character: Column) -> Column:
        return F.greatest(
            F.position(F.lower(character), _find_alphabet(character, alphabets)) - 1,
            F.lit(0),
        )

    radices = F.transform(
        _extract_characters(text),
        lambda character: F.length(_find_alphabet(character, alphabets)),
    )
    return F.transform(_extract_characters(text), encode_character), radices


def _decode_symbols(text: Column, symbols: Column, alphabets: Sequence[str]) -> Column:
    def decode_character(character: Column, symbol: Column) -> Column:
        replacement = F.substr(
            _find_alphabet(character, alphabets), symbol + 1, F.lit(1)
        )
        return F.when(
            character.isin(F.lower(character), replacement), replacement
        ).otherwise(F.upper(replacement))

    return F.array_join(
        F.zip_with(_extract_characters(text), symbols, decode_character), ""
    )


# If several formats match a value, the first one takes precedence.
FORMATS = (
    _email_format(),
    _access_key_format(),
    _secret_format(),
    _iban_format(),
    _card_format(),
    _ip_address_format(),
    _ssn_format(),
    _phone_format(),
    *map(_date_format, ("yyyy-MM-dd", "dd.MM.yyyy", "MM/dd/yyyy", "dd/MM/yyyy")),
)
