"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelvane.session import create_small_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally, plus some that need quoting.
CLASHING_NAMES = """row added value count site line_hash lines hashes kept common digest text_hash first node
    component order size quality copies match own:text _salt _right0 _block a.b""".split()

SYLLABLES = {
    "en": "th he in er an re on st ing tion ly wh".split(),
    "de": "sch ei ung ge ver keit ü ß pf ch en be".split(),
    "ru": "ст но то на ен ов ра во ко ли ый жи".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t\r\n",
    "!!! ??? ...",
    "12345",
    "x",
    "one two",
    "ÉCOLE école Straße İstanbul ǅ",
    "é combining​ zero width line\x1c\x85end",
    "汉字没有空格的文本。日本語のテキスト",
    "😀😀 emoji 👨‍👩‍👧 \U0010ffff",
    "nul\x00inside and back\\slash $1 ${x} %s",
]

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").translate(_LOWER))


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply `n_edits` random word substitutions, insertions or deletions to `text`."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], [f"new{rng.random()}"[::2]], [words[index], "the"]]
        )
    return " ".join(words)


def documents(spark: SparkSession, rows: list, n_partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from texts (using their index as the ID) or tuples of the leading columns."""
    records = []
    for index, row in enumerate(rows):
        values = row if isinstance(row, tuple) else (index, row)
        doc_id, text, lang, source = values + (None, None, "en", "web")[len(values) :]
        records.append(
            (doc_id, text, lang, source, None if text is None else len(text))
        )
    return create_small_df(spark, records, DOCUMENTS_SCHEMA).repartition(n_partitions)


def with_clashing_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit(f"my {name}").alias(name)
            for name in dict.fromkeys([*CLASHING_NAMES, *extra_cols])
        ),
    )


def assert_clashing_columns_preserved(df: DataFrame) -> None:
    rows = df.toArrow().to_pylist()
    assert rows and all(
        row[name] == f"my {name}" for row in rows for name in CLASHING_NAMES
    )


def collect_column_by_id(df: DataFrame, col_name: str, id_col: str = "doc_id") -> list:
    """Collect one column's values, ordered by `id_col`."""
    return df.select(id_col, col_name).toArrow().sort_by(id_col)[col_name].to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
