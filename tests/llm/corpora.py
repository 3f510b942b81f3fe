"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

Document = tuple[int | None, str | None]

SYLLABLES = {
    "en": "th he in er an re on at ing tion ly wh".split(),
    "de": "sch ung keit ach ü ö ß ein ver lich tz pf".split(),
    "el": "κα το με πο λι σου να θε ρα".split(),
}
# Column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key row count score kept words word lines line gone size ids position node root host text_hash fanout leader "
    "n_tokens votes quality item_id offset _salt"
).split()


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    """Generate sentences of synthetic words, about a third of which have a single syllable."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    words = []
    for i in range(num_words):
        word = "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 3, 4])))
        words.append(
            word.capitalize() if i % 9 == 0 else word + "." if i % 9 == 8 else word
        )
    return " ".join(words)


EDGE_CASE_ROWS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\x0b\x0c "),
    (9004, "Alone"),
    (9005, "  Ünï cödé İ ΟΔΟΣ é 𝐀😀 \x1c\x00 it's 12,345\r\n\r\nend  \n"),
    (9006, generate_text(9006, 30_000)),
    (9007, "x" * 5_000),
    (9008, generate_text(9008, 60)),
    (9008, generate_text(9008, 60)),
    (9008, generate_text(9009, 70)),
    (None, generate_text(9010, 55)),
    (None, None),
    (-(2**63), generate_text(9011, 52)),
]


def make_documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows).coalesce(2)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def reference_tokenize(text: str | None, lower: bool = False) -> list[str]:
    normalized = (
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        if lower
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", normalized)


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their repr to get a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
