"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.frames import create_literal_df

SYLLABLES = "ka lo mi ne su ta ri vé zo ßu pa dö".split()
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id row data base count size start end fingerprint kept keep_id score node group pattern draw copies copy_no "
    "toxic held_out train item_id salt word"
).split()


def random_word(rng: random.Random) -> str:
    return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate random text with about eight words per sentence."""
    return (
        " ".join(
            random_word(rng) + "." * (rng.random() < 1 / 8) for _ in range(n_words)
        ).rstrip(".")
        + "."
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = random_word(rng)
    return " ".join(words)


def split_lowercase_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows covering null, empty and very long texts; extreme, duplicate and null ids; and duplicate rows."""
    rng = random.Random(0)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 90_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, passage),
        (4, passage),
        (5, passage.upper()),
        (6, "one"),
        (6, random_text(rng, 30)),
        (None, passage),
        (None, random_text(rng, 30)),
        (-7, "nul\x00byte \U0001f600 non\xa0breaking\u2028line"),
        (2**63 - 1, f"{passage}\n{passage}"),
        (8, long_text),
        (9, f"{long_text[:400_000]} {passage}"),
        (10, "x" * 70_000),
        (11, "la " * 5_000),
    ]


def make_documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a DataFrame of up to three partitions, with extra columns whose names collide with internal ones."""
    df = create_literal_df(spark, rows, schema).coalesce(3)
    extra_columns = {
        name: F.lit("extra")
        for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]
        if name not in df.columns
    }
    return df.withColumns(extra_columns)


def id_order(doc_id: int | None) -> float:
    return float("-inf") if doc_id is None else doc_id


def sort_in_corpus_order(rows: list[tuple]) -> list[tuple[int | None, bytes]]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    return sorted(encoded, key=lambda row: (id_order(row[0]), row[1]))
