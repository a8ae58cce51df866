"""Small test corpora. All text is synthetic, and some is deliberately malformed."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_TEXTS = [
    *(None, "", " ", "\n", "\t\r\n\v\f", "one", "One  two", "É é x y\x1cz", "😀 " * 70),
    *("a " * 500, "x" * 5000, "nul\x00byte #*$%&|<>", "line\nline\n \n \nline \nline"),
]

_ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "an be ci do é fu ga ho in ju"
) -> str:
    """Generate random words from ``syllables``, weighted toward shorter words."""
    syllable_pool = syllables.split()
    lengths = rng.choices((1, 2, 3, 4), (4, 3, 2, 1), k=n_words)
    return " ".join("".join(rng.choices(syllable_pool, k=length)) for length in lengths)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Randomly replace, delete or insert words in ``text``."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [
            f"w{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(words)


def create_texts_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with multiple partitions."""
    return create_df(spark, "doc_id bigint, text string", rows).repartition(3)


def assign_doc_ids(
    texts: Iterable[str | None], seed: int = 0
) -> list[tuple[int, str | None]]:
    """Assign each text a unique random ID, possibly negative, and return the pairs sorted by ID."""
    texts = list(texts)
    return sorted(zip(random.Random(seed).sample(range(-50, 10**5), len(texts)), texts))
