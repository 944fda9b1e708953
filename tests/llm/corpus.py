"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from assayer.session import create_local_dataframe

Doc = tuple[int | None, str | None]

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "score",
    "fingerprint",
    "other",
    "version",
    "ranges",
    "label",
    "place",
    "row",
    "a.b",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "one",
    "!!! ???",
    "Ünï cödé\u00a0nbsp \U0001f600 \x00nul\x0bvt",
)


def random_text(seed: int, n_words: int, vocab_size: int = 5_000) -> str:
    """Generate deterministic random text from words of a few syllables each."""
    syllables = ["ka", "lo", "mi", "ne", "ru", "sha", "ti", "vo", "wé", "zu"]
    word_ids = random.Random(seed).choices(range(vocab_size), k=n_words)
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase only the ASCII letters A-Z."""
    return (text or "").encode().lower().decode()


def with_edge_case_rows(texts: Iterable[str]) -> list[Doc]:
    """Assign IDs to ``texts`` and append edge-case texts, a duplicate row and a row with a null ID."""
    docs = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*docs, docs[0], (None, docs[0][1])]


def create_documents_df(spark: SparkSession, docs: Sequence[Doc]) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to expose name collisions."""
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    rows = [
        (doc_id, text, text and len(text) or None, *CONFLICTING_COLUMNS)
        for doc_id, text in docs
    ]
    df = create_local_dataframe(
        spark, rows, f"doc_id long, text string, n_chars long, {extra_schema}"
    )
    return df.coalesce(3)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns).collect()))
