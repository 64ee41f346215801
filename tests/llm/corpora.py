"""Helpers for building small test corpora. All text is synthetic."""

import random

from farebox.frames import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "ONE",
    "!!! ### ...",
    "12345 678",
    "Ünïcödé İstanbul ΟΔΟΣ ß 漢字 😀 é a b c d \x00 \x1c \x85",
    "x" * 5000,
    "again " * 300,
    "a line\n\na line\r\na line\n \n \n",
]


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate random text from synthetic words that contain only letters."""
    digits_to_letters = str.maketrans("0123456789", "aeioubdkmt")
    return " ".join(
        f"w{rng.randrange(vocab_size)}".translate(digits_to_letters)
        for _ in range(n_words)
    )


def make_near_duplicate(rng: random.Random, text: str, n_edits: int) -> str:
    """Return a near-duplicate of `text` with up to `n_edits` words replaced at random."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Assign IDs to texts and add edge cases, a duplicate row, a duplicate ID and two null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (1, texts[2]), (None, texts[3]), (None, None)]


def make_documents_df(spark, rows: list[tuple], n_partitions: int = 3):
    """Build a shuffled, repartitioned DataFrame from (doc_id, text[, lang[, source]]) rows."""
    full_rows = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or 0,) for row in rows
    ]
    return create_small_dataframe(spark, full_rows, DOCUMENTS_SCHEMA).repartition(
        n_partitions
    )


def sort_rows(rows) -> list[tuple]:
    """Convert rows to tuples and sort them with a null-safe key."""
    return sorted(map(tuple, rows), key=repr)
