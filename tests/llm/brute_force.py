"""Brute-force reference implementations of the exact operators over (doc_id, text) rows."""

import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def windows(words: list[str], size: int) -> list[tuple]:
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def shingles(words: list[str], size: int) -> set[tuple]:
    return set(windows(words, min(size, len(words)))) if words else set()


def contamination(rows, items, window_size=10) -> list[tuple]:
    """Return (doc_id, n_words, n_hit, item_ids) for each document."""
    item_ids_by_window = {}
    for item_id, text in items:
        for window in shingles(
            PLAIN_WORD_PATTERN.findall((text or "").translate(ASCII_LOWERCASE_TABLE)),
            window_size,
        ):
            item_ids_by_window.setdefault(window, set()).add(item_id)
    lengths = {len(window) for window in item_ids_by_window}
    results = []
    for doc_id, text in rows:
        words = PLAIN_WORD_PATTERN.findall(
            (text or "").translate(ASCII_LOWERCASE_TABLE)
        )
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start, window in enumerate(windows(words, length)):
                if window in item_ids_by_window:
                    hit_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_window[window]
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, item_ids - {None})),
            )
        )
    return results


def compute_text_stats(text) -> tuple:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for a text."""
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    window_counts = Counter(windows(words, 5))
    starts = [
        start
        for start, window in enumerate(windows(words, 5))
        if window_counts[window] > 1
    ]
    repeated_positions = {start + offset for start in starts for offset in range(5)}
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_similarity_components(rows, shingle_size, min_similarity) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, n_links) using all-pairs Jaccard similarity."""
    shingle_sets = [
        shingles(
            WORD_PATTERN.findall((text or "").translate(ASCII_LOWERCASE_TABLE)),
            shingle_size,
        )
        for _, text in rows
    ]
    components = [{i} for i in range(len(rows))]
    link_counts = [0] * len(rows)
    threshold = Fraction(str(min_similarity))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and Fraction(overlap, len(shingle_sets[a] | shingle_sets[b])) >= threshold
        ):
            link_counts[a] += 1
            link_counts[b] += 1
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                for member in merged:
                    components[member] = merged
    component_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return list(
        zip(
            [row[0] for row in rows],
            map(len, shingle_sets),
            component_ids,
            link_counts,
            strict=True,
        )
    )


def remove_duplicate_spans(rows, window_size=100) -> list[tuple]:
    """Return (doc_id, n_bytes, spans, kept) for each document. Rows must be in corpus order."""
    seen, results = set(), []
    for doc_id, text in rows:
        content = (text or "").encode()
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - window_size + 1):
            if content[start : start + window_size] in seen:
                duplicate_mask[start : start + window_size] = b"x" * window_size
            seen.add(content[start : start + window_size])
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results.append((doc_id, len(content), spans, deduplicated))
    return results


def is_luhn_valid(digits):
    values = [int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
    return sum(value - 9 * (value > 9) for value in values) % 10 == 0


def find_base_pii_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value, digits: 13 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]
