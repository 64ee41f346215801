"""Load a byte-level BPE tokenizer from a JSON file in the `tokenizers` library format."""

import json
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tokenizers

from farebox.errors import SettingError
from farebox.llm.pair_index import MergeRules

# The format encodes each byte as one character: printable ones as is, the rest from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHER_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte for index, byte in enumerate(_OTHER_BYTES)
}
# Word pattern built into the ByteLevel pre-tokenizer.
_BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Word pattern for tokenizers that use an end-of-word suffix and drop whitespace.
_NO_WHITESPACE_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
)
# This byte never occurs in valid UTF-8, so it distinguishes special tokens from ordinary words.
SPECIAL_TOKEN_MARKER = b"\xff"


class Vocabulary:
    """A tokenizer's token ids, merge rules and pre-tokenizer.

    Rejects files that use features this implementation cannot reproduce exactly.
    """

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        _require_supported(
            model["type"] == "BPE" and not any(map(model.get, options)), "model"
        )
        flags = ("normalized", "single_word", "lstrip", "rstrip")
        _require_supported(
            not any(token[flag] for token in added_tokens for flag in flags),
            "added tokens",
        )
        self.decodes_bytes = spec["decoder"] is not None
        _require_supported(
            not self.decodes_bytes or spec["decoder"]["type"] == "ByteLevel", "decoder"
        )

        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        alphabet = sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)
        _require_supported(
            all(char in vocab and char + suffix in vocab for char in alphabet),
            "alphabet",
        )
        self.byte_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self.last_byte_ids = np.array(
            [vocab[char + suffix] for char in alphabet], np.int32
        )
        self.special_ids = {token["content"]: token["id"] for token in added_tokens}
        self.spellings = self._spellings(vocab | self.special_ids)

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self.merges = MergeRules(np.array(rules, np.int32).reshape(-1, 3))
        _require_supported(self.merges.builds_upwards(), "order of merges")
        self.splitter = PreTokenizer(spec)

    def _spellings(self, vocab: dict[str, int]) -> pa.Array:
        """Return decoded bytes by token id, with nulls for unused ids and one trailing null."""

        def decode_token(token: str) -> bytes:
            if self.decodes_bytes and all(char in CHAR_TO_BYTE for char in token):
                return bytes(map(CHAR_TO_BYTE.get, token))
            return token.encode()

        bytes_by_id = {
            token_id: decode_token(token) for token, token_id in vocab.items()
        }
        return pa.array(map(bytes_by_id.get, range(max(bytes_by_id) + 2)), pa.binary())


class PreTokenizer:
    """Apply the steps before BPE merging: special token matching, normalization and word splitting.

    Libraries support different Unicode versions, so text with characters added after Unicode 3.2
    falls back to the `tokenizers` library for these steps, but not for merging.
    """

    def __init__(self, spec: dict):
        steps = _steps(spec["normalizer"], "normalizers")
        self._word = regex.compile(
            _get_word_pattern(_steps(spec["pre_tokenizer"], "pretokenizers"))
        )
        if (
            self._word.pattern == _NO_WHITESPACE_WORD_PATTERN
            and sum("pattern" in step for step in steps) == 1
        ):
            steps = [step for step in steps if not _collapses_spaces(step)]
        self._normalizers = [_build_normalizer(step) for step in steps]
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len
        )
        # Splitting at spaces is safe if no step matches across a space after a visible character.
        self.parts_at_spaces = (
            self._word.pattern
            in (_BYTE_LEVEL_WORD_PATTERN, _NO_WHITESPACE_WORD_PATTERN)
            and not any(step["type"] == "Replace" for step in steps)
            and not any(" " in token for token in special_tokens)
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, reversed(special_tokens))) or '(?!)'})"
        )
        assigned_chars = (
            c
            for c in map(chr, range(0x10000))
            if unicodedata.ucd_3_2_0.category(c) != "Cn"
        )
        self._unusual = re.compile(
            f"[^{re.escape(''.join(assigned_chars))}]|{self._special.pattern}"
        )
        empty_model = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._library = tokenizers.Tokenizer.from_str(json.dumps(spec | empty_model))

    def words(self, texts: list[str]) -> tuple[list[str | bytes], list[int]]:
        """Return words and per-text offsets. `SPECIAL_TOKEN_MARKER` prefixes special tokens."""
        all_words, offsets = [], [0]
        for text, plain_words in zip(texts, self._plain_words(texts), strict=True):
            all_words += (
                self._unusual_words(text) if self._unusual.search(text) else plain_words
            )
            offsets.append(len(all_words))
        return all_words, offsets

    def _plain_words(self, texts: Iterable[str]) -> Iterator[list[str]]:
        for normalizer in self._normalizers:
            texts = map(normalizer, texts)
        return map(self._word.findall, texts)

    def _unusual_words(self, text: str) -> list[str | bytes]:
        words = []
        for index, segment in enumerate(self._special.split(text)):
            if index % 2:
                words.append(SPECIAL_TOKEN_MARKER + segment.encode())
            elif self._unusual.search(segment):
                normalizer, splitter = (
                    self._library.normalizer,
                    self._library.pre_tokenizer,
                )
                segment = (
                    segment if normalizer is None else normalizer.normalize_str(segment)
                )
                words += [
                    segment[start:end]
                    for _, (start, end) in splitter.pre_tokenize_str(segment)
                ]
            else:
                words += next(self._plain_words([segment]))
        return words


def _build_normalizer(step: dict) -> Callable[[str], str]:
    if step["type"] == "Lowercase":
        return _lowercase
    if step["type"] == "Replace":
        return partial(
            regex.sub, _get_step_pattern(step), step["content"].replace("\\", r"\\")
        )
    _require_supported(step["type"] in ("NFC", "NFD", "NFKC", "NFKD"), "normalizer")
    return partial(unicodedata.normalize, step["type"])


def _lowercase(text: str) -> str:
    """Lowercase per character, as `tokenizers` does, so sigma never takes its word-final form."""
    return text.replace("Σ", "σ").lower()


def _collapses_spaces(step: dict) -> bool:
    """Check if a step only collapses whitespace, which is redundant if word splitting drops it."""
    return step["type"] == "Replace" and (_get_step_pattern(step), step["content"]) == (
        r"\s+",
        " ",
    )


def _steps(stage: dict | None, sequence_key: str) -> list[dict]:
    return stage.get(sequence_key, [stage]) if stage else []


def _get_step_pattern(step: dict) -> str:
    return step["pattern"].get("Regex") or regex.escape(step["pattern"]["String"])


def _get_word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_WORD_PATTERN
        case [
            {"type": "Split", "behavior": "Removed", "invert": True} as split,
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not regex.compile(_get_step_pattern(split)).groups:
            return _get_step_pattern(split)
    raise SettingError("The tokenizer file's pre-tokenizer is not supported")


def _require_supported(is_supported: bool, component: str) -> None:
    if not is_supported:
        raise SettingError(f"The tokenizer file's {component} is not supported")
