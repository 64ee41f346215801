"""Synthetic PII training examples, built by injecting random values into unlabelled corpus text.

All values are randomly generated from templates rather than taken from real people.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence

from farebox.llm import pii_patterns
from farebox.llm.pii_patterns import CONTEXT_KEYWORDS, NON_PII_KEYWORDS, KINDS, Span

# Template placeholders: 9 is a digit, % a hexadecimal digit, ^ an uppercase letter or digit, * any
# letter or digit, and ~ a word from the corpus.
_ALPHABETS = {
    "9": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
_EMAIL_TEMPLATES = (
    "~@~.",
    "é~.99@~9.~.",
    "~ @ ~.",
    "~ [at] ~ [dot] ",
    "~.~(at)~.",
    "~ at ~ dot ",
)
_PRIVATE_KEY_TEMPLATE = "-----BEGIN PRIVATE KEY-----\n{}-----END PRIVATE KEY-----"

# Formats that are PII without a context keyword. Card numbers count even with an invalid check
# digit, since a mistyped number still exposes the card.
_UNAMBIGUOUS_PII_TEMPLATES = {
    "email": [
        template + tld
        for template in _EMAIL_TEMPLATES
        for tld in pii_patterns.COMMON_TLDS
    ],
    "ip": ["2%%%" + ":%%%%" * 7, "2001:%%%:%%%%::%%%%:%%%", "fe80::%%%%:%%%:%%%%:%%%%"],
    "card": [
        "9" * 16,
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "9999.9999.9999.9999",
    ],
    "phone": [
        *("(999) 999-9999", "+9 (999) 999-9999", "999-999-9999", "999.999.9999"),
        *("09 99 99 99 99", "099 9999 9999", "0999/9999999", "+99 99 99999999"),
    ],
    "iban": ["DE00" + "9" * 18, "GB00 ^^^^ 9999 9999 9999 99", "ES00" + " 9999" * 5],
    "national_id": ["999-99-9999"],
    "secret": [
        *(
            prefix + suffix
            for prefix in pii_patterns.KEY_PREFIXES
            for suffix in ("^" * 16, "*" * 36)
        ),
        *(
            _PRIVATE_KEY_TEMPLATE.format(("*" * 64 + "\n") * n_lines)
            for n_lines in (1, 3)
        ),
        ".".join(["eyJ" + "*" * 17, "eyJ" + "*" * 40, "*" * 43]),
    ],
}
# Formats that are PII only when preceded by a context keyword.
_CONTEXTUAL_PII_TEMPLATES = {
    "card": ["9" * 15, "9999 999999 99999"],
    "phone": ["9" * 10, "999-9999", "999 999 999"],
    "national_id": ["9" * 9, "999 99 9999"],
    "secret": [
        *("%" * 32, "%" * 40, "%" * 64, "*" * 24, "*" * 44, "~9999!", "9" + "*" * 9),
        *("/".join(["9" + symbol * 12] * 3) for symbol in "*^"),
    ],
}
_NON_PII_TEMPLATES = (
    *(
        "2099-09-19",
        "19.09.2099",
        "09/19/2099",
        "2099-2099",
        "19:39:49",
        "9:19:29",
        "99.999999",
    ),
    *(
        "9 999 999",
        "999.999.999",
        "9.99.9999",
        "99 99 99 99",
        "9" * 7,
        "9" * 9,
        "9" * 10,
        "9" * 13,
    ),
    *(
        "999-9-99-999999-9",
        "%" * 32,
        "%" * 40,
        "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
        "%%::%%",
    ),
    *(
        "/~/2099/~-~-~",
        "~_~_~_v9",
        "~ @ 9.99",
        "~é@2x.png",
        "~ at ~ dot ~",
        "XK99" + "^" * 12,
    ),
    *("0." + "9" * 15, "9." + "9" * 16, "99." + "9" * 16),
    *("key: ~~", "password: required", "2099 2099 2099", "2099 2099 2099 2099"),
)
# Formats that are negative examples only when preceded by a non-PII keyword.
_CONTEXTUAL_NON_PII_TEMPLATES = (
    "9" * 16,
    "9999-9999-9999-9999",
    "999-999-9999",
    "999-99-9999",
    "9" * 19,
    "^" * 24,
)
# Numbers that may follow a value without being part of it, such as a card's expiry date.
_ADJACENT_NUMBER_TEMPLATES = (" 09/29", " 1999-09-19", " 19.09.2099", " 99999", " 999")
# The username:password credentials that precede the host in a URL or connection string.
_CREDENTIAL_TEMPLATES = ("~:~99", "~:" + "*" * 12, "~_~:" + "*" * 24)
_URL_SCHEMES = ("https", "ftp", "postgres", "redis")


def generate_synthetic_examples(
    texts: Sequence[str], count: int
) -> Iterator[tuple[str, list[Span]]]:
    """Yield `count` short texts with their ground-truth spans. About half are hard negatives."""
    rng = random.Random(0)
    words = [word for text in texts for word in re.findall(r"[^\W\d_]+[.,]?", text)]
    words = words or list(string.ascii_lowercase)

    def sample_phrase(max_words: int) -> str:
        start = rng.randrange(len(words))
        return " ".join(words[start : start + max_words])

    def generate_value(templates: Sequence[str]) -> str:
        chars = (
            rng.choice(_ALPHABETS.get(symbol, symbol))
            for symbol in rng.choice(templates)
        )
        return re.sub(
            "~", lambda _: sample_phrase(1).strip(".,").lower(), "".join(chars)
        )

    def generate_non_pii_value(templates: Sequence[str]) -> str:
        """Resample until no strict pattern matches, since such a match is PII by definition."""
        value = generate_value(templates)
        return (
            generate_non_pii_value(templates)
            if pii_patterns.find_base_spans(value)
            else value
        )

    def sample_keyword_context(keywords: Sequence[str]) -> str:
        return rng.choice(keywords) + rng.choice(
            (" ", ": ", "=", " = ", ' = "', " is ", " no. ")
        )

    def generate_credential_example() -> tuple[str, list[Span]]:
        prefix = f"{sample_phrase(rng.randrange(8))} {rng.choice(_URL_SCHEMES)}://"
        value = generate_value(_CREDENTIAL_TEMPLATES)
        span = Span("secret", len(prefix), len(prefix) + len(value))
        return f"{prefix}{value}{generate_value(['@~:9999/~'])} {sample_phrase(4)}", [
            span
        ]

    for _ in range(count):
        if rng.random() < 0.02:
            yield generate_credential_example()
            continue
        kind = rng.choice((rng.choice(KINDS), None))
        has_keyword = rng.random() < 0.5
        if kind:
            value = generate_value(
                _UNAMBIGUOUS_PII_TEMPLATES[kind]
                + _CONTEXTUAL_PII_TEMPLATES.get(kind, []) * 2 * has_keyword
            )
            value = _with_check_digits(kind, value) if rng.random() < 0.7 else value
        else:
            value = generate_non_pii_value(
                _NON_PII_TEMPLATES + _CONTEXTUAL_NON_PII_TEMPLATES * 3 * has_keyword
            )
        keyword_context = (
            sample_keyword_context(CONTEXT_KEYWORDS.get(kind, NON_PII_KEYWORDS))
            if has_keyword
            else ""
        )
        prefix = f"{sample_phrase(rng.randrange(8))} {keyword_context}"
        if rng.random() < 0.1:
            prefix, value = prefix.upper(), value.upper()
        suffix = (
            ('"' if keyword_context.endswith('"') else rng.choice(("", "", ".", ",")))
            + " "
            + sample_phrase(4)
        )
        true_spans = [Span(kind, len(prefix), len(prefix) + len(value))] if kind else []
        if kind and rng.random() < 0.2:
            suffix_with_number = generate_value(_ADJACENT_NUMBER_TEMPLATES) + suffix
            if true_spans[0] in pii_patterns.find_candidate_spans(
                prefix + value + suffix_with_number
            ):
                suffix = suffix_with_number
        yield prefix + value + suffix, true_spans


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "iban":
        return f"{value[:2]}{98 - pii_patterns.iban_remainder(value):02}{value[4:]}"
    if kind == "card":
        variants = (value[:-1] + digit for digit in string.digits)
        return next(
            v
            for v in variants
            if pii_patterns.passes_luhn(pii_patterns.extract_digits(v))
        )
    return value
