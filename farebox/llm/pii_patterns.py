"""PII patterns: strict rules that are always accepted, and candidate rules scored by a model.

Every pattern runs in linear time on any input.
"""

import ipaddress
import math
import re
import string
from collections import Counter
from typing import NamedTuple

import regex

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id", "secret")

# Every pattern below requires one of these markers, so texts without any are skipped.
PREFILTER_PATTERN = r"(?i)[0-9@:=]|[ \[(]dot[ \])]|[\[(]at[\])]|-----BEGIN"

# Context keywords that indicate each kind of PII, and those that indicate a non-PII number or code.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "contact", "write", "courriel", "correo"),
    "ip": ("ip", "ipv", "address", "host", "client", "adresse"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "national_id": ("ssn", "social", "taxpayer", "passport"),
    "secret": ("token", "secret", "key", "password", "passwd", "bearer", "passwort"),
}
NON_PII_KEYWORDS = (
    *(
        "order",
        "invoice",
        "tracking",
        "serial",
        "isbn",
        "sku",
        "ticket",
        "item",
        "version",
    ),
    *("build", "commit", "sha", "checksum", "total", "price", "date", "timestamp"),
)
COMMON_TLDS = ("com", "org", "net", "edu", "gov", "info", "io", "uk", "de", "fr", "es")
# Publicly documented prefixes of API keys and access tokens.
KEY_PREFIXES = ("AKIA", "ghp_", "sk-", "sk_live_", "xoxb-", "AIza", "eyJ")

_CONTEXT_CHARS = 32


class Span(NamedTuple):
    """A text span with end-exclusive code point offsets."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the IBAN mod-97 remainder, which is 1 when the check digits are valid."""
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _is_ipv4(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or "0") <= 255 for octet in value.split("."))


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _is_card(value: str) -> bool:
    return 13 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


def _make_digit_count_validator(min_digits: int, max_digits: int):
    return lambda value: min_digits <= len(extract_digits(value)) <= max_digits


def _has_letters_and_digits(value: str) -> bool:
    return any(map(str.isalpha, value)) and any(map(str.isdigit, value))


_EMAIL_PATTERN = regex.compile(
    r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)

# Rules are (kind, pattern, validator). If a pattern has a capture group, that group is the span.
_BASE_RULES = (
    ("email", _EMAIL_PATTERN, bool),
    ("ip", re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ipv4),
    ("card", re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    (
        "phone",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        _make_digit_count_validator(9, 15),
    ),
)

_MAILBOX = r"(?i)(?<![\w.%+-])[\w.%+-]{1,64}+"
_LABEL = r"[\w-]{1,63}+"
_AT = r"(?:@| @ | ?[\[(]at[\])] ?)"
_DOT = r"(?: dot | ?[\[(]dot[\])] ?)"
_DOMAIN_PATTERN = (
    rf"(?:{_AT}{_LABEL}(?:(?:\.|{_DOT}){_LABEL})+| at {_LABEL}(?:{_DOT}{_LABEL})+)"
)
_DIGIT_GROUPS_PATTERN = re.compile(
    r"(?<![\w+])[+(]?[0-9]++(?:(?:[ ./-]| ?\(|\) ?)[0-9]++)*+"
)
# Token boundaries for a fixed-format number, which may appear next to other numbers.
_TOKEN_BOUNDARY_TEMPLATE = r"(?<![\w.-])%s(?![\w-]|\.[0-9])"
_GROUPED_CARD_PATTERN = "[0-9]{4}(?:[ -][0-9]{4}){3}"
_PEM_BOUNDARY_TEMPLATE = "-----%s [A-Z ]{0,20}PRIVATE KEY-----"
_CANDIDATE_RULES = (
    ("email", re.compile(_MAILBOX + _DOMAIN_PATTERN), bool),
    (
        "ip",
        re.compile(r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}(?![\w:])"),
        bool,
    ),
    ("card", _DIGIT_GROUPS_PATTERN, _make_digit_count_validator(13, 19)),
    ("card", re.compile(r"(?<!\w)[0-9]{13,19}(?!\w)"), bool),
    ("card", re.compile(_TOKEN_BOUNDARY_TEMPLATE % _GROUPED_CARD_PATTERN), _is_card),
    (
        "card",
        re.compile(
            rf"(?<![0-9] ){_TOKEN_BOUNDARY_TEMPLATE % _GROUPED_CARD_PATTERN}(?! [0-9]{{4}}\b)"
        ),
        bool,
    ),
    ("phone", _DIGIT_GROUPS_PATTERN, _make_digit_count_validator(7, 15)),
    (
        "phone",
        re.compile(_TOKEN_BOUNDARY_TEMPLATE % "[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}"),
        bool,
    ),
    ("phone", re.compile(r"(?:\+[0-9]{1,3} )?\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}"), bool),
    (
        "iban",
        re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
        bool,
    ),
    ("national_id", _DIGIT_GROUPS_PATTERN, _make_digit_count_validator(9, 9)),
    (
        "national_id",
        re.compile(_TOKEN_BOUNDARY_TEMPLATE % "[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        bool,
    ),
    ("secret", re.compile(r"(?<![\w.-])eyJ[\w-]++\.[\w-]++\.[\w-]++"), bool),
    ("secret", re.compile(r"://([^\s/:@]++:[^\s/@]++)@"), bool),
    (
        "secret",
        re.compile(
            _PEM_BOUNDARY_TEMPLATE % "BEGIN"
            + r"[A-Za-z0-9+/=\s]++"
            + _PEM_BOUNDARY_TEMPLATE % "END"
        ),
        bool,
    ),
    (
        "secret",
        re.compile(r"(?<![\w+/-])[A-Za-z0-9_+/-]{16,}+={0,2}"),
        _has_letters_and_digits,
    ),
    (
        "secret",
        re.compile(
            rf"(?i)(?:{'|'.join(CONTEXT_KEYWORDS['secret'])})[\"']? ?[:=] ?[\"']?([^\s\"']{{6,}}+)"
        ),
        bool,
    ),
)


def find_base_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each base kind that pass its validator."""
    return _match_rules(_BASE_RULES, text)


def find_candidate_spans(text: str) -> list[Span]:
    """Return all candidate PII spans. They may overlap, and one range may match several kinds."""
    return sorted(set(_match_rules(_CANDIDATE_RULES, text)))


def _match_rules(rules: tuple, text: str) -> list[Span]:
    return [
        Span(kind, *match.span(pattern.groups))
        for kind, pattern, validator in rules
        for match in pattern.finditer(text)
        if validator(match[pattern.groups])
    ]


def extract_span_features(text: str, span: Span) -> list[float]:
    """Build a feature vector from a candidate's kind, format and surrounding context."""
    value = text[span.start : span.end]
    left_context = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    right_context = text[span.end : span.end + 2]
    words_nearest_first = re.findall(r"[^\W\d_]+", left_context.lower())[::-1]
    group_lengths = [len(group) for group in re.findall(r"[^\W_]+", value)] or [0]
    char_counts = Counter(value)

    def char_fraction(alphabet: str) -> float:
        return sum(
            count for char, count in char_counts.items() if char in alphabet
        ) / len(value)

    def keyword_proximity(keywords: tuple) -> float:
        return next(
            (
                1 / distance
                for distance, word in enumerate(words_nearest_first, 1)
                if word in keywords
            ),
            0,
        )

    return [
        *(span.kind == kind for kind in KINDS),
        *(
            len(value),
            len(extract_digits(value)),
            len(group_lengths),
            group_lengths[0],
            group_lengths[-1],
            max(group_lengths),
        ),
        *map(char_fraction, (string.digits, string.ascii_uppercase, string.hexdigits)),
        *(char_counts[separator] for separator in " -./(@"),
        -sum(
            count / len(value) * math.log2(count / len(value))
            for count in char_counts.values()
        ),
        value[0] in "+0",
        bool(re.search(r"^(19|20)\d\d[./-]|[./-](19|20)\d\d$", value)),
        bool(re.fullmatch(r"(?:(?:19|20)\d\d\W?)++", value)),
        _is_well_formed(span.kind, value),
        keyword_proximity(CONTEXT_KEYWORDS[span.kind]),
        keyword_proximity(NON_PII_KEYWORDS),
        left_context.rstrip(" \"'").endswith((":", "=")),
        left_context.endswith("://") and right_context.startswith("@"),
        bool(re.fullmatch(r"[0-9]\.", left_context[-2:])),
        left_context.endswith(("#", "$", "€", "£"))
        or right_context.strip() in ("%", "€"),
    ]


def _is_well_formed(kind: str, value: str) -> bool:
    match kind:
        case "email":
            return re.split(r"\W", value.lower())[-1] in COMMON_TLDS
        case "ip":
            return _is_ipv6(value)
        case "card":
            return _is_card(value)
        case "iban":
            return iban_remainder(value) == 1
        case "national_id":
            return bool(re.fullmatch(r"\d{3}-\d\d-\d{4}", value))
        case "secret":
            return value.startswith((*KEY_PREFIXES, "-----BEGIN"))
    return bool(re.search(r"\d{3}\)?[ .-]\d{3}[ .-]\d{4}$", value))
