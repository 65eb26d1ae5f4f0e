"""Extract rule-based PII matches, candidate spans and classifier features from a single line of text."""

import ipaddress
from collections.abc import Iterator
from typing import NamedTuple

import regex

PII_KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(len(PII_KINDS))

# Matches that pass validation for their kind always count as PII. (*SKIP) does not affect the results: it only
# avoids retrying the match at every later character of a run that has already failed.
BASE_PATTERNS = (
    regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]+){3}"),
    regex.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
)
# Lines that do not match this pattern cannot contain a base match or candidate. Uses RE2 syntax for Arrow.
PREFILTER_PATTERN = (
    r"(?i)[0-9@]|[\[(]at[\])]| at [a-z-]+(?:\.[a-z]| dot | ?[\[(]dot[\])])"
)

_OBFUSCATED_EMAIL_PATTERN = regex.compile(
    r"(?ia)[a-z0-9._%+-]++(*SKIP)(?: ?[\[(]at[\])] ?| at | ?@ ?)"
    r"[a-z0-9-]+((?: ?[\[(]dot[\])] ?| dot |\.)[a-z0-9-]+){1,6}"
)
_IPV6_PATTERN = regex.compile(
    r"(?ia)(?<![0-9a-z])[0-9a-f]{0,4}(?::[0-9a-f]{0,4}){1,6}:[0-9a-f]{1,4}"
)
_DIGIT_GROUPS_PATTERN = regex.compile(r"([0-9]+)(?:[ ().-]{1,2}([0-9]+))*")
_DIGITS = regex.compile(r"[0-9]+")
_LETTERS = regex.compile(r"\p{L}+")
# Valid digit counts for phone and card numbers.
_PHONE_DIGITS = range(7, 16)
_CARD_DIGITS = range(13, 20)
_CONTEXT_CHARACTERS = 32

# Context keywords that typically precede each kind of PII, and those that precede non-PII numbers.
PII_KEYWORDS = (
    ("email", "mail", "contact", "write", "courriel", "correo"),
    ("ip", "host", "server", "address", "client", "gateway"),
    ("card", "visa", "mastercard", "amex", "credit", "karte", "carte", "tarjeta"),
    ("phone", "tel", "call", "mobile", "fax", "telefon", "téléphone", "teléfono"),
)
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "version",
    "isbn",
    "serial",
    "total",
    "price",
    "tracking",
    "ticket",
    "section",
    "ref",
)
COMMON_TLDS = ("com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk")


class Span(NamedTuple):
    """A code point range ``[start, end)`` of kind ``PII_KINDS[kind]``."""

    kind: int
    start: int
    end: int


def find_base_spans(line: str) -> list[Span]:
    """Return the leftmost non-overlapping regex matches for each kind, excluding those that fail validation."""
    return [
        Span(kind, *match.span())
        for kind, pattern in enumerate(BASE_PATTERNS)
        for match in pattern.finditer(line)
        if _is_valid_match(kind, match[0])
    ]


def find_candidate_spans(line: str) -> Iterator[Span]:
    """Yield candidate PII spans with every possible start and end, favouring recall over precision."""
    for match in _OBFUSCATED_EMAIL_PATTERN.finditer(line):
        yield from (Span(EMAIL, match.start(), end) for end in match.ends(1))
    for match in _IPV6_PATTERN.finditer(line):
        if _DIGITS.search(match[0]):
            yield Span(IP, *match.span())
    for match in _DIGIT_GROUPS_PATTERN.finditer(line):
        groups = match.spans(1) + match.spans(2)
        for i, (start, _) in enumerate(groups):
            n_digits = 0
            for n_groups, (group_start, end) in enumerate(
                groups[i : i + _CARD_DIGITS[-1]], 1
            ):
                n_digits += end - group_start
                if n_digits in _PHONE_DIGITS:
                    yield Span(PHONE, start - line.endswith(("+", "("), 0, start), end)
                if n_digits in _CARD_DIGITS:
                    yield Span(CARD, start, end)
                if n_groups == 4 and line.count(".", start, end) == 3:
                    yield Span(IP, start, end)


def features(line: str, span: Span) -> list[float]:
    """Build a candidate's feature vector from its format, adjacent characters and preceding words."""
    kind, start, end = span
    text = line[start:end]
    before = line[max(start - _CONTEXT_CHARACTERS, 0) : start]
    after = line[end : end + 2]
    groups = _DIGITS.findall(text) or [""]
    words = _LETTERS.findall(text.lower()) or [""]
    digits = "".join(groups)
    sizes = [len(group) for group in groups]
    context_words = _LETTERS.findall(before.lower())[-3:]
    adjacent_chars = f"{before[-2:]:\n>2}{after:\n<2}"
    return [
        *(kind == other for other in range(len(PII_KINDS))),
        len(text),
        len(digits),
        len(groups),
        sizes[0],
        sizes[-1],
        min(sizes),
        max(sizes),
        int(digits[:1] or -1),
        *map(text.count, " -.:(@["),
        sum(separator in text for separator in " -."),
        text.count("(") != text.count(")"),
        text.startswith("+"),
        passes_luhn(digits),
        _is_ip_address(text),
        "dot" in words,
        " at " in text,
        words[-1] in COMMON_TLDS,
        *(char.isdigit() for char in adjacent_chars),
        *(char.isalpha() for char in adjacent_chars[1:3]),
        *(char in "-.+(" for char in adjacent_chars[1:3]),
        adjacent_chars[0] == ")",
        any(word in PII_KEYWORDS[kind] for word in context_words),
        any(word in NON_PII_KEYWORDS for word in context_words),
    ]


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_valid_match(kind: int, text: str) -> bool:
    groups = _DIGITS.findall(text)
    digits = "".join(groups)
    if kind == IP:
        return all(int(group.lstrip("0")[:4] or 0) <= 255 for group in groups)
    if kind == CARD:
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == EMAIL or 8 <= len(digits) <= 15


def _is_ip_address(text: str) -> bool:
    try:
        ipaddress.ip_address(text)
    except ValueError:
        return False
    return True
