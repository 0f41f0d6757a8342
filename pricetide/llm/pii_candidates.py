"""Strict pattern matching, candidate span generation and feature extraction for PII detection.

Offsets are in code points and end-exclusive. Every pattern runs in time linear in the text length.
"""

import ipaddress
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

from pricetide.llm.boosting import HISTOGRAM_BINS

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(len(KINDS))
DIGIT_COUNT_RANGES = {CARD: range(12, 20), PHONE: range(9, 16)}
N_FEATURES = 29
# Texts that do not match this pattern have no candidate spans.
PREFILTER_PATTERN = (
    r"[0-9@]|:[a-fA-F]{0,4}:|[a-fA-F]:[a-fA-F]|[\[({<][aA][tT][\])}>]| [dD][oO][tT] "
)

# Keywords that typically precede each kind of PII, or a non-PII value, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    EMAIL: "email mail mailto contact write reach kontakt courriel écrivez correo escribe",
    IP: "ip ipv host server client address login from adresse serveur servidor dirección",
    CARD: "card visa mastercard amex credit debit payment karte kreditkarte carte tarjeta",
    PHONE: "phone tel telephone call mobile cell fax dial telefon handy téléphone portable appelez teléfono móvil",
}
NON_PII_KEYWORDS = (
    "order invoice isbn sku serial tracking id ref version build release section total price timestamp install "
    "bestellung rechnung commande facture pedido factura"
)

_CONTEXT_KEYWORD_SETS = {
    kind: frozenset(words.split()) for kind, words in CONTEXT_KEYWORDS.items()
}
_NON_PII_KEYWORD_SET = frozenset(NON_PII_KEYWORDS.split())
_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@([A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_DOTTED_QUAD = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_ANY_AT = re.compile(
    r" ?(?:@|[\[({<]at[\])}>]) ?| at (?=[\w-]{1,63} dot )", re.IGNORECASE
)
_ANY_LOCAL_PART = re.compile(
    r"\w[\w.%+'-]*+(?: ?[\[({<]dot[\])}>] ?[\w.%+'-]++| dot [\w.%+'-]++)*+$",
    re.IGNORECASE,
)
_ANY_DOMAIN = re.compile(
    r"[\w-]{1,63}+(?:(?:\.| ?[\[({<]dot[\])}>] ?| dot )[\w-]{1,63}+){1,8}",
    re.IGNORECASE,
)
_ANY_IPV4 = re.compile(
    r"[0-9](?<![0-9]{2})(?=([0-9]{0,2}(?:(?:\.|\[\.\])[0-9]{1,3}){3})(?![0-9]))"
)
_COLONS = re.compile(r"(?::[0-9A-Fa-f]{0,4}){2,7}")
_NUMBER_RUN = re.compile(r"[0-9]++(?:[ ()./-]{1,2}[0-9]++)*+")
_NUMBER = re.compile("[0-9]+")
_DATE = re.compile(
    r"\b(?:(?:19|20)\d\d([./-])\d\d?\1\d\d?|\d\d?([./-])\d\d?\2(?:19|20)\d\d)\b"
)
_LETTERS = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARS = 40


class Span(NamedTuple):
    """A text span. Spans sort by start offset, then by their kind's index in `KINDS`."""

    start: int
    kind: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used for payment card numbers."""
    return (
        sum(map(int, digits[::-2]))
        + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def certain_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind's strict pattern, excluding any that fail validation."""
    spans, cursor = [], 0
    for match in _AT_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : match.start()].rstrip(_LOCAL_PART))
        cursor = match.start() + 1
        if match[1] and start < match.start():
            spans.append(Span(start, EMAIL, match.end()))
            cursor = match.end()
    for kind, pattern in ((IP, _DOTTED_QUAD), (CARD, _CARD), (PHONE, _PHONE)):
        spans += [
            Span(match.start(), kind, match.end())
            for match in pattern.finditer(text)
            if _is_valid(kind, match[0])
        ]
    return sorted(spans)


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield overlapping candidates, including obfuscated and non-ASCII addresses, IPv6 and consecutive digit groups."""
    for at_match in _ANY_AT.finditer(text):
        domain = _ANY_DOMAIN.match(text, at_match.end())
        if domain and (
            local_part := _ANY_LOCAL_PART.search(
                text, max(at_match.start() - 64, 0), at_match.start()
            )
        ):
            yield Span(local_part.start(), EMAIL, domain.end())
    for match in _ANY_IPV4.finditer(text):
        yield Span(match.start(), IP, match.end(1))
    for match in _COLONS.finditer(text):
        prefix = text[max(match.start() - 4, 0) : match.start()]
        yield Span(
            match.start() - len(prefix) + len(prefix.rstrip(string.hexdigits)),
            IP,
            match.end(),
        )
    for run in _NUMBER_RUN.finditer(text):
        groups = [group.span() for group in _NUMBER.finditer(text, *run.span())]
        for i, (start, _) in enumerate(groups):
            digit_count = 0
            has_prefix = text[start - 1 : start] in ("+", "(")
            for group_start, end in groups[i : i + max(DIGIT_COUNT_RANGES[CARD])]:
                digit_count += end - group_start
                if digit_count in DIGIT_COUNT_RANGES[CARD]:
                    yield Span(start, CARD, end)
                if 7 <= digit_count <= max(DIGIT_COUNT_RANGES[PHONE]):
                    yield Span(start - has_prefix, PHONE, end)


def features(text: str, span: Span) -> bytes:
    """Return `N_FEATURES` one-byte features describing a span's format and surrounding context."""
    start, kind, end = span
    value = text[start:end]
    before = text[max(start - _CONTEXT_CHARS, 0) : start]
    after = text[end : end + _CONTEXT_CHARS]
    group_sizes = [*map(len, _NUMBER.findall(value))] or [0]
    preceding_words = [
        *zip(reversed(_LETTERS.findall(before.lower())), range(5, 0, -1))
    ]
    format_features = (
        kind,
        _is_valid(kind, value),
        len(value),
        sum(map(str.isalpha, value)),
        *(
            sum(group_sizes),
            len(group_sizes),
            group_sizes[0],
            group_sizes[-1],
            min(group_sizes),
            max(group_sizes),
        ),
        *map(value.count, " -.:"),
        len({*value} & {*" -./"}),
        value.count("(") != value.count(")"),
        "0123456789(+".find(value[0]) + 1,
        _DATE.search(value) is not None,
    )
    context_features = (
        *map(_character_class, (before[-2:-1], before[-1:], after[:1], after[1:2])),
        *(
            len(side) - len(side.lstrip("0123456789 ()./+-"))
            for side in (before[::-1], after)
        ),
        *(sum(map(str.isdigit, side)) for side in (before, after)),
        *(
            next(
                (proximity for word, proximity in preceding_words if word in keywords),
                0,
            )
            for keywords in (_CONTEXT_KEYWORD_SETS[kind], _NON_PII_KEYWORD_SET)
        ),
        value.lower().endswith((".png", ".jpg", ".svg", ".gif", ".js", ".css")),
    )
    return bytes(
        min(feature, HISTOGRAM_BINS - 1)
        for feature in (*format_features, *context_features)
    )


def _is_valid(kind: int, value: str) -> bool:
    if kind == EMAIL:
        return value[-2:].isalpha()
    if kind == IP and ":" in value:
        try:
            return int(ipaddress.IPv6Address(value)) >> 125 > 0
        except ValueError:
            return False
    digit_groups = _NUMBER.findall(value)
    if kind == IP:
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in digit_groups
        )
    digits = "".join(digit_groups)
    return len(digits) in DIGIT_COUNT_RANGES[kind] and (
        kind == PHONE or passes_luhn(digits)
    )


def _character_class(character: str) -> int:
    if not character or character.isspace():
        return 0
    if character.isalnum():
        return 4 + character.isdigit()
    return 3 if character in "-/+(_" else 1 + (character == ".")
