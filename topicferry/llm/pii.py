"""Detect and redact personally identifiable information (PII).

A regular expression finds candidate spans, a validator such as a checksum confirms them, and
context words raise or lower their scores. All patterns run in time linear in the text length.
"""

import ipaddress
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import regex
from pyspark.sql import DataFrame

from topicferry.llm.tasks import with_text_fields

_SPANS_SCHEMA = "pii array<struct<kind: string, start: long, end: long, score: double>>"

_CONTEXT_BEFORE, _CONTEXT_AFTER = 48, 24
_SUPPORT, _DOUBT = 0.35, 0.25
_CONTEXT_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]")


class Span(NamedTuple):
    """A PII match in a text. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    Texts containing none of the ``triggers`` are skipped. Matches of ``pattern`` that pass
    ``confirm`` get the base ``score``. Nearby ``supporting`` words add 0.35, and ``doubting`` words
    subtract 0.25.
    """

    kind: str
    pattern: regex.Pattern
    triggers: Sequence[str]
    score: float
    confirm: Callable[[str], bool] = bool
    supporting: str = ""
    doubting: str = ""


def passes_luhn(digits: str) -> bool:
    """Return whether the last digit is a valid Luhn check digit, as used on payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Return whether an IBAN has valid mod-97 check digits."""
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_ipv4(match: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(match: str) -> bool:
    try:
        ipaddress.IPv6Address(match)
    except ValueError:
        return False
    return sum(map(bool, match.split(":"))) >= 3


def _is_card(match: str) -> bool:
    digits = _NON_DIGIT_PATTERN.sub("", match)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def _is_short_card(match: str) -> bool:
    return passes_luhn(_NON_DIGIT_PATTERN.sub("", match))


def _is_phone(match: str) -> bool:
    return 8 <= len(_NON_DIGIT_PATTERN.sub("", match)) <= 15


def _is_ssn(match: str) -> bool:
    area, group, serial = match.split("-")
    return "000" < area < "900" and area != "666" and group != "00" and serial != "0000"


def _has_enough_distinct_chars(match: str) -> bool:
    return len(set(match)) >= 6


def _looks_random(match: str) -> bool:
    return _has_enough_distinct_chars(match) and any(map(str.isdigit, match))


# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "CZ ES RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)

_DIGITS = tuple("0123456789")
_CARD_WORDS = "card credit debit visa mastercard amex cvv expires karte carte tarjeta"
_PHONE_WORDS = "phone tel telephone call mobile fax telefon téléphone teléfono"
_HOST_WORDS = "ip address host server client login"
_NUMBER_WORDS = "order invoice serial tracking isbn sku part"

# A match can only start at the beginning of a run of its leading characters, or where the previous
# match ended. The patterns enforce this to avoid retrying at every position of a long run.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        triggers=["@"],
        score=0.85,
        supporting="email mail mailto contact write courriel correo",
    ),
    Recognizer(
        "ip",
        regex.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
        triggers=_DIGITS,
        score=0.7,
        confirm=_is_ipv4,
        supporting=_HOST_WORDS,
        doubting="version release build section chapter",
    ),
    Recognizer(
        "card",
        regex.compile(r"[0-9](?:[ -]?[0-9]++)++"),
        triggers=_DIGITS,
        score=0.8,
        confirm=_is_card,
        supporting=_CARD_WORDS,
        doubting=_NUMBER_WORDS,
    ),
    Recognizer(
        "phone",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        triggers=["+"],
        score=0.7,
        confirm=_is_phone,
        supporting=_PHONE_WORDS,
        doubting=_NUMBER_WORDS,
    ),
)

RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        regex.compile(rf"\b(?=[A-Z]{{2}}[0-9])(?:{_IBAN_PATTERN})\b"),
        triggers=_DIGITS,
        score=0.9,
        confirm=passes_mod_97,
        supporting="iban account bank transfer konto compte cuenta",
    ),
    Recognizer(
        "amex",
        regex.compile(
            r"(?<![0-9][ -]?)3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5}(?![ -]?[0-9])"
        ),
        triggers=["34", "37"],
        score=0.7,
        confirm=_is_short_card,
        supporting=_CARD_WORDS,
        doubting=_NUMBER_WORDS,
    ),
    Recognizer(
        "ssn",
        regex.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        triggers=["-"],
        score=0.5,
        confirm=_is_ssn,
        supporting="ssn social security taxpayer",
        doubting=_NUMBER_WORDS,
    ),
    Recognizer(
        "localphone",
        regex.compile(
            r"(?<![\w+]|[0-9][ .-])(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}\b"
        ),
        triggers=_DIGITS,
        score=0.5,
        supporting=_PHONE_WORDS,
        doubting=_NUMBER_WORDS,
    ),
    Recognizer(
        "ipv6",
        regex.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"),
        triggers=[":"],
        score=0.6,
        confirm=_is_ipv6,
        supporting=_HOST_WORDS,
    ),
    Recognizer(
        "secret",
        regex.compile(
            r"""(?i)(?:key|token|secret|password)["']? ?[=:] ?["']?\K[a-z0-9_+/-]{10,}+={0,2}"""
        ),
        triggers=["=", ":"],
        score=0.6,
        confirm=_looks_random,
        supporting="api access auth private bearer secret password",
        doubting="public placeholder",
    ),
    Recognizer(
        "accesskey",
        regex.compile(r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b"),
        triggers=["AKIA", "ASIA"],
        score=0.6,
        confirm=_has_enough_distinct_chars,
        supporting="aws access key id credentials",
    ),
)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add ``pii``: every validated ``Span`` in the full text, ordered by recognizer, then start.

    Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped,
    and no part of it is rescanned. Spans of different kinds may overlap. Null and empty texts have
    no spans. Duplicate rows are kept, empty input produces empty output, and there is no shuffle.
    """
    return with_text_fields(
        docs, _SPANS_SCHEMA, lambda text: (find_spans(text, recognizers),), text_col
    )


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    *,
    min_score: float = 0.4,
    text_col: str = "text",
) -> DataFrame:
    """Add ``pii`` as in ``find_pii``, and ``redacted``: the text with placeholders like ``[EMAIL]``.

    Spans scoring at least ``min_score`` are masked; overlapping spans are merged under the first
    one's placeholder. ``redacted`` is null when nothing is masked, including for null and empty
    texts, to avoid serialising unchanged text back from Python. Use ``coalesce(redacted, text)``
    to get the text to publish.
    """

    def redact(text: str) -> tuple:
        spans = find_spans(text, recognizers)
        spans_to_mask = [span for span in spans if span.score >= min_score]
        return spans, _mask_spans(text, spans_to_mask) if spans_to_mask else None

    return with_text_fields(docs, f"{_SPANS_SCHEMA}, redacted string", redact, text_col)


def find_spans(
    text: str, recognizers: Sequence[Recognizer] = RECOGNIZERS
) -> list[Span]:
    """Return the PII spans in a single text."""
    return [
        Span(
            recognizer.kind, *match.span(), _score_span(recognizer, text, *match.span())
        )
        for recognizer in recognizers
        if any(map(text.__contains__, recognizer.triggers))
        for match in recognizer.pattern.finditer(text)
        if recognizer.confirm(match.group())
    ]


def _score_span(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    context = f"{text[max(start - _CONTEXT_BEFORE, 0) : start]} {text[end : end + _CONTEXT_AFTER]}"
    words = set(_CONTEXT_WORD_PATTERN.findall(context.lower()))
    has_boost = not words.isdisjoint(recognizer.supporting.split())
    has_penalty = not words.isdisjoint(recognizer.doubting.split())
    return round(
        min(
            max(recognizer.score + _SUPPORT * has_boost - _DOUBT * has_penalty, 0.0),
            1.0,
        ),
        4,
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
