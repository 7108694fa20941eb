"""Detects and redacts personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass over a text finds the anchors: at signs, digits, URL schemes and keywords such as "iban"
or "password". Each anchor triggers a small parser, which expands to the boundaries of the value and validates it.
A parser never rescans text it has consumed, whether or not the value was valid, so a scan runs in linear time.

=============  ========================================================================================
email          ``local@domain.tld``
ip             An IPv4 address: four dot-separated numbers of at most 255
card           14 to 19 digits, optionally separated by single spaces or hyphens, passing the Luhn check
phone          A plus sign, then 10 to 15 digits with spaces, parentheses, dots or hyphens
run_on_card    A card number adjacent to another number, such as its expiry date
run_on_phone   A phone number followed by another number, where the two combined exceed the length limit
spelled_email  An email address obfuscated with ``[at]`` or ``(at)``, and optionally with ``[dot]`` or ``(dot)``
ipv6           An IPv6 address with at least three groups
login          The username and optional password in a URL
local_phone    7 to 15 digits after a keyword such as "tel" or "phone"
iban           An IBAN with valid check digits, after "iban" or "account"
account        6 to 20 digits after a keyword such as "account", "passport" or "ssn"
secret         A value of 8 or more characters, with letters and digits, assigned to "password", "token" or similar
=============  ========================================================================================
"""

import functools
import ipaddress
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import DataFrame

from domuscope.llm.execution import make_batched_udf
from domuscope.llm.rows import with_struct_fields

Span = tuple[str, int, int]

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_EMAIL_LOCAL_CHARS = string.ascii_lowercase + string.digits + "._%+-"
_LABEL_SUFFIX_PATTERN = r"\b(?:[ _]?(?:number|num|no|nr|id)\b)?[ .:#=]{0,4}"
_OBFUSCATED_DOT_PATTERN = r"(?:\.| ?[\[(]dot[\])] ?)"
_IBAN_GROUPS_PATTERN = r" [a-z0-9]{4}(?: (?=[a-z]{0,3}[0-9])[a-z0-9]{1,4}){2,7}"
_CARD_PATTERN = r"(?:[0-9]{14,19}|[3-6][0-9]{3}(?:[ -][0-9]{4}){3})"


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_extract_digits(value)) <= max_digits


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return sum(map(bool, value.split(":"))) >= 3


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _is_secret(value: str) -> bool:
    return (
        len(value) >= 8
        and any(map(str.isdigit, value))
        and any(map(str.isalpha, value))
    )


@dataclass(frozen=True)
class _Parser:
    """Parser for one kind of PII in lowercase ASCII text.

    Attributes:
        anchors: Literal strings that trigger this parser.
        ahead: Pattern that must match at the start of the anchor. Its capture group, if any, is the value.
        behind: If non-empty, the value starts before the anchor with one or more of these characters.
        valid: Predicate that validates a matched value.
    """

    anchors: Sequence[str]
    ahead: re.Pattern
    behind: str = ""
    valid: Callable[[str], bool] = bool

    def expand(
        self, text: str, anchor_pos: int, min_start: int
    ) -> tuple[int, int] | None:
        """Return the bounds of the value at ``anchor_pos``, starting no earlier than ``min_start``, or None."""
        start = anchor_pos
        while start > min_start and text[start - 1] in self.behind:
            start -= 1
        if (self.behind and start == anchor_pos) or not (
            match := self.ahead.match(text, anchor_pos)
        ):
            return None
        return match.span(1) if self.ahead.groups else (start, match.end())


def _make_keyword_parser(
    keywords: str, value: str, validator: Callable[[str], bool]
) -> _Parser:
    return _Parser(
        keywords.split("|"),
        re.compile(rf"(?<![a-z])(?:{keywords}){value}"),
        valid=validator,
    )


_PARSERS = {
    "email": _Parser(
        ["@"], re.compile(r"@[a-z0-9-]+(?:\.[a-z0-9-]+)+"), _EMAIL_LOCAL_CHARS
    ),
    "ip": _Parser(
        [f".{digit}" for digit in string.digits],
        re.compile(r"(?:\.[0-9]+){3}"),
        string.digits,
        _is_ipv4,
    ),
    "card": _Parser(
        string.digits, re.compile(r"[0-9](?:[ -]?[0-9])++"), valid=_is_card
    ),
    "phone": _Parser(
        ["+"],
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        valid=_make_digit_count_validator(10, 15),
    ),
    "run_on_card": _Parser(
        string.digits,
        re.compile(
            rf"(?<=[0-9][ -]){_CARD_PATTERN}(?![0-9])|(?<![0-9]){_CARD_PATTERN}(?=[ -][0-9])"
        ),
        valid=_is_card,
    ),
    "run_on_phone": _Parser(
        ["+"],
        re.compile(
            r"\+(?=(?:[ ().-]*+[0-9]){16})[0-9](?:[ ().-]{0,2}[0-9]){9,14}(?=\.? )"
        ),
    ),
    "spelled_email": _Parser(
        ["[at]", "(at)", " [at]", " (at)"],
        re.compile(
            rf" ?[\[(]at[\])] ?[a-z0-9-]+(?:{_OBFUSCATED_DOT_PATTERN}[a-z0-9-]+)+"
        ),
        _EMAIL_LOCAL_CHARS,
    ),
    "ipv6": _Parser(
        [":"], re.compile(r"(?:::?[0-9a-f]++){2,}+"), string.hexdigits, _is_ipv6
    ),
    "login": _Parser(["://"], re.compile(r"://([^\s/@]++)@")),
    "local_phone": _make_keyword_parser(
        "tel|telephone|phone|mobile|fax|sms",
        rf"{_LABEL_SUFFIX_PATTERN}(\(?[0-9][ ().0-9-]+[0-9])",
        _make_digit_count_validator(7, 15),
    ),
    "iban": _make_keyword_parser(
        "iban|account",
        rf"{_LABEL_SUFFIX_PATTERN}([a-z]{{2}}[0-9]{{2}}(?:[a-z0-9]{{11,30}}|{_IBAN_GROUPS_PATTERN}))\b",
        _is_iban,
    ),
    "account": _make_keyword_parser(
        "account|acct|passport|ssn",
        rf"{_LABEL_SUFFIX_PATTERN}([a-z]{{0,2}}[0-9](?:[ -]?[0-9])++)\b",
        _make_digit_count_validator(6, 20),
    ),
    "secret": _make_keyword_parser(
        "password|passwd|pwd|secret|token|apikey|api_key|api-key|access_key|secret_key",
        r"""["']? ?[:=] ?["']?([^\s"',;&]++)""",
        _is_secret,
    ),
}
PII_KINDS = tuple(_PARSERS)


@functools.cache
def _build_automaton(kinds: tuple[str, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for anchor in {anchor for kind in kinds for anchor in _PARSERS[kind].anchors}:
        automaton.add_word(
            anchor,
            (len(anchor), [kind for kind in kinds if anchor in _PARSERS[kind].anchors]),
        )
    automaton.make_automaton()
    return automaton


def scan(text: str | None, kinds: tuple[str, ...] = PII_KINDS) -> list[Span]:
    """Return the ``(kind, start, end)`` PII spans in a text, sorted by start and then by ``PII_KINDS`` order."""
    # Each non-ASCII character becomes a single question mark, so offsets still match the original text.
    ascii_text = (text or "").encode("ascii", "replace").lower().decode()
    consumed_until = dict.fromkeys(kinds, 0)
    spans = []
    for last_pos, (anchor_len, anchor_kinds) in _build_automaton(kinds).iter(
        ascii_text
    ):
        anchor_pos = last_pos - anchor_len + 1
        for kind in anchor_kinds:
            if anchor_pos >= consumed_until[kind] and (
                bounds := _PARSERS[kind].expand(
                    ascii_text, anchor_pos, consumed_until[kind]
                )
            ):
                start, consumed_until[kind] = bounds
                if _PARSERS[kind].valid(ascii_text[start : consumed_until[kind]]):
                    spans.append((kind, *bounds))
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0])))


def _redact_text(
    text: str | None, kinds: tuple[str, ...]
) -> tuple[str | None, list[Span]]:
    spans, parts, position = scan(text, kinds), [], 0
    for kind, start, end in spans:
        if start >= position:
            parts += [text[position:start], f"<{kind.upper()}>"]
        position = max(position, end)
    return "".join(parts) + text[position:] if spans else text, spans


def _validate_kinds(kinds: Sequence[str]) -> tuple[str, ...]:
    if not kinds or not set(kinds) <= set(PII_KINDS):
        raise ValueError(f"kinds must be some of {', '.join(PII_KINDS)}")
    return tuple(kind for kind in PII_KINDS if kind in kinds)


def find_personal_data(
    docs: DataFrame, kinds: Sequence[str] = PII_KINDS, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``personal_data`` column, an array of ``(kind, start, end)`` spans.

    Offsets are in code points, end exclusive. Spans of the same kind never overlap; spans of different kinds may.
    A null or empty text has no spans, and texts are never truncated. Rows are processed independently, so duplicate
    rows and nulls in other columns pass through. No shuffle is required.
    """
    scan_udf = make_batched_udf(
        docs.sparkSession,
        functools.partial(scan, kinds=_validate_kinds(kinds)),
        _SPANS_SCHEMA,
    )
    return docs.withColumn("personal_data", scan_udf(text_col))


def redact_personal_data(
    docs: DataFrame, kinds: Sequence[str] = PII_KINDS, text_col: str = "text"
) -> DataFrame:
    """Like :func:`find_personal_data`, but also replace each match with a placeholder such as ``<EMAIL>``.

    Overlapping spans are merged and labelled with the kind of the first span. A null text stays null.
    """
    return_schema = f"struct<`{text_col}`: string, personal_data: {_SPANS_SCHEMA}>"
    redact_udf = make_batched_udf(
        docs.sparkSession,
        functools.partial(_redact_text, kinds=_validate_kinds(kinds)),
        return_schema,
    )
    return with_struct_fields(docs, redact_udf(text_col))
