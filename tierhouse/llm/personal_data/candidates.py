"""Find definite and candidate PII spans in a text, and extract the features used to score candidates.

Offsets are in code points, and end offsets are exclusive. Every regular expression here runs in linear time.
"""

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

PII_TYPES = ("email", "ip", "card", "phone", "ssn", "iban")
CONTEXT_CHARS = 48


class Span(NamedTuple):
    start: int
    end: int
    kind: str


# A text that does not match this RE2 pattern contains no spans of any PII type.
PREFILTER_PATTERN = (
    r"(?i)[0-9@]|:[a-f]*:|[\[({]at[\])}]| at \S+(?:\.\S| ?[\[({]dot| dot )"
)

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NEXT_EMAIL = re.compile(rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL.pattern}")
_STRICT_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_AT = r"(?: ?@ ?| ?[\[({]at[\])}] ?| at )"
_DOT = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"
_LOOSE_PATTERNS = (
    (
        "email",
        rf"(?<![.%+-])(?i:[\w.%+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,4}})",
    ),
    ("ip", r"[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}"),
    ("ip", r"(?<!:)[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}"),
    ("card", r"[0-9]{12,19}"),
    ("card", r"[0-9]{4}(?:[ .\n-]{1,3}[0-9]{4}){3}"),
    ("card", r"[0-9]{4}[ .-][0-9]{6}[ .-][0-9]{4,5}"),
    ("phone", r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ ./-])[0-9]{3}[ .-][0-9]{4}"),
    ("phone", r"(?:\+[0-9]{2} |0)[0-9]{1,4}[ /-][0-9]{3,4}[ -]?[0-9]{3,4}"),
    ("phone", r"(?:\+[0-9]{2} |0)[0-9](?:[ .-][0-9]{2}){4}"),
    ("phone", r"[0-9]{3}-[0-9]{4}|[0-9]{9,11}"),
    ("ssn", r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}"),
    ("iban", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?"),
)
# The lookahead is zero-width, so a single pattern can also find overlapping matches.
CANDIDATE_PATTERNS = tuple(
    (kind, re.compile(rf"(?<!\w)(?=({pattern})(?!\w))"))
    for kind, pattern in _LOOSE_PATTERNS
)

# Context keywords that indicate each PII type, followed by those that indicate a non-PII number or name.
CONTEXT_KEYWORDS = {
    "email": ("contact", "correo", "courriel", "email", "mail", "reach", "write to"),
    "ip": ("address", "client", "host", "ip", "login from", "server"),
    "card": (
        "amex",
        "card",
        "carte",
        "credit",
        "kreditkarte",
        "mastercard",
        "tarjeta",
        "visa",
    ),
    "phone": (
        "call",
        "cell",
        "fax",
        "mobile",
        "phone",
        "tel",
        "telefon",
        "teléfono",
        "téléphone",
    ),
    "ssn": ("social security", "ssn", "taxpayer"),
    "iban": ("account", "bank", "iban", "konto", "transfer"),
}
NON_PII_KEYWORDS = (
    "build",
    "id",
    "invoice",
    "isbn",
    "order",
    "part",
    "serial",
    "sku",
    "timestamp",
    "tracking",
    "version",
)
_KEYWORD_PATTERNS = {
    kind: re.compile(rf"\b(?:{'|'.join(words)})\b")
    for kind, words in (CONTEXT_KEYWORDS | {"harmless": NON_PII_KEYWORDS}).items()
}
_DIGIT_RUNS = re.compile("[0-9]+")


def find_strict_spans(text: str) -> list[Span]:
    """Return the leftmost, non-overlapping matches of each strict rule that pass validation for its PII type."""
    spans = [Span(*match.span(), "email") for match in _find_emails(text)]
    for kind, pattern in _STRICT_PATTERNS.items():
        spans += [
            Span(*match.span(), kind)
            for match in pattern.finditer(text)
            if is_valid(kind, match[0])
        ]
    return spans


def generate_candidates(text: str) -> Iterator[tuple[Span, int]]:
    """Yield each candidate span with the index of the pattern that matched it."""
    for pattern_index, (kind, pattern) in enumerate(CANDIDATE_PATTERNS):
        for match in pattern.finditer(text):
            yield Span(*match.span(1), kind), pattern_index


def features(text: str, span: Span, pattern_index: int) -> list[float]:
    """Extract format and context features for a candidate span."""
    value = text[span.start : span.end]
    after = text[span.end : span.end + CONTEXT_CHARS]
    before = text[max(0, span.start - CONTEXT_CHARS) : span.start]
    runs = _DIGIT_RUNS.findall(value) or [""]
    pii_pattern = _KEYWORD_PATTERNS[span.kind]
    non_pii_pattern = _KEYWORD_PATTERNS["harmless"]
    return [
        pattern_index,
        is_valid(span.kind, value),
        len(value),
        sum(map(str.isalpha, value)),
        *(
            len(runs),
            len(runs[0]),
            len(runs[-1]),
            sum(map(len, runs)),
            len(set("".join(runs))),
        ),
        int(runs[0][:1] or -1),
        *map(value.count, " .-:(+@["),
        "dot" in value.lower(),
        *map(_character_class, (before[-1:], before[-2:-1], after[:1], after[1:2])),
        *(len(_DIGIT_RUNS.findall(context)) for context in (before, after)),
        *(
            _keyword_distance(pattern, before.lower())
            for pattern in (pii_pattern, non_pii_pattern)
        ),
    ]


def is_valid(kind: str, value: str) -> bool:
    """Check whether a value passes the range, length or checksum validation for its PII type."""
    runs = _DIGIT_RUNS.findall(value)
    digits = "".join(runs)
    match kind:
        case "ip" if ":" in value:
            return _is_ipv6(value)
        case "ip":
            return all(
                len(run.lstrip("0")) <= 3 and int(run[-3:]) <= 255 for run in runs
            )
        case "card":
            return 12 <= len(digits) <= 19 and luhn_remainder(digits) == 0
        case "phone":
            return 9 <= len(digits) <= 15
        case "ssn":
            return (
                "000" < digits[:3] < "900"
                and digits[:3] != "666"
                and digits[3:5] != "00"
                and digits[5:] != "0000"
            )
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
    return value[-2:].isalpha()


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield email matches, trying only the end of the previous match and the start of each run of local-part characters."""
    position = 0 if "@" in text else len(text)
    while match := _EMAIL.match(text, position) or _NEXT_EMAIL.search(text, position):
        yield match
        position = match.end()


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _character_class(character: str) -> int:
    checks = (
        character.isspace() or not character,
        character.isalpha(),
        character.isdigit(),
        character in ".-/:",
        True,
    )
    return checks.index(True)


def _keyword_distance(pattern: re.Pattern, before: str) -> int:
    return min(
        (len(before) - match.end() for match in pattern.finditer(before)),
        default=CONTEXT_CHARS,
    )
