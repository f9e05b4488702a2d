"""Synthetic training examples for corpora without PII annotations. All names and numbers are randomly generated."""

import string
from collections.abc import Iterator
from random import Random

from tierhouse.llm.personal_data.candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    PII_TYPES,
    Span,
    iban_remainder,
    luhn_remainder,
)

AnnotatedText = tuple[str, list[Span]]

# Template placeholders: # is any digit, N a digit from 2 to 8, H a hex digit, O an octet (0-255) and W a word.
PII_TEMPLATES = {
    "email": (
        "W@W.com",
        "W.W##@W.W.org",
        "Wé@W.fr",
        "W@Wü.de",
        "W [at] W [dot] com",
        "W(at)W.net",
        "W at W dot com",
    ),
    "ip": (
        "O.O.O.O",
        "O[.]O[.]O[.]O",
        "2HHH:HHH:HHHH::HHHH",
        "fe80::HHH:HHHH",
        "2HHH" + ":HHHH" * 7,
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "#### ###### #####",
    ),
    "phone": (
        *(
            "(N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
            "+1 (###) N##-####",
            "1-N##-N##-####",
        ),
        *(
            "0## #### ####",
            "0N# #######",
            "0N##/######",
            "+N# ## #### ####",
            "0N ## ## ## ##",
            "+N# N ## ## ## ##",
        ),
    ),
    "ssn": ("N##-N#-###N", "N## N# ###N"),
    "iban": (
        "##################",
        "NWBK##############",
        "####################",
        "############",
    ),
}
# These formats look like ordinary numbers and count as PII only after a context keyword.
CONTEXT_DEPENDENT_TEMPLATES = {
    "phone": ("N##N######", "N##-####", "0N#########"),
    "ssn": ("N##N####N",),
}
NON_PII_TEMPLATES = (
    *(
        "#########",
        "##########",
        "1#########",
        "############",
        "16###########",
        "1##################",
        "978##########",
    ),
    *(
        "#.################",
        "##.##########",
        "20##-0N-1# 1#:N#:N#",
        "20##0N1#1#N#N#",
        "978-#-###-####-#",
        "N##-1###",
    ),
    *(
        "#.#.#.#.#.#.##",
        "N##.N##.N##.N##",
        "HH:HH:HH:HH:HH:HH",
        "HHHHHHHH-####-####-####-############",
        "1#:N#:N#",
    ),
    *(
        "19## 19## 20## 20##",
        "#### #### #### #### #### #### ####",
        "### ## #### ### #### ##",
        "AB##CD##EF####",
    ),
    *("###############", "################", "N###############", "##################"),
    *("W@#.##.#", "W at W.W", "W @ #.##", "W at #.##", "abc::def"),
)
# These formats look like PII but are negatives when they follow a non-PII keyword.
HARD_NEGATIVE_TEMPLATES = (
    "################",
    "####-####-####-####",
    "###-###-####",
    "###-##-####",
    "#.#.#.##",
    "0###-######",
)


def generate_synthetic_examples(count: int, seed: int = 0) -> Iterator[AnnotatedText]:
    """Yield filler text containing PII and non-PII lookalikes, sometimes adjacent, with optional context keywords."""
    rng = Random(seed)
    for _ in range(count):
        text, spans = "", []
        for _ in range(rng.randint(1, 3)):
            text += _fill_template("W " * rng.choice((0, 1, 3, 8, 12, 12)), rng)
            pii_type = rng.choice((*PII_TYPES, *[None] * len(PII_TYPES)))
            has_keyword = rng.random() < 0.5
            if has_keyword:
                text += rng.choice(
                    CONTEXT_KEYWORDS.get(pii_type, NON_PII_KEYWORDS)
                ) + rng.choice((" ", ": ", " is ", " no. ", " ("))
            value = (
                _generate_pii_value(pii_type, has_keyword, rng)
                if pii_type
                else _generate_non_pii_value(has_keyword, rng)
            )
            if pii_type:
                spans.append(Span(len(text), len(text) + len(value), pii_type))
            text += value + rng.choice((" ", " ", " ", ", ", ". ", ".\n", "! ", ") "))
        yield text + _fill_template("W " * rng.randint(0, 8), rng), spans


def _generate_non_pii_value(has_keyword: bool, rng: Random) -> str:
    return _fill_template(
        rng.choice(
            HARD_NEGATIVE_TEMPLATES
            if has_keyword and rng.random() < 0.4
            else NON_PII_TEMPLATES
        ),
        rng,
    )


def _generate_pii_value(pii_type: str, has_keyword: bool, rng: Random) -> str:
    templates = PII_TEMPLATES[pii_type] + (
        CONTEXT_DEPENDENT_TEMPLATES.get(pii_type, ()) if has_keyword else ()
    )
    value = _fill_template(rng.choice(templates), rng)
    if pii_type == "card":
        body = rng.choice("3445556") + value[1:-1]
        check_digit = -luhn_remainder("".join(filter(str.isdigit, body)) + "0") % 10
        # A mistyped card number is nearly as sensitive as a valid one, but only a context keyword
        # or digit grouping distinguishes it from any other long number.
        is_mistyped = (has_keyword or not value.isdigit()) and rng.random() < 0.3
        return body + (value[-1] if is_mistyped else str(check_digit))
    if pii_type == "iban":
        country = rng.choice(("BE", "DE", "ES", "GB"))
        account = f"{country}{98 - iban_remainder(f'{country}00{value}'):02d}{value}"
        return rng.choice(("", " ")).join(
            account[i : i + 4] for i in range(0, len(account), 4)
        )
    return value


def _fill_template(template: str, rng: Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: rng.choice("2345678"),
        "H": lambda: rng.choice("0123456789abcdef"),
        "O": lambda: str(rng.randrange(256)),
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8))),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
