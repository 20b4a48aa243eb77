"""Synthetic annotated sentences for training a detector when no labelled data is available.

Each mixes fake PII in many formats with hard negatives that must not be redacted, with and without cue words.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping, Sequence
from random import Random

from chargegrid.llm.pii.features import PII_CUES, NON_PII_CUES
from chargegrid.llm.pii.patterns import (
    CARD,
    EMAIL,
    IP,
    PHONE,
    SECRET,
    Span,
    extract_digits,
    passes_luhn,
)

# Template placeholders: # is a digit, N a digit from 2 to 9, H a hexadecimal digit, O an octet (0-255), R any letter or
# digit, W a word and T a top-level domain.
_PII_TEMPLATES = {
    EMAIL: (
        *(
            "W@W.T",
            "W.##@W#.W.T",
            "WéW.W@W.T",
            "W@WüW.T",
            "W @ W.T",
            "W.W [at] W.T",
            "W [at] W [dot] T",
        ),
        *(
            "W(at)W(dot)T",
            "W.W(at)W.W.T",
            "W {at} W {dot} W {dot} T",
            "W at W dot T",
            "W dot W at W dot W dot T",
        ),
        *("W.## [at] W# [dot] W [dot] T", "W.## at W# dot W dot T"),
    ),
    IP: (
        "O.O.O.O",
        "O.O.O.O",
        "2HHH" + ":HHHH" * 7,
        "2HHH:HHH:HH::HHHH:H",
        "fe80::HHHH:HHH",
        "2HHH:HHH::#",
    ),
    CARD: (
        *(
            "4###############",
            "4###############",
            "4### #### #### ####",
            "51##-####-####-####",
            "53##############",
        ),
        *(
            "4###.####.####.####",
            "37## ###### #####",
            "34#############",
            "36## ###### ####",
            "6011 #### #### ####",
        ),
    ),
    PHONE: (
        *(
            "+1 (N##) N##-####",
            "+1 (N##) N##-####",
            "(N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
            "1-N##-N##-####",
        ),
        *(
            "0N ## ## ## ##",
            "0N.##.##.##.##",
            "+33 N ## ## ## ##",
            "0N# ########",
            "0N##/#######",
            "+49 (0)N# #######",
        ),
        *(
            "+34 6## ### ###",
            "(+34) 9## ## ## ##",
            "0N# #### ####",
            "+44 N# #### ####",
            "+N##########",
        ),
        *("01## #### ####", "0N### ######", "0N## ### ###", "+N# N#### #####"),
    ),
    SECRET: (
        "R" * 19 + "#",
        "#" + "R" * 31,
        "R" * 39 + "#",
        "R" * 64,
        "W_#" + "R" * 35,
        "W-#" + "R" * 23,
    ),
}
# Templates that count as PII only after a cue word.
_CUED_PII_TEMPLATES = {
    PHONE: (
        "N#### #####",
        "N#########",
        "N## ### ####",
        "N## ### ###",
        "1## #### ####",
    ),
    SECRET: ("H" * 32, "H" * 40),
}
_HARD_NEGATIVE_TEMPLATES = (
    *(
        "20##-0N-1#",
        "20##-0N-2# 1#:3#:2#",
        "1#.0N.20## 1#.3#",
        "0N/1#/19## - 0N/2#/20##",
        "19## 19## 20##",
    ),
    *("19##-20##", "#.#.#", "#.##.####.###"),
    *("N##.N##.N##.N##,##", "N ### ### ###", "##.#########", "-#.######, ##.######"),
    *(
        "978-#-###-#####-#",
        "978##########",
        "1#########",
        "1############",
        "N###########",
        "N##############",
    ),
    *(
        "N###############",
        "N#################",
        "####-####-####",
        "N###-####-####-####",
        "N##-#######-#######",
    ),
    *(
        "## ## ## ## ## ## ##",
        "# # ## ## ### ### ####",
        "### ### ### ###",
        "#####-####",
        "W_##########",
    ),
    *(
        "HHHHHHHH-HHHH-4HHH-HHHH-############",
        "HHHHa##########bHHHHHHH",
        "W=##########cHHHHHHH",
        "Wd##############",
    ),
    *("HH:HH:HH:HH:HH:HH", "1#:3#:4#", "#:#:#", "https://W.T/W/##########"),
    *("W at W.T", "W at W.W", "W@#.#.#", "# @ #.##"),
    *(
        "H" * 32,
        "H" * 40,
        "H" * 64,
        "W-W-W-20##",
        "W_W_v#_W",
        "WBuilderFactory#",
        "IMG_20######_######",
    ),
)
# Separators between a cue word and its value.
_CUE_SEPARATORS = (" ", ": ", " is ", " me on ", ' = "')
_TOP_LEVEL_DOMAINS = (
    "com",
    "com",
    "org",
    "net",
    "edu",
    "fr",
    "de",
    "es",
    "io",
    "nl",
    "ch",
)


def generate_synthetic_examples(
    count: int,
    seed: int = 0,
    pii_templates: Mapping[str, Sequence[str]] | None = None,
    negative_templates: Sequence[str] = (),
) -> Iterator[tuple[str, list[Span]]]:
    """Yield texts with their PII spans. Pass custom templates to measure how well a model generalises."""
    rng = Random(seed)
    cued_templates = {} if pii_templates else _CUED_PII_TEMPLATES
    pii_templates = pii_templates or _PII_TEMPLATES
    negative_templates = negative_templates or _HARD_NEGATIVE_TEMPLATES
    for _ in range(count):
        text, spans = "", []
        for _ in range(rng.randint(1, 3)):
            kind = rng.choice(list(pii_templates)) if rng.random() < 0.5 else None
            text += "".join(
                f"{_random_word(rng)} " for _ in range(rng.choice((0, 0, 1, 3, 6)))
            )
            templates = pii_templates[kind] if kind else negative_templates
            if rng.random() < 0.35:
                text += rng.choice(PII_CUES.get(kind, NON_PII_CUES)) + rng.choice(
                    _CUE_SEPARATORS
                )
                templates = [*templates, *cued_templates.get(kind, ())]
            value = _fill_template(rng.choice(templates), rng)
            if kind == CARD:
                value = next(
                    card_number
                    for check_digit in string.digits
                    if passes_luhn(
                        extract_digits(card_number := value[:-1] + check_digit)
                    )
                )
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += (
                value
                + '"' * text.endswith('"')
                + rng.choice((" ", " ", " ", ", ", ". ", "\n"))
            )
        yield text + (_random_word(rng) if rng.random() < 0.8 else ""), spans


def _random_word(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))


def _fill_template(template: str, rng: Random) -> str:
    choices = {
        "#": string.digits,
        "N": "23456789",
        "H": "0123456789abcdef",
        "O": range(256),
        "T": _TOP_LEVEL_DOMAINS,
    }
    choices["R"] = string.ascii_letters + string.digits
    return "".join(
        _random_word(rng) if char == "W" else str(rng.choice(choices.get(char, char)))
        for char in template
    )
