"""Feature extraction for the boosted trees, based on a candidate span's format and surrounding context."""

from __future__ import annotations

import ipaddress
import re

from chargegrid.llm.pii.patterns import (
    CARD,
    EMAIL,
    IP,
    KINDS,
    PHONE,
    SECRET,
    Span,
    passes_luhn,
)

# Cue words that precede each kind of PII, in English, French, German and Spanish.
PII_CUES = {
    EMAIL: ("email", "mail", "contact", "write", "courriel", "kontakt", "correo"),
    IP: ("ip", "host", "client", "server", "address", "adresse", "servidor"),
    CARD: (
        "card",
        "visa",
        "mastercard",
        "amex",
        "payment",
        "carte",
        "kreditkarte",
        "tarjeta",
    ),
    PHONE: (
        *(
            "phone",
            "call",
            "tel",
            "mobile",
            "fax",
            "téléphone",
            "tél",
            "telefon",
            "teléfono",
            "móvil",
        ),
        *("handy", "portable"),
    ),
    SECRET: (
        "token",
        "secret",
        "key",
        "password",
        "bearer",
        "auth",
        "jeton",
        "passwort",
        "clave",
    ),
}
# Cue words that precede non-PII numbers.
NON_PII_CUES = (
    *(
        "order",
        "invoice",
        "isbn",
        "serial",
        "version",
        "build",
        "id",
        "ref",
        "tracking",
        "total",
        "price",
        "date",
    ),
    *("commande", "facture", "bestellung", "rechnung", "pedido", "factura"),
)

_CONTEXT_CHARACTERS, _CONTEXT_WORDS = 48, 4
_PUNCTUATION = " -.:/()+@"
_WORD = re.compile(r"[^\W\d_]+")
_NUMBER = re.compile("[0-9]+")
_CHAR_CLASS_RUN = re.compile("[0-9]+|[a-z]+|[A-Z]+")
_FORMAT_PATTERNS = [
    re.compile(pattern, re.IGNORECASE)
    for pattern in (
        r"(?:19|20)\d\d[-./][01]\d[-./][0-3]\d|[0-3]\d[-./][0-3]\d[-./](?:19|20)\d\d",
        r"^(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}$",
        r"^0\d([ .])\d\d(?:\1\d\d){3}$",
        r"^\d{4}([ .-])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})$",
        r"[\[({]at[\])}]",
        r" at ",
        r"^[0-9a-f-]+$",
        r"\Wdot\W",
        r"\W[a-z]{2,6}$",
        r"\W(?:com|org|net|edu|gov|info|io|fr|de|es|uk)$",
    )
]
# Issuer prefixes and lengths of Visa, Mastercard, American Express, Diners Club and Discover numbers.
_CARD_ISSUER_PATTERN = re.compile(
    r"4\d{15}|5[1-5]\d{14}|3[47]\d{13}|3[068]\d{12}|6(?:011|5\d\d)\d{12}"
)
_DOMAIN_CONTINUATION = re.compile(r"(?: ?[\[({]dot[\])}] ?|\.| dot )\w", re.IGNORECASE)


def extract_features(text: str, span: Span) -> list[float]:
    return [
        KINDS.index(span.kind),
        *_format_features(text[span.start : span.end], span.kind),
        *_context_features(text, span),
    ]


def _format_features(span_text: str, kind: str) -> list[float]:
    digit_groups = _NUMBER.findall(span_text)
    digits = "".join(digit_groups)
    group_sizes = [len(group) for group in digit_groups] or [0]
    punctuation_counts = [span_text.count(char) for char in _PUNCTUATION]
    return [
        *(
            len(span_text),
            len(digits),
            len(digit_groups),
            group_sizes[0],
            group_sizes[-1],
            min(group_sizes),
            max(group_sizes),
            int(digits[:1] or -1),
        ),
        *punctuation_counts,
        sum(map(bool, punctuation_counts)),
        span_text.count("(") == span_text.count(")"),
        kind == CARD and passes_luhn(digits),
        kind == CARD and bool(_CARD_ISSUER_PATTERN.fullmatch(digits)),
        kind == IP and _is_ip_address(span_text),
        len(_CHAR_CLASS_RUN.findall(span_text)) / len(span_text),
        sum(map(str.isupper, span_text)) / len(span_text),
        *(bool(pattern.search(span_text)) for pattern in _FORMAT_PATTERNS),
    ]


def _context_features(text: str, span: Span) -> list[float]:
    before = text[max(0, span.start - _CONTEXT_CHARACTERS) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARACTERS]
    preceding_words = _WORD.findall(before.lower())[::-1][:_CONTEXT_WORDS]
    cue_distances = (
        next(
            (distance for distance, word in enumerate(preceding_words) if word in cues),
            _CONTEXT_WORDS,
        )
        for cues in (PII_CUES[span.kind], NON_PII_CUES)
    )
    adjacent_chars = (before[-2:-1], before[-1:], after[:1], after[1:2])
    return [
        *cue_distances,
        *map(_classify_char, adjacent_chars),
        bool(_DOMAIN_CONTINUATION.match(after)),
    ]


def _classify_char(character: str) -> int:
    """Encode an adjacent character from 0 to 4. Higher values suggest the candidate is part of a longer token."""
    if not character or character.isspace():
        return 0
    return (
        4
        if character.isdigit()
        else 3 if character in "-+/=_#@" else 2 if character.isalpha() else 1
    )


def _is_ip_address(span_text: str) -> bool:
    try:
        ipaddress.ip_address(span_text)
    except ValueError:
        return False
    return True
