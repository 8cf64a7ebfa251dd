"""PII candidate generation and feature extraction for the boosted-tree classifier.

The patterns use possessive quantifiers and lookbehinds to run in linear time without stack growth on any input.
"""

from typing import NamedTuple

from lakesift.functions.sql import let, literal, matches
from lakesift.llm.spans import find_matches_with_offsets

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "birthdate")
CONTEXT_CHARS = 40

# Cheap checks on the whole text. Each matcher names a prefilter, which must pass for every text its pattern matches.
PREFILTERS = {
    "has_digit": r"[0-9]",
    "has_at": r"@",
    "has_spelled_at": r"[@\[({<]| (?:dot|DOT) ",
    "has_colon": r":",
}

_DIGITS = "regexp_replace(found.value, '[^0-9]+', '')"
_LUHN_DOUBLED_DIGIT = (
    "IF(i % 2 = 0, digit, translate(digit, '0123456789', '0246813579'))"
)
_LUHN_WEIGHTED_DIGITS = f"transform(split(reverse({_DIGITS}), ''), (digit, i) -> int({_LUHN_DOUBLED_DIGIT}))"
_LUHN_CHECK = (
    f"aggregate({_LUHN_WEIGHTED_DIGITS}, 0, (total, digit) -> total + digit) % 10 = 0"
)

_AT = r"(?: ?[\[({<] ?(?:at|AT|@) ?[\])}>] ?| (?:at|AT) | ?@ ?)"
_DOT = r"(?: ?[\[({<] ?(?:dot|DOT|\.) ?[\])}>] ?| (?:dot|DOT) |\.)"
_MONTH = r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}+\.?"
_DATE_START = rf"(?:[0-9]{{1,4}}+[./-][0-9]{{1,2}}+[./-]|[0-9]{{1,2}}+ {_MONTH} |{_MONTH} [0-9]{{1,2}}+,? )"


class PatternMatcher(NamedTuple):
    """Finds regex matches that satisfy a SQL ``condition`` on ``found``. ``sign`` names the prefilter to apply."""

    kind: str
    sign: str
    pattern: str
    condition: str = "true"

    def spans(self, text: str) -> str:
        hits = f"filter({find_matches_with_offsets(text, self.pattern, CONTEXT_CHARS)}, found -> {self.condition})"
        span = f"struct('{self.kind}' AS kind, found.start, found.end, found.value, found.before, found.after)"
        return f"IF({self.sign}, transform({hits}, found -> {span}), array())"


# Strict formats that count as PII regardless of context.
RULE_MATCHERS = (
    PatternMatcher(
        "email",
        "has_at",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    PatternMatcher(
        "ip",
        "has_digit",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(found.value, '[.]'), part -> double(part) <= 255)",
    ),
    PatternMatcher(
        "card",
        "has_digit",
        r"[0-9](?:[ -]?[0-9])++",
        f"IF(length({_DIGITS}) IN (16, 17, 18, 19), {_LUHN_CHECK}, false)",
    ),
    PatternMatcher(
        "phone",
        "has_digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"length({_DIGITS}) >= 8 AND length({_DIGITS}) <= 15",
    ),
)

# High-recall patterns, which overlap each other and produce many false positives.
CANDIDATE_MATCHERS = (
    PatternMatcher(
        "email",
        "has_spelled_at",
        rf"(?<![\p{{L}}0-9._%+-])[\p{{L}}0-9._%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++",
    ),
    PatternMatcher(
        "ip",
        "has_colon",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}+[0-9A-Fa-f]{1,4}+(?!\w)",
    ),
    PatternMatcher(
        "ip",
        "has_digit",
        r"(?<![0-9])[0-9]{1,3}+(?:(?:\[\.\]|\(\.\)|\.)[0-9]{1,3}+){3}(?![0-9])",
    ),
    PatternMatcher(
        "card",
        "has_digit",
        r"(?<![0-9])(?:[0-9]{4}(?:[ .-][0-9]{4,6}+){2,3}+|[0-9]{13,19}+)(?![0-9])",
    ),
    PatternMatcher(
        "phone",
        "has_digit",
        r"(?<![0-9])[+(]?[0-9](?:[ ()./-]{0,2}+[0-9]){6,15}(?![0-9])",
    ),
    PatternMatcher(
        "ssn", "has_digit", r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"
    ),
    PatternMatcher(
        "iban",
        "has_digit",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3}+)?",
    ),
    PatternMatcher(
        "birthdate", "has_digit", rf"(?<![0-9]){_DATE_START}[0-9]{{2,4}}+(?![0-9])"
    ),
)

# Context keywords for each PII kind and for non-PII numbers, in English, German, French and Spanish.
_CONTEXT_KEYWORDS = {
    "email": "mail|contact|write|reach|kontakt|courriel|correo",
    "ip": r"ip(?:v[46])?\b|host|server|client|address|login|logged|connect",
    "card": "card|visa|amex|master|credit|debit|paid|pay|karte|kredit|carte|tarjeta",
    "phone": r"phone|tel(?:\b|[eé])|call|mobil|cell|fax|dial|whatsapp|reach|handy|téléphone|appel|llam|móvil",
    "ssn": "ssn|social|taxpayer|insurance|national id",
    "iban": "iban|account|bank|transfer|wire|konto|compte|cuenta",
    "birthdate": r"born|birth|dob\b|geb(?:oren|urt)|née? le|naissance|naci",
}
_NON_PII_KEYWORDS = (
    r"order|invoice|isbn|version|release|serial|tracking|ticket|build|sku|part\b|item|model|ref|total|price|page|"
    r"published|updated|meeting|time|population|score|rechnung|bestell|facture|commande|pedido"
)


def candidate_features(candidate: str) -> str:
    """Build SQL for a candidate's array of format and context features. No feature is null."""

    def count_matches(pattern: str) -> str:
        return f"regexp_count(found.value, {literal(pattern)})"

    def keyword_distance(keywords: str) -> str:
        suffix = f"regexp_extract(found.before, {literal(rf'(?isU)^.*\b((?:{keywords}).*)')}, 1)"
        return let(
            "since", f"length({suffix})", f"IF(since = 0, {2 * CONTEXT_CHARS}, since)"
        )

    kind_distance = f"CASE found.kind {' '.join(f"WHEN '{kind}' THEN {keyword_distance(keywords)}" for kind, keywords in _CONTEXT_KEYWORDS.items())} END"
    features = [
        *(f"found.kind = '{kind}'" for kind in PII_KINDS),
        "length(found.value)",
        *map(
            count_matches,
            (
                "[0-9]",
                "[0-9]+",
                "[A-Za-z]",
                " ",
                "[.]",
                "-",
                "/",
                ":",
                r"[\[({<]",
                "@|(?i:dot)",
            ),
        ),
        "ascii(found.value)",
        "length(regexp_extract(found.value, '[0-9]+', 0))",
        "length(regexp_extract(reverse(found.value), '^[0-9]+', 0))",
        f"IF(found.kind = 'card', {_LUHN_CHECK}, false)",
        matches("found.before", r"[\w#$€£/.=-]\z"),
        matches("found.after", r"^(?:[\w%]|[.,:/-][0-9])"),
        "own_cue",
        "harmless_cue",
        "own_cue - harmless_cue",
    ]
    feature_array = f"array({', '.join(f'double({feature})' for feature in features)})"
    return let(
        "found",
        candidate,
        let(
            "own_cue",
            kind_distance,
            let("harmless_cue", keyword_distance(_NON_PII_KEYWORDS), feature_array),
        ),
    )
