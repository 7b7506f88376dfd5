"""Rule-based PII detection using regex patterns and validation checks."""

import re

Span = tuple[str, int, int]

PATTERN_KINDS = ("email", "ip", "card", "phone")

# The optional domain and the lookbehind do not affect the results. They stop the regex engine from retrying
# at every character of a long run that has already failed to match.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost, non-overlapping matches that pass validation, ordered by kind and then start."""
    matches = (
        [("email", match) for match in EMAIL.finditer(text) if match[1]]
        if "@" in text
        else []
    )
    if DIGIT.search(text):
        matches += [
            ("ip", match)
            for match in IP.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ]
        matches += [
            ("card", match)
            for match in CARD.finditer(text)
            if _is_card(DIGIT.findall(match[0]))
        ]
        matches += [
            ("phone", match)
            for match in PHONE.finditer(text)
            if 8 <= len(DIGIT.findall(match[0])) <= 15
        ]
    return [(kind, *match.span()) for kind, match in matches]


def _is_octet(digits: str) -> bool:
    return not digits[:-3].strip("0") and int(digits[-3:]) <= 255


def _is_card(digits: list[str]) -> bool:
    luhn_terms = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return (
        16 <= len(digits) <= 19
        and sum(sum(divmod(value, 10)) for value in luhn_terms) % 10 == 0
    )
