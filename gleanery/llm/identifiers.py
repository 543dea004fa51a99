"""Detect identifiers in a single text.

Identifiers are found by format validation, by a heuristic candidate pattern, or by matching known values and contexts.
"""

import itertools
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick

from gleanery.llm.spans import merge_ranges

# Shorter tokens are not candidates on their own, but can still match a seed value or a trusted context.
MIN_DISTINCTIVE_LENGTH = 6
CONTEXT_CHARS = 48
# The number of tokens (before, after) an identifier in each lexical pattern.
PATTERN_SHAPES = ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2))


class Span(NamedTuple):
    """An identifier's kind (None if unknown) and its range in code points."""

    kind: str | None
    start: int
    end: int


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in value.split(".")]
    return len(octets) == 4 and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_terms = (
        sum(divmod(int(digit) << (position % 2), 10))
        for position, digit in enumerate(digits)
    )
    return 16 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


# The regex and validator for each kind. The first two regexes also match a bare prefix, which fails validation, so
# that a long run of letters or digits is consumed once instead of being retried from every character.
VALIDATED_KINDS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda value: "@" in value,
    ),
    "ip": (re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
}

_CANDIDATE = re.compile(
    r"(?<![\w.%+@/-])(?:[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){5,31}(?![\w@])|(?=[\w.%+/-]*?[0-9@])[\w.%+@/-]*\w)"
)
_TOKEN = re.compile(r"\w+|\S")
# Matches the value in a context's slot: a run of capitalised words, or one token. The second regex is for reversed text.
_SLOT = re.compile(r"\s*+((?:[A-Z][^\W\d]*+ )+[A-Z][^\W\d]*+|[\w.%+@/-]*\w)")
_SLOT_BACKWARDS = re.compile(r"\s*+(\w[\w.%+@/-]*+)")


def validated_spans(text: str) -> list[Span]:
    """Return the leftmost matches that pass validation, ordered by kind and then start. Different kinds may overlap."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in VALIDATED_KINDS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def candidate_spans(text: str, validated: list[Span]) -> list[Span]:
    """Find numbers (with or without separators) and tokens containing a digit or ``@`` outside the validated spans."""
    boundaries = [
        0,
        *itertools.chain.from_iterable(merge_ranges(span[1:] for span in validated)),
        len(text),
    ]
    matches = (
        match
        for start, end in zip(boundaries[::2], boundaries[1::2])
        for match in _CANDIDATE.finditer(text, start, end)
    )
    return [
        Span(None, *match.span())
        for match in matches
        if len(match[0]) >= MIN_DISTINCTIVE_LENGTH
    ]


def lexical_patterns(text: str, span: Span) -> list[str]:
    """Return a span's shape, such as ``{+0 (000) 000-0000}``, and its contexts, such as ``call me on {}``."""
    shape = re.sub("[0-9]", "0", re.sub(r"[^\W\d_]+", "a", text[span.start : span.end]))
    before, after = (
        _TOKEN.findall(re.sub("[0-9]+", "0", context.lower()))
        for context in (
            text[max(0, span.start - CONTEXT_CHARS) : span.start],
            text[span.end : span.end + CONTEXT_CHARS],
        )
    )
    return [f"{{{shape}}}"] + [
        " ".join([*before[len(before) - n_before :], "{}", *after[:n_after]])
        for n_before, n_after in PATTERN_SHAPES
        if n_before <= len(before) and n_after <= len(after)
    ]


def _is_inside_word(text: str, position: int) -> bool:
    return 0 < position < len(text) and text[position - 1 : position + 1].isalnum()


class LexiconMatcher:
    """Finds known values of any format, and the slot values of known contexts, in a single Aho-Corasick pass."""

    def __init__(self, values: Iterable[str], contexts: Iterable[str]) -> None:
        self._contexts = set(contexts)
        self._automaton = ahocorasick.Automaton()
        roles = defaultdict(set)
        for value in values:
            roles[value.replace("İ".lower(), "i")].add("value")
        for before, _, after in (context.partition("{}") for context in self._contexts):
            # 0 is a placeholder for any number, so the keyword can only extend from the slot to the nearest digit.
            adjacent_token = (
                re.search(r"0?[^0 ]*(?= \Z)", before)[0]
                if before
                else re.match(" ([^0 ]*0?)", after)[1]
            )
            for digit in "0123456789":
                roles[adjacent_token.replace("0", digit)].add(
                    "before" if before else "after"
                )
        for keyword, keyword_roles in roles.items():
            self._automaton.add_word(keyword, (len(keyword), keyword_roles))
        self._automaton.make_automaton()

    def spans(self, text: str) -> Iterator[Span]:
        """Yield matching spans with no kind. Matching is case-insensitive and respects word boundaries."""
        reversed_text = text[::-1]
        # U+0130 is the only character whose lowercase form would change the text's length.
        for last_index, (length, roles) in self._automaton.iter(
            text.replace("İ", "I").lower()
        ):
            start = last_index + 1 - length
            end = last_index + 1
            starts_at_boundary, ends_at_boundary, slots = (
                not _is_inside_word(text, start),
                not _is_inside_word(text, end),
                [],
            )
            if "value" in roles and starts_at_boundary and ends_at_boundary:
                yield Span(None, start, end)
            if (
                "before" in roles
                and ends_at_boundary
                and (slot_match := _SLOT.match(text, end))
            ):
                slots.append(Span(None, *slot_match.span(1)))
            if (
                "after" in roles
                and starts_at_boundary
                and (
                    slot_match := _SLOT_BACKWARDS.match(
                        reversed_text, len(text) - start
                    )
                )
            ):
                slots.append(
                    Span(
                        None,
                        len(text) - slot_match.end(1),
                        len(text) - slot_match.start(1),
                    )
                )
            yield from (
                slot
                for slot in slots
                if not self._contexts.isdisjoint(lexical_patterns(text, slot))
            )
