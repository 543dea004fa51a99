"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import itertools
import math
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.execution import create_local_dataframe
from gleanery.llm.identifiers import candidate_spans, validated_spans
from gleanery.llm.personal_data import (
    BootstrapSettings,
    bootstrap_lexicon,
    find_personal_data,
    redact_personal_data,
)
from gleanery.llm.queries import personal_data_spans
from tests.llm.corpora import collect_by_doc_id, documents, make_doc_rows, generate_text
from tests.support import assert_same_rows, collect_rows, stored_rows, collect_column

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a_@.- +(1é",
    "b.c",
    "0.",
    "255.",
    "256",
    "0007.",
    "4111",
    "1111 ",
    "0000",
]


def is_valid(kind, value):
    digits = [int(char) for char in value if char.isdigit()]
    luhn_sum = sum(digits[-1::-2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    return {
        "email": True,
        "card": 16 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 8 <= len(digits) <= 15,
    }[kind]


def find_reference_spans(text):
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def collect_detected_pii(df):
    spans = (
        (row["text"], span)
        for row in collect_rows(df)
        for span in row["spans"]
        if not span["is_validated"]
    )
    return {text[span["start"] : span["end"]]: span["kind"] for text, span in spans}


@settings(max_examples=1500, database=None, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    assert validated_spans(text) == find_reference_spans(text)


def test_scans_long_character_runs_in_linear_time():
    for text in (
        *(fragment * 400_000 + " @" for fragment in ("a", "1", "1-", "-")),
        "0" * 9000 + ".1.1.1000",
    ):
        assert validated_spans(text) == [] and len(list(candidate_spans(text, []))) <= 1


def test_bootstrap_iteratively_learns_identifiers_and_patterns(spark):
    local_numbers = [f"030-555-01{n:02}" for n in range(30)]
    texts = [f"Call me on +1 202 555 0{n:03} {generate_text(n, 3)}" for n in range(200)]
    texts += [
        f"call me on {number} {generate_text(number, 3)}" for number in local_numbers
    ]
    texts += [
        f"{generate_text(number, 3)} Fax: {number}"
        for number in [*local_numbers, "089-555-7777"]
    ]
    texts += ["elsewhere 089-555-7777 again", "order 123456789 was shipped in 2024"]
    docs = documents(spark, make_doc_rows(texts))
    assert collect_detected_pii(
        find_personal_data(docs, settings=BootstrapSettings(max_iterations=1))
    ) == dict.fromkeys(local_numbers, "phone")
    assert collect_detected_pii(find_personal_data(docs)) == dict.fromkeys(
        [*local_numbers, "089-555-7777"], "phone"
    )


def test_shape_pattern_detects_phone_number_adjacent_to_ip_address(spark):
    texts = [
        f"{generate_text(n, 3)} +1 (202) 555-01{n:02} {generate_text(-n, 3)}"
        for n in range(20)
    ]
    texts.append("+1 (202) 555-0199 10.20.30.40")
    assert collect_detected_pii(
        find_personal_data(documents(spark, make_doc_rows(texts)))
    ) == {"+1 (202) 555-0199": "phone"}


def test_bootstrap_does_not_learn_from_duplicates_or_ambiguous_contexts(spark):
    texts = ["write to ann@example.com"] * 50 + ["write to room-1234"]
    texts += [f"see 10.0.0.{n}" for n in range(10)] + [
        f"see figure-{n}" for n in range(10)
    ]
    assert (
        collect_detected_pii(find_personal_data(documents(spark, make_doc_rows(texts))))
        == {}
    )


def test_learns_new_pii_kind_from_custom_seeds(spark):
    docs = documents(spark, make_doc_rows(f"Staff no. EMP-{n:04}." for n in range(12)))
    seed_rows = [{"value": f"EMP-{n:04}", "kind": "staff"} for n in range(11)]
    seeds_df = create_local_dataframe(spark, seed_rows, "value string, kind string")
    assert set(
        collect_column(redact_personal_data(docs, seeds_df), "text", "doc_id")
    ) == {"Staff no. [STAFF]."}


def test_redacts_seeds_of_any_format_and_unseen_values_in_trusted_contexts(spark):
    names = [
        f"{first} {last}"
        for first in ("Ada", "Bo", "Cyd", "Dee")
        for last in ("Quill", "Rook", "Stave")
    ]
    token = "t0k" * 48 + "n"
    texts = [f"Signed by {name}, and {name} left" for name in names] + [
        "Signed by Eve Unseen",
        "signed by 007",
    ]
    texts += [f"and {generate_text(n, 1, 'cc')} left" for n in range(30)] + [
        f"BO ROOK has {token}",
        "Rambo Rookie",
    ]
    seed_rows = [{"value": name, "kind": "name"} for name in names] + [
        {"value": token, "kind": "secret"}
    ]
    seeds_df = create_local_dataframe(spark, seed_rows, "value string, kind string")
    redacted_df = redact_personal_data(documents(spark, make_doc_rows(texts)), seeds_df)
    expected = ["Signed by [NAME], and [NAME] left"] * 12 + [
        "Signed by [NAME]",
        "signed by [NAME]",
        *texts[14:-2],
    ]
    assert collect_column(redacted_df, "text", "doc_id") == [
        *expected,
        "[NAME] has [SECRET]",
        "Rambo Rookie",
    ]


def test_bootstrap_scores_match_python_reference(spark):
    rng = random.Random(4)
    edges = {
        (f"p{value // 9 + rng.randrange(2)}", f"v{value}")
        for value in range(90)
        for _ in range(3)
    }
    lexicon = {
        f"v{value}": (1.0, "ab"[value // 50])
        for value in range(90)
        if rng.random() < 0.85
    }
    rows = [
        {"value": value, "kind": lexicon.get(value, [None])[-1], "patterns": [pattern]}
        for pattern, value in edges
    ]
    instances_df = bootstrap_lexicon(
        create_local_dataframe(
            spark, rows, "value string, kind string, patterns array<string>"
        )
    ).instances

    seed_count = len(lexicon)
    for _ in range(BootstrapSettings().max_iterations):
        prev_lexicon = dict(lexicon)
        for pattern, kind in itertools.product(dict(edges), "ab"):
            values = [value for edge_pattern, value in edges if edge_pattern == pattern]
            hits = sum(
                prev_lexicon[value][0]
                for value in values
                if prev_lexicon.get(value, [None])[-1] == kind
            )
            wilson_lower = (
                hits + 2 - 2 * math.sqrt(hits * (1 - hits / len(values)) + 1)
            ) / (len(values) + 4)
            lexicon |= {
                value: max(lexicon.get(value, ()), (wilson_lower, kind))
                for value in values
                if wilson_lower >= 0.55
            }
        if len(lexicon) == len(prev_lexicon):
            break
    expected = [
        {"value": value, "confidence": confidence, "kind": kind}
        for value, (confidence, kind) in lexicon.items()
    ]
    assert len(expected) > seed_count
    assert_same_rows(collect_rows(instances_df), expected, tolerance=1e-8)


def test_redacts_overlapping_and_adjacent_identifiers(spark):
    texts = [
        "😀 bo@10.0.0.1, ok",
        "10.0.0.171 4111111111111111",
        "+1 (202) 555-0100 10.20.30.40",
        "version 2.0",
        None,
    ]
    redacted = collect_column(
        redact_personal_data(documents(spark, make_doc_rows(texts))), "text", "doc_id"
    )
    assert redacted == [
        "😀 [EMAIL], ok",
        "[IP] [CARD]",
        "[PHONE] [IP]",
        "version 2.0",
        None,
    ]


def test_spans_match_reference_on_stored_documents(spark, data_dir):
    rows_by_id = collect_by_doc_id(personal_data_spans(spark, data_dir))
    for row in stored_rows(data_dir, "documents"):
        spans, result = (
            find_reference_spans(row["text"] or ""),
            rows_by_id[row["doc_id"]],
        )
        labels = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            result["base_sha256"]
            == hashlib.sha256(",".join(labels).encode()).hexdigest()
        )
        assert all(
            result[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_PATTERNS
        )
        assert set(labels) <= set(result["spans"].split(","))
