"""Test that streaming matches tree-based parsing without building a tree. The malformed responses are synthetic."""

import json
import tracemalloc
from xml.etree import ElementTree

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.sources.record_streams import RECORD_KEYS, stream_records


def json_object(members):
    return "{ " + " ,".join(f'"{key}" :{value}' for key, value in members) + "}"


JSON_TEXTS = st.recursive(
    st.sampled_from(
        ['"x"', "null", '[{"a": "1"}]', '[ {"b": "2"} , {} ]', '[{"a": "3"}, 4]']
    ),
    lambda values: st.lists(
        st.tuples(st.sampled_from(["k", "m", "data", "item"]), values)
    ).map(json_object)
    | st.lists(values).map(lambda members: f"[0,\n{','.join(members)}]"),
)
XML_TEXTS = st.recursive(
    st.sampled_from(["", " a ", "<![CDATA[<b>]]>", "&amp;<!-- c -->d"]),
    lambda inner: st.lists(
        st.tuples(st.sampled_from(["p", "q", "n:p"]), inner), max_size=4
    ).map(
        lambda children: "".join(
            f"<{tag}>{content}</{tag}> " for tag, content in children
        )
    ),
).map('<r xmlns:n="urn:made-up">{}</r>'.format)


def find_records_in_tree(node):
    if isinstance(node, dict):
        return next(
            filter(
                None,
                (find_records_in_tree(node.get(key)) for key in (*RECORD_KEYS, *node)),
            ),
            [],
        )
    return (
        node
        if isinstance(node, list) and all(isinstance(item, dict) for item in node)
        else []
    )


def json_by_tree(text):
    return find_records_in_tree(json.loads(text))


def xml_by_tree(text):
    parents = (
        element
        for element in ElementTree.fromstring(text).iter()
        if not any(map(len, element))
    )
    records = [
        {leaf.tag.rpartition("}")[2]: (leaf.text or "").strip() for leaf in parent}
        for parent in parents
    ]
    return [
        record for record in records if record and len(record) == max(map(len, records))
    ]


@pytest.mark.parametrize(
    ("kind", "texts", "by_tree"),
    [("json", JSON_TEXTS, json_by_tree), ("xml", XML_TEXTS, xml_by_tree)],
)
@settings(max_examples=400, deadline=None, database=None)
@given(data=st.data())
def test_streaming_matches_tree_parser_on_valid_and_malformed_responses(
    kind, texts, by_tree, data
):
    body = data.draw(texts)
    cutoff = data.draw(st.integers(0, 80))
    for text in (
        body,
        body[:cutoff],
        body + "]",
        body.replace(",", "", 1),
        body.replace(":", "", 1),
    ):
        try:
            expected = by_tree(text)
        except (ValueError, ElementTree.ParseError):
            expected = []
        assert list(stream_records(text.encode(), kind)) == expected


@pytest.mark.parametrize(
    ("kind", "template", "record"),
    [
        ("json", '{{"body": {{"rows": [{}{{}}]}}}}', '{"a":1,"b":2},'),
        ("xml", "<r>{}<i><a/><b/></i></r>", "<i><a/><b/></i>"),
    ],
)
def test_peak_memory_stays_near_body_size(kind, template, record):
    body = template.format(record * 100_000).encode()
    tracemalloc.start()
    count = sum(1 for _ in stream_records(body, kind))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert count == 100_001 and peak_bytes < 3 * len(body)


def test_rejects_entire_response_when_a_record_is_nested_too_deeply():
    assert (
        list(
            stream_records(
                b'[{"a": 1}, ' + b'{"a":' * 1_200 + b"1" + b"}" * 1_200 + b"]", "json"
            )
        )
        == []
    )
