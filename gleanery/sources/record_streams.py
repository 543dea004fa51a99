"""Stream the records of a JSON or XML response without building the full document tree.

The location of the records, and whether the response is well formed, are only known at the end of the input. The
standard library parsers therefore make two passes: one to validate and locate the records, and one to yield them.
"""

import json
import re
from collections.abc import Iterator
from typing import Any
from xml.etree import ElementTree

from gleanery.functions.text import WHITE_SPACE

Record = dict[str, str | None]

# Keys under which APIs usually put their records, in order of preference.
RECORD_KEYS = ("item", "items", "row", "rows", "data", "list", "records", "result")
XML_FEED_SIZE = 64 << 10

_SAFE_DEPTH = 200
_SPACE = re.compile(r"[ \t\n\r]*")
_PUNCTUATION = re.compile(r"[ \t\n\r]*([,:\]}]?)[ \t\n\r]*")
_ESCAPED_SURROGATE = re.compile(r"\\u[dD][89a-fA-F]")
_SURROGATE = re.compile(r"[\ud800-\udfff]")
_XML_ENCODING = re.compile(rb"""<\?xml[^>]*?encoding\s*=\s*["']([\w.-]+)""")


class _Number(str):
    """A JSON number preserved as its source text."""


def _to_json_text(value: Any) -> str:
    if isinstance(value, list):
        return f"[{', '.join(map(_to_json_text, value))}]"
    if isinstance(value, dict):
        return (
            "{"
            + ", ".join(
                f"{_to_json_text(key)}: {_to_json_text(item)}"
                for key, item in value.items()
            )
            + "}"
        )
    return (
        value if isinstance(value, _Number) else json.dumps(value, ensure_ascii=False)
    )


def _flatten_fields(record: dict, prefix: str = "") -> Iterator[tuple[str, str | None]]:
    for key, value in record.items():
        if value is None or isinstance(value, str):
            yield prefix + key, value
        elif isinstance(value, dict):
            yield from _flatten_fields(value, f"{prefix}{key}_")
        else:
            yield prefix + key, _to_json_text(value)


def _replace_surrogates(text: str | None) -> str | None:
    return text and _SURROGATE.sub("\N{REPLACEMENT CHARACTER}", text)


class _JsonCursor:
    """A cursor over JSON text that traverses arrays and objects and delegates values to the standard decoder."""

    def __init__(self, text: str, place: int = 0) -> None:
        self.text = text
        self.place = _SPACE.match(text, place).end()
        # Many servers emit a bare NaN or Infinity. These are invalid JSON, but cost nothing to preserve verbatim.
        self._decoder = json.JSONDecoder(
            parse_int=_Number, parse_float=_Number, parse_constant=_Number
        )

    def is_at(self, character: str) -> bool:
        return self.text.startswith(character, self.place)

    def value(self) -> Any:
        value, self.place = self._decoder.raw_decode(self.text, self.place)
        return value

    def punctuation(self, *expected: str) -> str:
        match = _PUNCTUATION.match(self.text, self.place)
        if match[1] not in expected:
            raise ValueError(f"Malformed JSON at character {self.place}.")
        self.place = match.end()
        return match[1]

    def members(self, closing_bracket: str) -> Iterator[None]:
        """Yield at the start of each member of the current array or object. The caller must consume the member."""
        self.place = _SPACE.match(self.text, self.place + 1).end()
        separator = (
            self.punctuation(closing_bracket) if self.is_at(closing_bracket) else ","
        )
        while separator == ",":
            yield
            separator = self.punctuation(",", closing_bracket)


def _is_record(cursor: _JsonCursor) -> bool:
    """Consume one array element and return whether it is an object.

    An object that is nested too deeply raises here, before any record is yielded.
    """
    if not cursor.is_at("{"):
        _find_record_list(cursor)
        return False
    start, record = cursor.place, cursor.value()
    if (
        cursor.text.count("{", start, cursor.place)
        + cursor.text.count("[", start, cursor.place)
        > _SAFE_DEPTH
    ):
        _to_json_text(record)
    return True


def _find_record_list(cursor: _JsonCursor) -> int | None:
    """Consume one value and return the offset of the preferred array of objects in it, if any."""
    start = cursor.place
    if cursor.is_at("{"):
        offsets = {}
        for _ in cursor.members("}"):
            if type(key := cursor.value()) is not str:
                raise ValueError("A JSON key must be a string.")
            cursor.punctuation(":")
            offsets[key] = _find_record_list(cursor)
        return next(
            (
                offsets[key]
                for key in (*RECORD_KEYS, *offsets)
                if offsets.get(key) is not None
            ),
            None,
        )
    if cursor.is_at("["):
        return (
            start
            if {_is_record(cursor) for _ in cursor.members("]")} == {True}
            else None
        )
    cursor.value()
    return None


def _parse_json_records(body: bytes) -> Iterator[Record]:
    cursor = _JsonCursor(text := body.decode("utf-8-sig"))
    start = _find_record_list(cursor)
    if start is None or not _SPACE.fullmatch(text, cursor.place):
        return iter(())
    cursor = _JsonCursor(text, start)
    records = (_flatten_fields(cursor.value()) for _ in cursor.members("]"))
    if _ESCAPED_SURROGATE.search(text):
        return (
            dict(map(_replace_surrogates, field) for field in fields)
            for fields in records
        )
    return map(dict, records)


def _iter_xml_events(
    document: bytes | str,
) -> Iterator[tuple[str, ElementTree.Element]]:
    parser = ElementTree.XMLPullParser(["start", "end"])
    for start in range(0, len(document), XML_FEED_SIZE):
        parser.feed(document[start : start + XML_FEED_SIZE])
        yield from parser.read_events()
    parser.close()
    yield from parser.read_events()


def _iter_leaf_parent_records(document: bytes | str) -> Iterator[Record]:
    """Yield the fields of each element whose children are all leaves. Elements are detached as soon as they close."""
    ancestors = [ElementTree.Element("document")]
    fields_stack = [None]
    previous_event = None
    for event, element in _iter_xml_events(document):
        if event == "start":
            ancestors.append(element)
            fields_stack.append({})
        else:
            ancestors.pop()
            del ancestors[-1][:]
            if record := fields_stack.pop():
                yield record
            if previous_event != "start":
                fields_stack[-1] = None
            elif fields_stack[-1] is not None:
                fields_stack[-1][element.tag.rpartition("}")[2]] = (
                    element.text or ""
                ).strip(WHITE_SPACE)
        previous_event = event


def _parse_xml_records(body: bytes) -> Iterator[Record]:
    # The XML parser cannot decode multi-byte charsets such as EUC-KR by itself.
    encoding_match = _XML_ENCODING.match(body)
    document = body.decode(encoding_match[1].decode()) if encoding_match else body
    max_field_count = max(map(len, _iter_leaf_parent_records(document)), default=0)
    return (
        fields
        for fields in _iter_leaf_parent_records(document)
        if len(fields) == max_field_count
    )


def stream_records(body: bytes, response_format: str) -> Iterator[Record]:
    """Return an iterator over the flattened records of a response, empty if the response is malformed.

    JSON records come from the first non-empty array containing only objects, searched depth-first with ``RECORD_KEYS``
    taking priority. Nested objects become ``parent_child`` fields, arrays become JSON text and numbers keep their
    source text. XML records are the elements with the most fields among those whose children are all leaves;
    namespaces and attributes are dropped.
    """
    try:
        return (
            _parse_json_records(body)
            if response_format == "json"
            else _parse_xml_records(body)
        )
    except (ValueError, LookupError, RecursionError, ElementTree.ParseError):
        return iter(())
