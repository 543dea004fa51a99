"""Extract the title, description, text blocks and tables from fetched pages in a single pass."""

import re
from html.parser import HTMLParser

from pyspark.sql import Column

from gleanery.functions.batched import map_rows
from gleanery.functions.text import WHITE_SPACE
from gleanery.sources.charsets import declared_charset, decode_page

PAGE_FIELDS = {
    "html": "string",
    "title": "string",
    "description": "string",
    "blocks": "array<struct<tag: string, text: string>>",
    "tables": "array<array<array<string>>>",
}
IGNORED_TAGS = ("script", "style", "noscript", "svg")
BLOCK_TAGS = ("h1", "h2", "h3", "p", "li")
MIN_BLOCK_LENGTH = 2

_KIND_BY_TAG = dict.fromkeys(BLOCK_TAGS, "block") | dict(
    title="title", table="table", tr="row", th="cell", td="cell"
)
_PARENT_KINDS = {"cell": "row", "row": "table"}
_TEXT_KINDS = ("title", "block", "cell")
_SPACES = re.compile(f"[{WHITE_SPACE}]+")
_LONG_CHAR_REF = re.compile(r"&#0*+[0-9]{8,}+;?|(&#)0+(?=[0-9])")


def sanitize_char_refs(html: str) -> str:
    """Shorten or replace numeric character references that could exceed Python's integer conversion digit limit."""
    return _LONG_CHAR_REF.sub(
        lambda match: match[1] or "\N{REPLACEMENT CHARACTER}", html
    )


def _normalize_whitespace(text: str) -> str:
    return _SPACES.sub(" ", text).strip(" ")


class _PageParser(HTMLParser):
    """Tracks at most one open element per kind. A new element replaces it, and only an end tag finalizes it.

    With ``recover_unclosed``, an open block is also finalized by the next block or the end of the page.
    """

    def __init__(self, html: str, recover_unclosed: bool) -> None:
        super().__init__()
        self.html = html
        self.title = ""
        self.description = ""
        self.blocks: list[tuple[str, str]] = []
        self.tables: list[list[list[str]]] = []
        self._open: dict[str, list] = {}
        self._block_tag = None
        self._hidden, self._recovers = 0, recover_unclosed
        self.feed(sanitize_char_refs(html))
        self._recover_block()

    def _recover_block(self) -> None:
        if self._recovers and "block" in self._open:
            self._complete(
                "block", _normalize_whitespace("".join(self._open.pop("block")))
            )

    def parse_html_declaration(self, start: int) -> int:
        """Treat an unknown or unclosed ``<![`` section as a comment up to the next ``>``, as browsers do."""
        try:
            end = super().parse_html_declaration(start)
        except AssertionError:
            end = -1
        return end if end >= 0 else self.parse_bogus_comment(start)

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            for kind, parts in self._open.items():
                if kind in _TEXT_KINDS:
                    parts.append(data)

    def handle_comment(self, data: str) -> None:
        self.handle_data(" ")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_data(" ")
        self._hidden += tag in IGNORED_TAGS
        if self._hidden:
            return
        kind = _KIND_BY_TAG.get(tag)
        if kind == "block":
            self._recover_block()
        if kind and (kind not in _PARENT_KINDS or _PARENT_KINDS[kind] in self._open):
            self._open[kind] = []
            self._block_tag = tag if kind == "block" else self._block_tag
        elif tag == "meta" and (dict(attrs).get("name") or "").lower() == "description":
            self.description = _normalize_whitespace(dict(attrs).get("content") or "")

    def handle_endtag(self, tag: str) -> None:
        self.handle_data(" ")
        kind = _KIND_BY_TAG.get(tag)
        if self._hidden:
            self._hidden -= tag in IGNORED_TAGS
        elif kind in self._open and (kind != "block" or tag == self._block_tag):
            parts = self._open.pop(kind)
            self._complete(
                kind,
                _normalize_whitespace("".join(parts)) if kind in _TEXT_KINDS else parts,
            )

    def _complete(self, kind: str, content: str | list) -> None:
        match kind:
            case "title":
                self.title = _normalize_whitespace(f"{self.title} {content}")
            case "block" if len(content) >= MIN_BLOCK_LENGTH:
                self.blocks.append((self._block_tag, content))
            case "cell" if "row" in self._open:
                self._open["row"].append(content)
            case "row" if "table" in self._open and any(content):
                self._open["table"].append(content)
            case "table" if content:
                self.tables.append(content)


def parsed_page(
    body: Column | str,
    content_type: Column | str,
    *fields: str,
    recover_unclosed: bool = False,
) -> Column:
    """Parse a fetched page into a struct of the requested ``PAGE_FIELDS``.

    Entities are decoded and whitespace is collapsed. Cell spans are ignored, and a nested table replaces the outer one.
    """

    def parse_page(content: bytes, charset: str | None) -> tuple:
        page = _PageParser(decode_page(content, charset)[1], recover_unclosed)
        return tuple(getattr(page, field) for field in fields)

    result_type = (
        f"struct<{', '.join(f'{field}: {PAGE_FIELDS[field]}' for field in fields)}>"
    )
    return map_rows(parse_page, result_type, body, declared_charset(content_type))
