"""Strip the markup from a page, producing one line per text block and blank lines at layout boundaries."""

import html
import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

from gleanery.sources.html import sanitize_char_refs

# HTML elements grouped by their effect on text extraction.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
LAYOUT_TAGS = set("article aside body div footer header main nav section".split())
BLOCK_TAGS = LAYOUT_TAGS | set(
    """address blockquote br caption center dd details dialog dl dt fieldset figcaption figure form h1 h2 h3 h4 h5 h6
    hgroup hr li menu ol p pre summary table tbody td tfoot th thead tr ul""".split()
)
CONTENT_UNIT_TAGS = {"main", "article"}
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)

# Words in a class, id or role that mark an element as boilerplate.
BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright disqus footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)

# Boilerplate words that can also start a topic name, as in ``social-history``. At the start of a name, they only
# count if all remaining words are UI component words.
TOPIC_WORDS = set(
    "advertising alert consent copyright navigation related share sharing social sponsored".split()
)
UI_COMPONENT_WORDS = set(
    """area article articles bar block box btn button buttons container content icon icons item items link links list
    media message news panel post posts products section slot stories text tools wrap wrapper""".split()
)
WRAPPER_WORDS = set("article content entry layout main page post".split())
# A boilerplate region only counts as an article wrapper if its prose exceeds the content region's by this factor.
WRAPPER_DOMINANCE = 3

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
    | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Classes such as ``has-sidebar`` or ``tag-social`` describe the content instead of naming the element.
_MODIFIER = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)-\S*")
_NOTICE = re.compile(r"(?i)cookie|©|\(c\)|rights reserved|privacy policy")


class Line(NamedTuple):
    """A text block with its non-link character count and its position in the page structure.

    ``unit`` adds 1 for each enclosing ``main`` and 2 for each enclosing ``article``.
    ``holder`` is the id of the enclosing headline container or article, or 0 if there is none.
    """

    text: str = ""
    own_chars: int = 0
    unit: int = 0
    holder: int = 0
    is_headline: bool = False


@dataclass(eq=False)
class _Region:
    """The page content, or the boilerplate element at source offset ``place``, excluding any nested boilerplate."""

    place: int = -1
    outer_place: int = -1
    may_be_content: bool = True
    may_be_wrapper: bool = False
    has_headline: bool = False
    has_paragraph: bool = False
    has_marked_prose: bool = False
    prose_chars: int = 0


class _Element(NamedTuple):
    region: _Region
    tag: str = ""
    attributes: str = ""
    unit: int = 0
    in_heading: bool = False
    in_link: bool = False


def _is_prose(text: str) -> bool:
    return bool(text) and not _NOTICE.search(text)


def _split_name(name: str) -> list[str]:
    return list(map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", name)))


def _is_boilerplate_name(name: str) -> bool:
    words = _split_name(name)
    if (
        words
        and words[0] in TOPIC_WORDS
        and not UI_COMPONENT_WORDS.issuperset(words[1:])
    ):
        del words[0]
    return not BOILERPLATE_WORDS.isdisjoint(words)


def _is_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in BOILERPLATE_TAGS:
        return not (tag == "header" and in_article)
    if not attributes or tag in ("html", "body"):
        return False
    values = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        return True
    # Ignore heading ids, which repeat the heading text, and inline element classes, which are only for styling.
    names = (
        ()
        if tag not in BLOCK_TAGS
        else ("class", "role") if tag in HEADING_TAGS else ("class", "role", "id")
    )
    identifiers = _MODIFIER.sub("", " ".join(values.get(name, "") for name in names))
    return any(map(_is_boilerplate_name, identifiers.split())) or (
        "header" in identifiers.split() and not in_article
    )


class _PageParser:
    """Tracks a page's open elements and collects its lines. Tags at ``exempt_offsets`` never open a boilerplate region."""

    def __init__(self, exempt_offsets: Collection[int]) -> None:
        self.lines = []
        self._pieces = []
        self._own_chars = 0
        self._content = _Region()
        self._furniture = {}
        self._spared = exempt_offsets
        self._open = [_Element(self._content)]
        self._depths = Counter()
        self._layout_marks: dict[int, _Element] = {}
        # The (depth, id) of each open content container, and the depths of the open elements that could become one.
        self._holders, self._layouts = [(0, 0)], [0]

    def add_text(self, raw: str) -> None:
        element = self._open[-1]
        if not (element.in_link or element.in_heading) and (prose := raw.strip()):
            element.region.prose_chars += len(prose)
            element.region.has_marked_prose |= element.unit > 0
            element.region.has_paragraph |= self._depths["p"] > 0
        if raw and element.region is self._content:
            self._pieces.append(html.unescape(sanitize_char_refs(raw)))
            if element.in_heading or not element.in_link:
                self._own_chars += len(
                    " ".join(self._pieces[-1].split()).strip("|·•»›/ ")
                )

    def end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            if (
                self._goes_on_in_its_like()
                and _is_prose(text)
                and text.rstrip("\"'”’)").endswith(tuple(".!?。"))
            ):
                self.lines.pop()
            context = self._open[-1].unit, self._holders[-1][1]
            self.lines.append(
                Line(
                    text, self._own_chars, *context, is_headline=self._depths["h1"] > 0
                )
            )
        self._pieces, self._own_chars = [], 0

    def _mark_layout(self, element: _Element) -> None:
        if element.tag in LAYOUT_TAGS and element.region is self._content:
            self._layout_marks[len(self.lines)] = element
            self.lines += [Line()] * (2 if element.tag in CONTENT_UNIT_TAGS else 1)

    def _goes_on_in_its_like(self) -> bool:
        """Return whether only an element's end and an identical sibling's start follow the last prose line."""
        end, start = (
            self._layout_marks.get(len(self.lines) - lookback) for lookback in (2, 1)
        )
        has_gap = len(self.lines) > 2 and not any(line.text for line in self.lines[-2:])
        return (
            has_gap
            and start is not None
            and start == end
            and _is_prose(self.lines[-3].text)
        )

    def _follows_its_like(self, element: _Element) -> bool:
        """Return whether an identical single-line sibling just closed. Such elements act as paragraphs, not layout.

        Elements without attributes can match by coincidence, so they only count inside an ``article`` or ``main``.
        """
        start, end = (
            self._layout_marks.get(len(self.lines) - lookback) for lookback in (3, 1)
        )
        return start == end == element and bool(
            self.lines[-2].text and (element.attributes or element.unit)
        )

    def _region_of(self, tag: str, attributes: str, offset: int) -> _Region:
        parent_region = self._open[-1].region
        in_article = self._open[-1].unit > 0
        if tag == "main":
            return self._content
        if (
            not parent_region.may_be_content
            or offset in self._spared
            or not _is_boilerplate(tag, attributes, in_article)
        ):
            return parent_region
        may_be_wrapper = tag in ("form", "article") or not WRAPPER_WORDS.isdisjoint(
            _split_name(attributes)
        )
        self._furniture[offset] = _Region(
            offset,
            parent_region.place,
            tag == "form" or tag not in BOILERPLATE_TAGS,
            may_be_wrapper,
        )
        return self._furniture[offset]

    def wrappers(self) -> set[int]:
        """Return the offsets of article wrappers misclassified as boilerplate, if no article was found outside them.

        Some sites put a whole page into one form, or into an element with a name like ``content-sidebar-wrap``.
        """
        content, offsets = self._content, set()
        max_prose_chars = max(
            (candidate.prose_chars for candidate in self._furniture.values()), default=0
        )

        def is_likely_wrapper(candidate: _Region) -> bool:
            if candidate.has_paragraph:
                return candidate.may_be_content and (
                    candidate.has_headline or candidate.may_be_wrapper
                )
            return (
                candidate.may_be_content
                and candidate.has_headline
                and candidate.prose_chars == max_prose_chars
            )

        region = max(
            filter(is_likely_wrapper, self._furniture.values()),
            key=lambda candidate: candidate.prose_chars,
            default=content,
        )
        has_article = (
            content.has_headline and content.prose_chars
        ) or content.has_marked_prose
        if (
            not has_article
            and region.prose_chars > WRAPPER_DOMINANCE * content.prose_chars
        ):
            while region is not content:
                offsets.add(region.place)
                region = self._furniture.get(region.outer_place, content)
        return offsets

    def start(self, tag: str, attributes: str, offset: int) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
            if tag != "br":
                self.end("p")
            if tag == self._open[-1].tag and tag in ("li", "dd", "dt", "td", "th"):
                self.end(tag)
        if tag in VOID_TAGS or (
            attributes.endswith("/") and (tag == "svg" or self._depths["svg"])
        ):
            return
        parent = self._open[-1]
        element = _Element(
            self._region_of(tag, attributes, offset),
            tag,
            attributes,
            parent.unit + (tag in CONTENT_UNIT_TAGS) + (tag == "article"),
            tag in HEADING_TAGS or (parent.in_heading and tag not in BLOCK_TAGS),
            parent.in_link or (tag == "a" and "href" in attributes.lower()),
        )
        element.region.has_headline |= tag == "h1"
        if self._follows_its_like(element):
            self.lines.pop()
        self._mark_layout(element)
        self._open.append(element)
        self._depths[tag] += 1
        if tag in ("article", "div", "main", "section"):
            self._layouts.append(len(self._open))
        is_first_headline = (
            tag == "h1" and len(self._holders) == 1 and self._layouts[-1]
        )
        if element.region is self._content and (tag == "article" or is_first_headline):
            self._holders.append((self._layouts[-1], offset + 1))

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
        depth = self._depths[tag]
        while depth and self._depths[tag] == depth:
            if (
                self._layouts[-1] == len(self._open)
                and self._layouts.pop() == self._holders[-1][0]
            ):
                self._holders.pop()
            element = self._open.pop()
            self._depths[element.tag] -= 1
            self._mark_layout(element)


def _read(source: str, exempt_offsets: Collection[int] = ()) -> _PageParser:
    parser = _PageParser(exempt_offsets)
    cursor = int(source.startswith("\N{BYTE ORDER MARK}"))
    for match in _MARKUP.finditer(source):
        parser.add_text(source[cursor : match.start()])
        cursor = match.end()
        if match["slash"]:
            parser.end(match["tag"].lower())
        elif match["tag"]:
            parser.start(match["tag"].lower(), match["attributes"], match.start())
    parser.add_text(source[cursor:])
    parser.end_line()
    return parser


def strip_markup(source: str) -> list[Line]:
    """Return a page's lines with markup and boilerplate removed. Runs in linear time, even on malformed HTML."""
    parser = _read(source)
    return (
        _read(source, wrapper_offsets).lines
        if (wrapper_offsets := parser.wrappers())
        else parser.lines
    )
