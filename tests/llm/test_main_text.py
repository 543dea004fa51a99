"""Tests for main text extraction. The inline pages, including their notices and comments, are synthetic."""

import html
import itertools
import random
import re

import pytest

from gleanery.execution import create_local_dataframe
from gleanery.llm.main_text import LineBlockSettings, extract_main_text
from gleanery.llm.markup import strip_markup
from gleanery.llm.queries import page_main_texts
from tests.llm.corpora import generate_text
from tests.support import collect_rows, stored_rows, collect_column

FIRST, SECOND, THIRD = (generate_text(seed, 60) for seed in range(3))
MENU = (
    "<div><ul>"
    + "".join(f"<li><a href='/{n}'>{generate_text(n, 4)}</a>" for n in range(30))
    + "</ul></div>"
)

CASES = {
    "null": (None, ""),
    "empty": ("", ""),
    "no markup": ("just\ttext", "just text"),
    "only furniture": (f"{MENU}<footer>{FIRST}</footer>", ""),
    "unnamed layout": (
        f"<div>We use biscuits.</div>{MENU}<div><h1>Title</h1><p>{FIRST}<p>Short.<p>{SECOND}</div><div>(c) 2020</div>",
        f"Title\n{FIRST}\nShort.\n{SECOND}",
    ),
    "two surges": (
        f"<div>{FIRST}</div>{MENU}<div id=x>Tiny</div><div>{SECOND}</div>",
        f"{FIRST}\n{SECOND}",
    ),
    "paragraphs as divisions": (
        f"<div class=p>{FIRST}</div><div class=p>Short.</div><div class=p>{SECOND}</div><div class=q>(c) 2020</div>",
        f"{FIRST}\nShort.\n{SECOND}",
    ),
    "unnamed comments beside the article": (
        f"<main><article><p>{FIRST}</p></article><section><p>{SECOND}</p><p>{THIRD}</p></section></main>",
        FIRST,
    ),
    "named furniture": (
        f"<body class=has-sidebar><div id=cookieNotice>{THIRD}</div><div class='post tag-social'><p>{FIRST}</p>"
        f"<div class='ad-slot'><div>{THIRD}</div></div><p>End.</p></div><div id=comments><p>{THIRD}</p></div>",
        f"{FIRST}\nEnd.",
    ),
    "article parts": (
        f"<header>{THIRD}</header><article><header><h1><a href=x>Title</a></h1></header><section><div>{FIRST}</div>"
        f"</section><aside>{THIRD}</aside><form>Name <input></form><section>Last.</section></article>"
        f"<div>{THIRD}</div>",
        f"Title\n{FIRST}\nLast.",
    ),
    "a form around the whole page": (
        f"<form id=page>{MENU}<div><h1>Title</h1><p>{FIRST}</div><div class=sidebar>{THIRD}</div></form>",
        f"Title\n{FIRST}",
    ),
    "wrappers named after their furniture": (
        f"<div class=header><h1>Site</h1></div><div class=content-sidebar-wrap><article class='post comments-open'>"
        f"<header><h1>Title</h1></header><p>{FIRST}</p></article><div class=sidebar>{SECOND} {THIRD}</div></div>",
        f"Title\n{FIRST}",
    ),
    "headlined comments beside a short article": (
        f"<div><h1>Title</h1><p>Short.</p></div><div id=comments><h1>Replies</h1><p>{FIRST}<p>{SECOND}</div>",
        "Title\nShort.",
    ),
    "headlined comments beside an untitled article": (
        f"<article><p>Short.</p></article><div id=comments><h1>Replies</h1><p>{FIRST}<p>{SECOND}</div>",
        "Short.",
    ),
    "a banner and a notice without an article": (
        f"<div class=banner><h1>Site</h1>All the news.</div><div class=notice>{FIRST}</div>",
        "",
    ),
    "a teaser beside the story": (
        f"<article>{generate_text(7, 28)}</article><div><p>{FIRST}<p>{SECOND}<p>{THIRD}</div>",
        f"{FIRST}\n{SECOND}\n{THIRD}",
    ),
    "a comment marked as an article": (
        f"<main><p>{FIRST}</p></main><article>{SECOND} {THIRD}</article>",
        FIRST,
    ),
    "comments inside the story's element": (
        f"<main><h1>Title</h1><p>{FIRST}</p><article>{SECOND}</article><article>{THIRD}</article><p>End.</main>",
        f"Title\n{FIRST}\nEnd.",
    ),
    "a short story with a lesser heading in a form": (
        f"<form>{MENU}<h2>Title</h2><p>Short story.</p></form>",
        "Title\nShort story.",
    ),
    "subjects that sound like furniture": (
        f"<article><p>{FIRST}<section id=related-work>{SECOND}</section><section id=social-history>Brief</section>"
        f"<div class=related-posts>{THIRD}</div></article>",
        f"{FIRST}\n{SECOND}\nBrief",
    ),
    "a closing paragraph by itself": (
        f"<div><p>{FIRST}<p>{SECOND}</div><div>That is all.</div><div>All rights reserved.</div>",
        f"{FIRST}\n{SECOND}\nThat is all.",
    ),
    "parts under one headline, without any mark": (
        f"<div><h1>Title</h1><div id=a>{FIRST}</div><ul><li><a href=x>one</a><li><a href=y>two</a></ul>"
        f"<div id=b>Last</div></div><div id=c>Not this</div>",
        f"Title\n{FIRST}\none\ntwo\nLast",
    ),
    "an unnamed notice": (
        f"<div><p>{generate_text(8, 18)}</p></div><div><p>{FIRST}<p>{SECOND}</div>",
        f"{FIRST}\n{SECOND}",
    ),
    "references": (
        "<p>a&amp;b &lt;i&gt;&nbsp;&#x1F600;&#233; &amp;amp;\n c<b>d</b></p>",
        "a&b <i> 😀é &amp; cd",
    ),
    "scripts": (
        '<script>x="</p><p>no"</script><!-- <p>no --><p title="a>b">yes<![odd]><style>p{}</STYLE>, 1 < 2',
        "yes, 1 < 2",
    ),
    "cut short": (
        f"<article><p>{FIRST}<br>more<p>cut <a href='x",
        f"{FIRST}\nmore\ncut",
    ),
    "many blocks": (
        "<article>" + "<p>same line" * 20_000,
        "\n".join(["same line"] * 20_000),
    ),
}


def extract_texts(spark, sources, settings=LineBlockSettings()):
    pages_df = create_local_dataframe(
        spark,
        [{"n": n, "html": source} for n, source in enumerate(sources)],
        "n int, html string",
    )
    return collect_column(extract_main_text(pages_df, settings), "text", "n")


def test_extracts_main_text_from_synthetic_pages(spark):
    texts = extract_texts(spark, [source for source, _ in CASES.values()])
    assert dict(zip(CASES, texts)) == {name: text for name, (_, text) in CASES.items()}


def test_keeps_all_sections_when_lengths_are_skewed(spark):
    sections = [
        [generate_text(n, 60) for n in range(start, end)]
        for start, end in [(0, 2), (2, 32), (32, 34)]
    ]
    bodies = ["".join(f"<p>{text}</p>" for text in section) for section in sections]
    pages = [
        "".join(f"<{tag}>{body}</{tag}>{MENU}" for body in bodies)
        for tag in ("section", "div", "article")
    ]
    pages.append("".join(f"<section>{body}</section>" for body in bodies))
    assert (
        extract_texts(spark, pages)
        == ["\n".join(text for section in sections for text in section)] * 4
    )


def test_excludes_long_comment_outside_article_tag(spark):
    article = generate_text(1, 2000)
    assert extract_texts(
        spark,
        [
            f"<article><p>{article}</p></article>{MENU}<div>{generate_text(2, 600)}</div>"
        ],
    ) == [article]


def reference_main_text(lines, settings):
    lengths = [line.own_chars for line in lines]
    block_lengths = [
        sum(lengths[max(0, end - settings.window) : end])
        for end in range(1, len(lines) + settings.window)
    ]
    for has_text, indices in itertools.groupby(
        range(len(block_lengths)), lambda i: block_lengths[i] > 0
    ):
        indices = list(indices)
        if has_text and max(block_lengths[i] for i in indices) >= min(
            max(block_lengths), settings.surge_chars
        ):
            yield from (
                line.text
                for line in lines[indices[0] : indices[-1] + 2 - settings.window]
                if line.text
            )


@pytest.mark.parametrize(
    "settings", [LineBlockSettings(), LineBlockSettings(window=5, surge_chars=400)]
)
def test_pages_without_content_markers_match_line_block_reference(spark, settings):
    rng = random.Random(3)
    tags = [
        "<div>",
        "</div>",
        "<section>",
        "</section>",
        "<p>",
        "<li><a href=x>link</a></li>",
    ]
    fragments = [*tags * 4, *(generate_text(size, size) for size in (1, 3, 9, 20, 45))]
    pages = ["".join(rng.choices(fragments, k=80)) for _ in range(300)]
    expected = [
        "\n".join(reference_main_text(strip_markup(page), settings)) for page in pages
    ]
    assert extract_texts(spark, pages, settings) == expected


def test_stored_page_extraction_does_not_require_article_tag(spark, data_dir):
    pages = [page["html"] or "" for page in stored_rows(data_dir, "pages")]
    unmarked_pages = [
        page.replace("article>", "div>").replace("h1>", "p>") for page in pages
    ]
    assert extract_texts(spark, unmarked_pages) == extract_texts(spark, pages)


def test_larger_window_spans_larger_gap(spark):
    page = f"<div>{FIRST}</div><div id=x>Tiny</div>"
    assert extract_texts(spark, [page], LineBlockSettings(window=2)) == [FIRST]
    assert extract_texts(spark, [page], LineBlockSettings(window=3)) == [
        f"{FIRST}\nTiny"
    ]


@pytest.mark.parametrize(
    "piece",
    ["<", "<a b='", "<!--", "<script>", "<div>", "</p>", "&#" + "9" * 5000, "<p a=b "],
)
def test_parses_malformed_markup_in_linear_time(piece):
    assert (
        strip_markup("<p>kept</p>" + piece * (500_000 // len(piece)))[0].text == "kept"
    )


def test_extracts_exact_article_text_from_stored_pages(spark, data_dir):
    rows_by_id = {
        row["page_id"]: row for row in collect_rows(page_main_texts(spark, data_dir))
    }
    for page in stored_rows(data_dir, "pages"):
        article = (
            (page["html"] or "").partition("<article>")[2].partition("</article>")[0]
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert list(rows_by_id[page["page_id"]].values()) == [
            page["page_id"],
            page["url"],
            text,
            len(text),
        ]
