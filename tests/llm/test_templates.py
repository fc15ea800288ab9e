"""Tests for main-text extraction on synthetic websites."""

from __future__ import annotations

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatlake.llm.articles import main_text
from chatlake.llm.markup import parse_page
from chatlake.llm.slots import OUTSIDE, TEMPLATE, Template
from chatlake.llm.templates import deduce_templates, extract_main_text
from tests.llm.corpus import (
    random_text,
    create_df_with_conflicts,
    check_and_drop_conflicts,
)
from tests.support import frame

PAGES_SCHEMA = "url string, html string, expected string"
HTML_FRAGMENTS = "<p> </p> <div> </div> <h1> </h1> <article> </article> <nav> <li> <td> <a> < x &".split()
LAYOUTS = {
    "semantic": """<!DOCTYPE html><html><head><title>{title}</title><script>var a = "</p>";</script></head><body>
        <header><h1>The Site</h1></header><nav>{links}</nav><div class="cookie-notice">{other}</div>
        <main><article><header><h1>{title}</h1><p>by {other}</p></header>{paragraphs}<div class="ad">{other}</div>
        <section id="comments">{comments}</section></article></main><aside>{other}</aside><footer>{other}</footer>""",
    "unnamed": """<body><div class="a1">{links}</div><div class="b">{other}</div><div class="c"><h1>{title}</h1>
        <p>We use biscuits on this site, and by reading on you agree.</p>{paragraphs}<p>Tell a friend!</p></div>
        <div class="d"><h3>Readers say</h3>{comments}</div><div class="e">All rights reserved.</div></body>""",
    "bare": "<body><div>{links}</div><div><h1>{title}</h1>{paragraphs}</div><div>All rights reserved.</div></body>",
    "table": """<body><form><table><tr><td class="l">{links}<td class="m"><h1>{title}</h1>
        <div class="t">{paragraphs}</div><td class="r">{other}</table></form>""",
    "crowded": """<body><div class="w"><h1>{title}</h1><div class="u">{other}</div>{first}<div class="v">{other}</div>
        {rest}<div class="x">{comments}</div></div>""",
    "split": """<body><h1>{title}</h1><div class="p">{first}</div><div class="q"><p>{other}</div>
        <div class="p">{rest}</div><div class="x">{comments}</div>""",
    "blog": """<body><div class="page has-sidebar"><nav>{links}</nav><article class="post tag-social category-ads">
        <h2>{title}</h2><div class="entry">{paragraphs}</div></article><div class="sidebar">{other}</div></div>
        <div id="comments">{comments}</div>""",
    "widgets": """<body><div class="widget">{links}</div><div class="widget story"><h1>{title}</h1>{paragraphs}</div>
        <div class="comments">{comments}</div><footer>{other}</footer>""",
}


def make_page(rng: Random, layout: str, extra_paragraph: str = "") -> tuple[str, str]:
    title, paragraphs = random_text(rng, 5), [
        random_text(rng, rng.randint(20, 60)) for _ in range(rng.randint(1, 5))
    ]
    paragraphs += [extra_paragraph] * bool(extra_paragraph)
    html = LAYOUTS[layout].format(
        title=title,
        paragraphs="".join(f"<p>{text}</p>" for text in paragraphs),
        first=f"<p>{paragraphs[0]}</p>",
        rest="".join(f"<p>{text}</p>" for text in paragraphs[1:]),
        links="".join(
            f'<a href="/{word}">{word}</a> | ' for word in random_text(rng, 6).split()
        ),
        comments="".join(
            f'<div class="k"><b>someone</b><p>{random_text(rng, 30)}</div>'
            for _ in range(rng.randrange(9))
        ),
        other=random_text(rng, 8),
    )
    return html, " ".join([title, *paragraphs])


def extract_without_template(html: str | None) -> str:
    return main_text(parse_page(html), Template([]))


def test_fit_keeps_nested_classes_and_drops_overlapping_or_out_of_order_classes():
    template = Template([[1, 2, 3], [4, 5], [6, 7], [8, 9]])
    slots, invalid_classes = template.fit([0, 1, 6, 4, 0, 5, 4, 5, 0, 2, 7, 9, 8, 3])
    assert invalid_classes == {2, 3}
    assert [slot for slot in slots if slot != TEMPLATE] == [OUTSIDE, 1, 3, 1, 9, 9, 9]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("just  text &amp;\n more &#233;&lt;b&gt;", "just text & more é<b>"),
        (
            "<p>in<b>line</b> 1 < 2<br>next<P>un<!-- <p>hidden -->closed",
            "inline 1 < 2 next unclosed",
        ),
        (
            '<p title="a > b">one<style>p {}</style><p hidden>no<p>two<a href="',
            "one two",
        ),
        (
            "<article><ul><li>a<li>b</ul><p><a>link</a><table><tr><td>c<td>d</table></article>e",
            "a b link c d",
        ),
        ("<article></article><div>not the article</div>", ""),
        ("<nav>menu</nav><footer>end</footer>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<a " * 100_000, ""),
        ("x<script>" + "</script" * 500_000, "x"),
        ("&#" + "9" * 6000 + ";x", "\N{REPLACEMENT CHARACTER}x"),
        (
            '<div class="with-sidebar"><h2>a</h2><p>b c</div><div class="sidebar">d</div>',
            "a b c",
        ),
        (
            '<div class="widget"><h1>a</h1><p>b c</div><div class="comments">readers say much more</div>',
            "a b c",
        ),
        (None, ""),
    ],
    ids=range(13),
)
def test_extracts_text_without_template(html, text):
    assert extract_without_template(html) == text


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_normalizes_whitespace_for_malformed_html(fragments):
    text = extract_without_template("".join(fragments))
    assert text == " ".join(text.split())


def test_infers_template_per_host(session):
    rng, rows = Random(5), []
    passage = random_text(rng, 30)
    for layout in LAYOUTS:
        rows += [
            (
                f"https://{layout}.example/{n}",
                *make_page(rng, layout, passage * (n % 2)),
            )
            for n in range(30)
        ]
    duplicate_page = make_page(rng, "semantic")
    rows += [
        (
            "http://copies.example/",
            f"{duplicate_page[0]}<!-- {n} -->",
            duplicate_page[1],
        )
        for n in range(6)
    ] * 2
    rows += [
        (url, *make_page(rng, "semantic"))
        for url in (None, "", "no url", "http://single.example")
    ]
    rows += [("https://bare.example/none", html, "") for html in (None, "")]
    rows.append(
        (
            "HTTP://user@Unnamed.example:80/long",
            *make_page(rng, "unnamed", random_text(rng, 200_000)),
        )
    )
    actual = check_and_drop_conflicts(
        extract_main_text(create_df_with_conflicts(session, PAGES_SCHEMA, rows))
    )
    assert len(actual) == len(rows)
    assert [
        (url, text[:300], expected[:300])
        for url, _, expected, text in actual
        if text != expected
    ] == []


def test_inferred_template_removes_boilerplate_from_unseen_pages(spark):
    rng = Random(6)
    training_pages, unseen_pages = (
        [("http://a.example/", *make_page(rng, "unnamed")) for _ in range(count)]
        for count in (8, 1)
    )
    assert "biscuits" in extract_without_template(unseen_pages[0][1])
    (row,) = extract_main_text(
        frame(spark, PAGES_SCHEMA, unseen_pages),
        deduce_templates(frame(spark, PAGES_SCHEMA, training_pages)),
    ).collect()
    assert row.text == row.expected


def test_empty_input_returns_no_rows(spark):
    assert (
        extract_main_text(
            frame(spark, "url string, html string, text int", [])
        ).collect()
        == []
    )
