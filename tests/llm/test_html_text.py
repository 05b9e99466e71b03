"""Test main-text extraction on hand-written pages and pages held out from decision tree training."""

import html
import re
import time
from itertools import product
from random import Random

import pytest

from headwire.llm.html_blocks import flatten
from headwire.llm.html_examples import generate_example_pages
from headwire.llm.html_text import fit_block_tree, with_main_text
from headwire.llm.plans import extract_page_texts, read_corpus_table
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import data_dir, make_df, collect_sorted_rows

FIRST = generate_text(1, 45)
SECOND = generate_text(2, 70)
ASIDE = generate_text(3, 60)
NAV_HTML = '<a href="/">Home</a> <a href="/news">News</a>'

# Synthetic HTML pages mapped to their expected main text.
PAGES = {
    f"""<html><head><title>Site</title><style>p {{}}</style><script>x = "</p>"</script></head>
    <body class="has-sidebar"><div id="cookieBar">{ASIDE}</div><header><h1>Site</h1></header>
    <nav>{NAV_HTML}</nav><main><article><h1>Fish &amp; chips</h1><p>{FIRST}<p>Yes.
    <div class="ad-slot">{ASIDE}</div><ul><li>One<li><a href="/2">Two</a> more</ul>
    <p>Caf&eacute;  <b>au</b>\n l<i>ai</i>t<br>&#8364;2<!-- note --></p><p hidden>No</p>
    <form><label>Mail</label><button>Send</button></form></article>
    <section id="comments"><article><p>{ASIDE}</p></article></section></main>
    <aside><p>{ASIDE}</p></aside><footer>{ASIDE}</footer>""": (
        f"Fish & chips\n{FIRST}\nYes.\nOne\nTwo more\nCafé au lait €2"
    ),
    f"<div>{NAV_HTML}</div><div><p>{FIRST}</p><h2>More</h2><p>{SECOND}</p></div>"
    f"<div>{NAV_HTML}</div><div>&copy; Somebody</div>": f"{FIRST}\nMore\n{SECOND}",
    f"<p>{ASIDE}</p><article><p><b>{FIRST}<br><p>Cut off in mid": f"{FIRST}\nCut off in mid",
    f"<![bogus]></span></p>{'<div>' * 5_000}{FIRST}": FIRST,
    f"<article>{f'<p>{SECOND}</p>' * 5_000}</article>": "\n".join([SECOND] * 5_000),
    f"<form><nav>{NAV_HTML}</nav><div><h1>Head</h1><p>{FIRST}</p><p>{SECOND}</p></div>"
    f"<footer>{generate_text(4, 30)}</footer></form>": f"Head\n{FIRST}\n{SECOND}",
    f'<div class="page sidebar-right"><article><h1>Head</h1><p>{FIRST}</p></article>'
    f'<div class="comments"><p>{SECOND}</p></div></div>': f"Head\n{FIRST}",
    f'<article class="post comments-open"><h2>Head</h2><p>{FIRST}</p></article>': f"Head\n{FIRST}",
    f'<div class="ad">{ASIDE}<article><h1>Head</h1><p>{FIRST}</p></article>'
    f"<footer>{SECOND} {SECOND}</footer>": f"Head\n{FIRST}",
    f"<div><p>{FIRST}</p><p>{SECOND}</p></div>"
    f"<aside><article><h2>Teaser</h2><p>{ASIDE}</p></article></aside>": f"{FIRST}\n{SECOND}",
    f"<article><p>{FIRST}</p><section><article><p>{ASIDE}</p></article></section></article>": FIRST,
    f'<main><p>{FIRST}</p><div id="disqus_thread"><p>{ASIDE}</p></div></main>': FIRST,
    f"<article>{FIRST}</p>{SECOND}</br>end<br/>here</article>": f"{FIRST}\n{SECOND} end here",
    "<article><p>one <acronym>two</acronym> <label>three</label></p></article>": "one two three",
    "<article><p>One</p><p>two</p></article>": "One\ntwo",
    f"<nav>{NAV_HTML}</nav><footer>{ASIDE}</footer>": "",
    "": "",
    None: "",
}


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(generate_example_pages(spark))


def test_computes_block_word_count_and_link_density():
    (block,) = flatten('<p>ab <a href="/">cd ef</a> g</p>')
    assert (block.text, block.n_words, block.link_density) == ("ab cd ef g", 4, 5 / 8)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("a < b <3 &lt;c&gt; &amp;lt; &nosuch;", "a < b <3 <c> &lt; &nosuch;"),
        ("""a<b title="1 > 0" lang='>'>b</B >c<a href=/it's/>d</a>""", "abcd"),
        ("a<!-->b<!-- <p> -- > --!>c<?php x ?>d</>e<![CDATA[x]]>f", "abcdef"),
        (
            "a<SCRIPT>'</scripts><!--'</Script >b<script src=x />c<textarea><!--</textarea>d",
            "abcd",
        ),
        (
            "a<b HIDDEN>x</b><b style = 'display: none'>x</b><b title='hidden'>b</b>",
            "ab",
        ),
        ("&#" + "0" * 9_000 + "65;&#" + "9" * 9_000 + ";&#xD800;", "A\ufffd\ufffd"),
    ],
    ids=["signs", "quotes", "comments", "scripts", "attributes", "references"],
)
def test_strips_markup_and_preserves_text(page, text):
    assert [block.text for block in flatten(page)] == [text]


@pytest.mark.parametrize(
    "opening", ["<a ", "<a b='", "<a b= ", "<!--", "<?", "</", "<style>"]
)
def test_parses_unclosed_markup_within_time_limit(opening):
    start_time = time.process_time()
    assert [block.text for block in flatten(f"kept{opening * 200_000}")] == ["kept"]
    assert time.process_time() - start_time < 5


def test_extracts_main_text_from_hand_written_pages(spark, tree):
    rows = list(enumerate(PAGES)) * 2
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id BIGINT, html STRING", rows)
    )
    actual = collect_sorted_rows(
        with_main_text(pages_df, tree), "page_id", "text", "blocks"
    )
    assert actual == sorted(
        (page_id, PAGES[page], "my blocks") for page_id, page in rows
    )
    assert with_main_text(pages_df.limit(0), tree).count() == 0


def test_extraction_is_accurate_on_held_out_layouts(spark, tree):
    held_out_df = generate_example_pages(spark, range(1_000, 1_200)).withColumnRenamed(
        "text", "wanted"
    )
    texts = collect_sorted_rows(with_main_text(held_out_df, tree), "text", "wanted")
    block_sets = [
        (set(actual.split("\n")), set(expected.split("\n")))
        for actual, expected in texts
    ]
    assert sum(len(a & b) for a, b in block_sets) > 0.97 * sum(
        len(a | b) for a, b in block_sets
    )


def test_keeps_short_blocks_inside_article_tag(spark, tree):
    cases = product(
        [0, 1, 4, 9, 30], [1, 3, 8, 15, 60], [1, 5, 40], [0, 2, 12], [NAV_HTML, ""]
    )
    rows = [
        (
            f"{menu}<nav>{generate_text(0, nav_words)}</nav><article><h1>{generate_text(1, title_words)}</h1><p>{generate_text(2, body_words)}</article>"
            f"<footer>{generate_text(3, footer_words)}</footer>{menu}",
            f"{generate_text(1, title_words)}\n{generate_text(2, body_words)}",
        )
        for nav_words, title_words, body_words, footer_words, menu in cases
    ]
    result_df = with_main_text(make_df(spark, "html STRING, wanted STRING", rows), tree)
    assert result_df.where("text != wanted").count() == 0


def test_semantic_markup_takes_precedence_over_block_length(spark, tree):
    rng, rows = Random(0), []
    boilerplate_templates = [
        "<nav><a href='/'>{}</a></nav>",
        "<div class='ad'>{}</div>",
        "<footer>{}</footer>",
    ]

    def make_text() -> str:
        return generate_text(rng.random(), rng.choice([1, 2, 3, 5, 9, 15, 25, 60, 300]))

    def make_boilerplate() -> str:
        return "".join(
            template.format(make_text())
            for template in boilerplate_templates
            if rng.random() < 0.4
        )

    for _ in range(3_000):
        lines = [make_text() for _ in range(rng.randint(1, 4))]
        tags = [rng.choice(["h1", "p"]), "p", "p", "p"]
        article = "".join(f"<{tag}>{line}</{tag}>" for tag, line in zip(tags, lines))
        page = f"{make_boilerplate()}<article>{article}</article>{make_boilerplate()}"
        rows.append((page, "\n".join(lines)))
    result_df = with_main_text(make_df(spark, "html STRING, wanted STRING", rows), tree)
    assert result_df.where("text != wanted").count() == 0


def test_extracts_article_text_from_corpus_pages(spark):
    input_dir = data_dir("sf0.01")
    expected = []
    for page_id, url, page in collect_sorted_rows(
        read_corpus_table(spark, input_dir, "pages")
    ):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<br?>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(extract_page_texts(spark, input_dir)) == expected
