"""Tests for main text extraction, using synthetic HTML pages."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallymill.llm import queries
from tallymill.llm.main_text import (
    BlockLabel,
    extract_page_texts,
    reclassify_by_neighbours,
    extract_main_text,
)
from tests.llm.corpus import to_sorted_tuples

PROSE = " ".join(
    ["The keeper of the light was at the top of the stairs when it began."] * 4
)
OTHER_PROSE = PROSE.replace("keeper", "reader")
MEDIUM_PARAGRAPH = (
    "Nobody in the village had seen such weather before, and none wished for more."
)
KEYWORD_SPAM = " ".join(["cheap watches discount offers"] * 10)
HTML_FRAGMENTS = "<p> </p> <li> </div> <a> <br/> <svg/> <![x <!-- < &# x <td>".split()
MENU_HTML = (
    '<ul><li><a href="/">Home</a><li><a href="/news">All the news of the day</a></ul>'
)


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            f"{MENU_HTML}<p>{PROSE}<p>Then rain.<p>{OTHER_PROSE}<p>Imprint",
            [PROSE, "Then rain.", OTHER_PROSE],
        ),
        (
            f"{MENU_HTML}<p>Log in<h1>Storm</h1><p>{PROSE}<p>{MEDIUM_PARAGRAPH}{MENU_HTML}",
            ["Storm", PROSE, MEDIUM_PARAGRAPH],
        ),
        (f"<p>{PROSE}{MENU_HTML}<p>{MEDIUM_PARAGRAPH}<p>{KEYWORD_SPAM}", [PROSE]),
        (f'<p>{PROSE}<p><a href="/x">{OTHER_PROSE}</a>', [PROSE]),
        (
            f"<p>{PROSE}</p><div id=readerComments><p>{OTHER_PROSE}</div><aside>{OTHER_PROSE}</aside>",
            [PROSE],
        ),
        (
            f"<header>{OTHER_PROSE}</header><form><p>{OTHER_PROSE}</form><div class=has-sidebar>{PROSE}",
            [PROSE],
        ),
        (f"<article><h2>Teaser</h2></article>{MENU_HTML}<div>{PROSE}</div>", [PROSE]),
        (
            f"<article><header><h1>Hi</h1></header><p>1 2</article><p>{OTHER_PROSE}",
            ["Hi", "1 2", OTHER_PROSE],
        ),
        (
            f"<main>a<div class='ad'>{OTHER_PROSE}</div>b <span class=ad>buy</span>c</main>",
            ["a", "b c"],
        ),
        (
            f"<form><nav>x</nav><article>{KEYWORD_SPAM}<form>Join</form></article></form>",
            [KEYWORD_SPAM],
        ),
        (
            "<main><p>a&amp;b &#x263A;&nbsp;\n c<b>d</b><br>e<br> <br>f",
            ["a&b ☺ cd e", "f"],
        ),
        (
            "<title>t</title><main>a<script>'</p>'</script><!-- c --><i hidden>h</i>b",
            ["ab"],
        ),
        (
            "<main><ul><li class=share>x<li>y</ul><table><tr><td>1<td>2</table>",
            ["y", "1", "2"],
        ),
        (
            f"<div class=content-sidebar><main>{MEDIUM_PARAGRAPH}</main>{OTHER_PROSE}</div>",
            [MEDIUM_PARAGRAPH],
        ),
        (
            f"<div id=a><h1>Hi</h1><p>{MEDIUM_PARAGRAPH}<p>End.</div><div id=b>{OTHER_PROSE}",
            ["Hi", MEDIUM_PARAGRAPH, "End.", OTHER_PROSE],
        ),
        (
            f"<div class=a>{PROSE}</div><div>{MEDIUM_PARAGRAPH}</div><div class=a>End.</div>",
            [PROSE, MEDIUM_PARAGRAPH, "End."],
        ),
        (
            f"<table><tr><td>{MENU_HTML}<td class=c><p>{MEDIUM_PARAGRAPH}</table>Imprint",
            [MEDIUM_PARAGRAPH],
        ),
        (f"<div>{MENU_HTML}</div>", []),
        ("<main>1 < 2 &amp", ["1 < 2 &"]),
        (MENU_HTML, []),
    ],
)
def test_extracts_main_text_blocks(page, blocks):
    assert extract_main_text(page) == "\n".join(blocks)


@pytest.mark.parametrize("tag", ["div", "section"])
@pytest.mark.parametrize("headline", ["<h1>Storm</h1>", "Storm"])
def test_extracts_full_article_across_sibling_containers(tag, headline):
    sections = f"<{tag} id=intro><p>{PROSE}<p>{PROSE}</{tag}><{tag} id=part2><p>{OTHER_PROSE}<p>End.</{tag}>"
    page = (
        f"{MENU_HTML}<div class=title>{headline}</div>{sections}{MENU_HTML}<p>Imprint"
    )
    assert extract_main_text(page).split("\n") == [
        "Storm",
        PROSE,
        PROSE,
        OTHER_PROSE,
        "End.",
    ]


@pytest.mark.parametrize("opening", ["<article>", "<div id=text>"])
def test_stop_word_heuristic_applies_inside_articles(opening):
    page = f"{opening}<p>{PROSE}<p>{KEYWORD_SPAM}<p>{OTHER_PROSE}<p>{KEYWORD_SPAM} and more"
    assert extract_main_text(page).split("\n") == [PROSE, OTHER_PROSE]


def test_ads_and_links_do_not_truncate_article():
    page = f"<article><h1>Storm</h1>{MENU_HTML}<p>{PROSE}{MENU_HTML}<p>{MEDIUM_PARAGRAPH}<div class=ad>Buy</div><p>End."
    assert extract_main_text(page).split("\n") == [
        "Storm",
        PROSE,
        MEDIUM_PARAGRAPH,
        "End.",
    ]


def test_preserves_unknown_language_article_with_known_language_quote():
    cyrillic_text = " ".join(["дани рода ниро"] * 20)
    page = (
        f"<article><p>{cyrillic_text}<blockquote>{PROSE}</blockquote><p>{cyrillic_text}"
    )
    assert extract_main_text(page).split("\n") == [cyrillic_text, PROSE, cyrillic_text]


@pytest.mark.parametrize(
    "before, after",
    [
        ("GSG", "GGG"),
        ("GSB", "GBB"),
        ("BNB", "BBB"),
        ("GSNSB", "GGGBB"),
        ("SNSG", "BGGG"),
    ],
)
def test_ambiguous_blocks_inherit_labels_from_nearest_classified_neighbours(
    before, after
):
    labels = {label.name[0]: label for label in BlockLabel}
    assert reclassify_by_neighbours([labels[letter] for letter in before]) == [
        labels[letter] for letter in after
    ]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    assert isinstance(extract_main_text("<main>" + "".join(fragments)), str)


@pytest.mark.parametrize("opening", ["<a ", "<!--", '<p class="'])
def test_ignores_truncated_markup_at_end_of_page(opening):
    assert (
        extract_main_text(f"<main>{MEDIUM_PARAGRAPH}{opening * 50_000}")
        == MEDIUM_PARAGRAPH
    )


def test_handles_edge_case_pages_and_empty_input(spark):
    nested_html = "<div><b>" * 20_000 + f"<p>{PROSE}" * 3000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", PROSE),
        (None, "u", PROSE),
        (3, "u", nested_html),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages_df = pages_df.withColumns({"text": lit(1), "n_chars": lit("extra")})
    expected_texts = ["", "", PROSE, PROSE, "\n".join([PROSE] * 3000)]
    expected = [(*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)]
    assert to_sorted_tuples(extract_page_texts(pages_df).collect()) == to_sorted_tuples(
        expected
    )
    assert extract_page_texts(pages_df.limit(0)).count() == 0


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article_text(page_html):
        blocks = re.split(
            "<p>|<h1>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = spark.read.parquet(f"{sample_dir}/pages.parquet").collect()
    actual = dict(
        queries.extract_web_page_texts(spark, sample_dir)
        .select("page_id", "text")
        .collect()
    )
    assert actual == {page.page_id: extract_article_text(page.html) for page in pages}
