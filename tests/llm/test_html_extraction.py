"""Tests for main-text extraction, using synthetic HTML pages."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortlens.llm.html_blocks import extract_content_blocks
from cohortlens.llm.html_extraction import (
    SHARD_BYTES,
    extract_main_text,
    find_repeated_phrases,
)
from cohortlens.llm.lookups import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from cohortlens.llm.queries import page_texts
from tests.llm.support import random_text, add_conflicting_columns
from tests.support import rows_by_key, read_input, collect_rows, get_sample_data_dir

SCHEMA = "page_id long, url string, html string"


def make_non_semantic_page(article: str) -> str:
    return (
        "<body><div><div>Home</div><div>World news</div><div>About us</div></div>"
        f"<div><p>The {article}</p></div><div>Everything here is ours and stays ours.</div></body>"
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a &amp;amp; b&nbsp;\n c&#33;<p>d<b>e</b>f<br>g", "a &amp; b c! def g"),
        (
            "<title>t</title><style>p{}</style><script>'</p><p>x'</script><!-- <p>y -->1 < 2",
            "1 < 2",
        ),
        (
            '<p title="a > b">shown<p hidden>no<p style="display: none">no<p>again',
            "shown again",
        ),
        (
            "<header>no</header><nav>no</nav><div class='top-ad'>no</div>yes<aside>no</aside><footer>no",
            "yes",
        ),
        (
            "<div>no</div><ARTICLE><header><h1>Title</h1></header>body<footer>no</footer></ARTICLE>",
            "Title body",
        ),
        (
            "<article>story<div id=comments><article>no</article></div><form>no</form></article>",
            "story",
        ),
        (
            "<article>one <span class='ad'>no</span>two <button>no</button></article>",
            "one two",
        ),
        ("<span><span class=ad><div>no</div></span>after it</span>", "after it"),
        (
            "<form><div class='has-sidebar'><article>wrapped</article></div></form>",
            "wrapped",
        ),
        ("<nav>unclosed<main><p>found</main>", "found"),
        (
            "<ul><li><a href=/a>Link</a><li><a href=/b>List</a></ul><p>See <a href=x>it</a> there",
            "See it there",
        ),
        ("</div></p><article><p><b>bold<br><p>cut <a href='", "bold cut"),
        ("<p>&#" + "9" * 5_000 + ";", "\ufffd"),
        ("<div>" * 50_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_content_blocks_from_markup(page, expected):
    assert " ".join(block.text for block in extract_content_blocks(page)) == expected


@given(
    st.lists(
        st.sampled_from(
            "< > / ! - = \" ' a p b nav main article script &amp; <p> </p> <b> </b>".split()
        )
    )
)
def test_malformed_markup_does_not_raise(fragments):
    assert all(
        block.text == block.text.strip() != ""
        for block in extract_content_blocks("".join(fragments))
    )


@given(
    st.lists(st.lists(st.sampled_from("abc"), min_size=1), min_size=1, max_size=6),
    st.integers(1, 6),
)
def test_suffix_array_finds_phrases_repeated_across_pages(pages, length):
    phrases = [
        {
            " ".join(page[start : start + length])
            for start in range(len(page) - length + 1)
        }
        for page in pages
    ]
    expected = {
        phrase: count
        for phrase, count in Counter(p for page in phrases for p in page).items()
        if count >= 2
    }
    assert (
        find_repeated_phrases([" ".join(page) for page in pages], length, 2) == expected
    )


@pytest.mark.parametrize("sharded", [False, True])
def test_removes_host_template_without_semantic_markup(
    spark, configure, monkeypatch, sharded
):
    if sharded:
        monkeypatch.setattr("cohortlens.llm.html_extraction.MIN_SHARD_PAGES", 3)
        for config_key, value in (
            (SHARD_BYTES, 900),
            (MAX_BROADCAST_BYTES, 0),
            (MAX_GROUP_ROWS, 4),
        ):
            configure(config_key, value)
    articles = [random_text(seed, 45) for seed in range(12)]
    rows = [
        (
            page_id,
            f"https://user@Big.example:80/{page_id}",
            make_non_semantic_page(articles[page_id]),
        )
        for page_id in range(12)
    ]
    rows += [
        (100 + n, "//big.example/again", make_non_semantic_page(articles[0]))
        for n in range(30)
    ]
    rows += [(200, "http://other.example/", make_non_semantic_page(articles[1]))]
    boilerplate = "<p>Tell your friends about this very page</p>"
    rows += [
        (
            300 + n,
            "http://marked.example/",
            f"<article>{articles[n]}{boilerplate}</article>",
        )
        for n in range(6)
    ]
    rows += [
        (
            400 + n,
            "http://reprint.example/",
            f"<article><h1>{n}</h1>{articles[0]}</article>",
        )
        for n in range(3)
    ]
    result = rows_by_key(
        extract_main_text(spark.createDataFrame(rows, SCHEMA)), "page_id"
    )
    assert [result[page_id]["text"] for page_id in range(12)] == [
        f"The {article}" for article in articles
    ]
    assert (result[100]["text"], result[100]["n_template_blocks"]) == (
        f"The {articles[0]}",
        4,
    )
    assert result[200]["text"].startswith("Home World news")
    assert (result[303]["text"], result[402]["text"]) == (
        articles[3],
        f"2 {articles[0]}",
    )


def test_handles_edge_case_rows(spark):
    long_text = random_text(0, 200_000)
    rows = [
        (1, None, "<p>one"),
        (2, "http://a/", None),
        (3, "http://a/", ""),
        (None, "no url", "plain é"),
    ]
    rows += [(5, "http://a/", f"<p>{long_text}")] * 2
    pages_df = add_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    result = sorted(
        (str(row["page_id"]), row["text"])
        for row in collect_rows(extract_main_text(pages_df))
    )
    assert result == [
        ("1", "one"),
        ("2", ""),
        ("3", ""),
        ("5", long_text),
        ("5", long_text),
        ("None", "plain é"),
    ]
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_page_texts_job_extracts_article_from_every_sample_page(spark):
    result = rows_by_key(page_texts(spark, get_sample_data_dir("sf0.1")), "page_id")
    for page in read_input(get_sample_data_dir("sf0.1"), "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (
            result[page["page_id"]]["text"],
            result[page["page_id"]]["n_chars"],
        ) == (text, len(text))
