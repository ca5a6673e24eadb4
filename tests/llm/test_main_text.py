"""Tests for main text extraction from HTML pages. All inline pages are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from postlens.llm.html_page import Page
from postlens.llm.inputs import read_input
from postlens.llm.main_text import extract_main_text
from postlens.llm.queries import page_texts
from postlens.sources.workspace import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.samples import assert_extra_columns_preserved, with_conflicting_columns

PAGE_COLUMNS = "url string, html string, expected string"

HTML_TO_EXPECTED_TEXT = {
    "<p>Fish &amp; chips&nbsp;&#233;&#x41; &amp;lt;</p>": "Fish & chips éA &lt;",
    "<p>un<b>bro</b>ken\n\t word<br>next<p>last": "unbroken word next last",
    "<title>t</title><style>p{}</style><script>s='</p>'</script><!-- <p>c -->a < b": "a < b",
    '<P title="a > b">Upper</P></span><img src=x alt=y>case<div': "Upper case",
    "<header>Site</header><nav>Menu</nav><p>Text</p><aside>More</aside><footer>End": "Text",
    "Out<article><header><h1>Title</h1></header>Text<footer>Tags</footer></article>": "Title Text",
    "<div>Out</div><main>In<form>Name<button>Go</button></form></main>": "In",
    "<div class='cookie-notice'>OK</div><div id=topAd>Buy</div><p class=lead>Read</p>": "Read",
    "<article>Post</article><section id=comments><article>Reply</article></section>": "Post",
    "<p hidden>A</p><p style='display: none'>B</p><div role=navigation>C</div>D": "D",
    "<form><div class=has-sidebar><h1>Title</h1><p>Long text</p></div></form>": "Title Long text",
    "<div><ul><li><a>Home page</a><li><a>About us</a></ul><p>So</p></div>": "So",
    "<article><ul><li class=ad>Buy<li><a>Source</a></ul></article>": "Source",
    "<table><tr><td class=sidebar>Side<td>Cell<tr><td>Row</table>": "Cell Row",
    "A long, long frame<article class='post with-comments'><h1>Title</h1></article>": "Title",
    "<div>Out</div><div role=main class=no-sidebar>In</div>": "In",
    f"&#{'9' * 5000};x": "\N{REPLACEMENT CHARACTER}x",
    "<main><p>The whole story</p></main><article><p>Other story</p></article>": "The whole story",
    "<main><p>Story</p><article><h2><a>Other story</a></h2></article></main>": "Story",
    "<main>Hello</main><article><p>The whole story</p></article>": "The whole story",
    "<main><article><a>Only a link</a></article></main>": "Only a link",
    "<article><h2 id=market-share>Market share</h2>Up<h2 id=comments>Comments": "Market share Up",
    "<pre>x = 1 <span class=comment># one</span></pre><span class=comment>Nice": "x = 1 # one",
    "<div id=header>Motto</div><div class=post-header><h1>Title</h1></div>Text": "Title Text",
    '<p style="DISPLAY: NONE">A</p><div role="search">Find</div>B': "B",
    "<nav>Only a menu</nav>": "",
    "<div>Around</div><article> </article>": "",
    "<div>" * 20_000 + "deep": "deep",
}


def make_pages(spark, rows):
    return create_local_dataframe(spark, rows, PAGE_COLUMNS)


def assert_expected_text(df) -> None:
    for row in df.collect():
        assert (row.text, row.n_chars) == (row.expected, len(row.expected))


@pytest.mark.parametrize("page", HTML_TO_EXPECTED_TEXT, ids=lambda page: page[:30])
def test_extracts_main_text_from_single_page(page):
    assert Page(page).text() == HTML_TO_EXPECTED_TEXT[page]


@given(
    st.lists(
        st.sampled_from([*"<>/='\" !-&a", "<p>", "</p>", "<li>", "<a", "<script>"])
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = Page("".join(fragments)).text()
    assert text == " ".join(text.split())


def test_removes_unmarked_boilerplate_per_host(spark, without_broadcasts):
    template = "<div><div>Welcome to <b>us</b></div><div><p>Story {}</p></div><div>Imprint</div></div>"
    rows = [
        (f"https://Big.test/{n}", template.format(n), f"Story {n}") for n in range(300)
    ]
    for url in ("http://other.test/", None, "no host", "nor here"):
        rows.append((url, template.format(url), f"Welcome to us Story {url} Imprint"))
    assert_expected_text(extract_main_text(make_pages(spark, rows)))


def test_removes_article_text_only_if_repeated_in_nearly_all_articles(spark):
    rows = []
    for n in range(20):
        quote = "A common quote" * (n % 2)
        page = f"<article><p>Story {n}</p><p>{quote}</p><p>Follow us</p></article>"
        rows.append((f"http://a.test/{n}", page, f"Story {n} {quote}".strip()))
    assert_expected_text(extract_main_text(make_pages(spark, rows + [rows[1]] * 500)))


def test_text_on_one_third_of_pages_is_not_boilerplate(spark):
    texts = [(f"Story {n}", "Shared" if n % 3 == 0 else f"Own {n}") for n in range(30)]
    rows = [
        ("http://a.test/", f"<p>{a}</p><p>{b}</p><p>Imprint</p>", f"{a} {b}")
        for a, b in texts
    ]
    assert_expected_text(extract_main_text(make_pages(spark, rows)))


def test_edge_case_rows(spark):
    long_text = "word 🙂 " * 200_000
    rows = [
        (None, None, ""),
        ("http://a.test", "", ""),
        ("http://a.test", long_text, long_text.strip()),
    ]
    result = extract_main_text(
        with_conflicting_columns(make_pages(spark, rows * 2), "TEXT", "host")
    )
    assert result.count() == 6
    assert_expected_text(result)
    assert_extra_columns_preserved(result)
    assert extract_main_text(make_pages(spark, [])).collect() == []


def test_extracts_every_article_in_full_table(spark, medium):
    expected = []
    for page_id, url, page in read_input(spark, medium.dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_texts(spark, medium.dir), expected)
