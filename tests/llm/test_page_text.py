"""Main text of web pages. The pages are made up for the tests."""

from __future__ import annotations

import pytest

from daytally.llm.page_text import main_text, with_main_text

PROSE = "The river rises in the hills and it is fed by the snow of the winter, which is why it floods in the spring."
MORE = "It was the first of the bridges that they built, and it is still in use by the people of the town."


def page(article: str) -> str:
    return (
        "<!DOCTYPE html><html><head><title>Title</title><style>p{}</style><script>var t='</p>';</script></head><body>"
        "<header><h1>Site</h1></header><nav><ul><li><a href=/a>Home</a><li><a href=/b>About</a></ul></nav><!-- an <b>ad</b> -->"
        f"<div class='cookie-notice'>{PROSE}</div>{article}<div id=comments><article><p>{MORE}</p></article></div>"
        f"<aside>{MORE}</aside><form><p>{PROSE}</p><button>Send</button></form><footer>&copy; Site</footer></body></html>"
    )


@pytest.mark.parametrize("frame", ["<article>{}</article>", "<main><div class=content>{}</div></main>", "<div class='post has-sidebar'>{}</div>"])
def test_keeps_the_article_alone(frame):
    inner = (
        f"<h1>A  heading</h1><p><b>{PROSE}<br><p>{MORE} <i>Fish</i> &amp; chips&nbsp;&#8364;1.\n  <p>Short.</p>"
        f"<div class='ad'>{PROSE}</div><ul><li><a href=/x>One more</a><li><a href=/y>Another</a></ul><p>{MORE}</p>"
    )
    want = ["A heading", PROSE, f"{MORE} Fish & chips €1.", "Short.", MORE]
    assert main_text(page(frame.format(inner))).split("\n") == want


def test_short_article_without_function_words():
    assert main_text(page("<article><h1>Enoipa</h1><p>Auxpa &quot;x&quot; &am</article>")) == 'Enoipa\nAuxpa "x" &am'


def test_names_that_speak_of_the_whole_page_do_not_hide_it():
    body = f"<body class='nav-open'><div id='sidebar-wrap'><article class='post comments-open'><p>{PROSE}</p></article></div></body>"
    assert main_text(body) == PROSE


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        (" \n ", ""),
        ("<p", ""),
        ("no markup at all", "no markup at all"),
        ("<html><head><meta charset=x><body><p>Hello", "Hello"),
        ("<p>a < b<p>c", "a < b\nc"),
        (f"<p title='>'>{PROSE}<!-- open", PROSE),
        (f"<p>{PROSE}<script>open", PROSE),
        ("<nav><a href=/>Home</a></nav>", ""),
    ],
)
def test_odd_pages(html, text):
    assert main_text(html) == text


def test_long_and_deep_pages():
    words = "the word of it " * 50_000
    assert main_text(f"<article><p>{words}</article>") == words.strip()
    assert main_text("<div>" * 50_000 + PROSE) == PROSE


def test_column_is_replaced_and_rows_stay(spark):
    rows = [(1, f"<p>{PROSE}", "old"), (1, f"<p>{PROSE}", "old"), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = with_main_text(pages)
    assert got.columns == pages.columns
    assert sorted((r.text for r in got.collect())) == ["", PROSE, PROSE]
    assert with_main_text(pages.limit(0)).isEmpty()
