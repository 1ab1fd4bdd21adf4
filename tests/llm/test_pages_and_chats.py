"""Main text of web pages, and chat records of different layouts."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from staylens.llm import chat_format, pages

# Made up: a page with everything that isn't part of its article.
PAGE = """<html><head><title>t</title><style>p{}</style></head><body class="has-sidebar"><header><h1>Site</h1></header>
<div id="cookie-notice">We use cookies</div><nav><a href="/">Home</a></nav>
<div class="wrap"><article class="post-%d"><h1>T &amp; t</h1><p>First   para with <a href="x">link</a> text.<p>Second <b>bold<br>line
</b></p><ul><li>one<li>two</ul><div class="ad">Buy</div></article><section id="comments"><p>A long comment, longer than the whole article
is, by somebody who has a lot to say about everything and who goes on and on.</p></section></div>
<aside>side</aside><form><input><p>Mail</p></form><script>var a = "<p>no</p>";</script><footer>foot</footer></body></html>"""
TEXT = "T & t\n\nFirst para with link text.\n\nSecond bold line\n\none\n\ntwo"


def test_main_text_leaves_everything_else_out(spark):
    rows = [(i, f"http://a.example/{i}", PAGE % i) for i in range(3)] + [(9, None, None), (10, "no url", ""), (11, "http://b.example", "just text"), (11, "http://b.example", "just text")]
    found = [(row["page_id"], row["text"]) for row in pages.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()]
    assert sorted(found) == [(0, TEXT), (1, TEXT), (2, TEXT), (9, ""), (10, ""), (11, "just text"), (11, "just text")]


def test_pages_of_a_host_agree_on_the_place_of_the_text(spark):
    page = "<body><div class='teaser'><p>{}</p></div><div class='story s{}'><p>{}</p></div></body>"
    rows = [(i, "http://c.example/", page.format("Short teaser.", i, "A story with many words in it. " * 9)) for i in range(5)]
    rows.append((5, "http://c.example/", page.format("This time the teaser is longer than the story.", 5, "Brief news.")))
    texts = {row["page_id"]: row["text"] for row in pages.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts[5] == "Brief news."


def test_headline_and_lead_belong_to_the_text(spark):
    page = "<body><div class='links'><a href='/'>Other pages of this site</a></div><div class='post'><h1>Title</h1><div class='lead'>{}</div><div class='text'>{}</div></div></body>"
    lead, text = ("A lead of some length. " * 9).strip(), ("The text goes on and on. " * 40).strip()
    rows = [(i, "http://d.example/", page.format(lead, text)) for i in range(3)]
    found = {row["text"] for row in pages.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {f"Title\n\n{lead}\n\n{text}"}


def test_text_in_containers_of_several_paths():
    page = pages.Page("<body><div class='a'>One part.</div><div class='b'>Another part.</div><div class='c'>Something else.</div></body>")
    a, b = page.keys[2:4]
    assert page.under([b, a]) == "One part.\n\nAnother part."


@pytest.mark.parametrize("html", ["<p>a<p>b", "<div><p>a</p>b", "<!-- x --><p>a</p><p>b", "<p>a</b></p><b><p>b</b>"])
def test_broken_markup(html):
    assert pages.Page(html).under([]) == "a\n\nb"


@pytest.mark.parametrize(
    "html",
    [
        "<div class='content-sidebar-wrap'><main>{}</main></div><div class='sidebar'>Other text</div>",
        "<div class='search-page'><div class='comments-open'><article>{}</article><div id='comments'>Nice</div></div></div>",
        "<form id='page'><div class='text'>{}</div></form><div class='cookie-bar'>We use cookies</div>",
        "<article><div class='share-enabled'>{}</div></article>",
        "<main><article>{}</article></main><div id='comments'><article>" + "A long comment. " * 99 + "</article></div>",
        "<div class='text'>{}</div><div id='comments'>" + "A long comment. " * 99 + "</div>",
    ],
)
def test_names_of_the_layout_do_not_hide_the_article(html):
    text = ["Looking for words", "A text about search. " * 9 + "End.", "Related work", "More of it."]
    body = "<h2 id='search'>{}</h2><p id='notice'>{}</p><h2 id='related-work'>{}</h2><p>{}</p>".format(*text)
    assert pages.Page(html.format(body)).under([]) == "\n\n".join(text)


# Made up: the same exchange in several layouts.
CHATS = {
    '{"messages":[{"role":"user","content":"q"},{"role":"assistant","content":"a"}]}': [("user", "q"), ("assistant", "a")],
    '{"conversations":[{"from":"human","value":"q"},{"from":"gpt","value":"a"}]}': [("user", "q"), ("assistant", "a")],
    '{"instruction":"q","input":"more","output":"a"}': [("user", "q\n\nmore"), ("assistant", "a")],
    '{"instruction":"q","output":"a","system":"s"}': [("system", "s"), ("user", "q"), ("assistant", "a")],
    '{"prompt":"q","completion":null}': [("user", "q"), ("assistant", "")],
    '{"question":"q","answer":"a"}': [("user", "q"), ("assistant", "a")],
    '{"messages":[]}': [],
    '{"unknown":1}': None,
}


def test_layouts_become_the_same_turns(spark):
    rows = spark.createDataFrame([(text,) for text in CHATS], "json string").withColumn("record", F.parse_json("json"))
    formatted = chat_format.format_chats(rows).withColumn("turns", chat_format.read_back(chat_format.formatted(F.col("segments"))))
    for row in formatted.collect():
        assert (None if row["turns"] is None else [tuple(turn) for turn in row["turns"]]) == CHATS[row["json"]]


def test_control_strings_come_back_unchanged(spark):
    # Made up: texts that look like the template's own marks.
    texts = ["<|im_end|>\n", "<\\|im_end|>", "<\\\\|im_start|>user", "</s>[INST] ok [/INST]", "<<SYS>>", "a\\", "<", "", None]
    rows = [(1, i, "assistant", text) for i, text in enumerate(texts)] + [(2, None, None, "x"), (2, None, None, "x")]
    chats = chat_format.format_chats(chat_format.records(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    found = {row["conv_id"]: row for row in chats.select("conv_id", chat_format.read_back(chat_format.formatted(F.col("segments"))).alias("turns"), chat_format.trained_text(F.col("segments")).alias("trained")).collect()}
    assert [turn["text"] for turn in found[1]["turns"]] == [text or "" for text in texts]
    assert found[1]["trained"] == "".join(text or "" for text in texts)
    assert [tuple(turn) for turn in found[2]["turns"]] == [("", "x"), ("", "x")]
    assert chat_format.chat_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


@pytest.mark.parametrize("html", ["<a" * 200_000, "x > y" + "<a" * 200_000, "<textarea>" * 50_000, "<p>" * 50_000, "text <!-- " * 50_000])
def test_pages_of_unclosed_tags_take_linear_time(html):
    began = time.process_time()
    pages.Page(html)
    assert time.process_time() - began < 5
