"""The main-text model on made-up labelled pages."""

import random

import pytest

from hisab.llm.page_text import LeafBlocks, extract_main_text, main_text, text_features, train


def labelled(n):
    draw = random.Random(4)
    words = "river stone cloud maple lantern violet harbour meadow".split()
    for i in range(n):
        def line(k):
            return " ".join(draw.choices(words, k=k)).capitalize() + "."
        body = "".join(f"<p>{line(draw.randint(3, 40))}</p>" for _ in range(draw.randint(1, 5)))
        main = [f'<article data-main="1"><h1>{line(4)}</h1>{body}</article>', f'<div class="content" data-main="1">{body}</div>'][i % 2]
        yield (f'<html data-main="0"><title>{line(3)}</title><nav><a href="/">{line(1)}</a></nav>{main}'
               f'<div class="comments"><p>{line(9)}</p></div><footer>&copy; {line(3)}</footer></html>')


@pytest.fixture(scope="module")
def model():
    return train(list(labelled(80)))


def test_main_blocks_are_joined_with_single_blanks(model):
    page = ("<!DOCTYPE html><head><title>T</title><style>p{}</style><script>var t='</p>';</script></head><nav><a href=x>Menu</a></nav>"
            "<article><h1>A &amp; B</h1><p>One <b>two</b>\n  three<br><p>four f<i>ive</i> &eacute;.</article><footer>&copy; me</footer>")
    assert main_text(page, model) == "A & B One two three four five é."


def test_odd_pages(spark, model):
    pages = [None, "", "plain words", "<p", "<div>" * 3000 + "deep", "<nav>only a menu</nav>", "<article><p>" + "long text. " * 50_000]
    rows = [(i, "u", html, "old") for i, html in enumerate([*pages, pages[-1]])]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r.page_id: r for r in extract_main_text(table, spark.createDataFrame([(h,) for h in labelled(40)], "html string")).collect()}
    assert found[0].text == found[1].text == found[5].text == "" and found[6].n_chars == found[7].n_chars == 549_999
    assert len(found) == 8
    assert extract_main_text(table.limit(0), table.limit(0).select("html")).count() == 0


def test_labels_come_from_the_nearest_marked_element():
    blocks = LeafBlocks().read('<div data-main="1"><p>a</p><div data-main="0">b</div>c</div>d')
    assert [(text, label) for text, _, label in blocks] == [("a", "1"), ("b", "0"), ("c", "1"), ("d", None)]


def test_digits_count_over_the_whole_block():
    assert "digits" in text_features("word " * 50 + "12345 " * 100, 0)
    assert "digits" not in text_features("12345 " * 50 + "word " * 500, 0)
