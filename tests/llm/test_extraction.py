"""Main text of made-up pages: what stays, what goes, and what the text-to-tag ratio decides."""

import pytest

from cairn.llm import extraction

LONG = " ".join(["A sentence of an article that goes on for a while, as articles do."] * 4)
MENU = "".join(f'<li><a href="/{w}">{w}</a></li>' for w in ("Home", "News", "Sport", "About us", "Contact"))


def page(body):
    return extraction.main_text(f"<html><body>{body}</body></html>").split("\n")


def test_words_in_ids_do_not_remove_parts_of_an_article():
    body = (f'<article><h1>Graphs</h1><p>{LONG}</p><h2 id="related-work">Related work</h2><p>{LONG}</p><h2 id="comments">Comments</h2><p>Few.</p>'
            f'<section id="search-algorithms"><h3>Search</h3><p>{LONG}</p></section></article>')
    assert page(body) == ["Graphs", LONG, "Related work", LONG, "Comments", "Few.", "Search", LONG]


@pytest.mark.parametrize("body,left", [
    (f'<article><p class="share">Share this<p>{LONG}<p>Short.</article>', [LONG, "Short."]),
    ("<article><ul><li>one<li class=ad>Buy now<li>two<li>three</ul></article>", ["one", "two", "three"]),
    ("<article><table><tr><td>a<td class=ads>Buy now<td>b<tr><td>c</table></article>", ["a", "b", "c"]),
    ("<article><dl><dt class=sponsored>Buy<dd>now<dt>term<dd>meaning</dl></article>", ["now", "term", "meaning"]),
    ("<article><p>one <b>two<p>three</b> four</p>five</article>", ["one two", "three four", "five"]),
])
def test_missing_end_tags_do_not_spread(body, left):
    assert page(body) == left


def test_long_paragraphs_do_not_hide_ordinary_ones():
    blocks = [["x" * 2000] * 5, ["An ordinary paragraph of about a hundred characters, which is what most pages on the web consist of."] * 10, ["y" * 2000] * 5]
    body = "".join(f"<div>{''.join(f'<p>{text}</p>' for text in block)}</div>" for block in blocks)
    assert page(f"<div><ul>{MENU}</ul></div>{body}<div><a href=/>Imprint</a> <a href=/>Terms</a></div>") == [text for block in blocks for text in block]


def test_the_ratio_decides_on_ambiguous_parts():
    """The same element with the same name stays as running text and goes as a list of links."""
    text = f'<div id="related"><h3>What is related</h3><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></div>'
    links = '<div id="related"><h3>Related</h3>' + "".join(f'<p><a href="/{i}">{LONG[:60]}</a></p><p>{LONG}</p>' for i in range(3)) + "</div>"
    assert page(f"<article><p>{LONG}</p>{text}</article>") == [LONG, "What is related", LONG, LONG, LONG]
    assert page(f"<article><p>{LONG}</p>{links}</article>") == [LONG]


@pytest.mark.parametrize("furniture", [
    f'<section class="comments"><p>{LONG}</p></section>', f'<div class="wp-comment-list"><p>{LONG}</p></div>', f'<div id="comments"><p>{LONG}</p></div>',
    f'<div class="cookieNotice"><p>{LONG}</p></div>', f'<div class="ad">{LONG}</div>', f"<aside><p>{LONG}</p></aside>", f"<form>{LONG}</form>",
    f'<div role="complementary">{LONG}</div>', '<div class="share-buttons"><a href=/>Post</a> <a href=/>Send</a></div>', f"<nav><ul>{MENU}</ul></nav>"])
def test_page_furniture_goes(furniture):
    assert page(f"<header>The Paper</header>{furniture}<article><h1>Title</h1><p>{LONG}</p>{furniture}<p>End.</p></article><footer>{LONG}</footer>") == [
        "Title", LONG, "End."]


def test_deeply_nested_pages(spark):
    deep = "<div>" * 100_000 + LONG
    rows = [(1, "u", deep), (2, None, None), (2, "v", ""), (3, "w", "<p>a&amp;b \n c &#8211; d"), (4, "", "</p></div><li>")]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, n_chars int")
    got = extraction.extract_main_text(pages)
    assert sorted((r.page_id, r.text, r.n_chars) for r in got.collect()) == [
        (1, LONG, len(LONG)), (2, "", 0), (2, "", 0), (3, "a&b c – d", 9), (4, "", 0)]
    assert extraction.extract_main_text(pages.where("false")).count() == 0
