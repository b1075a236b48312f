"""Main text of pages: blocks, hand-written pages and held-out accuracy.  All pages here are made up for the test."""

import pytest

from drylands.llm.blocks import leaf_blocks
from drylands.llm.page_text import extract_text, labelled_pages, train


@pytest.fixture(scope="module")
def model():
    return train(labelled_pages())


def test_blocks_follow_the_markup():
    page = """<title>no</title><p>a  <b>b</b>&amp;&eacute;<br>c<p>d &lt<script>var t = "</p>";</script><ul><li>x<li>y
        <ul><li><a href=1>z</a></ul>w</ul><!-- <p>gone --><div class="sideBar menu_2" hidden>e</div>f&nbsp; g</b></p>"""
    blocks = leaf_blocks(page)
    assert [b.text for b in blocks] == ["a b&é c", "d <", "x", "y", "z", "w", "e", "f g"]
    assert blocks[6].traits == {"in div", "named side", "named bar", "named menu", "hidden"}
    assert [b.linked for b in blocks] == [0, 0, 0, 0, 1, 0, 0, 0]


def test_held_out_blocks(model):
    right = total = 0
    for page in labelled_pages(200, seed=99):
        blocks = leaf_blocks(page)
        right += sum(found == bool(b.label) for b, found in zip(blocks, model.main_blocks(blocks), strict=True))
        total += len(blocks)
    assert right > 0.98 * total


def test_pages_by_hand(spark, model):
    story = ["The river rose", "On Monday the river rose by two metres, the mayor said.", "Nobody was hurt."]
    main = f"<h1>{story[0]}</h1><p>{story[1]}<p>{story[2]}"
    menu = "<nav><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></nav>"
    comments = "<section id=comments><h3>Comments</h3><div class=comment><p>I saw it too, it was high.</p></div></section>"
    pages = [
        f"{menu}<article>{main}</article><footer>&copy; Example. All rights reserved.</footer>",
        f"<header><a href=/>Example</a></header><main><article>{main}</article></main><aside><h3>More</h3><p>Read this.</p></aside>",
        f"<div class=cookie-notice><p>We use cookies. Do you agree?</p></div><div class=post-content>{main}</div>{comments}",
        f"<article>{main}<div class=ad><p>Buy two boats, get one free.</p></div></article>{comments}<form><p>Your mail</p></form>"]
    rows = [(i, p, i) for i, p in enumerate([*pages, pages[0], None, "", menu, "<" * 5000, "<p>" * 20_000 + "&"])]
    got = {r.page_id: r for r in extract_text(spark.createDataFrame(rows, "page_id long, html string, n_chars int"), model).collect()}
    assert [got[i].text for i in range(5)] == ["\n".join(story)] * 5
    assert [got[i].text for i in (5, 6, 7)] == [""] * 3
    assert len(got) == len(rows) and got[0].n_chars == len("\n".join(story))
