"""Articles out of web pages: markup of many kinds, and clutter that only the site's other pages give away."""

from __future__ import annotations

import pytest

from popflow.llm import html_text

SCHEMA = "page_id long, url string, html string"


def texts(html: str) -> list[str]:
    return [text for text, *_ in html_text.page_blocks(html)]


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>one<p>two <b>bold<br>line</p>three", ["one", "two bold line", "three"]),
        ("<nav>menu</nav><article><h1>A &amp; B</h1><p><b>x<br><p>y</article>rest", ["A & B", "x", "y"]),
        ("<body><header>site</header><main><header><h1>Title</h1></header>text<aside>more</aside></main></body>", ["Title", "text"]),
        ('<script>var a="<p>no</p>";</script><style>p{}</style><p title="a>b">yes</p><!-- <p>no</p> --><form>name</form>', ["yes"]),
        ('<div class="entry">text</div><div id="userComments"><p>first!</p></div><div class="no-js adSlot">buy</div>', ["text"]),
        ("<ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</table>", ["one", "two", "a", "b", "c"]),
        ("<form><article>inside</article></form><aside><article>other story</article></aside>", ["inside"]),
        ("a < b &lt;c&gt; &nbsp; d &unknown; <", ["a < b <c> d &unknown; <"]),
        ('<p>cut off <a href="x', ["cut off"]),
        ("<p hidden>no</p><p>1</p><hr/>2<script>never closed <p>3</p>", ["1", "2"]),
        ("", []),
        (" \n\t", []),
    ],
)
def test_blocks(html, blocks):
    assert texts(html) == blocks


def test_clutter_without_a_name_is_known_from_other_pages(spark):
    def page(i):
        return f"<div>Our site: news, sport</div><div class=x7><p>Story {i} tells this.</p><p>It goes on {i * i}.</p></div><div><span>Call us</span> now</div>"

    rows = [(i, f"https://News.example/{i}", page(i)) for i in range(30)] + [(50, "https://alone.example/", page(50)), (51, None, page(51)), (52, "https://news.example/x", None)]
    # All pages of one site are copies: nothing stands out, so all text stays.
    rows += [(i, "http://copies.example/", page(7)) for i in range(60, 80)]
    pages = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'kept' AS host", "1 AS row", "2 AS text").repartition(4)
    found = {r.page_id: r for r in html_text.extract_articles(pages).collect()}
    assert len(found) == len(rows)
    for i, _, html in rows:
        whole = f"Our site: news, sport\n\nStory {i} tells this.\n\nIt goes on {i * i}.\n\nCall us now"
        expected = "" if html is None else whole if 50 <= i < 60 else whole.replace(str(i * i), "49").replace(str(i), "7") if i >= 60 else "\n\n".join(whole.split("\n\n")[1:3])
        assert found[i].text == expected and found[i].n_chars == len(expected)


def test_no_pages(spark):
    assert html_text.extract_articles(spark.createDataFrame([], SCHEMA)).count() == 0
