"""Main text of pages: the reader, tree matching, and what the pages of a host share."""

from __future__ import annotations

import pytest

from chatlens.llm import page_text as P


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        ("<p>one<p> two \n\t three<br>four</p>five", "one\ntwo three four\nfive"),
        ("<p><b>bold<p>next</b> word", "bold\nnext word"),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>", "a\nb\nc\nd"),
        ("a<!-- <p>no</p> -->b<!doctype x><?pi?>c", "abc"),
        ("<script>if (a < b) '</p>'</script><style>p{}</style>x<title>t</title>", "x"),
        ("<script>never closed <p>x", ""),
        ("<nav>menu</nav><p>text</p><footer>foot<p>more</footer>", "text"),
        ("<header>site</header><article><header><h1>Title</h1></header>x</article>", "Title\nx"),
        ("<p>teaser</p><main><p>intro</p><article>body</article></main>", "body"),
        ("<p>teaser</p><main><p>intro</p></main>", "intro"),
        ("<article>a<div class='comments'><article>reader</article></div>b</article>", "a\nb"),
        ("x<span class=ad>buy <span>now</span> here</span>y", "x\ny"),
        ('<body class="has-sidebar menu"><p id=intro>kept</p><div id="cookie-notice">no</div>', "kept"),
        ('<p title="a > b" class=x>t</p><p title="unclosed>lost', "t"),
        ("1 < 2 &lt;b&gt; &am &#65;&notanentity; <", "1 < 2 <b> &am A¬anentity; <"),
        ("<p>a&nbsp;b</p></p></div></x>c", "a b\nc"),
    ],
)
def test_reading(source, text):
    assert P.main_text(source) == text


def test_reading_long_and_deep_pages_takes_no_longer_than_their_length():
    assert P.main_text("<div>" * 50_000 + "deep" + "</p></div>" * 50_000 + "x") == "deep\nx"
    assert P.main_text("<div class=" + '"<' * 100_000) == ""
    assert P.main_text("<<" * 100_000).startswith("<<")
    assert len(P.main_text("<p>word</p>" * 50_000).split("\n")) == 50_000
    many = "".join(f"<i{i}>x</i{i}>" for i in range(500))
    assert P.main_text(many).count("x") == 500 and len(P.Page(many).places) <= P.MAX_CHILDREN + 1


def test_simple_tree_matching():
    a = P.read_outline("page(nav(ul(li()))div.a(p())div.b(h1()p()))")
    b = P.read_outline("page(div.b(h1()p()table())nav(ul()))")
    size, pairs = P.match_trees(a, b)
    assert size == 4 and dict(pairs) == {0: 0, 6: 1, 7: 2, 8: 3}
    assert P.match_trees(a, a)[0] == 9 and P.match_trees(a, P.read_outline("x()")) == (0, [])


# Invented pages of a site that names no part of its layout.
LAYOUT = "<div><a>Home</a> <a>Shop</a></div><div><h2>{title}</h2><p>{first}</p><p>{second}</p><p>Thank you for reading</p></div><div>Made by us</div>"


def site(host: str, articles: list[tuple[str, str, str]]) -> list[tuple[str, str]]:
    return [(f"http://{host}/{i}", LAYOUT.format(title=t, first=a, second=b)) for i, (t, a, b) in enumerate(articles)]


def test_text_that_all_articles_share_is_template(spark):
    big = [(f"Title {i}", f"First words of the article number {i}", "A common remark" if i % 2 else f"remark {i}") for i in range(12)]
    copies = [("Same", "An article that a host has published many times", "The end")] * 9
    small = [("One", "Only four pages", "x")] + [(f"T{i}", f"Text {i}", "y") for i in range(3)]
    rows = site("big.example", big) + site("copies.example", copies) + site("small.example", small)
    df = spark.createDataFrame(rows, "url string, html string").repartition(3)
    got = {r["url"]: r["text"] for r in P.extract_text(df).collect()}
    for i, article in enumerate(big):
        assert got[f"http://big.example/{i}"] == "\n".join(article)
    whole = "Home Shop\n{}\nThank you for reading\nMade by us"
    assert got["http://copies.example/0"] == whole.format("\n".join(copies[0]))
    assert got["http://small.example/0"] == whole.format("\n".join(small[0]))
    assert len(got) == len(rows)


def test_odd_rows_and_clashing_names(spark):
    schema = "url string, html string, text int, host string, `a.b` int, wrapper string"
    rows = [(None, None, 1, "h", 5, "w"), ("no address", "<p>x</p>", 2, None, None, None), ("no address", "<p>x</p>", 2, None, None, None)]
    got = P.extract_text(spark.createDataFrame(rows, schema))
    assert got.columns == ["url", "host", "a.b", "wrapper", "text"]
    assert sorted(map(tuple, got.collect()), key=repr) == [("no address", None, None, None, "x")] * 2 + [(None, "h", 5, "w", "")]
    assert P.extract_text(spark.createDataFrame([], schema)).collect() == []
