"""Components, url verdicts and archive revisits."""

import datetime as dt
import random

from chatlens.llm.components import connected_components
from chatlens.llm.revisits import canonical_url, resolve_revisits
from chatlens.llm.url_rules import judge_urls, url_host, url_path


def test_components_equal_union_find(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(100, 160)]  # a chain
    edges += [(500, i) for i in range(501, 900)]  # a hub
    edges += [(rng.randint(1000, 1300), rng.randint(1000, 1300)) for _ in range(200)]
    edges += [(7, 7), (None, 3), (4, None), edges[0], edges[0][::-1]]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    found = connected_components(spark.createDataFrame(edges, "src int, dst int"))
    assert sorted(map(tuple, found.collect())) == sorted((x, root(x)) for x in list(parent))
    assert connected_components(spark.createDataFrame([], "src string, dst string")).count() == 0


def test_url_parts(spark):
    urls = ["HTTP://WWW.Example.com:80/A/b?q=/x#f", "x://h", "no scheme/x", None, "", "a://É.com/é#?", "s://h?://x/y"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    rows = [tuple(r) for r in df.select(url_host(df.url), url_path(df.url)).collect()]
    assert rows == [("www.example.com:80", "/A/b"), ("h", ""), ("", ""), ("", ""), ("", ""), ("É.com", "/é"), ("h", "")]


def test_blocks_reach_aliases_but_not_allowed_ones(spark):
    pages = {
        1: "http://bad.net/x/1",
        2: "http://alias.org/1",
        3: "http://far.org/1",
        4: "http://good.bad.net/x/ok/1",
        5: "http://alone.org/",
        6: "http://notbad.net/x/1",
        7: None,
        8: "http://alias.org/1",
    }
    links = [(pages[2], pages[1]), (pages[3], "http://unlisted.org/"), ("http://unlisted.org/", pages[2]), (pages[4], pages[1]), (None, pages[5])]
    rules = [("bad.net/x/", "block"), ("bad.net/x/ok/", "allow"), ("net/", "allow"), ("org/never", "block")]
    found = judge_urls(
        spark.createDataFrame(list(pages.items()), "page_id int, url string"),
        spark.createDataFrame(links, "src string, dst string"),
        spark.createDataFrame(rules, "pattern string, decision string"),
    )
    got = {r["page_id"]: (r["rule"], r["verdict"], r["blocked_by_alias"]) for r in found.collect()}
    assert got == {
        1: ("bad.net/x/", "block", False),
        2: (None, "block", True),
        3: (None, "block", True),
        4: ("bad.net/x/ok/", "allow", False),
        5: (None, "allow", False),
        6: ("net/", "allow", False),
        7: (None, "allow", False),
        8: (None, "block", True),
    }


def at(day, second=0):
    return dt.datetime(2025, 1, day, 0, 0, second)


def test_revisits_find_the_latest_earlier_response(spark):
    plain = {"ETag": '"1"', "Content-Type": "text/html", "X": "old"}
    rows = [
        (1, "http://h/a", at(1), "response", 200, plain),
        (2, "https://H:443/a/#top", at(1, 5), "revisit", 304, {"etag": 'W/"1"', "content-type": "none", "X": "new", "x": "dropped"}),
        (3, "http://h/a", at(9), "revisit", 304, {"ETag": '"2"'}),
        (4, "http://h/a", at(9), "response", 200, {"ETag": '"2"'}),  # as late as the revisit, so not earlier
        (5, "http://h/a", at(10), "revisit", 304, None),
        (6, "http://h/a", at(8), "response", 404, {"ETag": '"2"'}),
        (7, "http://h/b", at(8), "revisit", 304, {"A": "b"}),
        (8, None, at(8), "revisit", 304, {}),
        (9, "http://h/a", None, "revisit", 304, {}),
        (10, "http://h/a", at(1), "revisit", 304, {}),
    ]
    df = spark.createDataFrame(rows, "record_id int, url string, captured_at timestamp, kind string, status int, headers map<string,string>")
    got = {r["record_id"]: (r["response_id"], r["outcome"], r["headers"]) for r in resolve_revisits(df).collect()}
    assert got == {
        2: (1, "resolved", {"content-type": "text/html", "etag": 'W/"1"', "x": "new"}),
        3: (1, "changed", {"etag": '"2"'}),
        5: (4, "resolved", {"etag": '"2"'}),
        7: (None, "missing", {"a": "b"}),
        8: (None, "missing", {}),
        9: (None, "missing", {}),
        10: (None, "missing", {}),
    }
    assert resolve_revisits(df.limit(0)).count() == 0


def test_captures_of_one_page_share_a_url(spark):
    urls = ["http://A.org/x/", "https://a.org:443/x#y", "a.org/x"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    assert df.select(canonical_url(df.url)).distinct().count() == 1
    other = spark.createDataFrame([("http://h/go?to=/",), ("http://h/go?to=",), ("http://h/go/?to=",)], "url string")
    assert [r[0] for r in other.select(canonical_url(other.url)).collect()] == ["h/go?to=/", "h/go?to=", "h/go?to="]
