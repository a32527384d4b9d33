"""Graph jobs against brute force, and sketch-based jobs against exact answers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatlens.plans import graph
from chatlens.plans.common import messages


def brute_threads(links: dict[tuple[str, int], int | None]):
    """Follow parents one by one; on a cycle the root is its smallest id."""
    out = {}
    for node in links:
        path = [node]
        seen = {node: 0}
        cur = node
        while links.get(cur) is not None:
            cur = (cur[0], links[cur])
            if cur in seen:
                cycle = path[seen[cur]:]
                root = min(cycle, key=lambda x: x[1])
                out[node] = (root[1], path.index(root) if root in path else None)
                break
            seen[cur] = len(path)
            path.append(cur)
        else:
            out[node] = (cur[1], len(path) - 1)
    return out


def test_threads_with_chains_cycles_and_tails(spark):
    # Invented links: a chain, a 3-cycle with a tail, a self-loop, and roots.
    rows = [
        ("g", 1, None), ("g", 2, 1), ("g", 3, 2), ("g", 4, 3),
        ("g", 10, 12), ("g", 11, 10), ("g", 12, 11), ("g", 13, 11), ("g", 14, 13),
        ("g", 20, 20), ("g", 21, 20),
        ("h", 1, 2), ("h", 2, None),
    ]
    links = spark.createDataFrame(rows, "chat_group string, v long, p long")
    got = {(r.chat_group, r.v): (r.anc, r.dist) for r in graph.resolve_threads(links, 10).collect()}
    want = brute_threads({(g, v): p for g, v, p in rows})
    for node, (root, _) in want.items():
        assert got[node][0] == root, node
    # Depth: links followed to reach the root.
    assert got[("g", 4)] == (1, 3)
    assert got[("g", 14)] == (10, 3)
    assert got[("g", 10)] == (10, 0) and got[("g", 11)] == (10, 1) and got[("g", 12)] == (10, 2)
    assert got[("g", 21)] == (20, 1) and got[("g", 20)] == (20, 0)
    assert got[("h", 1)] == (2, 1)


def test_reply_threads_match_brute_force(spark, sf001):
    out = graph.reply_threads(spark, sf001)
    nodes = graph.reply_nodes(graph.records(spark, sf001)).collect()
    import re

    ids = {(n.chat_group, n.msg_id) for n in nodes}
    links = {}
    for n in nodes:
        m = re.search(r"\[CQ:reply,id=(-?[0-9]+)\]", n.message)
        p = int(m.group(1)) if m else None
        links[(n.chat_group, n.msg_id)] = p if p is not None and (n.chat_group, p) in ids else None
    want = brute_threads(links)
    parents = {(g, p) for (g, _), p in links.items() if p is not None}
    involved = {k for k, p in links.items() if p is not None} | parents
    got = {(r.chat_group, r.msg_id): (r.root_msg_id, r.depth) for r in out.collect()}
    assert set(got) == involved
    for node in involved:
        assert got[node] == want[node], node


def test_pagerank_matches_power_iteration(spark):
    edges = [(1, 2, 2.0), (2, 3, 1.0), (3, 1, 1.0), (1, 3, 1.0), (4, 3, 1.0), (3, 5, 1.0)]
    df = spark.createDataFrame(edges, "src long, dst long, w double")
    got = {r.member_no: r.rank for r in graph.pagerank(df).collect()}
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        flow = m @ np.where(out > 0, r / np.where(out > 0, out, 1), 0)
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-6)
    for v in nodes:
        assert math.isclose(got[v], r[idx[v]], rel_tol=1e-6)


def shingles(t: str) -> set[str]:
    return {t[i:i + 3] for i in range(len(t) - 2)}


def test_mention_rank_matches_power_iteration(spark, sf0001):
    import re

    from chatlens.operators import logs as L

    recs = graph.records(spark, sf0001).where("sender IS NOT NULL AND sender <> 'self'")
    kept = L.clean_records(recs.withColumn("raw", F.col("message"))).select("sender", "raw").collect()
    weights: dict = {}
    for r in kept:
        m = re.search(r"\(([0-9]+)\)$", r.sender)
        if not m:
            continue
        src = int(m.group(1))
        for dst in re.findall(r"\[CQ:at,qq=([0-9]+)(?:,[^\]]*)?\]", r.raw):
            if int(dst) != src:
                weights[(src, int(dst))] = weights.get((src, int(dst)), 0) + 1
    nodes = sorted({a for a, _ in weights} | {b for _, b in weights})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (a, b), w in weights.items():
        m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        r = 0.15 / n + 0.85 * (m @ np.where(out > 0, r / np.where(out > 0, out, 1), 0) + dangling / n)
    got = {row.member_no: row.rank for row in graph.mention_rank(spark, sf0001).collect()}
    assert set(got) == set(nodes)
    for v in nodes:
        assert math.isclose(got[v], r[idx[v]], rel_tol=1e-6, abs_tol=1e-12)


def test_rank_rounds_broadcast_nothing(spark):
    nodes = spark.createDataFrame([(1,), (2,)], "node long")
    share = spark.createDataFrame([(1, 2, 1.0)], "src long, dst long, _f double")
    has_out = spark.createDataFrame([(1, True)], "node long, _has_out boolean")
    ranks = graph.next_ranks(nodes, share, has_out, nodes.withColumn("rank", F.lit(0.5)), 2, 0.85)
    assert {r.node: round(r["rank"], 6) for r in ranks.collect()} == {1: 0.2875, 2: 0.7125}
    assert "Broadcast" not in ranks._jdf.queryExecution().executedPlan().toString()
