"""Graph jobs over reply and mention links: reply pairs, reply threads, mention rank.

Iterative jobs cut their lineage every round with ``checkpoint()`` into the
session's shared checkpoint folder, so a lost executor costs one round, and
plans stay small however many rounds run.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions import patterns as P
from chatlens.functions.text import last_number, trailing_msg_id
from chatlens.operators import logs as L
from chatlens.plans.cleaning import DELIVERED_LINES_SQL
from chatlens.plans.common import records
from chatlens.session import checkpoint_dir

DAMPING = 0.85


def reply_nodes(recs: DataFrame) -> DataFrame:
    """One node per ``(chat_group, msg_id)`` of received records ending in `` (<id>)``.

    Copies in several files agree; the copy of the smallest file stands for
    the key. Returns ``chat_group, msg_id, sender, message``.
    """
    received = recs.where(F.col("sender").isNotNull() & (F.col("sender") != "self"))
    with_id = received.withColumn("msg_id", trailing_msg_id("message", spaced=True)).where(F.col("msg_id").isNotNull())
    nodes = with_id.groupBy("chat_group", "msg_id").agg(
        F.min_by(F.struct("sender", "message"), F.struct("log_file", "line_no")).alias("_n")
    )
    return nodes.select("chat_group", "msg_id", F.col("_n.sender").alias("sender"), F.col("_n.message").alias("message"))


def reply_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group: how often each sender replied to each other sender, by reply codes."""
    nodes = reply_nodes(records(spark, data_dir))
    codes = nodes.select(
        "chat_group",
        F.col("sender").alias("from_sender"),
        F.explode(F.regexp_extract_all("message", F.lit(P.REPLY), 1)).alias("_to"),
    ).withColumn("_to", F.col("_to").try_cast("bigint"))
    targets = nodes.select("chat_group", F.col("msg_id").alias("_to"), F.col("sender").alias("to_sender"))
    resolved = codes.join(targets, ["chat_group", "_to"])
    return resolved.groupBy("chat_group", "from_sender", "to_sender").agg(F.count(F.lit(1)).alias("replies"))


def _climb(links: DataFrame, max_rounds: int) -> DataFrame:
    """Pointer doubling over ``chat_group, v, p`` (``p`` null at a root).

    Returns ``chat_group, v, anc, dist, mn``: after the rounds, ``anc`` is the
    root reached, or a node on the cycle the path runs into; ``dist`` counts
    the links followed and ``mn`` is the smallest id on the way, both ends
    included.
    """
    state = links.select(
        "chat_group",
        "v",
        F.coalesce("p", "v").alias("anc"),
        F.when(F.col("p").isNotNull(), 1).otherwise(0).cast("bigint").alias("dist"),
        F.least("v", F.coalesce("p", "v")).alias("mn"),
    ).checkpoint()
    for _ in range(max_rounds):
        other = state.select(
            "chat_group",
            F.col("v").alias("anc"),
            F.col("anc").alias("_anc"),
            F.col("dist").alias("_dist"),
            F.col("mn").alias("_mn"),
        )
        step = state.join(other, ["chat_group", "anc"]).select(
            "chat_group",
            "v",
            F.col("_anc").alias("anc"),
            (F.col("dist") + F.col("_dist")).alias("dist"),
            F.least("mn", "_mn").alias("mn"),
            (F.col("_dist") > 0).alias("_moved"),
        ).checkpoint()
        moved = step.where("_moved").limit(1).count()
        state = step.drop("_moved")
        if moved == 0:
            break
    return state


def resolve_threads(links: DataFrame, max_group_size: int) -> DataFrame:
    """Thread root and depth for every node of ``chat_group, v, p``.

    A path that ends at a node without parent has that node as root. A path
    that runs into a cycle has the cycle's smallest id as root; cutting that
    node's own link turns the component into a tree, and a second climb gives
    the depths.
    """
    rounds = max(1, math.ceil(math.log2(max(max_group_size, 2)))) + 1
    first = _climb(links, rounds)
    has_parent = links.where(F.col("p").isNotNull()).select("chat_group", F.col("v").alias("anc"))
    rooted = first.join(has_parent, ["chat_group", "anc"], "left_anti")
    cyclic = first.join(has_parent, ["chat_group", "anc"], "left_semi")
    cycle_min = first.select("chat_group", F.col("v").alias("anc"), F.col("mn").alias("_root"))
    marked = cyclic.join(cycle_min, ["chat_group", "anc"]).select("chat_group", "v", "_root")
    cut = links.join(marked, ["chat_group", "v"]).select(
        "chat_group", "v", F.when(F.col("v") == F.col("_root"), F.lit(None)).otherwise(F.col("p")).alias("p")
    )
    second = _climb(cut, rounds)
    return rooted.select("chat_group", "v", "anc", "dist").unionByName(second.select("chat_group", "v", "anc", "dist"))


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each replying or replied-to message with its thread root and depth."""
    checkpoint_dir(spark)
    nodes = reply_nodes(records(spark, data_dir))
    first_reply = F.regexp_extract("message", P.REPLY, 1)
    asked = nodes.select(
        "chat_group",
        F.col("msg_id").alias("v"),
        F.when(F.col("message").rlike(P.REPLY), first_reply.try_cast("bigint")).alias("_p"),
    )
    known = nodes.select("chat_group", F.col("msg_id").alias("_p"), F.lit(True).alias("_known"))
    links = asked.join(known, ["chat_group", "_p"], "left").select(
        "chat_group", "v", F.when(F.col("_known"), F.col("_p")).alias("p")
    ).checkpoint()
    parents = links.where(F.col("p").isNotNull()).select("chat_group", F.col("p").alias("v")).distinct()
    children = links.where(F.col("p").isNotNull()).select("chat_group", "v")
    involved = children.unionByName(parents).distinct()
    sizes = links.groupBy("chat_group").count().agg(F.max("count")).first()[0] or 1
    resolved = resolve_threads(links, int(sizes))
    out = resolved.join(involved, ["chat_group", "v"], "left_semi")
    return out.select(
        "chat_group",
        F.col("v").alias("msg_id"),
        F.col("anc").alias("root_msg_id"),
        F.col("dist").cast("int").alias("depth"),
    )


def mention_edges(recs: DataFrame) -> DataFrame:
    """Weighted mention links ``src, dst, w`` between member numbers, self-mentions left out.

    Mentions are read from the stitched record of each received message that
    the cleaning keeps.
    """
    received = recs.where(F.col("sender").isNotNull() & (F.col("sender") != "self"))
    kept = L.clean_records(received.withColumn("raw", F.col("message")))
    mentions = kept.select(
        last_number("sender").alias("src"),
        F.explode(F.regexp_extract_all("raw", F.lit(P.MENTION), 1)).alias("dst"),
    ).withColumn("dst", F.col("dst").try_cast("bigint"))
    valid = mentions.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    return valid.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w"))


def next_ranks(nodes: DataFrame, share: DataFrame, has_out: DataFrame, ranks: DataFrame, n: int, damping: float) -> DataFrame:
    """One round of the walk: ``node, rank`` after every node has passed its rank on.

    The tables are joined by shuffle, as broadcasting them would send them
    through the driver again in every round.
    """
    dangling = ranks.join(has_out.hint("merge"), "node", "left").where(F.col("_has_out").isNull()).agg(
        F.coalesce(F.sum("rank"), F.lit(0.0))
    ).scalar()
    flow = share.join(ranks.withColumnRenamed("node", "src").hint("merge"), "src").groupBy(F.col("dst").alias("node")).agg(
        F.sum(F.col("rank") * F.col("_f")).alias("_in")
    )
    return nodes.join(flow.hint("merge"), "node", "left").select(
        "node",
        (F.lit((1 - damping) / n) + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + dangling / F.lit(n))).alias("rank"),
    )


def pagerank(edges: DataFrame, damping: float = DAMPING, tol: float = 1e-10) -> DataFrame:
    """Stationary ranks of the weighted graph, dangling mass spread evenly; ranks sum to 1.

    The total change shrinks by at least ``damping`` in every round, so the
    rounds end by themselves.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    edges = edges.checkpoint()
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "member_no bigint, rank double")
    out_w = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    share = edges.join(out_w.hint("merge"), "src").select("src", "dst", (F.col("w") / F.col("_out")).alias("_f")).checkpoint()
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("_has_out"))
    ranks = nodes.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    while True:
        new = next_ranks(nodes, share, has_out, ranks, n, damping).checkpoint()
        delta = new.join(ranks.withColumnRenamed("rank", "_old").hint("merge"), "node").agg(
            F.sum(F.abs(F.col("rank") - F.col("_old")))
        ).first()[0]
        ranks = new
        if delta is not None and delta < tol:
            break
    return ranks.select(F.col("node").alias("member_no"), "rank")


def mention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members ranked by damped random-walk scores over the weighted mention graph."""
    return pagerank(mention_edges(records(spark, data_dir)))


# Reference SQL for DuckDB; see cleaning.py for the shared log CTEs.
REPLY_PAIRS_SQL = (
    "WITH" + DELIVERED_LINES_SQL
    + r""", ids AS (
  SELECT *, CAST(regexp_extract(message, ' \((-?[0-9]+)\)$', 1) AS BIGINT) AS msg_id FROM stitched
  WHERE sender IS NOT NULL AND sender <> 'self' AND regexp_matches(message, ' \((-?[0-9]+)\)$')
), nodes AS (
  SELECT chat_group, msg_id, arg_min(sender, (log_file, line_no)) AS sender, arg_min(message, (log_file, line_no)) AS message
  FROM ids GROUP BY chat_group, msg_id
), codes AS (
  SELECT chat_group, sender AS from_sender,
         CAST(unnest(regexp_extract_all(message, '\[CQ:reply,id=(-?[0-9]+)\]', 1)) AS BIGINT) AS to_id
  FROM nodes
)
SELECT c.chat_group, c.from_sender, n.sender AS to_sender, count(*) AS replies
FROM codes c JOIN nodes n ON n.chat_group IS NOT DISTINCT FROM c.chat_group AND n.msg_id = c.to_id
GROUP BY 1, 2, 3
"""
)
