"""Search, conversations, busy days, incidents and pseudonyms, against plain Python."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import math
import re
import statistics
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from chatlens.functions.text import keyed_hash
from chatlens.operators.conversations import conversation_starts
from chatlens.plans import cleaning, conversations, incidents, keywords, search, sharing, stores
from chatlens.operators import keywords as K
from chatlens.operators import segment as S
from chatlens.sources import tables


@pytest.fixture(scope="module")
def merged(spark, sf0001):
    """Merged messages, each with its words: stop words and emoticons left out."""
    rows = stores.merged_messages(spark, sf0001).withColumn("id", F.struct("chat_group", "msg_id"))
    return [(r, words) for r, words in _with_words(spark, sf0001, rows, ["chat_group", "msg_id"])]


def _with_words(spark, folder, rows, key):
    faceless = rows.select(*key, F.regexp_replace("message", r"\[CQ:face,id=[0-9]+\]", "").alias("message"))
    tokens = S.segment_full(faceless, keywords.lexicon(spark, folder), key)
    stop = {r["entry"] for r in tables.read_stop_list(spark, folder).collect()}
    words = defaultdict(list)
    for t in tokens.collect():
        if t["word"] not in stop:
            words[tuple(t[k] for k in key)].append(t["word"])
    return [(r, words[tuple(r[k] for k in key)]) for r in rows.collect()]


def test_search_ranks_like_a_plain_score(spark, sf0001, merged):
    got = search.search_messages(spark, sf0001, n=40).collect()
    asked = {r["word"] for r in K.keyword_counts(spark.createDataFrame([(search.DEFAULT_SEARCH,)], "message string"), keywords.lexicon(spark, sf0001)).collect()}
    asked -= {r["entry"] for r in tables.read_stop_list(spark, sf0001).collect()}
    total, mean = len(merged), sum(len(w) for _, w in merged) / len(merged)
    holding = {w: sum(w in words for _, words in merged) for w in asked}
    scored = []
    for row, words in merged:
        score = 0.0
        for w in sorted(asked & set(words)):
            tf = words.count(w)
            rarity = math.log(1 + (total - holding[w] + 0.5) / (holding[w] + 0.5))
            score += rarity * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len(words) / mean))
        if asked & set(words):
            scored.append((round(score, 6), row))
    scored.sort(key=lambda s: (s[1]["chat_group"], s[1]["msg_id"]))
    scored.sort(key=lambda s: s[1]["log_time"], reverse=True)
    scored.sort(key=lambda s: s[0], reverse=True)
    assert len(got) == min(40, len(scored)) > 0
    assert [(r["chat_group"], r["msg_id"]) for r in got] == [(r["chat_group"], r["msg_id"]) for _, r in scored[:40]]
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    assert all(abs(r["score"] - s) < 1e-5 for r, (s, _) in zip(got, scored))


def test_search_ignores_order_and_repeats_and_finds_nothing_for_no_word(spark, sf0001):
    one = search.search_messages(spark, sf0001, "耳机 自行车", n=15).collect()
    assert one == search.search_messages(spark, sf0001, "自行车 自行车 耳机", n=15).collect()
    assert search.search_messages(spark, sf0001, "").collect() == []
    assert search.search_messages(spark, sf0001, "qqqzzzqqq").collect() == []


def test_conversations_equal_a_plain_split(spark, sf0001, merged):
    expected, last = {}, {}
    timed = []
    for row, words in merged:
        try:
            at = dt.datetime.strptime(row["log_time"], "[%Y-%m-%d %H:%M:%S]")
        except (TypeError, ValueError):
            continue
        timed.append((row["chat_group"], at, row["sender"], words))
    for group, at, sender, words in sorted(timed, key=lambda t: t[:2]):
        if group not in last or at - last[group][1] > dt.timedelta(minutes=30):
            last[group] = [at, at]
            expected[group, at] = [at, 0, set(), Counter()]
        last[group][1] = at
        own = expected[group, last[group][0]]
        own[0], own[1] = at, own[1] + 1
        own[2].add(sender)
        own[3].update(words)
    got = conversations.conversation_digests(spark, sf0001).collect()
    assert len(got) == len(expected) and sum(r["messages"] for r in got) == len(timed)
    for r in got:
        end, n, senders, words = expected[r["chat_group"], r["started_at"]]
        top = sorted(words, key=lambda w: (-words[w], w))[:5]
        assert (r["ended_at"], r["messages"], r["senders"], r["top_words"]) == (end, n, len(senders), top)


def test_conversations_cross_days_and_may_last_for_days(spark):
    # Made-up seconds: one group speaks every half hour for three days, another rarely.
    steady = [("steady", 1800 * i) for i in range(150)]
    rare = [("rare", s) for s in (86_399, 86_400, 86_400, 88_201, 400_000)]
    got = conversation_starts(spark.createDataFrame(steady + rare, "chat_group string, second bigint"), 1800).collect()
    starts = {(r["chat_group"], r["second"]): r["start"] for r in got}
    assert all(starts[row] == 0 for row in steady)
    assert [starts["rare", s] for s in (86_399, 86_400, 88_201, 400_000)] == [86_399, 86_399, 88_201, 400_000]


def test_messages_without_group_or_time_open_no_conversation(spark):
    # Made-up seconds, one of them twice.
    rows = [("a", 5), ("a", 5), ("a", None), (None, 5), (None, None)]
    got = conversation_starts(spark.createDataFrame(rows, "chat_group string, second bigint"), 1800).collect()
    assert [tuple(r) for r in got] == [("a", 5, 5)]


def test_event_days_equal_exact_fractions(spark, sf0001):
    messages = conversations.messages(spark, sf0001).where("chat_group is not null")
    rows = _with_words(spark, sf0001, messages.select("log_file", "line_no", "log_date", "chat_group", "message"), ["log_file", "line_no"])
    first, last = tables.read_log_lines(spark, sf0001).agg(F.min("log_date"), F.max("log_date")).first()
    calendar = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    counts, words = Counter(), defaultdict(Counter)
    for r, found in rows:
        counts[r["chat_group"], r["log_date"]] += 1
        words[r["chat_group"], r["log_date"]].update(found)
    expected = {}
    for group, day in counts:
        usual = statistics.median(counts[group, d] for d in calendar)
        if counts[group, day] < 4 or counts[group, day] < 2 * usual:
            continue
        here, others = words[group, day], Counter()
        for d in calendar:
            if d != day:
                others.update(words[group, d])
        lift = {w: Fraction(n, here.total()) - (Fraction(others[w], others.total()) if others else 0) for w, n in here.items()}
        top = sorted((w for w in lift if lift[w] > 0), key=lambda w: (-lift[w], w))[:10]
        expected[day, group] = (counts[group, day], float(usual), top)
    got = conversations.event_days(spark, sf0001, least=4, times=2).collect()
    assert {(r["log_date"], r["chat_group"]): (r["messages"], r["usual"], r["words"]) for r in got} == expected
    assert expected


@pytest.mark.parametrize("block", [1, 7, 1 << 16])
def test_incidents_equal_a_plain_reading(spark, sf0001, block):
    lines = cleaning.dedupe_deliveries(spark, sf0001).collect()
    entries, current = [], None
    for r in sorted(lines, key=lambda r: (r["log_file"], r["line_no"])):
        if current is None or current[0] != r["log_file"]:
            current = [r["log_file"], None]
        opening = re.match(r"(\[\S+ \S+\]) \[([A-Z]+)\]: ", r["line"])
        if opening:
            current[1] = [opening[2], r["line"][opening.end() :], None, r["log_file"].split("/")[1], opening[1]]
            entries.append(current[1])
        elif current[1] and r["line"].strip():
            current[1][2] = r["line"]
    groups = defaultdict(list)
    for level, text, cause, instance, at in entries:
        if level not in ("INFO", "DEBUG"):
            groups[level, re.sub("[0-9]+", "#", text), cause and re.sub("[0-9]+", "#", cause)].append((instance, at))
    expected = {k: (len(v), len({i for i, _ in v}), min(a for _, a in v), max(a for _, a in v)) for k, v in groups.items()}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in incidents.bot_incidents(spark, sf0001, block).collect()}
    assert got == expected and expected


def test_pseudonyms(spark, sf0001):
    clean = {(r["log_file"], r["line_no"]): r for r in cleaning.clean_logs(spark, sf0001).collect()}
    got = sharing.pseudonymized_messages(spark, sf0001, "a made-up secret").collect()
    assert len(got) == len(clean)
    member = {}
    for r in got:
        source = clean[r["log_file"], r["line_no"]]
        assert r["message"] == re.sub("[0-9]{5,}", "#", source["message"])
        assert (r["member"] is None) == (source["sender"] is None)
        if source["sender"] is not None:
            number = re.findall(r"\(([0-9]+)\)", source["sender"])
            assert member.setdefault(int(number[-1]) if number else source["sender"], r["member"]) == r["member"]
    assert len(set(member.values())) == len(member)
    others = {r["member"] for r in sharing.pseudonymized_messages(spark, sf0001).collect()} - {None}
    assert not others & set(member.values())


def test_keyed_hash_is_hmac(spark):
    texts = spark.createDataFrame([("",), ("小明(12)",), ("x" * 500,), (None,)], "t string")
    for key in ("k", "a long made-up key " * 9):
        for text, value in texts.select("t", keyed_hash("t", key)).collect():
            assert value == (None if text is None else hmac.new(key.encode(), text.encode(), hashlib.sha256).hexdigest())


def test_member_identity(spark):
    # Made-up labels; one number may be written in several ways.
    labels = ["甲(007)", "乙(7)", "丙(0)", "(8)丁", "number 7", "戊(x)", None]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in labels], "s string").select(sharing.member_identity("s")).collect()]
    assert got == ["number 7", "number 7", "number 0", "number 8", "label number 7", "label 戊(x)", None]
