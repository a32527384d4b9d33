"""Tokenizing and counting: compared with a reference tokenizer and exact round trips."""

import os
import random

import pytest
import tiktoken

from chatlens.llm import token_counts
from chatlens.llm.byte_bpe import decode, encode, load_vocabulary
from chatlens.llm.token_counts import apply_edits, build_trees, count_edited

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Made up for the test: parts that meet every rule of cutting.
PARTS = [" ", "  ", "\n", "\t", "'", "''", "'s", "'re", "s", "t", "re", "ve", "ll", "e", "d", "S", "1", "²", "!", "==", "é", "中", "\u3000", "\u0301", "\x1c", "😀", "\x00", "\U0010ffff", "the "]


def made_up(rng, size):
    return "".join(rng.choice(PARTS) for _ in range(size))


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return load_vocabulary()


@pytest.fixture(scope="module")
def reference(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    return tiktoken.Encoding("reference", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def test_ids_equal_the_reference(vocabulary, reference):
    rng = random.Random(1)
    texts = [made_up(rng, rng.randint(0, 30)) for _ in range(5000)]
    texts += ["", None, "a" * 3000, "=" * 5001, "ab" * 2000, " " * 3000, "\n" * 777 + "x", "<|endoftext|>"]
    ids, offsets, bounds = vocabulary.encode(texts)
    for i, text in enumerate(texts):
        own = ids[bounds[i] : bounds[i + 1]].tolist()
        assert own == reference(text or ""), repr(text)
        assert vocabulary.decode(ids[bounds[i] : bounds[i + 1]], offsets[bounds[i] : bounds[i + 1]]).tobytes() == (text or "").encode()


def test_tables_round_trip(spark, vocabulary):
    rng = random.Random(2)
    rows = [(i, made_up(rng, 40), "kept") for i in range(700)] + [(700, None, None), (701, "", "x"), (701, "", "x"), (None, "long " * 100_000, "x")]
    df = spark.createDataFrame(rows, "id int, text string, ids string")
    found = decode(encode(df, vocabulary), vocabulary)
    assert found.columns == ["id", "text", "ids", "decoded"]
    assert all((r["text"] or "").encode() == bytes(r["decoded"]) for r in found.collect())
    assert encode(df.limit(0), vocabulary).count() == 0


@pytest.mark.parametrize("leaf", [1, 3, 64])
def test_counts_follow_edits(vocabulary, reference, leaf, monkeypatch):
    monkeypatch.setattr(token_counts, "LEAF_PIECES", leaf)
    rng = random.Random(leaf)
    texts = [made_up(rng, rng.randint(0, 60)).replace("\U0010ffff", "") for _ in range(400)]
    trees = build_trees(texts, vocabulary)
    for _ in range(4):
        edits = [(rng.randint(0, len(t) + 2), rng.choice([0, 0, 1, 3, 20]), made_up(rng, rng.choice([0, 1, 2, 9])).replace("\U0010ffff", "")) for t in texts]
        edits[rng.randrange(400)] = None
        apply_edits(texts, trees, vocabulary, edits)
        for text, tree in zip(texts, trees):
            assert (tree.tokens[1], tree.chars[1]) == (len(reference(text)), len(text))


def test_edits_of_a_table_reencode_little(spark, vocabulary, reference):
    long = "some words that fill the page, " * 2000
    edits = [(30_000, 5, "other"), (10**9, 3, "end")]
    df = spark.createDataFrame([(1, long, edits), (2, None, edits), (3, "", None), (3, "a b", None)], "doc_id int, text string, edits array<struct<at:int,removed:int,inserted:string>>")
    first = count_edited(df, vocabulary).cache()
    rows = {(r["doc_id"], r["text"]): r for r in first.collect()}
    assert all(r["tokens_after"] == len(reference(text)) for (_, text), r in rows.items())
    big = next(r for r in rows.values() if r["doc_id"] == 1)
    assert big["tokens_before"] == len(reference(long)) and 0 < big["chars_encoded"] < 2000
    more = first.where("doc_id = 1").selectExpr("doc_id", "text", "tree", "array(named_struct('at', 0, 'removed', 4, 'inserted', 'No')) as edits")
    once = count_edited(more, vocabulary, tree_col="tree").first()
    assert once["tokens_before"] == big["tokens_after"] and once["tokens_after"] == len(reference("No" + big["text"][4:]))
