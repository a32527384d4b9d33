"""The whole pipeline over the smallest tables, and over odd rows."""

import corpus_pipeline as pipeline


def test_stages_keep_their_promises(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in pipeline.STAGES[:-1]:
        docs = pipeline.materialize(stage(spark, docs, sf0001), pipeline.output_dir(spark, "stage"))
        assert docs.columns == columns, name
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > sizes[0] / 2
    tokens = pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert tokens.where("exact and n_tokens = size(ids)").count() == sizes[-1]


def test_odd_rows_and_clashing_columns(spark, sf0001):
    # Made-up rows without an id, with a repeated one, and a repeated row.
    bench = next(r["text"] for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect() if len((r["text"] or "").split()) > 20)
    texts = [None, "", "no key", "word " * 50_000, "word " * 50_000, "another text of the same id", f"text around {bench} an item", "beside it"]
    ids = [1, 2, None, 3, 3, 3, 4, 4]
    docs = spark.createDataFrame([(i, t, n, str(n)) for n, (i, t) in enumerate(zip(ids, texts))], "doc_id bigint, text string, score int, whole string")
    for name, stage in pipeline.STAGES:
        rows = stage(spark, docs, sf0001).collect()
        if name == "near duplicates":
            assert {r["score"] for r in rows} in ({0, 1, 2, 3, 5, 6, 7}, {0, 1, 2, 4, 5, 6, 7})
        elif name == "benchmark decontamination":
            assert {r["score"] for r in rows} == {0, 1, 2, 3, 4, 5, 7}
        assert len(rows) <= len(texts) and stage(spark, docs.limit(0), sf0001).count() == 0, name
