"""Learned operators by held-out accuracy, vector search by recall, and the whole pipeline."""

import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadpulse.llm.line_quality import marginals, quality_report
from roadpulse.llm.toxicity import fit_toxicity, score_toxicity
from roadpulse.llm.training import held_out
from roadpulse.llm.vector_search import nearest_neighbours
from roadpulse.sources.tables import read_table


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_quality_on_held_out_documents(spark, tables):
    labels = read_table(spark, tables, "labels")
    rows = quality_report(read_table(spark, tables, "documents"), labels).join(labels, "doc_id").where("held_out").select("predicted", "quality").collect()
    assert len(rows) > 300 and np.mean([p == q for p, q in rows]) > 0.97


def test_toxicity_on_held_out_documents(spark, tables):
    labels = read_table(spark, tables, "labels").withColumnRenamed("toxic", "label")
    scored = score_toxicity(read_table(spark, tables, "documents"), labels, label_col="label").join(labels, "doc_id")
    rows = scored.where(held_out("doc_id")).select("toxic", "label").collect()
    found, true = np.array(rows).T
    assert true[found == 1].mean() > 0.95 and found[true == 1].mean() > 0.8


def test_toxicity_despite_copies_of_a_long_text():
    # Invented words: one long toxic text with many copies, and a rarer word of abuse in other toxic texts.
    rng = np.random.default_rng(2)
    letters = lambda i: "".join(chr(97 + int(c)) for c in f"{i:04d}")
    plain = lambda: " ".join("o" + letters(i) for i in rng.integers(0, 500, 20))
    long = " ".join("o" + letters(i) for i in range(300))
    texts = [long] * 400 + [f"{plain()} grumblefink" for _ in range(60)] + [plain() for _ in range(600)]
    model = fit_toxicity(pa.array(texts), np.r_[np.ones(460), np.zeros(600)])
    found = model.predict(pa.array([f"{plain()} grumblefink" for _ in range(50)] + [plain() for _ in range(50)]))[:, -1] >= 0.3
    assert found[:50].mean() > 0.9 and found[50:].mean() < 0.1


def test_kinds_of_abuse_are_learned_and_improve_the_chain():
    # Invented words: two kinds of abuse with words of their own, beside plain words that all texts share.
    rng = np.random.default_rng(3)
    word = lambda kind, i: kind + "".join(chr(97 + int(c)) for c in f"{i:02d}")
    some = lambda kind, n: [word(kind, i) for i in rng.integers(0, 12, n)]
    sort = rng.permutation(np.arange(600) % 4)
    texts = [" ".join(some("plain", 15) + (some("xx", 4) if k == 0 else some("yy", 4) if k == 1 else [])) for k in sort]
    toxic = (sort < 2).astype(float)
    model = fit_toxicity(pa.array(texts), toxic)
    found = model.predict(pa.array(texts))
    kinds = np.argmax(found[:, :-1], axis=1)
    first, second = kinds[sort == 0], kinds[sort == 1]
    assert len(set(first)) == len(set(second)) == 1 and first[0] != second[0]
    assert found[toxic == 1, -1].min() > 0.5 > found[toxic == 0, -1].max() and found[toxic == 0].max() < 0.5
    # The last model's weights for the categories before it, which flat models would lack.
    assert len(model.chain[-1]) == len(model.vocabulary) + 3 and (model.chain[-1][-3:-1] > 0.1).all()


def test_marginals_equal_enumeration():
    speaks, stay = np.array([0.5, -1.0, 2.0, 0.3]), np.array([0.7, 1.1])
    good, pairs = marginals(speaks, np.array([0, 3, 4]), stay)
    states = np.array(np.meshgrid([0, 1], [0, 1], [0, 1])).reshape(3, -1).T
    both = lambda s, v: ((s[:, 1:] == v) & (s[:, :-1] == v)).sum(axis=1)
    weight = np.exp(states @ speaks[:3] + stay[0] * both(states, 0) + stay[1] * both(states, 1))
    weight /= weight.sum()
    assert np.allclose(good, [*(weight @ states), 1 / (1 + np.exp(-0.3))])
    assert np.allclose(pairs, [weight @ both(states, 0), weight @ both(states, 1)])


def test_models_without_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, "text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality_report(docs, labels).count() == 2 and score_toxicity(docs, labels).count() == 2


def test_vector_search_recall(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 1, (3000, 1))
    x[100:400] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16), (3003, [None] * 16), (None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(4)
    found = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 3000, 20):
        score = (x[q] * x).sum(axis=1)
        hits += len({i for i in np.lexsort((np.arange(3000), -score)).tolist() if i != q}.intersection(found[q]) & {*[i for i in np.lexsort((np.arange(3000), -score)).tolist() if i != q][:10]})
    assert set(found) == set(range(0, 3000, 20)) and hits / (150 * 10) > 0.9


def _nearest(x, ids, q, count):
    score = (x[q] * x).sum(axis=1)
    order = np.lexsort((ids, -score))
    return [(int(ids[i]), score[i]) for i in order[: count + 1] if i != q][:count]


@pytest.mark.parametrize("exact", [False, True])
def test_every_query_finds_enough_vectors_whatever_their_lengths(spark, exact):
    # More lists than a query reads at first, one vector 10,000 times longer, and many copies beside a small cluster.
    rng = np.random.default_rng(5)
    x = np.repeat(rng.normal(size=(400, 12)), 50, axis=0) + 0.4 * rng.normal(size=(20_000, 12))
    x[7] *= 10_000
    x[3_000:9_000] = x[3_000]
    x[9_000:9_006] = x[3_000] + 0.01 * rng.normal(size=(6, 12))
    ids = np.arange(len(x)) * 3
    table = spark.createDataFrame(pd.DataFrame({"vec_id": ids, "embedding": x.tolist()})).repartition(4)
    rows = nearest_neighbours(table, table.where("vec_id % 300 = 0"), exact=exact).orderBy("query_id", "rank").collect()
    found = {}
    for r in rows:
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    hits = []
    for q in range(0, len(x), 100):
        true = _nearest(x, ids, q, 20)
        got = found[ids[q]]
        assert [rank for rank, _, _ in got] == list(range(1, 21))
        assert np.allclose([score for _, _, score in got], [(x[q] * x[vec_id // 3]).sum() for _, vec_id, _ in got], rtol=1e-12)
        hits.append(len({i for i, _ in true} & {i for _, i, _ in got}) / 20)
    assert np.mean(hits) >= (1 if exact else 0.9)


def test_vector_search_without_rows(spark):
    table = spark.createDataFrame([(1, [1e-200, 0.0]), (2, [1e200, 1e200]), (3, [0.0, 0.0]), (4, None)], "vec_id long, embedding array<double>")
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in nearest_neighbours(table, table).orderBy("query_id").collect()] == [(1, 1, 2), (2, 1, 1)]


def test_pipeline_on_odd_rows(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    out = corpus_pipeline.run(spark, tables)
    documents = read_table(spark, tables, "documents")
    assert out.columns == [*documents.columns, "token_ids"] and 0 < out.count() and out.where(F.col("token_ids").isNull()).count() == 0
