"""Quality and toxicity models: held-out accuracy on stored documents, and what odd rows give."""

import numpy as np
import pyarrow as pa
import pytest

from conftest import data_dir
from leadmill.llm import quality, queries, toxicity


def accuracy(spark, result, label, folder):
    """Mean share of held-out documents judged right, over both labels."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").selectExpr("doc_id", f"{label} as label")
    rows = result.where("held_out").join(labels, "doc_id").where("label is not null").groupBy("label").agg({"*": "count", "predicted": "sum"}).collect()
    right = {r.label: r["sum(predicted)"] / r["count(1)"] for r in rows}
    return (right[1] + 1 - right[0]) / 2


def test_held_out_quality(spark):
    folder = data_dir("sf0.1")
    result = queries.document_quality(spark, folder).cache()
    assert result.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert result.where("score between 0 and 1 and predicted = cast(score >= 0.3 as int)").count() == result.count()
    assert accuracy(spark, result, "quality", folder) > 0.9


def test_held_out_toxicity(spark):
    folder = data_dir("sf0.1")
    result = queries.document_toxicity(spark, folder).cache()
    assert result.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert accuracy(spark, result, "toxic", folder) > 0.9


def test_prior_is_found_for_separable_sets():
    rng = np.random.default_rng(0)
    good = rng.normal(3, 1, 4000)
    mixed = np.concatenate([rng.normal(3, 1, 2800), rng.normal(-3, 1, 1200)])
    assert quality.estimate_prior(good, mixed) == pytest.approx(0.7, abs=0.05)


def test_statistics_of_odd_texts():
    x = quality.features(pa.array([None, "", " \n", "é", "a a a a", "A" * 100_000]))
    assert np.isfinite(x).all() and (x[:2] == 0).all() and x[4, quality.KINDS + 2] == 0.75


def test_offending_sentences_are_located():
    # Made-up documents: "vile" is toxic wherever it stands, "big" never.
    bags = [(1, [[0, 1]]), (1, [[1], [0]]), (0, [[1]]), (0, [[1], [1]])] * 20
    weights, bias = toxicity.train(bags, 2, 0.01)
    model = toxicity.Model({"vile": float(weights[0]), "big": float(weights[1])}, bias, 0.01)
    score, offending = model.judge("A big day. What a VILE thing! Big.")
    assert score > 0.5 and offending == ["What a VILE thing"]
    assert model.judge("A big day.")[0] < 0.5 and model.judge(None) == (0.01, []) and model.judge("") == (0.01, [])


def test_no_labels_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None), (2, ""), (2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    assert {r.score for r in quality.score(docs, quality.fit(docs, labels.where("quality = 1"))).collect()} == {0.5}
    model = toxicity.fit(docs, labels)
    assert [r.score for r in toxicity.score(docs, model).collect()] == [0.0] * 4
    assert toxicity.drop_toxic(docs, model).count() == 4
    assert toxicity.score(docs.limit(0), model).collect() == []
