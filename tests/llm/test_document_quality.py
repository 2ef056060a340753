import os

import numpy as np

from triplake.llm import quality
from triplake.llm.common import read


def test_the_linear_form_equals_the_sum_over_pairs():
    rng = np.random.default_rng(1)
    model = quality.Model(0.3, rng.normal(size=quality.SLOTS), rng.normal(size=(quality.SLOTS, quality.FACTORS)))
    slots, values = quality.features(b"some words, and some more words", 31)
    values = values.astype(float)
    pairs = sum(values[i] * values[j] * model.vectors[slots[i]] @ model.vectors[slots[j]]
                for i in range(len(slots)) for j in range(i))
    raw = model.bias + (model.weights[slots] * values).sum() + pairs
    assert np.isclose(quality.predict(model, [(slots, values)])[0], 1 / (1 + np.exp(-raw)))


def test_held_out_accuracy(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = quality.document_quality(spark, data)
    rows = got.join(read(spark, data, "labels"), "doc_id").filter("held_out AND quality IS NOT NULL").toPandas()
    right = rows["predicted"] == rows["quality"]
    assert len(rows) > 500
    assert min(right[rows["quality"] == q].mean() for q in (0, 1)) > 0.95


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a good text", 11, "x"), (2, None, None, "x"), (2, None, None, "x"), (3, "", 0, None),
                                  (None, "z " * 50000, None, "x")], "doc_id long, text string, n_chars long, score string")
    labels = spark.createDataFrame([(1, 1), (3, 0), (3, None), (None, 1), (99, 0)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    scores = [r.score for r in quality.score(docs, model).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    none = quality.train(docs, labels.limit(0))
    assert {r.score for r in quality.score(docs.drop("n_chars"), none).collect()} == {0.5}
    assert quality.score(docs.limit(0), model).count() == 0
