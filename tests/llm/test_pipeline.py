"""The corpus pipeline over made-up documents with one case for each stage."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from triplake.llm import packing
from triplake.llm.common import read

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, n):
    words = "the old river runs past a quiet town where people meet and talk about rain work and bread".split()
    return " ".join(rng.choice(words) + rng.choice(["", "", "s", ","]) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(3)
    folder = str(tmp_path_factory.mktemp("corpus"))
    item = prose(rng, 40)
    texts = [prose(rng, rng.randint(60, 300)) for _ in range(120)]
    junk = ["%%% ### " * rng.randint(50, 200) for _ in range(40)]
    special = [texts[0], texts[0], texts[1] + " " + item + " " + texts[2], prose(rng, 90) + " password = 'abcdefgh12345678'", None, ""]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts + junk + special)]
    rows.append(rows[5])
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 120)) for i in range(160)], "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_effect(spark, folder):
    docs = read(spark, folder, "documents")
    seen = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), COLUMNS)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        seen.append({r["doc_id"]: r["text"] for r in docs.collect()})
    good, single, clean, masked = seen
    assert set(range(120)) <= set(good) and not set(range(120, 160)) & set(good)
    assert set(range(120)) <= set(single) and not {160, 161} & set(single)
    assert docs.filter("doc_id = 5").count() == 1
    assert 162 in single and 162 not in clean and set(clean) | {162} == set(single)
    assert masked[163].endswith("[secret]'") and all(masked[i] == clean[i] for i in clean if i != 163)
    packed = corpus_pipeline.pack_documents(spark, docs, folder).collect()
    plain = Tokenizer.from_str(packing.vocabulary())
    for doc in (7, 163):
        ids = b"".join(r["ids"] for r in sorted((r for r in packed if r["doc_id"] == doc), key=lambda r: r["start"]))
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(masked[doc], add_special_tokens=False).ids + [1]


def test_run_leaves_only_its_result(spark, folder, monkeypatch):
    made = []
    new_run_dir = corpus_pipeline.new_run_dir
    monkeypatch.setattr(corpus_pipeline, "new_run_dir", lambda *a: made.append(new_run_dir(*a)) or made[-1])
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() > 100
    assert [os.path.exists(p.removeprefix("file:")) for p in made] == [False] * 4 + [True]


def test_stages_take_empty_tables(spark, folder):
    docs = read(spark, folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
