"""Turn a table of documents into packed training sequences.

Each stage reads what the one before it kept: low-quality documents go, one of
each group of near-duplicates stays, documents that contain benchmark items go,
secrets are masked, and the rest is packed into windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm import decontamination, packing, quality, secrets, simhash
from triplake.llm.common import read, saved
from triplake.operators.dimensions import small_side
from triplake.session import discard, new_run_dir


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` but those whose ``doc_id`` is in ``keys``; documents without an id stay."""
    return docs.join(small_side(saved(keys.select("doc_id").distinct())), "doc_id", "left_anti")


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones, rates at least even."""
    model = quality.train(docs, read(spark, data_dir, "labels"))
    return quality.score(docs, model).filter("score >= 0.5").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; repeated rows once."""
    groups = saved(simhash.near_duplicates(docs))
    kept = _without(docs, groups.filter("NOT doc_id <=> component_id"))
    repeated = saved(groups.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL").select("doc_id"))
    if repeated.isEmpty():
        return kept
    again = kept.join(small_side(repeated), "doc_id", "left_semi").distinct()
    return _without(kept, repeated).select(*docs.columns).union(again.select(*docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which no benchmark item is found."""
    return _without(docs, decontamination.leaks(docs, read(spark, data_dir, "benchmark"))).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with their secrets masked and their lengths brought up to date.

    Every find is masked, bare hex strings and long numbers included; none stays.
    """
    masked = secrets.mask_secrets(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all pieces and where they lie in the training sequences."""
    return packing.pack(docs, packing.vocabulary())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret masking", mask_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a staging folder.

    A stage's result is written to the shared checkpoint folder and read
    again, so a lost executor never repeats earlier stages. It is deleted once
    the next stage has written its own.
    """
    docs, before = read(spark, data_dir, "documents"), None
    for name, stage in STAGES:
        path = new_run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            discard(spark, before)
        before = path
    return docs
