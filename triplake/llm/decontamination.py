"""Find test items that leaked into training documents.

An item counts as leaked into a document that contains at least a given share
of its word shingles. Documents are far longer than items, so a sketch of the
whole document would drown an item; instead each item is sketched by its
smallest shingle hashes and the sketches are looked up in the documents'
shingles. Items are partitioned by size, and a partition's sketch length
follows from its largest possible item: a document that holds the required
share of an item can't miss all of that many shingles. Candidates are then
verified on all shingles of both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.common import read, saved
from triplake.operators.dimensions import small_side

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8


def _shingles(text: str, size: int) -> Column:
    """Hashes of all runs of ``size`` words, in order; none if there are fewer words.

    Words are lower-case runs of letters and digits. They are bound to a
    variable, so that they are split once and not again for every run.
    """
    plain = F.regexp_replace(F.lower(F.col(text).cast("string")), r"[^\p{L}\p{N}]+", " ")

    def runs(words: Column) -> Column:
        return F.when(F.size(words) >= size, F.transform(
            F.sequence(F.lit(0), F.size(words) - size),
            lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))).otherwise(
                F.array().cast("array<bigint>"))

    return F.transform(F.array(F.split(F.trim(plain), " ")), runs)[0]


def sketches(items: DataFrame, min_containment: float) -> DataFrame:
    """The smallest hashes of each item, as (``item``, ``hash``).

    Items fall into partitions of up to 1, 2, 4, 8 ... distinct shingles.
    """
    distinct = items.select("item", F.array_sort(F.array_distinct("shingles")).alias("hashes"))
    largest = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("hashes").cast("double"))))
    length = (F.floor(largest * (1 - min_containment) + 1e-9) + 1).cast("int")
    return (distinct.filter(F.size("hashes") > 0)
            .select("item", F.explode(F.slice("hashes", F.lit(1), length)).alias("hash")))


def leaks(docs: DataFrame, items: DataFrame, min_containment: float = MIN_CONTAINMENT,
          shingle: int = SHINGLE_WORDS, doc_key: str = "doc_id", item_key: str = "item_id",
          text: str = "text") -> DataFrame:
    """Pairs of a document and an item it contains.

    Returns ``doc_key``, ``item_key`` and ``containment``, the share of the
    item's distinct shingles found in the document. Null texts and items with
    fewer words than a shingle match nothing. Null keys are kept as keys. Rows
    with equal keys give one pair with the highest share. Other columns are
    left out.

    Items are few beside documents; their sketches are broadcast after a
    count of their rows, and joined by a shuffle when there are too many.
    """
    items = saved(items.select(F.col(item_key).alias("item"), _shingles(text, shingle).alias("shingles")))
    docs = docs.select(F.col(doc_key).alias("doc"), F.col(text).alias("_text"))

    # An inner explode would compute all shingles twice, first to test for any.
    seen = docs.select("doc", F.explode_outer(_shingles("_text", shingle)).alias("hash"))
    candidates = saved(seen.join(small_side(sketches(items, min_containment)), "hash")
                       .select("doc", "item").distinct())

    pairs = (candidates.withColumnRenamed("item", "_item")
             .join(small_side(items), F.col("_item").eqNullSafe(F.col("item")))
             .select(F.col("doc").alias("_doc"), "item", F.array_distinct("shingles").alias("wanted")))
    suspects = small_side(candidates.select(F.col("doc").alias("_doc")).distinct())
    texts = (docs.join(suspects, F.col("doc").eqNullSafe(F.col("_doc")), "left_semi")
             .select("doc", _shingles("_text", shingle).alias("shingles")))
    share = F.size(F.array_intersect("wanted", "shingles")) / F.size("wanted")
    return (texts.join(pairs, F.col("doc").eqNullSafe(F.col("_doc")))
            .groupBy(F.col("doc").alias(doc_key), F.col("item").alias(item_key))
            .agg(F.max(share).alias("containment"))
            .filter(F.col("containment") >= min_containment))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents, with the share of each item that was found."""
    return leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
