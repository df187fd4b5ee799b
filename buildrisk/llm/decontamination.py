"""Test items of a benchmark that stand inside documents.

An item is contained in a document if the document has enough of the item's shingles of five
words, however long the document is.  The items are partitioned by size.  Each partition keeps
so many minimum hashes per item that a document without any of them can't contain enough of it:
one more than the largest number of shingles that may be missing.  Documents that have a
minimum hash of an item are candidates, and for these the shingles themselves are compared.

Words are compared in lower case.  Defined results: null and empty texts match nothing, like
items of fewer than five words and rows without id; repeated rows count once; an item may be in
many documents and a document may have many items; empty tables give an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buildrisk.llm.saved import saved

SHINGLE = 5


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _runs(words: Column, join: Callable[[list[Column]], Column]) -> Column:
    """``join`` of every SHINGLE neighbouring elements of an array, in one pass over it."""
    shifted = [F.slice(words, k + 1, F.greatest(F.size(words) - SHINGLE + 1, F.lit(0)))
               .alias(f"w{k}") for k in range(SHINGLE)]
    return F.transform(F.arrays_zip(*shifted), lambda run: join([run[f"w{k}"] for k in range(SHINGLE)]))


def _hashes(words: Column) -> Column:
    """A hash for each shingle, from the hashes of its words."""
    return _runs(F.transform(words, lambda w: F.xxhash64(w)), lambda run: F.xxhash64(*run))


def _shingles(words: Column) -> Column:
    return F.array_distinct(_runs(words, lambda run: F.concat_ws(" ", *run)))


def minimum_hashes(items: DataFrame, threshold: float) -> DataFrame:
    """(item, hash): the least hashes of each item, as many as its partition by size needs."""
    hashes = F.array_sort(F.array_distinct(_hashes(F.col("words"))))
    largest = F.pow(2, F.ceil(F.log2(F.size("hashes"))))  # size of the largest item of the partition
    missing = F.floor(largest * (1 - threshold) + 1e-9).cast("int")
    return items.withColumn("hashes", hashes).where("size(hashes) > 0") \
        .select("item", F.explode(F.slice("hashes", 1, missing + 1)).alias("hash"))


def contained_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8, doc_key: str = "doc_id",
                    item_key: str = "item_id", text: str = "text") -> DataFrame:
    """(document, item, containment) wherever ``threshold`` of an item's shingles are in a document."""
    texts = docs.select(F.col(doc_key).alias("doc"), F.col(text).alias("text")).where("doc is not null")
    tests = items.select(F.col(item_key).alias("item"), _words(F.col(text)).alias("words")) \
        .where("item is not null")
    # Saved, so that their size is known when Spark chooses between broadcast and shuffle.
    wanted = saved(minimum_hashes(tests, threshold).distinct(), "minimum_hashes")
    probes = texts.select("doc", _words(F.col("text")).alias("words")) \
        .select("doc", F.explode(_hashes(F.col("words"))).alias("hash"))
    candidates = saved(probes.join(wanted, "hash").select("doc", "item").distinct(), "candidate_items")
    parts = saved(tests.select("item", F.explode(_shingles(F.col("words"))).alias("shingle")).distinct(),
                  "item_shingles")
    sizes = parts.groupBy("item").agg(F.count("shingle").alias("n"))
    found = texts.join(candidates.select("doc").distinct(), "doc") \
        .select("doc", F.explode(_shingles(_words(F.col("text")))).alias("shingle")) \
        .join(parts, "shingle").join(candidates, ["doc", "item"]) \
        .groupBy("doc", "item").agg(F.count_distinct("shingle").alias("found"))
    return found.join(sizes, "item").where(F.col("found") >= threshold * F.col("n") - 1e-9).select(
        F.col("doc").alias(doc_key), F.col("item").alias(item_key),
        (F.col("found") / F.col("n")).alias("containment"))
