"""From raw documents to encoded training text.

``STAGES`` names the steps in order.  Each takes (spark, docs, data_dir) and returns the
documents it keeps; its result is written as Parquet and read again by the next.  The last adds
the pieces that a language model is trained on.

Rows may repeat, and any column may be null.  A document without id takes no part in comparisons
with others and stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buildrisk.llm import decontamination, language_id, near_dedup, piece_encoding, secret_scan
from buildrisk.llm.queries import read
from buildrisk.llm.saved import saved
from buildrisk.llm.tokenizers import tokenizer_file


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without a letter, and name the language of the others where it is missing.

    Where no document names its language, there is nothing to learn from, and it stays missing.
    """
    model = language_id.train(docs, language_id.read_vocabulary(tokenizer_file("piece_bpe_32k.model")))
    if model is None:
        return docs.where(language_id.has_letter("text"))
    language = language_id.identify_udf(docs, model).asNondeterministic()  # else a filter runs it again
    found = docs.withColumn("__found", language("text")["lang"])
    return found.where(F.col("__found") != language_id.UNKNOWN) \
        .withColumn("lang", F.coalesce("lang", "__found")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of nearly equal ones."""
    groups = saved(near_dedup.near_duplicates(docs), "document_groups")
    groups = groups.withColumnRenamed("text_hash", "__text")
    keys = ["doc_id", "__text"]
    later = groups.where("doc_id <> group_id").select(*keys).distinct()
    repeated = groups.where("doc_id = group_id").groupBy(*keys).count().where("count > 1")
    hashed = docs.withColumn("__text", F.xxhash64("text"))
    once = hashed.join(later.union(repeated.select(*keys)), keys, "left_anti")
    return once.union(hashed.join(repeated.select(*keys), keys, "left_semi").dropDuplicates(keys)
                      .select(*once.columns)).select(*docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    found = decontamination.contained_items(docs, read(spark, data_dir, "benchmark"))
    return docs.join(saved(found.select("doc_id").distinct(), "contaminated"), "doc_id", "left_anti") \
        .select(*docs.columns)


def masked_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a mark in place of every secret."""
    return docs.withColumn("text", secret_scan.without_secrets("text")) \
        .withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the piece ids of every text, and where in the text each piece ends."""
    return piece_encoding.encode(docs, tokenizer_file("piece_bpe_32k.model")).drop("decoded")


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark_items),
    ("secret scan", masked_secrets),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
