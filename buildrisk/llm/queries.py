"""The operators of this package applied to whole tables of a data folder.

Each function takes (spark, data_dir), where ``data_dir`` holds documents.parquet, pages.parquet
and so on, and returns one row per document, page, query or match.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from buildrisk.llm import collocations, decontamination, html_text, language_id, near_dedup, packing, piece_encoding, \
    quality, secret_scan, substring_dedup, token_alignment, vector_search
from buildrisk.llm.saved import saved
from buildrisk.llm.token_counts import CountedText, token_counter
from buildrisk.llm.tokenizers import tokenizer_file


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def _remainder(key: str, divisor: int) -> Column:
    return F.crc32(F.col(key).cast("string")) % divisor


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return read(spark, data_dir, "pages").select(
        "page_id", "url", html_text.extract_text("html").alias("text")) \
        .withColumn("n_chars", F.char_length("text").cast("long"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """A digest of what is left of every document without the passages of 13 words that earlier ones have."""
    return substring_dedup.remove_repeats(read(spark, data_dir, "documents")) \
        .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of nearly equal documents that each document belongs to."""
    return near_dedup.near_duplicates(read(spark, data_dir, "documents")).select("doc_id", "group_id")


def benchmark_items_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that stands in a document, and how much of it."""
    return decontamination.contained_items(read(spark, data_dir, "documents"),
                                           read(spark, data_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding."""
    return vector_search.nearest(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those that name theirs."""
    docs = read(spark, data_dir, "documents")
    held_out = F.coalesce(_remainder("doc_id", 4) == 2, F.lit(False))
    vocabulary = language_id.read_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    model = language_id.train(docs.where(~held_out), vocabulary)
    return docs.select("doc_id", held_out.alias("held_out"),
                       language_id.identify_udf(docs, model)("text").alias("found")) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digests of the pieces of every document, and of the text they decode to."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return piece_encoding.encode(docs, tokenizer_file("piece_bpe_32k.model")).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("piece_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: how many of each kind, and where."""
    found = F.col("found")
    base = F.filter(found, lambda x: x["kind"] != "entropy")

    def count(kind: str) -> Column:
        return F.size(F.filter(found, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return read(spark, data_dir, "documents") \
        .select("doc_id", secret_scan.secrets("text").alias("found")).select(
            "doc_id", count("assign"), count("access"), count("hex"),
            F.sha2(secret_scan.joined(base), 256).alias("base_sha256"),
            secret_scan.joined(found).alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones."""
    docs = saved(quality.features(read(spark, data_dir, "documents"), ["doc_id"]), "text_features")
    held_out = F.coalesce(_remainder("doc_id", 5) == 0, F.lit(False))
    labels = read(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.train(docs.where(~held_out).join(labels, "doc_id"))
    return docs.select("doc_id", held_out.alias("held_out"),
                       quality.score_udf(docs, model)("features").alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document before and after its secrets are masked.

    The masks are edits of the counted text, so only what lies around them is encoded twice.
    """
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")

    @F.pandas_udf(T.StructType().add("n_tokens", "long").add("n_tokens_masked", "long")
                  .add("n_edits", "integer").add("n_chars_encoded_again", "long"))
    def count(texts: pd.Series) -> pd.DataFrame:
        counter, rows = token_counter(ranks), []
        for text in texts:
            counted = CountedText(text or "", counter)
            before, encoded, edits = counted.count, counted.encoded, 0
            for start, end in reversed(secret_scan.merged(secret_scan.find_secrets(text))):
                counted.replace(start, end, secret_scan.MARK)
                edits += 1
            rows.append((before, counted.count, edits, counted.encoded - encoded))
        return pd.DataFrame(rows, columns=["n_tokens", "n_tokens_masked", "n_edits",
                                           "n_chars_encoded_again"])

    return read(spark, data_dir, "documents").select("doc_id", count("text").alias("found")) \
        .select("doc_id", "found.*")


def documents_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    aligned = token_alignment.align(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                    tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = saved(aligned.withColumn("groups_sha256", digest).withColumn(
        "n_groups", F.col("n_links")).drop("groups"), "token_alignments")  # each group ends with one link
    return token_alignment.with_counts(aligned, token_alignment.pair_counts(aligned)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(read(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document, or piece of a long one, in training sequences of 2048 tokens."""
    return packing.packed(read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json")) \
        .withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
