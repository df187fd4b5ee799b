"""Keyword features from project, contract and item text.

Tokens are lower-cased pieces of text split on every character outside
a-z, kept when at least three letters long.  Project text is name plus
description, contract text is name plus description, item text is the
item description.  The vocabulary keeps, per family, words among the 1,000
most widespread (by projects using them) that appear in at least four
projects and more than one tenant; a denylist removes a word from every
family.  The vocabulary is capped at 1,000 words per family, so it is a
proven-small broadcast side in every keyword join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buildrisk.functions.columns import word_tokens
from buildrisk.operators.features import KEY, distinct_contracts, named_projects

CANDIDATES_PER_FAMILY = 1000
MIN_PROJECTS = 4
MIN_TENANTS = 2
FAMILIES = ("project", "contract", "item")


def _text(*cols: str):
    return F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in cols])


def keyword_population(projects: DataFrame, contracts: DataFrame) -> DataFrame:
    """Named projects with at least one contract (the setup project population)."""
    pj = named_projects(projects)
    return pj.join(distinct_contracts(contracts).select(*KEY).distinct(), KEY, "left_semi")


def project_tokens(projects: DataFrame, contracts: DataFrame) -> DataFrame:
    """(tenant, project_id, word) per token occurrence of project text."""
    pj = keyword_population(projects, contracts)
    return pj.select(*KEY, F.explode(word_tokens(_text("project_name", "description")))
                     .alias("word"))


def contract_tokens(projects: DataFrame, contracts: DataFrame) -> DataFrame:
    """(tenant, project_id, contract_id, word), one row per distinct word of a contract."""
    ct = distinct_contracts(contracts).join(named_projects(projects).select(*KEY), KEY,
                                            "left_semi")
    return ct.select(*KEY, "contract_id", F.explode(F.array_distinct(
        word_tokens(_text("contract_name", "contract_desc")))).alias("word"))


def item_tokens(setup: DataFrame) -> DataFrame:
    """(tenant, project_id, item_id, word), one row per distinct word of a setup item."""
    return setup.select(*KEY, "item_id", F.explode(F.array_distinct(
        word_tokens(F.col("description")))).alias("word"))


def family_usage(project_tok: DataFrame, contract_tok: DataFrame,
                 item_tok: DataFrame) -> DataFrame:
    """Distinct (family, tenant, project_id, word) usage rows."""
    return (project_tok.select(F.lit("project").alias("family"), *KEY, "word")
            .unionByName(contract_tok.select(F.lit("contract").alias("family"), *KEY, "word"))
            .unionByName(item_tok.select(F.lit("item").alias("family"), *KEY, "word"))
            .distinct())


def keyword_vocabulary(usage: DataFrame, denylist: DataFrame | None = None,
                       candidates: int = CANDIDATES_PER_FAMILY) -> tuple[DataFrame, DataFrame]:
    """(vocabulary, funnel).

    vocabulary: family, word, projects, tenants for kept words.
    funnel: family, words_seen, candidates, kept.
    """
    stats = usage.groupBy("family", "word").agg(
        F.count(F.lit(1)).alias("projects"), F.count_distinct("tenant").alias("tenants"))
    if denylist is not None:
        stats = stats.join(F.broadcast(denylist.select("word").distinct()), "word", "left_anti")
    # Words under the project threshold rank after every word above it, so the
    # ranking only needs the words that could be kept.
    strong = stats.where(F.col("projects") >= MIN_PROJECTS)
    w = Window.partitionBy("family").orderBy(F.col("projects").desc(), F.col("word"))
    ranked = strong.withColumn("_rank", F.row_number().over(w))
    vocab = ranked.where((F.col("_rank") <= candidates) & (F.col("tenants") >= MIN_TENANTS)) \
        .select("family", "word", "projects", "tenants")
    seen = stats.groupBy("family").agg(F.count(F.lit(1)).alias("words_seen"))
    kept = vocab.groupBy("family").agg(F.count(F.lit(1)).alias("kept"))
    funnel = (seen.join(kept, "family", "left").fillna(0, subset=["kept"])
              .withColumn("candidates", F.least(F.col("words_seen"), F.lit(candidates)))
              .select("family", "words_seen", "candidates", "kept"))
    return vocab, funnel


def _family_words(vocab: DataFrame, family: str) -> DataFrame:
    return F.broadcast(vocab.where(F.col("family") == family).select("word"))


def project_keyword_counts(project_tok: DataFrame, vocab: DataFrame) -> DataFrame:
    """Occurrences of each kept project-family word in each project's text."""
    return (project_tok.join(_family_words(vocab, "project"), "word")
            .groupBy(*KEY, "word").agg(F.count(F.lit(1)).alias("occurrences")))


def contract_keyword_features(contract_tok: DataFrame, contracts: DataFrame,
                              projects: DataFrame, vocab: DataFrame) -> DataFrame:
    """Contracts holding each kept contract-family word and their share of the project."""
    total = (distinct_contracts(contracts).join(named_projects(projects).select(*KEY), KEY,
                                                "left_semi")
             .groupBy(*KEY).agg(F.count(F.lit(1)).alias("_all")))
    hits = (contract_tok.join(_family_words(vocab, "contract"), "word")
            .groupBy(*KEY, "word").agg(F.count_distinct("contract_id").alias("contracts")))
    return hits.join(total, KEY).select(
        *KEY, "word", "contracts", (F.col("contracts") / F.col("_all")).alias("contract_share"))


def item_keyword_features(item_tok: DataFrame, setup: DataFrame, vocab: DataFrame) -> DataFrame:
    """Setup items using each kept item-family word, item share and absolute-value share."""
    totals = setup.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_items"),
                                     F.sum(F.abs("value")).alias("_abs"))
    values = setup.select("tenant", "item_id", F.abs("value").alias("_v"))
    hits = (item_tok.join(_family_words(vocab, "item"), "word")
            .join(values, ["tenant", "item_id"])
            .groupBy(*KEY, "word").agg(F.count(F.lit(1)).alias("items"),
                                       F.sum("_v").alias("_hit_abs")))
    return hits.join(totals, KEY).select(
        *KEY, "word", "items", (F.col("items") / F.col("_items")).alias("item_share"),
        F.when(F.col("_abs") != 0, F.col("_hit_abs") / F.col("_abs")).alias("value_share"))
