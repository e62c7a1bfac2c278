"""From raw documents to training shards, in five stages that each read what the one before has written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudbill.llm.contamination import find_contamination
from cloudbill.llm.languages import UNKNOWN, identify_languages, labelled_part, learn_profiles
from cloudbill.llm.mixing import mix_sources
from cloudbill.llm.near_duplicates import near_duplicates
from cloudbill.llm.sharding import add_shard
from cloudbill.llm.work import WorkTables, documents

#: Documents that share this many percent of their word shingles are near-duplicates in a training corpus.
SIMILAR = 80


def _without(docs: DataFrame, rejected: DataFrame, label: str) -> DataFrame:
    """``docs`` without the rejected doc_ids; these are stored first, so that Spark knows whether they are few enough to send to every task."""
    return docs.join(WorkTables(docs.sparkSession, label).keep("rejected", rejected.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be recognised: null and blank texts and texts without letters.

    Rows without a doc_id can't be named and stay.
    """
    named = identify_languages(docs, learn_profiles(labelled_part(docs)))
    return _without(docs, named.where(F.col("lang_pred") == UNKNOWN), "known-languages")


def _one_row_each(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated rows, those of equal doc_id and text, reduced to one; rows without a doc_id all stay."""
    often = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    often = WorkTables(docs.sparkSession, "repeated").keep("repeated", often)
    if often.isEmpty():
        return docs
    repeated = docs.join(often, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(often, "doc_id", "left_anti").unionByName(repeated).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest doc_id, of each group of near-duplicates."""
    return _one_row_each(_without(docs, near_duplicates(docs, percent=SIMILAR).where("NOT kept"), "distinct"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more."""
    found = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, found.where("contaminated"), "uncontaminated")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target share of all words; rows without a doc_id are left out."""
    copies = mix_sources(docs).where("copies > 0").groupBy("doc_id").agg(F.expr("sequence(1, max(copies))").alias("copies"))
    # each document as one value, so that its columns may have any names
    taken = docs.select(F.struct("*").alias("document")).join(copies, F.expr("document.doc_id = doc_id"))
    return taken.select("document", F.explode("copies")).select("document.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Name the shard of every document; copies of one document share it."""
    return add_shard(docs)


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the mixed documents with their shards."""
    work, docs = WorkTables(spark, "corpus"), documents(spark, sf_dir)
    for place, (_, stage) in enumerate(STAGES[:-1]):
        docs = work.keep(f"stage-{place}", stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
