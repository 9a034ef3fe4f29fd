"""From raw documents to training shards, in five stages.

Each stage is a function (spark, docs, tables_dir) on all documents that the
one before kept.  ``run`` writes every stage's result to the shared checkpoint
folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm import decontamination, language_id, mixing, sharding, simhash_dedup
from runledger.llm.queries import MIX_WEIGHTS, SHARDS, table
from runledger.session import saved


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is identified; texts without any letter go, and those no language explains best."""
    model = language_id.learn_languages(docs)
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    kept = language_id.identify_languages(rows, model, id_col="row").filter(
        (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= 0.5)
    )
    return kept.select("row.*")


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` as (row, key, text).  Rows share a key only if id and text are equal, also where the id is NULL or repeated."""
    key = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))
    return docs.select(F.struct(*docs.columns).alias("row"), key.alias("key"), "text")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id (NULL before all others).

    Of rows that repeat both id and text, one stays.  Rows that share an id but
    not their text are judged apart.
    """
    rows = keyed(docs)
    found = saved(simhash_dedup.near_duplicates(rows, id_col="key"), "near-duplicates")
    repeated = saved(found.groupBy("key").count().filter("count > 1").select("key"), "repeated-rows")
    rows = rows.drop("text").join(found.filter("key != component_id").select("key"), "key", "left_anti")
    once = rows.join(repeated, "key", "left_anti")
    again = rows.join(repeated, "key", "left_semi").groupBy("key").agg(F.first("row").alias("row"))
    return once.select("row.*").unionByName(again.select("row.*"))


def without_test_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no passage of a benchmark item; those without text stay."""
    rows = keyed(docs)
    found = decontamination.find_contamination(rows, table(spark, tables_dir, "benchmark"), id_col="key")
    return rows.join(found.filter("n_hit > 0").select("key"), "key", "left_anti").select("row.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document as often as the mix by source weights takes it; rows without a source are a source of their own."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text", "source")
    mixed = mixing.mix_documents(rows, MIX_WEIGHTS, SHARDS)
    return mixed.select("row", F.explode("copies")).select("row.*")


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix with each row's shard and slot; rows without an id share a shard."""
    return sharding.assign_shards(docs, SHARDS, spread_by=("text",))


STAGES = [
    ("language ID", known_language),
    ("SimHash near-dedup", without_near_duplicates),
    ("benchmark decontamination", without_test_items),
    ("source mixing", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, applied to the documents table."""
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), stage.__name__)
    return docs
