"""The corpus operators applied to whole tables, one function (spark, tables_dir) -> DataFrame each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm import (
    chat_format, decontamination, exact_dedup, html_extraction, language_id, license_scan, mixing, phrase_mining, sharding, simhash_dedup,
    token_counts, vector_clusters, web_archives,
)

SHARDS = 8
MIX_WEIGHTS = (5.0, 2.0, 1.0)

# Reference SQL (DuckDB) of exact_duplicates.
EXACT_DUPLICATES_SQL = """
WITH hashed AS (SELECT doc_id, sha256(coalesce(text, '')) AS text_sha256 FROM documents)
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, text_sha256
FROM hashed WINDOW g AS (PARTITION BY text_sha256)
"""


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.duplicate_groups(table(spark, tables_dir, "documents"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot, and the shard it would have with one shard more."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return sharding.assign_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        sharding.jump_shard(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )


def chat_examples(conversations: DataFrame) -> DataFrame:
    """Per conversation, what its formatted examples say when read back: turns and trained text."""
    learnt = F.when(
        F.col("loss_start").isNotNull(),
        F.struct("example", chat_format.unescape(F.expr("substring(formatted, loss_start + 1, loss_chars)")).alias("text")),
    )
    turns = F.transform(chat_format.read_turns(F.max_by("formatted", "example")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join(F.sort_array(F.collect_list(learnt))["text"], "")
    return (
        chat_format.format_conversations(conversations)
        .groupBy("conv_id")
        .agg(turns.alias("turns"), loss.alias("loss"), F.sum(F.length("formatted")).alias("formatted_chars"))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_documents(docs, MIX_WEIGHTS, SHARDS).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("copies")).alias("taken"), "copies"
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the benchmark items of which it repeats ten words in a row."""
    found = decontamination.find_contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        "spans", "items", "near_items",
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash and the component of near-duplicates it belongs to."""
    return simhash_dedup.near_duplicates(table(spark, tables_dir, "documents"))


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of word pieces."""
    return token_counts.count_tokens(table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, by a model that never saw the held-out third of the documents."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language_id.learn_languages(docs.filter(~held_out))
    # The id is all that comes back with a prediction, and it says whether the row was held out.
    return language_id.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_extraction.extract_text(table(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_blocks", "n_kept"
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's record, written to web archives and read back from them."""
    pages = table(spark, tables_dir, "pages")
    archives = web_archives.write_archives(pages, web_archives.archive_folder(spark))
    kind = pages.schema["page_id"].dataType
    return web_archives.read_archives(archives, with_payload=False).select(
        F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"), "url"
    )


def license_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's license names and notices: how many names, where they stand, and which licenses they mean."""
    names, notices = license_scan.LICENSE_NAMES, license_scan.LICENSE_NOTICES
    found = license_scan.scan_licenses(table(spark, tables_dir, "documents"), names + notices)
    by_name = F.filter("spans", lambda s: s["template"] < len(names))
    return found.withColumn("by_name", by_name).select(
        "doc_id", "n_words", F.size("by_name").cast("long").alias("n_base"),
        F.array_min("by_name.first_word").cast("long").alias("first_word"),
        F.array_max("by_name.first_word").cast("long").alias("last_word"),
        _listed("by_name.label").alias("base_labels"), _listed("spans.label").alias("labels"),
        F.coalesce(F.array_max("spans.share"), F.lit(0.0)).alias("score"), "spans",
    )


def _listed(values: str) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.col(values))), ",")


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's best phrases of two to four words."""
    return phrase_mining.mine_phrases(table(spark, tables_dir, "documents"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's cluster and its distance to the centre."""
    return vector_clusters.cluster_vectors(table(spark, tables_dir, "embeddings"))
