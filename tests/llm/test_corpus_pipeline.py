"""The stages of the corpus pipeline on odd rows made up for the tests."""

import random

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id bigint, text string, source string, lang string, size string, row string, key string, before string, block string"
WORDS = "river stone cloud tree window garden silver morning letter bridge yellow winter summer market doctor engine".split()


def made_up_docs(spark, rows):
    return spark.createDataFrame([(i, t, s, "en", "1", "2", "3", "4", "5") for i, t, s in rows], COLUMNS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    return [" ".join(rng.choices(WORDS, k=60)) for _ in range(12)]


def ids_and_texts(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_one_row_of_each_group_stays(spark, texts):
    a, b, c, d = texts[:4]
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (3, c), (None, d), (None, d), (9, None), (8, "")]
    docs = made_up_docs(spark, [(i, t, "s") for i, t in rows])
    kept = pipeline.without_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert ids_and_texts(kept) == sorted([(1, a), (2, b), (3, c), (None, d), (8, "")], key=str)


def test_only_texts_with_test_items_go(spark, texts, tmp_path):
    leak, clean = texts[0] + " " + texts[1], texts[2]
    spark.createDataFrame([(1, texts[1]), (2, None), (None, "")], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = made_up_docs(spark, [(1, leak, "s"), (1, clean, "s"), (None, leak, None), (None, clean, None), (2, None, "s"), (3, "", "s")])
    kept = pipeline.without_test_items(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert ids_and_texts(kept) == sorted([(1, clean), (None, clean), (2, None), (3, "")], key=str)


def test_mix_and_shards_keep_rows_whole(spark, texts):
    docs = made_up_docs(spark, [(i if i % 5 else None, t, "ab"[i % 2]) for i, t in enumerate(texts * 20)])
    mixed = pipeline.mixed_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    assert {tuple(r) for r in mixed.collect()} <= {tuple(r) for r in docs.collect()}
    shards = pipeline.sharded(spark, docs, "")
    assert shards.columns == [*docs.columns, "shard", "slot"]
    assert sorted(map(str, shards.select(docs.columns).collect())) == sorted(map(str, docs.collect()))


def test_stages_accept_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    none = made_up_docs(spark, [])
    for _, stage in pipeline.STAGES:
        assert stage(spark, none, str(tmp_path)).count() == 0


def test_whole_pipeline(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    got = pipeline.run(spark, sf0001)
    assert got.columns == [*docs.columns, "shard", "slot"]
    assert got.count() > 0 and got.join(docs, docs.columns, "left_anti").count() == 0
