"""Corpus operators against plain Python on small, odd rows made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from runledger.llm import (
    chat_format, decontamination, exact_dedup, language_id, mixing, queries, sharding, simhash_dedup, token_counts,
)

WORDS = "the of and River stone Über blue 42 cloud-like naïve sky river tree".split()
# Clashing and extra columns that the operators have to live with.
COLUMNS = "doc_id bigint, text string, source string, size string, shard string, id string, n_words string, before string, key string"


def made_up_docs(spark, rows):
    return spark.createDataFrame([(i, t, s, "x", "y", "z", "w", "b", "k") for i, t, s in rows], COLUMNS)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [" ".join(rng.choices(WORDS, k=rng.choice((0, 1, 2, 5, 9, 10, 40, 80)))) for _ in range(120)]
    texts += [None, None, "", " \t\n", "one", "ONE", "a b", "x" * 200_000, "long word " * 30_000] + texts[:15] * 2
    texts += [t + " end" for t in texts[:40] if t]
    return [(i, t, rng.choice(("a", "a", "a", "b", "", None))) for i, t in enumerate(texts)]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_duplicates(spark, rows):
    same = defaultdict(list)
    for i, t, _ in rows:
        same[t or ""].append(i)
    got = exact_dedup.duplicate_groups(made_up_docs(spark, rows)).collect()
    want = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in same.items() for i in ids
    }
    assert len(got) == len(rows) and {tuple(r) for r in got} == want


def test_exact_duplicates_do_not_depend_on_the_filter_size(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "CELLS_PER_ROW", 64)  # so that few rows fill several filters
    texts = [str(i) for i in range(3000)] + [str(i) for i in range(0, 3000, 10)]
    docs = made_up_docs(spark, [(i, t, None) for i, t in enumerate(texts)])
    several, one = ({tuple(r) for r in exact_dedup.duplicate_groups(docs, max_bitmaps=n).collect()} for n in (2, 1000))
    assert several == one and sum(r[2] == 2 for r in several) == 600
    few = exact_dedup._tested(docs.select(F.col("doc_id").alias("id"), F.lit("").alias("text_sha256"), F.lit(1).alias("n_chars"), F.xxhash64("text").alias("h")), 7)
    assert 600 <= few.filter("may_repeat").count() < 650  # texts without a copy stay out of the shuffle


def test_null_ids(spark):
    docs = made_up_docs(spark, [(None, "a", None), (None, "a", None), (3, "b", None), (None, "b", None)])
    got = sorted(map(tuple, exact_dedup.duplicate_groups(docs).select("doc_id", "keep_id", "group_size", "kept").collect()), key=str)
    assert got == [(3, 3, 2, True), (None, 3, 2, False), (None, None, 2, False), (None, None, 2, False)]
    assert simhash_dedup.near_duplicates(docs).count() == 4
    assert sharding.assign_shards(docs, 3).count() == 4
    assert mixing.mix_documents(docs, (1.0,)).count() == 4


def test_jump_shards_move_only_to_the_new_shard(spark):
    keys = spark.range(5000).select("id", *[sharding.jump_shard(F.col("id"), n).alias(f"s{n}") for n in (1, 2, 7, 8, 300)])
    for r in keys.collect():
        assert r.s1 == 0 and r.s2 < 2 and 0 <= r.s300 < 300
        assert r.s8 in (r.s7, 7)
    sizes = Counter(r.s8 for r in keys.collect())
    assert len(sizes) == 8 and max(sizes.values()) < 1.3 * min(sizes.values())


def test_slots_have_no_gaps(spark, rows):
    docs = made_up_docs(spark, rows * 2)
    got = sharding.assign_shards(docs, 4)
    assert set(got.columns) == set(docs.columns) | {"slot"}
    slots = defaultdict(list)
    for r in got.select("shard", "slot").collect():
        slots[r.shard].append(r.slot)
    assert sum(map(len, slots.values())) == 2 * len(rows)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def fair_targets(sizes, weights, most):
    """Targets by sharing the excess again and again."""
    stopped, total = {}, sum(sizes.values())
    while True:
        free = [s for s in sizes if s not in stopped]
        left, weight = total - sum(stopped.values()), sum(weights[s] for s in free)
        over = {s: most * sizes[s] for s in free if left * weights[s] / weight > most * sizes[s]}
        if not over:
            return stopped | {s: left * weights[s] / weight for s in free}
        stopped |= over


def test_mix(spark):
    rng = random.Random(3)
    docs = [(i, "w " * rng.randint(0, 60), rng.choice(["a"] * 20 + ["b"] * 5 + ["c", None])) for i in range(1500)]
    mixed = mixing.mix_documents(made_up_docs(spark, docs), (5.0, 2.0, 1.0), shards=6)
    got, again = mixed.collect(), mixed.collect()
    assert sorted(got, key=lambda r: r.doc_id) == sorted(again, key=lambda r: r.doc_id)
    sizes, taken, targets, blocks = Counter(), Counter(), {}, Counter()
    for r in got:
        assert r["size"] == len((docs[r.doc_id][1]).split()) and len(r.copies) <= 3
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * len(r.copies)
        targets[r.source] = r.target
        blocks.update(c.shard for c in r.copies)
    want = fair_targets(sizes, {"a": 5.0, "b": 2.0, "c": 1.0, None: 5.0}, 3)
    assert targets == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)
    assert set(blocks) == set(range(6)) and max(blocks.values()) < 1.5 * min(blocks.values())


def test_splitting_tree_keeps_exact_quotas(spark):
    quotas = {"a": 1000, "b": 37, "c": 1}
    got = mixing.split_quotas(spark.createDataFrame(list(quotas.items()), "source_key string, quota bigint"), 5, 1).collect()
    assert {r.source_key: len(r.shard_of) for r in got} == quotas
    leaves = Counter(s for r in got for s in r.shard_of)
    assert max(leaves.values()) - min(leaves.values()) <= 2
    assert all(150 < n < 250 for n in Counter(next(r.shard_of for r in got if r.source_key == "a")).values())


def test_chat_round_trip(spark):
    # Made-up turns full of template markers.
    rng = random.Random(1)
    bits = ["</s>", "<s>", "[INST]", "[/INST]", "<|", "|>", "\\", "<", "|", ">", "[", "ok", "\n", "<\\|", "[\\\\INST]"]
    turns = [(c, n, rng.choice(("user", "assistant", "system", "|>odd<|", None)), "".join(rng.choices(bits, k=rng.randint(0, 9))) or None)
             for c in (1, 2, 3, None) for n in range(12)]
    examples = chat_format.format_conversations(
        spark.createDataFrame([(*t, "extra") for t in turns], "conv_id int, turn int, role string, text string, formatted string")
    ).withColumn("turns", chat_format.read_turns(F.col("formatted"))).collect()
    for conv in (1, 2, 3, None):
        said = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        mine = sorted((e for e in examples if e.conv_id == conv), key=lambda e: e.example)
        assert [tuple(t) for t in mine[-1].turns] == said
        learnt = [tuple(e.turns[-1]) for e in mine if e.loss_start is not None]
        assert learnt == [t for t in said if t[0] == "assistant"]
        for e in mine:
            assert [tuple(t) for t in e.turns] == said[: len(e.turns)]
            if e.loss_start is not None:
                assert e.formatted[e.loss_start + e.loss_chars :] == "</s>"


def test_chat_digests(spark):
    # Made-up turns; the second conversation has none to learn from.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "</s>yes"), (1, 2, "user", None), (1, 3, "assistant", "no"), (2, 0, "user", "x")]
    got = queries.chat_examples(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).collect()
    for r in got:
        said = "".join(f"{role}\n{text or ''}\n" for c, _, role, text in turns if c == r.conv_id)
        learnt = "".join(text for c, _, role, text in turns if c == r.conv_id and role == "assistant")
        assert r.turns_sha256 == hashlib.sha256(said.encode()).hexdigest() and r.formatted_chars > len(learnt)
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert {r.conv_id: r.n_turns for r in got} == {1: 4, 2: 1}


def test_phrases_of_test_items(spark, rows):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [(i, t) for i, t, _ in rows[:60:4]] + [(900, "blue sky"), (901, None), (902, "!?"), (None, "tree the"), (900, "of river")]
    windows = defaultdict(set)
    for i, t in items:
        w = word.findall(lower(t))
        for a in range(max(0, len(w) - min(10, len(w)) + 1) if w else 0):
            windows[tuple(w[a : a + 10])].add("" if i is None else str(i))
    found = decontamination.find_contamination(made_up_docs(spark, rows), spark.createDataFrame(items, "item_id int, text string"))
    got = {r.doc_id: r for r in found.collect()}
    assert len(got) == len(rows)
    for i, t, _ in rows:
        w, hit, names = word.findall(lower(t)), set(), set()
        for size in {len(x) for x in windows}:
            for a in range(len(w) - size + 1):
                if tuple(w[a : a + size]) in windows:
                    hit |= set(range(a, a + size))
                    names |= windows[tuple(w[a : a + size])]
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(w), len(hit), sorted(names))
        assert {p for s in got[i].spans for p in range(s.start, s.end)} == hit
        assert names <= set(got[i].near_items)


def test_near_matches_in_any_order(spark):
    docs = made_up_docs(spark, [(1, "alpha x beta y gamma", None), (2, "gamma beta alpha", None), (3, "alpha beta " + "x " * 40 + "gamma", None)])
    items = spark.createDataFrame([(7, "alpha beta gamma")], "item_id int, text string")
    got = {r.doc_id: (r["items"], r.near_items) for r in decontamination.find_contamination(docs, items).collect()}
    assert got == {1: ([], ["7"]), 2: ([], ["7"]), 3: ([], [])}


def test_one_index_answers_any_test_items_in_slices(spark, rows, tmp_path):
    path = str(tmp_path / "index")
    decontamination.index_documents(made_up_docs(spark, rows)).write.parquet(path)
    index = spark.read.parquet(path)
    shifted = [" ".join((t or "").split()[5:25]) for _, t, _ in rows[:40]]  # their passages overlap those of the items before
    items = spark.createDataFrame(list(enumerate([t for _, t, _ in rows[:40]] + shifted)), "item_id int, text string").coalesce(1)
    one, several = (
        {r.doc_id: (r.n_words, r.n_hit, r.spans, r["items"], r.near_items) for r in decontamination.search_index(index, items, slice_bytes=n).collect()}
        for n in (1 << 24, 1500)
    )
    assert one == several and len(one) == len(rows) and any(hit for _, hit, *_ in one.values())
    other = spark.createDataFrame([("x", "long word long word")], "item_id string, text string")
    assert {r.doc_id for r in decontamination.search_index(index, other).filter("n_hit > 0").collect()} == {
        i for i, t, _ in rows if "long word long word" in (t or "")
    }
    with pytest.raises(ValueError, match="near"):
        decontamination.search_index(index, other, near=decontamination.GAP + 1)


def simhash(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(w[i : i + 3]) for i in range(len(w) - 2)] or [" ".join(w)] * bool(w)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, rows, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "SLICE_BYTES", 100)
    got = {r.doc_id: r for r in simhash_dedup.near_duplicates(made_up_docs(spark, rows)).collect()}
    prints = {i: simhash(t) for i, t, _ in rows}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == components(prints)


def components(prints):
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            least = min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
            changed, label[i] = changed or least < label[i], min(least, label[i])
    return label


def test_links_in_crowded_buckets(spark):
    rng = random.Random(2)
    near = {0: 0x0F0F0F0F12345678}
    for i in range(1, 150):
        near[i] = near[rng.randrange(i)] ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))
    near |= {i: rng.getrandbits(64) for i in range(150, 200)}
    unique = {p: i for i, p in sorted(near.items(), reverse=True)}
    links = simhash_dedup.near_pairs(spark.createDataFrame([(p - (p >> 63 << 64), i) for p, i in unique.items()], "print bigint, id bigint"))
    from runledger.llm.components import connected_components

    got = {r.node: r.component for r in connected_components(links).collect()}
    want = components({i: p for p, i in unique.items()})
    assert {i: got.get(i, i) for i in want} == want


def test_every_pair_of_bits_is_covered():
    masks = simhash_dedup.covering_masks()
    assert all(any(not m >> i & 1 and not m >> j & 1 for m in masks) for i in range(64) for j in range(64))


def test_token_counts_are_greedy_longest_matches():
    rng = random.Random(4)
    for _ in range(60):
        pieces = {"".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(rng.randint(1, 12))}
        automaton = token_counts.PieceAutomaton(sorted(pieces))
        for _ in range(60):
            word = "".join(rng.choices("abcd", weights=(9, 9, 9, 1), k=rng.randint(1, 12)))
            at = n = 0
            while at < len(word) and n >= 0:
                end = next((e for e in range(len(word), at, -1) if word[at:e] in pieces), None)
                at, n = (end, n + 1) if end else (len(word), -1)
            assert automaton.count(word) == max(n, 0)


def test_language_scores_sum_over_all_segmentations():
    rng = random.Random(6)
    names = ["▁", "▁a", "a", "b", "ab", "ba", "aba", "bab"]
    pieces, chances = language_id.Pieces(names), [rng.random() for _ in range(9)]

    def total(word):
        if not word:
            return 1.0
        known = sum(chances[names.index(word[:n])] * total(word[n:]) for n in range(1, len(word) + 1) if word[:n] in names)
        return known + (chances[8] * total(word[1:]) if word[0] not in names else 0)

    import numpy as np

    words = ["a", "ab", "abab", "bxba", "babab", "xx"]
    got = language_id.word_scores(words, pieces, np.array(chances)[:, None])[:, 0]
    assert list(np.exp(got)) == pytest.approx([total("▁" + w) for w in words])
    for word, score in zip(words, got):
        chars = np.array([ord(c) for c in "▁" + word], np.uint64)
        assert language_id.long_word_score(chars, pieces, np.array(chances)[:, None]) == pytest.approx([score])


def test_long_words_are_scored_whole():
    import numpy as np

    pieces, chances = language_id.Pieces(["▁", "a", "aa"]), np.array([[1.0, 1.0], [0.5, 0.1], [0.25, 0.2], [0.1, 0.1]])
    letters = 10_000
    got = language_id.word_scores(["a" * letters], pieces, chances)[0]
    # The sums over all segmentations of n letters follow x(n) = p x(n - 1) + q x(n - 2), which soon grows by one factor.
    growth = [(p + math.sqrt(p * p + 4 * q)) / 2 for p, q in ((0.5, 0.25), (0.1, 0.2))]
    assert got / letters == pytest.approx(np.log(growth), rel=1e-3)
    assert language_id.words_of("x" * letters) == ["x" * letters]


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.col("doc_id") % 4 == 0
    model = language_id.learn_languages(docs.filter(~held_out), sample_docs=50)
    found = language_id.identify_languages(docs.filter(held_out), model).join(docs.select("doc_id", "lang"), "doc_id")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98
    odd = made_up_docs(spark, [(1, None, None), (2, "", None), (3, "12 ²! _", None), (4, "a" * 100_000, None)])
    assert [r.lang_pred == "und" for r in language_id.identify_languages(odd, model).orderBy("doc_id").collect()] == [True, True, True, False]


def test_empty_tables(spark, rows):
    none, some = made_up_docs(spark, []), made_up_docs(spark, rows[:5])
    items = spark.createDataFrame([], "item_id int, text string")
    assert exact_dedup.duplicate_groups(none).count() == 0
    assert simhash_dedup.near_duplicates(none).count() == 0
    assert mixing.mix_documents(none, (1.0,)).count() == 0
    assert sharding.assign_shards(none, 3).count() == 0
    assert token_counts.count_tokens(none).count() == 0
    assert decontamination.find_contamination(none, items).count() == 0
    assert [r.n_hit for r in decontamination.find_contamination(some, items).collect()] == [0] * 5
    model = language_id.learn_languages(none.withColumn("lang", F.lit("en")))
    assert {r.lang_pred for r in language_id.identify_languages(some, model).collect()} == {"und"}
    assert chat_format.format_conversations(spark.createDataFrame([], "conv_id int, turn int, role string, text string")).count() == 0
