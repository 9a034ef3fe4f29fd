"""License scan, phrase mining and vector clusters against plain Python, on rows made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from runledger.llm import license_scan, phrase_mining, vector_clusters

COLUMNS = "doc_id bigint, text string, lang string, id string, words string, n string, cluster string, h string"
NOTICE = dict(license_scan.LICENSE_NOTICES)["bsd"]


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, l, "x", "y", "z", "c", "h") for i, t, l in rows], COLUMNS)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    words = "MIT License license, general Public License. apache Apache License; Über MIK naïve the of\tand mit\nlicense \x0b42".split(" ")
    texts = [" ".join(rng.choices(words, k=rng.choice((0, 1, 2, 3, 40, 90)))) for _ in range(150)]
    texts += [None, None, "", " \t\n.", "one", "MIT license", "mit license " * 20_000, "x" * 200_000, "a\tb.c\n" * 30_000]
    texts += texts[:20]
    return [(i, t, rng.choice(("en", "en", "en", "de", None, "und"))) for i, t in enumerate(texts)]


def name_places(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    names = [(label, phrase.lower().split()) for label, phrase in license_scan.LICENSE_NAMES]
    return len(found), [(i, label) for i in range(len(found)) for label, p in names if found[i : i + len(p)] == p]


def test_license_names_are_found_at_every_place(spark, rows):
    got = license_scan.scan_licenses(docs_of(spark, rows), license_scan.LICENSE_NAMES).collect()
    assert {r.doc_id: (r.n_words, [(s.first_word, s.label) for s in r.spans]) for r in got} == {i: name_places(t) for i, t, _ in rows}


def test_changed_notices_are_found_and_other_texts_left_alone(spark):
    words = NOTICE.split()
    texts = [
        "Before. " + NOTICE + " After.",
        " ".join(words[:9] + ["slightly"] + words[9:]),  # one word more
        " ".join(words[:12] + words[13:]),  # one word less
        " ".join(words[:8]),  # too little of it
        " ".join(sorted(words)),  # the same words in another order
        NOTICE + " " + NOTICE.upper(),
    ]
    got = license_scan.scan_licenses(docs_of(spark, [(i, t, None) for i, t in enumerate(texts)]))
    spans = {r.doc_id: [(s.label, s.first_word) for s in r.spans] for r in got.collect()}
    assert spans == {0: [("bsd", 1)], 1: [("bsd", 0)], 2: [("bsd", 0)], 3: [], 4: [], 5: [("bsd", 0), ("bsd", len(words))]}


def test_license_scan_returns_repeated_rows_and_rows_without_id(spark):
    docs = docs_of(spark, [(None, "MIT license", None)] * 3 + [(None, None, None), (1, "MIT license", None), (1, "none", None)])
    got = license_scan.scan_licenses(docs).collect()
    assert Counter((r.doc_id, r.n_words, len(r.spans)) for r in got) == {(None, 2, 1): 3, (None, 0, 0): 1, (1, 2, 1): 1, (1, 1, 0): 1}
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0


def best_phrases(rows, min_count, top):
    count, total = Counter(), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            count.update((lang or "und", *words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    candidates = {p: a for p, a in count.items() if a >= min_count and len(p) > 2}
    longer = Counter()
    for (lang, *p), a in candidates.items():
        for i in range(len(p)):
            for j in range(i + 1, len(p) + (i > 0)):
                longer[(lang, *p[i:j])] = max(longer[(lang, *p[i:j])], a)
    found = {}
    for phrase, a in candidates.items():
        lang, *p = phrase
        if 100 * longer[phrase] < 80 * a:
            parts = [(count[(lang, *p[:k])], count[(lang, *p[k:])]) for k in range(1, len(p))]
            score, _, (l, r) = min((2_000_000 * a // (l + r), k, (l, r)) for k, (l, r) in enumerate(parts))
            found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), l, r))
    return {
        (lang, rank, p.decode(), -a, l, r, total[lang], -score)
        for lang, phrases in found.items() for rank, (score, a, p, l, r) in enumerate(sorted(phrases)[:top], 1)
    }


@pytest.mark.parametrize("min_count, top", [(2, 2000), (30, 7)])
def test_phrases(spark, rows, min_count, top):
    got = phrase_mining.mine_phrases(docs_of(spark, rows).repartition(3), min_count, top)
    assert {tuple(r) for r in got.collect()} == best_phrases(rows, min_count, top)


def test_phrases_across_buffers(rows, monkeypatch):
    monkeypatch.setattr(phrase_mining, "BUFFER", 50)
    monkeypatch.setattr(phrase_mining, "SLICE_BYTES", 70)
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"text": [t for _, t, _ in rows[:60]], "lang": ["en"] * 60})
    seen = [[words.names[i] for i in numbers[:-3]] for _, words, numbers in phrase_mining.buffers([batch])]
    whole = [w for t in batch.column("text").to_pylist() for part in phrase_mining.word_slices(t.encode()) for w in part]
    assert len(seen) > 10 and sum(seen, []) == whole


def test_no_phrases_in_empty_tables(spark):
    assert phrase_mining.mine_phrases(docs_of(spark, [(1, None, None), (2, "", "en")])).count() == 0
    assert phrase_mining.mine_phrases(docs_of(spark, []).limit(0)).count() == 0


def plain_clusters(rows, k, rounds, dims):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    vectors, centroids = np.array([v for _, v in kept]), np.array([v for _, v in first[:k]])
    for _ in range(rounds):
        nearest = ((vectors[:, None] - centroids) ** 2).sum(2).argmin(1)
        centroids = np.array([vectors[nearest == j].sum(0) // max(1, (nearest == j).sum()) if (nearest == j).any() else c for j, c in enumerate(centroids)])
    distances = ((vectors[:, None] - centroids) ** 2).sum(2)
    nearest, least = distances.argmin(1), distances.min(1)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return {(i, c, d, least[nearest == c].sum(), least.sum(), digests[c]) for (i, _), c, d in zip(kept, nearest.tolist(), least.tolist())}


@pytest.mark.parametrize("clusters, rounds, spread", [(12, 5, 1.0), (5, 3, 30_000.0), (1, 2, 1.0), (900, 1, 0.01)])
def test_clusters_equal_the_plain_method(spark, clusters, rounds, spread):
    rng = random.Random(clusters)
    centres = [[rng.gauss(0, spread) for _ in range(6)] for _ in range(8)]
    rows = [(i, [rng.gauss(x, spread / 5) for x in rng.choice(centres)]) for i in range(700)]
    rows += [(1000 + i, rows[0][1]) for i in range(150)]  # ties
    rows += [(2000, None), (2001, []), (2002, [1.0] * 5), (2003, [math.nan] * 6), (2004, [math.inf] + [0.0] * 5), (2005, [None] + [0.0] * 5)]
    table = spark.createDataFrame([(i, v, 1, "s") for i, v in rows], "vec_id bigint, embedding array<double>, cluster int, id string")
    got = vector_clusters.cluster_vectors(table.repartition(3), clusters, rounds, dims=6)
    assert {tuple(r) for r in got.collect()} == plain_clusters(rows, clusters, rounds, 6)


def test_clusters_of_unusable_vectors(spark):
    table = spark.createDataFrame([(1, None), (2, [1.0])], "vec_id bigint, embedding array<float>")
    got = vector_clusters.cluster_vectors(table)
    assert got.count() == 0 and got.columns[0] == "vec_id"


def test_loosening_bounds_how_much_nearer_a_centroid_comes():
    rng = np.random.default_rng(3)
    shares = []
    for _ in range(100):
        old = rng.normal(size=(5, 3)) * 10
        new = old + rng.normal(size=(5, 3)) * rng.choice([0.0, 0.1, 1, 8])
        radius = rng.random(5) * 6
        loosened = vector_clusters.loosening(old, new, radius)
        for i in range(5):
            directions = rng.normal(size=(500, 3))
            inside = old[i] + directions / np.linalg.norm(directions, axis=1)[:, None] * radius[i] * rng.random((500, 1)) ** 0.1
            nearer = np.linalg.norm(inside[:, None] - old, axis=2) - np.linalg.norm(inside[:, None] - new, axis=2)
            assert np.delete(nearer, i, 1).max() <= loosened[i] + 1e-9
            shares.append(loosened[i] / (np.delete(np.linalg.norm(new - old, axis=1), i).max() + 1e-3))
    assert np.mean(shares) < 0.8
