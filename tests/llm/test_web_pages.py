"""Page text and web archives on pages made up for the tests."""

import gzip
import io
import zipfile

import numpy as np
import pytest

from runledger.llm import block_labeller, html_extraction, web_archives, zip_directory
from runledger.llm.html_blocks import leaf_blocks

PAGE = """<html><head><title>T</title><script>var t="</p><p>no";</script></head><body><header><h1>Site name</h1></header>
<nav><ul><li><a href="/a">A</a><li><a href="/b">B</a></ul></nav><div class='sidebar'><p>Read more of our stories.</p></div>
<main><h1>Head&amp;line</h1><p>One <b>two</b>three &lt;p&gt;<p>Four&nbsp;
five.<!-- no --><div class="notice">We use cookies.</div><p>Six seven eight.</p><form><p>Mail us</p></form>
<section id="comments"><h2>Comments</h2><div class="comment"><p>A reader wrote this.</p></div></section></main><footer>&copy; us</footer>"""


def test_blocks():
    blocks = leaf_blocks(PAGE)
    assert [b.text for b in blocks if b.path[-1] == "p" and "main" in b.path][:2] == ["One twothree <p>", "Four five."]
    assert [b.link_share for b in blocks if b.path[-1] == "li"] == [1, 1]
    assert leaf_blocks(None) == leaf_blocks("") == leaf_blocks("<p") == [] or leaf_blocks("<p")[0].text == "<p"
    assert leaf_blocks("a < b")[0].text == "a < b"


def test_gradients():
    rng = np.random.default_rng(0)
    model = block_labeller.BlockLabeller(rng)
    pages = [block_labeller.made_up_page(rng) for _ in range(4)]
    features, lengths = block_labeller.block_features([p[0] for p in pages]), np.array([len(p[0]) for p in pages])
    labels = np.concatenate([np.array(p[1], np.float32) for p in pages])

    def loss():
        scores = model._scores(features, lengths)[0].astype(float)
        return np.mean(np.logaddexp(0, scores) - labels * scores)

    for name, slopes in model.learn(features, lengths, labels).items():
        at = np.unravel_index(np.abs(slopes).argmax(), slopes.shape)
        weights, old = model.weights[name], model.weights[name][at]
        weights[at] = old + 0.01
        up = loss()
        weights[at] = old - 0.01
        assert slopes[at] == pytest.approx((up - loss()) / 0.02, rel=0.02)
        weights[at] = old


def test_page_text(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", "x"), (None, "u", PAGE, "x")], "page_id int, url string, html string, text string")
    got = {r.page_id: r.text for r in html_extraction.extract_text(pages).collect()}
    text = "Head&line One twothree <p> Four five. Six seven eight."
    assert got == {1: text, 2: "", 3: "", None: text}


def test_labeller_on_unseen_layouts():
    rng = np.random.default_rng(123)
    pages = [block_labeller.made_up_page(rng) for _ in range(200)]
    found = block_labeller.trained_labeller().main_text([p[0] for p in pages])
    assert np.mean(np.concatenate(found) == np.concatenate([p[1] for p in pages])) > 0.98


@pytest.mark.parametrize("large", [False, True])
def test_zip_directory(large):
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as packed:
        for i in range(70_000 if large else 3):  # over 65,535 members need ZIP64
            packed.writestr(f"ä{i}", b"data%d" % i)
        packed.comment = b"PK comment"
        packed.writestr("squeezed", b"x" * 99, zipfile.ZIP_DEFLATED)
        with packed.open("wide", "w", force_zip64=True) as member:
            member.write(b"wide data")
    members = {m.name: m for m in zip_directory.read_directory(file)}
    with zipfile.ZipFile(file) as packed:
        assert {m.filename: m.file_size for m in packed.infolist()} == {m.name: m.size for m in members.values()}
    assert not members["squeezed"].stored
    for name, data in (("ä2", b"data2"), ("wide", b"wide data")):
        file.seek(zip_directory.data_start(file, members[name]))
        assert file.read(members[name].size) == data


def test_archives_round_trip(spark, monkeypatch):
    monkeypatch.setattr(web_archives, "ARCHIVE_BYTES", 1500)  # several archives a task
    html = ["<p>a</p>", "", None, "Ä" * 5000, "\r\n\r\nWARC/1.1\r\n"]
    rows = [(i, f"http://x/{i} ä\n", html[i % 5]) for i in range(60)] + [(None, None, "<p>a</p>")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, digest string").repartition(3)
    archives = web_archives.write_archives(pages, web_archives.archive_folder(spark))
    assert archives.count() > 3
    got = {r.page_id: r for r in web_archives.read_archives(archives, partitions=4).collect()}
    assert len(got) == 61
    last = {(h or ""): i for i, _, h in rows[:60]}
    for i, _, h in rows:
        r, payload = got[i if i is None else str(i)], (h or "").encode()
        first = i in (None, last[h or ""])
        assert (r.record_type, r.refers_to) == (("response", None) if first else ("revisit", str(last[h or ""])))
        assert (r.payload_bytes, r.payload_digest) == (len(payload), web_archives.digest_of(payload))
        assert r.payload == (payload if first else None)
    assert web_archives.read_archives(web_archives.write_archives(pages.limit(0), web_archives.archive_folder(spark))).count() == 0


@pytest.mark.parametrize("form", ["cdx", "cdxj.gz"])
def test_archives_of_others_are_read(spark, tmp_path, form):
    # Made-up records, in two files with names of their own.
    http = "HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"
    kinds = {"response": http + "<p>ä</p>", "revisit": http, "resource": "plain"}
    stored, lines = {"crawl-1.warc.gz": b"", "crawl-2.warc": b""}, []
    for i, (kind, block) in enumerate(kinds.items()):
        body = block.encode()
        content = "text/plain" if kind == "resource" else "application/http; msgtype=response"
        head = f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: <urn:uuid:{i}>\r\nWARC-Target-URI: http://a.example/{i}\r\nContent-Type: {content}\r\nContent-Length: {len(body)}\r\n\r\n"
        name = list(stored)[i % 2]
        record = head.encode() + body + b"\r\n\r\n"
        record = gzip.compress(record) if name.endswith("gz") else record
        place = len(stored[name]), len(record)
        stored[name] += record
        lines.append(f"example,a)/{i} 2020 {place[1]} {place[0]} {name}" if form == "cdx" else
                     f'example,a)/{i} 2020 {{"offset": {place[0]}, "length": "{place[1]}", "filename": "archive/{name}"}}')
    index = "\n".join([" CDX N b S V g"] * (form == "cdx") + lines).encode()
    with zipfile.ZipFile(tmp_path / "other.wacz", "w") as packed:
        packed.writestr("datapackage.json", "{}")
        for name, data in stored.items():
            packed.writestr(f"archive/{name}", data)
        if form == "cdx":
            packed.writestr("indexes/all.cdx", index, zipfile.ZIP_DEFLATED)
        else:
            packed.writestr("indexes/all.cdxj.gz", gzip.compress(index))
    got = web_archives.read_archives(spark.createDataFrame([(f"file://{tmp_path}/other.wacz",)], "path string"), partitions=2).collect()
    assert sorted((r.page_id, r.url, r.record_type, r.payload, r.payload_bytes) for r in got) == [
        ("urn:uuid:0", "http://a.example/0", "response", "<p>ä</p>".encode(), 9), ("urn:uuid:1", "http://a.example/1", "revisit", None, None),
        ("urn:uuid:2", "http://a.example/2", "resource", b"plain", 5),
    ]
