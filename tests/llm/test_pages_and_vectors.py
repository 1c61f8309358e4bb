"""Page text, web archives and vectors. All pages and vectors are made up."""

import hashlib
import io
import random
import zipfile

import numpy as np
import pytest

from lakeforge.llm import similar_vectors
from lakeforge.llm.similar_vectors import near_vectors
from lakeforge.llm.web_archives import read_archives, write_archives, zip_members
from lakeforge.llm.web_text import example_page, extract_text

PAGES = "page_id long, url string, html string"


def test_text_of_new_pages(spark):
    rng = random.Random(77)
    pages = [(i, "u", example_page(rng)[0]) for i in range(150)]
    kept = wrong = lost = 0
    for r in extract_text(spark.createDataFrame(pages, PAGES)).collect():
        words = r.text.split()
        main = sum(w[0] == "m" for w in words)
        kept, wrong = kept + main, wrong + len(words) - main
    assert kept > 5000 and wrong < 0.01 * kept and lost == 0


def test_text_details(spark):
    html = ("<body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><script>var x='</p>';</script><p>One  two\n<b>three</b>"
            "<p>Caf&eacute; &#x263A;, a sentence.</article><footer>&copy; site</footer>")
    rows = extract_text(spark.createDataFrame([(1, None, html), (2, "u", None), (3, "u", ""), (None, "u", "<p>" * 3000 + "<")], PAGES)).collect()
    assert rows[0].text == "A & B\nOne two three\nCafé ☺, a sentence." and rows[0].n_chars == len(rows[0].text)
    assert rows[1].text == rows[2].text == "" and len(rows) == 4


def test_head_without_end_tag(spark):
    head = "<html><head><meta charset=utf-8><title>Name</title><noscript><img src=x></noscript><script>var x = '<p>';</script>\n"
    article = "<article><h1>A</h1><p>One sentence, and another one.</p></article>"
    pages = [head + "<body>" + article, head + article, head + "</head><body>" + article, head + "One sentence, and another one."]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame([(i, "u", p) for i, p in enumerate(pages)], PAGES)).collect()}
    assert got == dict.fromkeys(range(3), "A\nOne sentence, and another one.") | {3: "One sentence, and another one."}


def test_archives_round_trip(spark, tmp_path):
    big, other = "é" * 700, "x" * 1000
    pages = [(1, "http://a/ b", big), (5, None, big), (3, "u", big), (2, "u", "small"), (4, "u", "small"), (6, "u", None), (None, "u", other),
             (7, "u", other), (7, "u", other)]
    read = read_archives(write_archives(spark.createDataFrame(pages, PAGES).repartition(3), f"file://{tmp_path}/packages")).collect()
    assert len(read) == len(pages)
    want = {1: ("revisit", 5), 3: ("revisit", 5), 5: ("response", None), 2: ("response", None), 4: ("response", None), 6: ("response", None),
            7: ("response", None), None: ("revisit", 7)}
    texts = {p[0]: (p[2] or "").encode() for p in pages}
    for r in read:
        payload = texts[r.page_id]
        assert (r.record_type, r.refers_to) == want[r.page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r.payload == (payload if r.record_type == "response" else None)


def test_directory_of_zip64_packages(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        package.writestr("a", b"1" * 100)
        package.writestr("b/c", b"234")
    members = zip_members(file, len(file.getvalue()))
    assert [file.getvalue()[at:at + size] for at, size in members.values()] == [b"1" * 100, b"234"]


@pytest.mark.parametrize("cell_rows", [similar_vectors.CELL_ROWS, 7])
def test_vectors_match_all_pairs(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(similar_vectors, "CELL_ROWS", cell_rows)
    rng, rows = np.random.default_rng(4), []
    for center in rng.standard_normal((12, 6)):
        rows += [(center + rng.standard_normal(6) * 0.09).tolist() for _ in range(9)]
    rows += [rows[0], [2 * x for x in rows[0]], None, [0.0] * 6, [None, 1.0], [float("nan")] * 6, [1.0, 0.0]]
    vectors = [(i, v, None if i % 17 == 3 else i % 2) for i, v in enumerate(rows)]
    ok = {i: np.array(v) / np.linalg.norm(v) for i, v, label in vectors if label is not None and v and None not in v and np.linalg.norm(v) > 0}
    near = {i: {j for j in ok if j != i and len(ok[i]) == len(ok[j]) and i % 2 == j % 2 and ok[i] @ ok[j] >= 0.98} for i in ok}
    component = {i: i for i in range(len(rows))}
    for _ in rows:
        for i, others in near.items():
            component[i] = min([component[i], *(component[j] for j in others)])
    got = near_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (len(near.get(i, ())), component[i]) for i in range(len(rows))}


def test_empty_tables(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract_text(pages).collect() == []
    assert read_archives(write_archives(pages, str(tmp_path / "archives"))).collect() == []
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label string")).collect() == []
