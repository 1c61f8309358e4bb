"""Inputs of a size or depth that real corpora have now and then. All of them are made up."""
import hashlib
import time

import pyarrow as pa

from lakeforge.llm import web_archives as A
from lakeforge.llm.secret_scan import find_secrets
from lakeforge.llm.web_text import extract_text


def test_deeply_nested_pages_keep_their_article_alone(spark):
    article = "".join(f"<p>The river rises in spring, and the people of village {k} move their boats to the upper bank.</p>" for k in range(6))
    page = lambda depth: (f"<html><body>{'<div>' * depth}<nav class='menu'><a href='/'>Home</a> <a href='/news'>News</a></nav><article>{article}"
                          f"</article><footer class='footer'>Copyright, all rights reserved</footer>{'</div>' * depth}</body></html>")
    unclosed = f"<html><body><article>{'<b>' * 20_000}{article}</article></body></html>"
    pages = [(1, "u", page(3)), (2, "u", page(3000)), (3, "u", unclosed)]
    start = time.monotonic()
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[1] == got[2] == got[3] and got[1].count("\n") == 5
    assert time.monotonic() - start < 60


def test_large_records_leave_in_small_batches(tmp_path, monkeypatch):
    # Many index rows may name one stored record.
    payload = b"x" * 230_000
    monkeypatch.setattr(A, "BATCH_BYTES", 1 << 22)
    record = A.gzip.compress(A.warc_record(7, "http://example.org/", payload, hashlib.sha1(payload).hexdigest(), None, "2024-01-01T00:00:00Z"))
    (tmp_path / "one.bin").write_bytes(record)
    ranges = pa.RecordBatch.from_pydict({"path": [f"file://{tmp_path}/one.bin"] * 1000, "offset": [0] * 1000, "length": [len(record)] * 1000})
    rows = 0
    for batch in A._read(iter([ranges])):
        assert batch.column("payload").nbytes < 1 << 23
        assert set(batch.column("payload_digest").to_pylist()) == {hashlib.sha1(payload).hexdigest()}
        rows += batch.num_rows
    assert rows == 1000


def test_long_lists_of_hashes_take_time_in_proportion():
    text = "\n".join(f"{hashlib.sha1(b'%d' % k).hexdigest()}  folder/file{k}.txt" for k in range(80_000))
    start = time.monotonic()
    assert sum(kind == 2 for _, kind, _ in find_secrets(text)) == 80_000
    assert time.monotonic() - start < 60
