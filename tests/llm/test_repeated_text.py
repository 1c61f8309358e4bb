import hashlib
import random
from collections import Counter

import pytest

from lakeforge.llm import repeated_text as R


def brute(texts, length):
    """Removed stretches and bytes left of each text, by counting all strings."""
    seen = Counter(text[i:i + length] for text in texts for i in range(len(text) - length + 1))
    out = []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        edges = [i for i in range(len(text) + 1) if (gone[i - 1] if i else 0) != (gone[i] if i < len(text) else 0)]
        out.append((len(text), list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(text, gone) if not g)))
    return out


def invented_texts():
    """Random texts that share passages of about the length in question, exact and with small changes."""
    rng = random.Random(4)
    letters = lambda n, of="abcdefgh é": "".join(rng.choice(of) for _ in range(n))
    shared = [letters(n) for n in (100, 185, 199, 200, 201, 260, 700)]
    texts = ["", "a" * 199, "b" * 200, "c" * 201, "ab" * 300, letters(199), "x" + shared[4] + "x" + shared[4]]
    for _ in range(120):
        text = letters(rng.randrange(300))
        for _ in range(rng.randrange(4)):
            part = rng.choice(shared)
            if rng.random() < 0.4:
                at = rng.randrange(len(part))
                part = part[:at] + letters(1) + part[at + rng.randrange(2):]
            text += part + letters(rng.randrange(80))
        texts.append(text)
    return texts + texts[-3:] + [letters(1200, "ab")]


@pytest.mark.parametrize("large_group", [R.LARGE_GROUP, 3])
def test_removed_text_equals_that_of_a_full_count(spark, monkeypatch, large_group):
    monkeypatch.setattr(R, "LARGE_GROUP", large_group)
    texts = invented_texts()
    rows = [(k, text, "x") for k, text in enumerate(texts)] + [(900, None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, version string").repartition(5)
    got = {row.doc_id: (row.n_bytes, [tuple(s) for s in row.spans], bytes(row.kept)) for row in R.remove_repeats(docs).collect()}
    want = dict(enumerate(brute([text.encode() for text in texts], R.LENGTH)))
    assert got == {**want, 900: (0, [], b"")}
    assert sum(bool(spans) for _, spans, _ in want.values()) > 50


def test_repeated_rows_and_null_ids_are_copies(spark):
    text = "".join(random.Random(2).choice("abcdef") for _ in range(250))
    rows = [(1, text), (1, text), (None, text + "tail"), (None, "short"), (2, "y" * 150)]
    got = R.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((repr(r.doc_id), bytes(r.kept)) for r in got) == [
        ("1", b""), ("1", b""), ("2", b"y" * 150), ("None", b"short"), ("None", b"tail")]


def test_query_derives_counts_and_digest(spark, tmp_path):
    text = "".join(random.Random(3).choice("abcdef") for _ in range(220))
    schema = "doc_id long, text string"
    spark.createDataFrame([(1, text + "é"), (2, "0" + text), (3, None)], schema).write.parquet(f"{tmp_path}/a/documents.parquet")
    got = sorted(map(tuple, R.documents_without_repeats(spark, f"{tmp_path}/a").collect()))
    digest = lambda data: hashlib.sha256(data).hexdigest()
    assert got == [(1, 222, 220, 1, digest("é".encode())), (2, 221, 220, 1, digest(b"0")), (3, 0, 0, 0, digest(b""))]
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/b/documents.parquet")
    assert R.documents_without_repeats(spark, f"{tmp_path}/b").collect() == []
