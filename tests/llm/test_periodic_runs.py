import hashlib
import random

import numpy as np

from lakeforge.llm import periodic_runs as P


def brute(words):
    """All runs by comparing every word with the one a period later."""
    n, found = len(words), {}
    for period in range(1, n // 3 + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, period, end - start) for (start, end), period in found.items())


def invented_texts():
    """Random words with periodic stretches, some nested in others or next to each other."""
    rng = random.Random(11)
    texts = [[], ["a"] * 23, ["a"] * 24, ["a"] * 3000, list("abc") * 8, list("ab") * 11 + ["a", "b", "c"]]
    for _ in range(150):
        words = []
        for _ in range(rng.randrange(1, 6)):
            words += [rng.choice("abcdefgh") for _ in range(rng.randrange(40))]
            part = [rng.choice("ab" if rng.random() < 0.5 else "abcdefghijkl") for _ in range(rng.choice([1, 2, 5, 9, 17, 40, 90]))]
            if rng.random() < 0.3:
                part = part * 4 + ["x"]
            words += (part * 7)[:int(len(part) * rng.uniform(1, 7))]
        texts.append(words)
    return texts


def test_runs_equal_those_of_plain_loops(spark):
    texts = invented_texts()
    rows = [(k, "\t \n".join(words)) for k, words in enumerate(texts)] + [(900, None), (None, "one"), (900, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = P.collapse_runs(docs).collect()
    assert len(got) == len(rows)
    texts = {**dict(enumerate(texts)), 900: [], None: ["one"]}
    for row in got:
        words = texts[row.doc_id]
        runs = brute(words)
        assert [(r.start, r.period, r.length) for r in row.runs] == runs, row.doc_id
        gone = {i for start, period, length in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_most_periodic_run_and_digests(spark):
    text = " ".join(["x", *["a", "b"] * 20, "y", *["c", "d"] * 20, "z", *["e"] * 24])
    row = P.run_digests(P.collapse_runs(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"))
                        ).orderBy("doc_id").collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(row[0]) == (1, 3, 83, 24, 1, 24000, digest("1,40,2\n42,40,2\n83,24,1\n"), digest("x a b y c d z e"))
    assert tuple(row[1]) == (2, 0, None, None, None, None, digest(""), digest(""))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "text string, doc_id long, runs int")
    assert P.run_digests(P.collapse_runs(empty)).collect() == []


def test_transform_multiplies_exactly():
    rng = np.random.default_rng(1)
    a, b = (rng.integers(0, P.PRIME, (16, 3)).astype(np.uint64) for _ in range(2))
    got = P.restored(P._reduced(P.transform(a) * P.transform(b)))
    for column in range(3):
        want = [sum(int(a[i, column]) * int(b[(k - i) % 16, column]) for i in range(16)) * 16 % P.PRIME for k in range(16)]
        assert got[:, column].tolist() == want
