import hashlib
import math
import random

import numpy as np

from lakeforge.llm import vector_codes as V
from lakeforge.llm.vector_codes import embedding_codes


def brute(rows, parts=4, entries=256, rounds=4):
    """Codes, errors and codebooks by plain loops over Python integers."""
    kept = sorted((i, label, [math.floor(1024 * x) for x in v]) for i, label, v in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][2]) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, _, v in kept}
    books = [[cut[i][p] for i, _, _ in kept[:entries]] for p in range(parts)]

    def best(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for i in cut:
                members.setdefault(best(cut[i][p], books[p])[1], []).append(cut[i][p])
            books[p] = [[sum(c) // len(members[k]) for c in zip(*members[k])] if k in members else entry
                        for k, entry in enumerate(books[p])]
    found = {i: [best(cut[i][p], books[p]) for p in range(parts)] for i in cut}
    labels = {}
    for i, label, _ in kept:
        labels[label] = labels.get(label, 0) + sum(d for d, _ in found[i])
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted((i, "".join(f"{k:02x}" for _, k in found[i]), sum(d for d, _ in found[i]), labels[label], digest)
                  for i, label, _ in kept)


def written(spark, folder, rows):
    schema = "code string, vec_id long, label int, embedding array<float>, error string"
    spark.createDataFrame([("x", i, label, v, "y") for i, label, v in rows], schema).write.parquet(
        f"{folder}/embeddings.parquet")
    return str(folder)


def test_codes_equal_plain_loops(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i, rng.choice([None, 1, 2]), [rng.choice([-1, 1]) * rng.randrange(40) / 64 for _ in range(8)])
            for i in range(700)]
    rows += [(700 + k, 1, rows[k][2]) for k in range(40)]  # repeated vectors
    rows += [(-1, 1, None), (-2, 2, [0.5] * 7 + [None]), (-3, None, [math.nan] * 8), (-4, 1, [math.inf] * 8), (-5, 3, [])]
    rng.shuffle(rows)
    got = embedding_codes(spark, written(spark, tmp_path, rows)).collect()
    assert sorted(map(tuple, got)) == brute(rows)


def test_fewer_vectors_than_entries_and_an_empty_table(spark, tmp_path):
    rows = [(3, None, [0.1, -0.1, 2.5, 0.0]), (1, None, [0.1, -0.1, 2.5, 0.0]), (2, 7, [-3.0, 0.0, 0.0, 1.0])]
    got = embedding_codes(spark, written(spark, tmp_path / "few", rows)).collect()
    assert sorted(map(tuple, got)) == brute(rows)
    assert embedding_codes(spark, written(spark, tmp_path / "none", [])).collect() == []


def test_vectors_of_another_length_have_no_code(spark, tmp_path):
    rows = [(1, 1, [1.0] * 8), (2, 1, [1.0] * 12), (3, 1, [1.0] * 7)]
    got = {r.vec_id: (r.code, r.error, r.label_error) for r in
           embedding_codes(spark, written(spark, tmp_path, rows)).collect()}
    assert got == {1: ("00000000", 0, 0), 2: (None, None, 0), 3: (None, None, 0)}


def test_dot_products_are_exact_beyond_doubles():
    rng = np.random.default_rng(3)
    a, b = rng.integers(-(1 << 28), 1 << 28, (50, 16)), rng.integers(-(1 << 28), 1 << 28, (60, 16))
    want = a.astype(object) @ b.astype(object).T
    assert (V.dot_products(a, b) == want).all()
    assert len(V.limbs(a, 24)) == 2
