"""Vector codes against a plain search of all entries in numbers of any length, on small vectors made up for the tests."""

import hashlib
import math
import random
from collections import Counter

import numpy as np

from ticklake.llm.quantization import Codebook, vector_codes

EMBEDDINGS = "vec_id long, embedding array<float>, label int, code string, length int"


def coded(rows, parts=4, rounds=4):
    """What every row of one length must give."""
    rows = sorted(((i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    cuts = [[part.tolist() for part in np.array_split(np.array(v, dtype=object), parts)] for _, v, _ in rows]
    books = [[cut[p] for cut in cuts[:256]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            near = [nearest(cut[p], book)[1] for cut in cuts]
            moved = {i: [cut[p] for cut, n in zip(cuts, near) if n == i] for i in set(near)}
            books[p] = [[sum(x) // len(moved[i]) for x in zip(*moved[i])] if i in moved else entry for i, entry in enumerate(book)]
    found = [[nearest(cut[p], books[p]) for p in range(parts)] for cut in cuts]
    errors = [sum(d for d, _ in f) for f in found]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return [(i, bytes(n for _, n in f).hex(), error, label, digest) for (i, _, label), f, error in zip(rows, found, errors)]


def test_nearest_entry_is_exact():
    rng = np.random.default_rng(1)
    for size, entries, spread in ((5, 256, 1000), (16, 70, 3), (1, 9, 4), (3, 1, 5), (2, 40, 1 << 40), (2, 3, 0)):
        book, parts = (rng.integers(-spread, spread + 1, (n, size)) for n in (entries, 300))
        near, distance = Codebook(book).nearest(parts)
        exact = [[sum(int(a - b) ** 2 for a, b in zip(part, entry)) for entry in book.tolist()] for part in parts.tolist()]
        assert distance.tolist() == [min(d) for d in exact] and near.tolist() == [d.index(min(d)) for d in exact]


def test_codes_match_a_plain_search(spark):
    rng = random.Random(3)
    long = [(rng.choice([None, i]) if i > 590 else i, [rng.gauss(0, 0.2) for _ in range(8)], rng.choice([None, 1, 2])) for i in range(600)]
    long = [(i, [float(np.float32(x)) for x in v], label) for i, v, label in long] + [(7, [0.5] * 8, 1), (7, [0.5] * 8, 1), (900, [3e5, -2e5] * 4, None)]
    short = [(i, [i / 4, -i / 8, 1.0, 0.0, 2.0], 2) for i in range(9)]
    dropped = [(1000, None, 1), (1001, [1.0, None, 1.0, 1.0], 1), (1002, [math.nan] * 8, 1), (1003, [math.inf] * 8, 1)]
    embeddings = spark.createDataFrame([(*row, "x", 3) for row in long + short + dropped + [(1004, [], 2)]], EMBEDDINGS)
    want = coded(long) + coded(short) + [(1004, "00000000", 0, 2, hashlib.sha256(b"").hexdigest())]
    by_label = Counter()
    for _, _, error, label, _ in want:
        by_label[label] += error
    got = vector_codes(embeddings.repartition(5))
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert Counter(map(tuple, got.collect())) == Counter((i, code, error, by_label[label], digest) for i, code, error, label, digest in want)
    assert vector_codes(embeddings.limit(0)).collect() == []
