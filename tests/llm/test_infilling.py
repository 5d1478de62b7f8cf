"""Fill-in-the-middle texts against a plain split by regular expression, on small texts made up for the tests."""

import hashlib
import random
import re

import numpy as np

from ticklake.llm.infilling import Units, WaveletMatrix, infilling_digests, infilling_texts

UNIT = re.compile("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = [None, "", " ", "\n\t ", "a", " a", "a ", "  two  words here \x1c \x85 ", "é𝔘 x y", "has <P> in it", "ends <", "<S", "> <M", "<M >", "x" * 70, "  " * 64, "word " * 9000]


def test_ranks_count_every_number():
    rng = np.random.default_rng(1)
    for size in (0, 1, 63, 64, 65, 500):
        numbers = rng.integers(0, 8, size).astype(np.uint8)
        matrix = WaveletMatrix(numbers, 3)
        assert all(matrix.rank(n, end) == (numbers[:end] == n).sum() for n in range(8) for end in range(size + 1))


def test_units_end_where_the_pattern_says():
    for text in TEXTS[1:]:
        units, ends = Units(text), [0, *(m.end() for m in UNIT.finditer(text))]
        assert units.count == len(ends) - 1
        assert all(units.end_of(i) == ends[i] for i in range(0, len(ends), 1 + len(ends) // 50))


def test_every_text_is_rebuilt(spark):
    rng = random.Random(2)
    texts = TEXTS + [" ".join(rng.choice(TEXTS[4:13]) for _ in range(rng.randrange(9))) for _ in range(60)]
    rows = [(i if i != 3 else None, text, "x", "y") for i, text in enumerate(texts)] * 2
    documents = spark.createDataFrame(rows, "doc_id long, text string, form string, infilling string")
    forms = set()
    got = infilling_digests(documents).collect()
    assert len(got) == len(rows)
    for r in got:
        text = texts[3 if r.doc_id is None else r.doc_id] or ""
        digest = hashlib.sha256(f"42:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        ends = [0, *(m.end() for m in UNIT.finditer(text))]
        first, last = sorted(ends[x % len(ends)] for x in h[:2])
        form = "plain" if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50 else "spm" if h[3] % 100 < 80 else "psm"
        prefix, middle, suffix = text[:first], text[first:last], text[last:]
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        cut = (None, None) if form == "plain" else (first, last - first)
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (len(ends) - 1, form, *cut)
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest() and r.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
        forms.add(form)
    assert forms == {"plain", "psm", "spm"}
    assert infilling_texts(documents).columns == ["doc_id", "text", "form", "infilling"]
    assert infilling_digests(documents.limit(0)).collect() == []
