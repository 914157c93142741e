"""Periodic runs against a direct search over made-up word sequences."""

import random

import numpy as np
import pytest

from transitlake.llm.periodic_runs import find_runs, periodic_runs, run_digests


def brute_runs(words):
    n, found = len(words), {}
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end - start >= period:
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((s, e, p) for (s, e), p in found.items())


def fibonacci(n):
    a, b = "0", "01"
    while len(b) < n:
        a, b = b, b + a
    return b[:n]


def sequences():
    rng = random.Random(7)
    yield from ["", "0", "00", "01" * 200, "0" * 300, fibonacci(400), "001" * 40 + "01" * 60 + "0" * 50]
    yield "".join("01"[bin(i).count("1") % 2] for i in range(512))  # has no run of three
    for k in range(3, 14):  # regions with the same root, out of step
        root = "".join(rng.choices("012", k=k))
        yield root * 14 + root[:rng.randrange(k)] + root * 13 + root[:3] + root * 25
        yield (root * 12 + root[:k // 2]) * 4
    for letters in ("01", "012", "0123456"):
        for _ in range(60):
            text = "".join(rng.choices(letters, k=rng.randrange(1, 60)))
            for _ in range(rng.randrange(5)):  # repeats within repeats
                at = rng.randrange(len(text))
                piece = text[at:at + rng.randrange(1, 90)]
                text = text[:at] + piece * rng.randrange(1, 6) + text[at + rng.randrange(3):]
            yield text[:700]


def test_runs_match_a_direct_search():
    for text in sequences():
        words = np.array([int(c) for c in text], np.int64)
        found = list(zip(*(column.tolist() for column in find_runs(words, len(words))), strict=True))
        assert found == brute_runs(text), text


def test_texts(spark):
    rng = random.Random(2)
    phrase = " ".join(f"w{rng.randrange(9)}" for _ in range(40))
    long = " ".join(f"w{rng.randrange(10**6)}" for _ in range(60_000))
    texts = ["a b " * 6, "A a " * 6, "x  y\tz\n" * 5 + "x", phrase * 3, f"{phrase} {phrase} end", None, "", " \n ", "one",
             "same " * 11, "same " * 12, f"{long} {long} {long}", "  é " * 8, "a b " * 6]
    df = spark.createDataFrame([(i % 13, t, i) for i, t in enumerate(texts)], "doc_id int, text string, _text int")
    rows = {r._text: r for r in periodic_runs(df, ["doc_id", "_text"]).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        found = [(r.start, r.start + r.length, r.period) for r in rows[i]._runs]
        if len(words) < 1000:
            assert found == [r for r in brute_runs(words) if r[1] - r[0] >= 12]
        else:
            assert found == [(0, 180_000, 60_000)]
        again = {k for start, end, period in found for k in range(start + period, end)}
        assert rows[i]._collapsed == " ".join(w for k, w in enumerate(words) if k not in again)
    digests = run_digests(df).collect()
    assert len(digests) == len(texts)
    assert {(r.start, r.length, r.period, r.exponent_milli) for r in digests if r.doc_id == 2} == {(0, 16, 3, 5333)}
    assert {r.n_runs for r in digests if r.doc_id == 5} == {0}
    assert {r.start for r in digests if r.doc_id == 5} == {None}
    assert run_digests(df.limit(0)).collect() == []


@pytest.mark.parametrize("words", [0, 1, 5, 23, 24, 25])
def test_short_sequences(words):
    assert len(find_runs(np.arange(words), words).start) == 0
