"""Runs of words against a search through all periods."""

import random
import time

import numpy as np

from veritable.llm.periodic_runs import WaveletTree, collapse_runs, find_runs


def all_runs(words):
    """Every maximal stretch with its smallest period, by comparing words at each distance."""
    n, found = len(words), {}
    for period in range(1, n // 2 + 1):
        i = 0
        while i < n - period:
            j = i
            while j < n - period and words[j] == words[j + period]:
                j += 1
            if j + period - i >= max(12, 2 * period):
                found.setdefault((i, j + period - i), period)
            i = max(j, i + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def sequences():
    draw = random.Random(6)
    for _ in range(1500):
        made = []
        while len(made) < draw.choice((20, 60, 150)):
            unit = draw.choices("abcd"[: draw.randint(1, 4)], k=draw.randint(1, draw.choice((3, 8, 30))))
            made += (unit * draw.randint(1, 5))[: draw.randint(1, 90)]
            if draw.random() < 0.3:
                made += made[-draw.randint(1, 40):]
        yield made
    yield from (["a"] * n for n in (1, 11, 12, 13, 500))
    older, newer = ["a"], ["a", "b"]
    while len(newer) < 700:
        older, newer = newer, newer + older
    yield newer


def test_runs_match_all_periods():
    for words in sequences():
        got = find_runs(np.array([ord(w) for w in words]))
        assert list(zip(*(part.tolist() for part in got))) == all_runs(words), words


def test_next_value_in_a_range():
    numbers = np.random.default_rng(2)
    values = numbers.permutation(60)
    low, high, least = numbers.integers(0, 30, 400), numbers.integers(31, 61, 400), numbers.integers(0, 61, 400)
    expected = [min((v for v in values[a:b].tolist() if v >= x), default=99) for a, b, x in zip(low, high, least)]
    assert WaveletTree(values).successor(low, high, least, 99).tolist() == expected


def test_collapsed_texts(spark):
    texts = [None, "", " \t", "a\x0bb", "é x " * 9, "one two three " * 4 + "end", "x " * 30 + "\n" + "y z " * 20, *(" ".join(w) for w in list(sequences())[:200])]
    docs = spark.createDataFrame([(i, t, "r") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r["doc_id"]: r for r in collapse_runs(docs).collect()}
    for i, text in enumerate(texts):
        words = [w for w in __import__("re").split("[\x20\x09-\x0D]+", text or "") if w]
        runs = all_runs(words)
        dropped = {j for start, length, period in runs for j in range(start + period, start + length)}
        assert list(map(tuple, got[i]["runs"])) == runs
        assert got[i]["collapsed"] == " ".join(w for j, w in enumerate(words) if j not in dropped)
    assert len(got) == len(texts) and collapse_runs(docs.limit(0)).count() == 0


def test_long_text_takes_no_square_of_its_length():
    for symbols in (np.zeros(300_000, np.int64), np.tile(np.arange(1000), 300), np.random.default_rng(3).integers(0, 50, 300_000)):
        begun = time.process_time()
        find_runs(symbols)
        assert time.process_time() - begun < 20
