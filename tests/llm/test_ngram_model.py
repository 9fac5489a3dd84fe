"""The word-pair model against counts kept in dictionaries."""

import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from veritable.llm import jobs, ngram_model
from veritable.llm.ngram_model import Monotone

PRIOR = 500.0


def tokens(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall("[^\x20\x09-\x0D]+", lower), None]


def scores(training, texts):
    counts, pairs = Counter(), Counter()
    for words in map(tokens, training):
        counts.update(words)
        pairs.update(zip(["start", *words], words))
    n, mass = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    follows = Counter({"start": len(training), **{w: c for w, c in counts.items() if w is not None}})
    for text in texts:
        words = tokens(text)
        single = [(counts[w] + 0.5) / mass for w in words]
        both = [(pairs[v, w] + PRIOR * max(counts[w], 1) / (n + 1)) / (follows[v] + PRIOR) for v, w in zip(["start", *words], words)]
        yield len(words), sum(counts[w] > 0 for w in words), n, sum(map(math.log10, single)), sum(map(math.log10, both))


def made_texts():
    draw = random.Random(9)
    words = ["Ab", "ab", "É", "é", "x\x00y", "x", "\x00", *(f"w{i}" for i in range(300))]
    texts = ["\x0b".join(draw.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=draw.randint(0, 80))) for _ in range(500)]
    return [*texts, None, "", " \n", "a " * 5000, texts[0], texts[0]]


@pytest.mark.parametrize("shard_tokens, block_tokens, common", [(1 << 22, 1 << 21, 1 / 1024), (1000, 900, 1 / 20)])
def test_scores_match_plain_counts(spark, tmp_path, monkeypatch, shard_tokens, block_tokens, common):
    monkeypatch.setattr(ngram_model, "_SHARD_TOKENS", shard_tokens)
    monkeypatch.setattr(ngram_model, "_BLOCK_TOKENS", block_tokens)
    monkeypatch.setattr(ngram_model, "_COMMON", common)
    texts = made_texts()
    spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, score string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in jobs.document_likelihood(spark, str(tmp_path)).collect()}
    apart = [crc32(str(i).encode()) % 5 == 1 for i in range(len(texts))]
    expected = scores([t for t, a in zip(texts, apart) if not a], texts)
    assert len(got) == len(texts)
    for i, (n, known, total, base, whole) in enumerate(expected):
        row = got[i]
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (apart[i], n, known, total)
        assert row["base_score"] == pytest.approx(base) and row["score"] == pytest.approx(whole, abs=2e-4 * n)


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "a c"), (None, None), (None, "")], "doc_id long, text string")
    model = ngram_model.train(docs)
    rows = ngram_model.score(docs, model).collect()
    assert Counter((r["doc_id"], r["n_tokens"], r["n_known"]) for r in rows) == {(1, 3, 3): 3, (None, 1, 1): 2}
    assert ngram_model.score(docs.limit(0), model).count() == 0
    untrained = ngram_model.score(docs, ngram_model.train(docs.limit(0))).collect()
    assert len(untrained) == 5 and all(r["score"] == r["base_score"] == 0 for r in untrained)


def test_coded_sequences():
    numbers = np.random.default_rng(5)
    for count, largest in ((1, 2**64 - 1), (1000, 2**64 - 1), (500, 3000), (40, 7), (1, 0)):
        values = np.sort(numbers.integers(0, largest, count, np.uint64, endpoint=True))
        coded = Monotone.view(*Monotone.levels(values, largest), count, largest)
        assert coded[np.arange(count)].astype(np.uint64).tolist() == values.tolist()
        asked = np.append(values, numbers.integers(0, largest, 200, np.uint64, endpoint=True))
        at = coded.find(asked)
        assert [(a >= 0) == (v in set(values.tolist())) for a, v in zip(at.tolist(), asked.tolist())] == [True] * len(asked)
        assert (values[at[at >= 0]] == asked[at >= 0]).all()
