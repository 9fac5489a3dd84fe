"""Near duplicates, benchmark leaks and vector search against brute force."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from veritable.llm import near_duplicates as near
from veritable.llm import vector_search
from veritable.llm.components import connected
from veritable.llm.decontamination import _sketch, common_subsequence, decompose, find_leaks
from veritable.llm.texts import hash_words
from veritable.llm.vector_search import quantised, top_k

draw = random.Random(3)
WORDS = ["".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 8))) for _ in range(3000)]


def prose(n):
    return [draw.choice(WORDS) for _ in range(n)]


def changed(words, n):
    out = list(words)
    for i in draw.sample(range(len(out)), n):
        out[i] = draw.choice(WORDS)
    return out


def bag_similarity(a, b):
    one, two = (Counter(tuple(w[i: i + 5]) for i in range(max(1, len(w) - 4))) for w in (a.split(), b.split()))
    return sum((one & two).values()) / sum((one | two).values())


def test_classes_match_all_pairs(spark):
    texts = [" ".join(prose(200)) for _ in range(30)]
    texts += [" ".join(changed(t.split(), n)) for t in texts[:12] for n in (1, 3, 12)]
    texts += [texts[0]] * 3 + ["a b", "a b", "x " * 50, "x " * 50 + "y"]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    parent = list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, a in enumerate(texts):
        for j in range(i):
            if a == texts[j] or bag_similarity(a, texts[j]) >= 0.8:
                high, low = sorted((root(i), root(j)), reverse=True)
                parent[high] = low
    got = {r["doc_id"]: r["class_id"] for r in near.near_duplicate_classes(docs).collect()}
    assert got == {i: root(i) for i in range(len(texts))}


@pytest.mark.parametrize("cell_texts", [2048, 60])
def test_pairs_in_buckets_crowded_with_unlike_texts(spark, monkeypatch, cell_texts):
    """Many variants of one text, too far apart to be alike, each with one close twin."""
    monkeypatch.setattr(near, "CELL_TEXTS", cell_texts)
    base = prose(200)
    heads = [changed(base, 6) for _ in range(300)]
    texts = [" ".join(t) for head in heads for t in (head, changed(head, 1))]
    got = near.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == {i: i - i % 2 for i in range(len(texts))}


def test_near_duplicates_of_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "..."), (3, "..."), (None, "one two three four five six")]
    got = near.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r["doc_id"], r["class_id"], r["class_size"]) for r in got) == Counter([(1, 1, 2), (2, 1, 2), (3, 3, 2), (3, 3, 2), (None, None, 1)])
    assert near.near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)]
    groups = defaultdict(set)
    for r in connected(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect():
        groups[r["root"]].add(r["a"])
    assert sorted(map(sorted, groups.values())) == [list(range(21)), list(range(100, 130))]


def test_common_subsequence():
    assert common_subsequence({1: 0b1001, 2: 0b10, 3: 0b100}, 4, [9, 1, 3, 2, 1]) == 3
    assert common_subsequence({1: 1}, 1, []) == 0


def test_leaks_verbatim_and_reworded(spark):
    items = [prose(n) for n in (12, 25, 60)]
    docs = [" ".join(prose(150)) for _ in range(200)]
    docs += [" ".join([*prose(40), *item, *prose(70)]) for item in items]
    docs += [" ".join([*prose(40), *changed(items[1], 3), *prose(70)]), None, ""]
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(items)), (7, None), (8, "")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in find_leaks(table, benchmark).collect()} == {(200, 0), (201, 1), (202, 2), (203, 1)}
    assert find_leaks(table.limit(0), benchmark).count() == find_leaks(table, benchmark.limit(0)).count() == 0


def test_short_item_in_a_third_of_short_documents(spark):
    item = prose(15)
    docs = [prose(draw.randint(40, 75)) for _ in range(900)]
    for words in docs[::3]:
        at = draw.randint(0, len(words))
        words[at:at] = item
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(docs)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(docs[1][:2]))], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in find_leaks(table, benchmark).collect()}
    assert {d for d, i in got if i == 1} == set(range(0, 900, 3)) and (1, 2) in got


def test_reworded_items_are_found_through_the_latent_space(spark):
    """Every fourth word replaced, or a foreign word after every third or so."""
    items = [prose(draw.randint(15, 32)) for _ in range(60)]
    replaced = [[draw.choice(WORDS) if i % 4 == 3 else w for i, w in enumerate(t)] for t in items]
    inserted = [[x for i, w in enumerate(t) for x in ([w, draw.choice(WORDS)] if i % 3 == 2 else [w])] for t in items]
    docs = [[*prose(draw.randint(0, 90)), *t, *prose(draw.randint(0, 90))] for t in replaced + inserted] + [prose(150) for _ in range(300)]
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(docs)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in find_leaks(table, benchmark).collect()}
    planted = {(i, i % 60) for i in range(120)}
    assert got <= planted and len(got) >= 0.95 * len(planted)


def test_items_anywhere_in_a_very_long_text(spark):
    items = [prose(20) for _ in range(3)]
    long = WORDS * 200
    for at, item in zip((0, 300_017, len(long)), items, strict=True):
        long[at:at] = item
    table = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(prose(100)))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([*items, prose(20)])], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in find_leaks(table, benchmark).collect()} == {(1, 0), (1, 1), (1, 2)}


def test_words_of_a_topic_lie_closer_in_the_latent_space():
    topics = [WORDS[60 * i: 60 * i + 60] for i in range(12)]
    docs = [" ".join(draw.choices(topics[i % 12], k=48)) for i in range(3000)]
    (sums,) = _sketch([pa.RecordBatch.from_pydict({"text": docs})])
    terms = decompose(np.array(sums.column("sums").to_pylist(), float)).terms
    places = terms[[[int(w) >> 51 for w in hash_words(pa.array([" ".join(t)]))[0]] for t in topics]]
    places /= np.linalg.norm(places, axis=2, keepdims=True)
    cosines = np.einsum("aid,bjd->abij", places, places).mean(axis=(2, 3))
    assert np.diag(cosines).min() > 0.05 > 0 > cosines[~np.eye(12, dtype=bool)].max()


def test_top_k_matches_brute_force(spark):
    numbers = np.random.default_rng(1)
    vectors = {i: numbers.integers(-3, 4, 8) / 4 for i in range(300)}
    rows = [(i, [float(x) for x in v]) for i, v in vectors.items()] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (None, [1.0] * 8)]
    table = quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    got = defaultdict(list)
    for r in top_k(table.where("id % 50 = 0"), table).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["score"], r["vec_id"]))
    whole = {i: np.floor(256 * v).astype(int) for i, v in vectors.items()}
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert got[q] == [(-s, i) for s, i in best]
    assert len(got) == 6
    assert top_k(table.where("id = 0"), table.where("id < 3")).count() == 2
    assert top_k(table.limit(0), table).count() == top_k(table.where("id = 0"), table.limit(0)).count() == 0


def test_own_vector_takes_no_place_in_small_blocks(monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 3)
    for n in range(6, 11):
        vectors = np.random.default_rng(n).integers(-9, 10, (n, 4))
        ids = np.arange(n)
        blocks = pa.Table.from_batches(vector_search._pack([pa.RecordBatch.from_pydict({"id": ids, "v": list(vectors)})])).combine_chunks()
        (found,) = vector_search._search(ids, vectors, 5)(blocks.to_batches())
        got = sorted((r["query_id"], -r["score"], r["vec_id"]) for r in found.to_pylist())
        scores = vectors @ vectors.T
        assert got == [(q, -s, i) for q in range(n) for s, i in [(-a, b) for a, b in sorted((-int(scores[q, i]), i) for i in range(n) if i != q)[:5]]]
