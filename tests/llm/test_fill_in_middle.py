"""Rearranged texts against cuts made with a plain pattern."""

import hashlib
import random
import re

import numpy as np

from veritable.llm import jobs
from veritable.llm.bits import Bits
from veritable.llm.fill_in_middle import rearrange

UNIT = re.compile("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    one, two, three, four = (int(digest[8 * i: 8 * i + 8], 16) for i in range(4))
    units = UNIT.findall(text)
    low, high = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    before, middle, after = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, None)))
    if not text or re.search("<[PSM]>", text) or three % 100 >= 50:
        return len(units), "plain", None, None, text
    if four % 100 < 80:
        return len(units), "spm", len(before), len(middle), f"<S>{after}<P>{before}<M>{middle}"
    return len(units), "psm", len(before), len(middle), f"<P>{before}<S>{after}<M>{middle}"


def odd_texts():
    # Made-up texts of separators, near separators and characters of one to four bytes.
    draw = random.Random(4)
    signs = [" ", "\t", "\n", "\x0b", "\r", "\x08", "\x0e", "\x1f", "!", "a", "b", "é", " ", "\xa0", "漢", "😀", "\x00", "<", "P", ">"]
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 40))) for _ in range(800)]
    return [*texts, None, "", " ", "a", "a <P> b", "x <M>", "word " * 200_000, "é" * 300_001]


def test_rearranged_texts(spark):
    rows = list(enumerate(odd_texts()))
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, form string, output string")
    got = {r["doc_id"]: tuple(r)[1:] for r in rearrange(docs).collect()}
    assert got == {i: expected(i, t) for i, t in rows}
    assert {form for _, form, *_ in got.values()} == {"plain", "psm", "spm"}
    assert rearrange(docs.limit(0)).count() == 0
    assert rearrange(spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string")).distinct().count() == 1


def test_digests_of_stored_documents(spark, tmp_path):
    rows = list(enumerate(odd_texts()))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r["doc_id"]: tuple(r)[1:] for r in jobs.fill_in_middle_documents(spark, str(tmp_path)).collect()}
    assert got == {i: (*e[:4], sha(e[4]), sha(t or "")) for i, t in rows for e in [expected(i, t)]}


def test_rank_and_select():
    flags = np.random.default_rng(1).random(1000) < 0.3
    flags[200:400] = False
    bits = Bits.of(flags)
    assert bits.rank(np.arange(1001)).tolist() == [0, *np.cumsum(flags).tolist()]
    assert bits.select(np.arange(flags.sum())).tolist() == np.flatnonzero(flags).tolist()
