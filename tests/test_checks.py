"""Checks against brute-force versions on small rows built here, including
NULL keys, repeated rows, NaN and -0.0."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import norm, spark_bag
from veritable.operators import checks
from veritable.operators.checks import Labels

L = Labels("s", "t")
SCHEMA = "k bigint, a string, x double"
SOURCE = [(1, "a", 1.0), (1, "a", 1.0), (2, "b", 0.0), (None, "n", None), (3, "c", float("nan")), (4, "d", 2.0)]
TARGET = [(1, "a", 1.0), (2, "b", -0.0), (2, "b", -0.0), (None, "n", None), (None, "n", None), (3, "c", float("nan")), (5, "e", 5.0)]


def _key(v):
    return "NaN" if isinstance(v, float) and v != v else (0.0 if v == 0 else v)


def _row_key(row):
    return tuple(_key(v) for v in row)


@pytest.fixture()
def pair(spark):
    return spark.createDataFrame(SOURCE, SCHEMA), spark.createDataFrame(TARGET, SCHEMA)


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_count_check(pair):
    s, t = pair
    row = _one(checks.count_check(s, t, L, "k").summary)
    assert (row.number_of_source_records, row.number_of_target_records, row.number_of_failed_records, row.status) == (6, 7, 1, "FAIL")


def test_key_profile_matches_brute_force(pair):
    s, t = pair
    sc, tc = Counter(r[0] for r in SOURCE), Counter(r[0] for r in TARGET)
    keys = set(sc) | set(tc)
    expected = (
        len(SOURCE), len(TARGET), abs(len(SOURCE) - len(TARGET)),
        sum(1 for k in tc if tc[k] > 1),
        sum(max(tc[k] - sc[k], 0) for k in keys),
        sum(max(sc[k] - tc[k], 0) for k in keys),
    )
    assert tuple(_one(checks.key_profile(s, t, ["k"]))) == expected
    # the stand-alone checks agree with the fused profile
    assert _one(checks.duplicate_check(t, ["k"], L, "k").summary).number_of_failed_records == expected[3]
    assert _one(checks.only_in_target(s, t, ["k"], L, "k").summary).number_of_failed_records == expected[4]
    assert _one(checks.only_in_source(s, t, ["k"], L, "k").summary).number_of_failed_records == expected[5]


def test_only_in_is_mirror(pair):
    s, t = pair
    a = _one(checks.only_in_target(s, t, ["k"], L, "k").summary).number_of_failed_records
    b = _one(checks.only_in_source(t, s, ["k"], L, "k").summary).number_of_failed_records
    assert a == b


def test_data_compare_equals_two_except_all(pair):
    s, t = pair
    sc = Counter(_row_key(r) for r in SOURCE)
    tc = Counter(_row_key(r) for r in TARGET)
    failed = sum(((sc - tc) + (tc - sc)).values())
    result = checks.data_compare(s, t, L, "k")
    assert _one(result.summary).number_of_failed_records == failed
    detail = Counter()
    for row in result.details.collect():
        detail[(_row_key(row[:3]), row.datafrom)] += row.copies
    expected = Counter({(k, "source"): n for k, n in (sc - tc).items()}) + Counter({(k, "target"): n for k, n in (tc - sc).items()})
    assert detail == expected


def test_identical_tables_pass(pair):
    s, _ = pair
    for result in (checks.data_compare(s, s, L, "k"), checks.count_check(s, s, L, "k")):
        assert _one(result.summary).status == "PASS"


def test_empty_inputs_still_report(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert _one(checks.data_compare(empty, empty, L, "k").summary).number_of_failed_records == 0
    assert _one(checks.duplicate_check(empty, ["k"], L, "k").summary).status == "PASS"
    prof = _one(checks.key_profile(empty, empty, ["k"]))
    assert tuple(prof) == (0, 0, 0, 0, 0, 0)
    rows = checks.uniqueness_check(empty, ["k", "a"], L).summary.collect()
    assert sorted((r.column, r.number_of_failed_records, r.number_of_target_records) for r in rows) == [("a", 0, 0), ("k", 0, 0)]


def test_expand_copies(spark):
    df = spark.createDataFrame([("a", 3), ("b", 0), ("c", 70000)], "v string, copies bigint")
    got = Counter(r.v for r in checks.expand_copies(df, "copies", chunk=1000).collect())
    assert got == Counter({"a": 3, "c": 70000})


def test_column_differences_matches_pairing(spark):
    schema = "k bigint, a string, b int"
    src = [(1, "x", 1), (1, "y", 1), (2, "p", None), (3, "only", 3), (None, "n", 1), (4, "same", 4)]
    tgt = [(1, "x", 2), (2, "p", None), (2, "q", 5), (5, "new", 5), (None, "m", 1), (4, "same", 4)]
    s, t = spark.createDataFrame(src, schema), spark.createDataFrame(tgt, schema)
    sc, tc = Counter(src), Counter(tgt)
    bad = {r[0] for r in ((sc - tc) + (tc - sc)) if r[0] is not None}
    expected = Counter()
    for key in bad:
        srows = [r for r in src if r[0] == key]
        trows = [r for r in tgt if r[0] == key]
        if srows and trows:
            for sr in srows:
                for tr in trows:
                    for i, name in ((1, "a"), (2, "b")):
                        if sr[i] != tr[i]:
                            expected[(key, name, None if sr[i] is None else str(sr[i]), None if tr[i] is None else str(tr[i]), True, True)] += 1
        else:
            for r in srows or trows:
                for i, name in ((1, "a"), (2, "b")):
                    v = None if r[i] is None else str(r[i])
                    expected[(key, name, v, None, True, False) if srows else (key, name, None, v, False, True)] += 1
    assert spark_bag(checks.column_differences(s, t, "k")) == expected


def test_mismatched_rows_include_null_key(spark):
    schema = "k bigint, a string"
    s = spark.createDataFrame([(None, "a"), (1, "x"), (2, "y")], schema)
    t = spark.createDataFrame([(None, "b"), (1, "x"), (2, "y"), (2, "y")], schema)
    got = spark_bag(checks.mismatched_rows(s, t, "k"))
    assert got == Counter({(None, "a", "source"): 1, (None, "b", "target"): 1, (2, "y", "source"): 1, (2, "y", "target"): 2})


def test_first_differences_sorted_and_capped(spark):
    schema = "k bigint, a string"
    s = spark.createDataFrame([(i, "a") for i in range(30)] + [(None, "z")] * 3, schema)
    t = spark.createDataFrame([(i, "b") for i in range(30)], schema)
    rows = [tuple(r) for r in checks.first_differences(s, t, 20).collect()]
    assert len(rows) == 20
    assert rows[:3] == [(None, "z", "source")] * 3
    assert rows == sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))


def test_uniqueness_counts_null_as_value(spark):
    df = spark.createDataFrame([(None, "a"), (None, "a"), (1, "b"), (1, "c"), (2, None)], "k bigint, e string")
    rows = {r.column: r.number_of_failed_records for r in checks.uniqueness_check(df, ["k", "e"], L).summary.collect()}
    assert rows == {"k": 2, "e": 1}


def test_rule_checks(spark):
    # made-up values covering each rule's edge cases
    df = spark.createDataFrame(
        [("Ab", 5.0, "5-1-2024"), (" ab", 13.0, "31-02-2024"), ("", float("nan"), "2024-01-05"), (None, None, None),
         ("9x", -1.0, "05-01-2024"), ("éa", 1.0, "29-02-2023"), ("z", 12.0, "1-1-0000")],
        "name string, m double, d string",
    )
    assert _one(checks.name_check(df, "name", L).summary).number_of_failed_records == 4
    assert _one(checks.range_check(df, "m", 1, 12, L).summary).number_of_failed_records == 3
    assert _one(checks.range_check(df, "m", None, 12, L).summary).number_of_failed_records == 2
    assert _one(checks.date_check(df, "d", L).summary).number_of_failed_records == 4


def test_null_like_rules(spark):
    # made-up cells: tokens, blanks, tabs and values around them
    values = [None, "", "   ", "\t", "NA", "na", " NA ", "N/A", "None", "NULL", "nan", "NaN", "x"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    row = _one(checks.null_value_check(df, ["v"], L).summary)
    # NULL, "", "   ", NA, na, None, NULL, nan, NaN; the tab, " NA ", N/A and x are values
    assert row.number_of_failed_records == 9


def test_schema_check_counts_each_side(spark):
    a = spark.createDataFrame([], "ID bigint, Name string, extra int")
    b = spark.createDataFrame([], "id int, name string, other string, more int")
    row = _one(checks.schema_check(a, b, L, "id").summary)
    assert (row.number_of_source_records, row.number_of_target_records, row.number_of_failed_records) == (3, 4, 4)


def test_odd_column_names(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b")], "`my key` bigint, `count` string")
    s = df.withColumnRenamed("count", "a.b")
    assert _one(checks.duplicate_check(s, ["my key"], L, "my key").summary).number_of_failed_records == 1
    assert _one(checks.data_compare(s, s, L, "my key").summary).number_of_failed_records == 0


def test_text_alignment_of_differing_types(spark):
    s = spark.createDataFrame([(1, "2024-01-01 10:00:00")], "k int, ts string").select("k", F.to_timestamp_ntz("ts").alias("ts"))
    t = spark.createDataFrame([(1, "2024-01-01 10:00:00")], "k bigint, ts string").select("k", F.to_timestamp("ts").alias("ts"))
    assert _one(checks.data_compare(s, t, L, "k").summary).number_of_failed_records == 0
    assert norm(1.0) == 1.0


def test_map_columns_compare_by_entries(spark):
    s = spark.createDataFrame([(1, {"a": 1, "b": 2}), (2, {"x": 1})], "k int, m map<string,int>")
    t = spark.createDataFrame([(1, {"b": 2, "a": 1}), (2, {"x": 2})], "k int, m map<string,int>")
    assert _one(checks.data_compare(s, t, L, "k").summary).number_of_failed_records == 2


def test_utc_alignment_under_other_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        s = spark.createDataFrame([(1, "2024-03-10 09:30:00")], "k int, ts string").select("k", F.to_timestamp_ntz("ts").alias("ts"))
        # the same instant stored with a zone: 09:30 UTC
        t = spark.createDataFrame([(1, 1710063000)], "k bigint, sec bigint").select("k", F.timestamp_seconds("sec").alias("ts"))
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert _one(checks.data_compare(s, t, L, "k").summary).number_of_failed_records == 0
        a, b = checks.align_pair(s, t, mode="source")
        assert a.collect() == b.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_reads_as_nan_matches_numeric_parse(spark):
    from veritable.functions.expressions import reads_as_nan

    # made-up cells around the NaN spelling
    values = ["nan", "NaN", " NAN ", "+nan", "-nan", "-NaN", "+NaN", "nAn", "\x01nan", "\tnan\n", "nana", "banana", "n a n", "1.0", "", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", reads_as_nan(F.col("v")).alias("a"), F.coalesce(F.isnan(F.col("v").try_cast("double")), F.lit(False)).alias("b")).collect()
    for r in rows:
        assert bool(r.a) == bool(r.b), r.v


def test_range_on_text_values(spark):
    df = spark.createDataFrame([(" 5 ",), ("1e1",), ("abc",), ("7x",), (None,), ("NaN",), ("-3",)], "v string")
    # 5 passes; 1e1 = 10, abc, 7x, NaN and -3 fail; NULL passes
    assert _one(checks.range_check(df, "v", 0, 9, L).summary).number_of_failed_records == 5


def test_key_only_tables(spark):
    s = spark.createDataFrame([(1,), (2,), (2,)], "k bigint")
    t = spark.createDataFrame([(1,), (3,)], "k bigint")
    assert _one(checks.data_compare(s, t, L, "k").summary).number_of_failed_records == 3
    assert checks.column_differences(s, t, "k").count() == 0
    assert spark_bag(checks.mismatched_rows(s, t, "k")) == Counter({(2, "source"): 2, (3, "target"): 1})


def test_labels_with_quotes_survive(spark):
    df = spark.createDataFrame([(1,)], "k int")
    row = _one(checks.count_check(df, df, Labels("it's", "back\\slash"), "a'b").summary)
    assert (row.source, row.target, row.column) == ("it's", "back\\slash", "a'b")


def test_cell_differences_with_a_composite_key_match_all_row_pairs(spark):
    source = [(1, "a", 1.0, "x"), (1, "a", 1.0, "y"), (1, "b", -0.0, "x"), (None, "a", 2.5, None), (2, "a", 3.0, "q"), (3, "a", 1.0, "z")]
    target = [(1, "a", 1.0, "x"), (1, "a", 4.0, None), (1, "b", 0.0, "x"), (None, "a", 3.0, None), (3, "a", 1.0, "z"), (3, "a", 1.0, "z")]
    schema = "k int, l string, v double, w string"
    got = checks.column_differences(spark.createDataFrame(source, schema), spark.createDataFrame(target, schema), ["K", "l"], null_keys=True)
    text = lambda v: None if v is None else str(v)
    want = Counter()
    for key in {(1, "a"), (None, "a"), (2, "a"), (3, "a")}:
        ours, theirs = ([r for r in side if r[:2] == key] for side in (source, target))
        for a in ours or [None]:
            for b in theirs or [None]:
                for i, name in ((2, "v"), (3, "w")):
                    if a is None or b is None or a[i] != b[i]:
                        want[(*key, name, text(a and a[i]), text(b and b[i]), a is not None, b is not None)] += 1
    assert Counter(map(tuple, got.collect())) == want
