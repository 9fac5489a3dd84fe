"""Repairs, audits and histories against plain Python over the odd tables and made-up rows."""

import os
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from veritable.operators.history import audit_history, split_history
from veritable.operators.repair import repaired_rows
from veritable.plans import contacts, customers, trips
from veritable.sources.catalog import ParquetCatalog


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_repaired_warehouse_equals_the_lake(spark, odd):
    lake, warehouse = trips._tables(spark, odd)
    now = F.lit("2024-07-02 01:30:00").cast("timestamp")
    repaired = repaired_rows(lake, warehouse, "LOAD_TS", now).where("state = 'table'").drop("state")
    assert repaired.schema.simpleString() == warehouse.schema.simpleString()
    again = repaired_rows(lake, repaired, "LOAD_TS", now.cast("timestamp")).groupBy("state").count().collect()
    assert [tuple(r) for r in again] == [("table", lake.count())]
    found = trips.trip_warehouse_repair(spark, odd).collect()
    batches = lambda df, c: Counter(r[0] for r in df.select(c).collect())
    before, after = batches(warehouse, "BATCH_ID"), batches(lake, "batch_id")
    assert {r["batch_id"] for r in found} == set(before) | set(after)
    compared = {r["batch_id"]: r for r in trips.trip_batch_reconcile(spark, odd).collect()}
    for r in found:
        assert (r["rows_before"], r["rows_after"]) == (before[r["batch_id"]], after[r["batch_id"]])
        assert r["rows_after"] == r["rows_before"] - r["removed"] + r["added"]
    assert set(compared) == {r["batch_id"] for r in found}


def test_repair_keeps_and_adds_copies(spark):
    source = spark.createDataFrame([(1, "a")] * 3 + [(2, "b")] + [(3, None)] * 2, "k int, v string")
    target = spark.createDataFrame([("a", 1, 5), ("b", 2, 9), ("b", 2, 7), ("b", 2, 8), (None, 3, 1), ("x", 4, 1)], "V string, K long, at long").select("K", "at", "V")
    got = Counter(tuple(r) for r in repaired_rows(source, target, "at", F.lit(0)).collect())
    assert got == {
        (1, 5, "a", "table"): 1, (1, 0, "a", "table"): 2, (2, 7, "b", "table"): 1, (2, 8, "b", "removed"): 1, (2, 9, "b", "removed"): 1,
        (3, 1, None, "table"): 1, (3, 0, None, "table"): 1, (4, 1, "x", "removed"): 1,
    }


def broken_rules(versions):
    """The audit's rules, day by day."""
    def days(start, end):
        try:
            first, last = date.fromisoformat(start[:10]), date.fromisoformat(end[:10])
        except ValueError:
            return None
        return (first, last) if first <= last else None

    found, spans = Counter(), [days(s, e) for s, e, _ in versions]
    is_open = [not closed for _, _, closed in versions]
    found["no_open"] = 0 if any(is_open) else len(versions)
    found["several_open"] = sum(is_open) if sum(is_open) > 1 else 0
    found["flag"] = sum(o != (e[:10] == "9999-12-31") for (_, e, _), o in zip(versions, is_open))
    found["dates"] = spans.count(None)
    first = min((s[0] for s in spans if s), default=None)
    for i, span in enumerate(spans):
        if span:
            others = [s for j, s in enumerate(spans) if s and j != i]
            found["overlap"] += any(a <= span[1] and b >= span[0] for a, b in others)
            before = span[0] - timedelta(days=1)
            found["gap"] += span[0] > first and not any(a <= before <= b for a, b in others)
    return {rule: n for rule, n in found.items() if n}


def made_history():
    draw, rows = random.Random(12), []
    for number in range(400):
        for _ in range(draw.randint(1, 5)):
            start = date(2024, 1, 1) + timedelta(days=draw.randint(0, 12))
            end = draw.choice([(start + timedelta(days=draw.randint(-1, 6))).isoformat() + "T23:59:59.0000Z", "9999-12-31T23:59:59.999Z", "2024-02-31T23:59:59.0000Z"])
            start = draw.choice([start.isoformat()] * 9 + ["2024-13-01"]) + "T00:00:00.0000Z"
            rows += [(number, draw.choice("ab"), draw.choice(["x", None]), start, end, draw.random() < 0.5)] * draw.choice((1, 1, 1, 2))
    return rows


SCHEMA = "id long, name string, city string, start_date string, end_date string, history_flag boolean"


def test_audit_matches_days(spark, odd):
    stored = [tuple(r) for r in ParquetCatalog(spark, odd).table("customer_history").select("id", "name", "city", "start_date", "end_date", "history_flag").collect()]
    for rows in (made_history(), stored):
        by_id = defaultdict(list)
        for r in rows:
            by_id[r[0]].append(r[3:])
        expected = {(i, rule, n) for i, versions in by_id.items() for rule, n in broken_rules(versions).items()}
        assert {tuple(r) for r in audit_history(spark.createDataFrame(rows, SCHEMA)).collect()} == expected


def test_one_customer_with_many_versions(spark):
    versions = spark.range(100_000).select(
        F.lit(1).cast("long").alias("id"), F.lit("n").alias("name"), F.lit("c").alias("city"),
        F.concat(F.date_add(F.lit("1800-01-01").cast("date"), F.col("id").cast("int")).cast("string"), F.lit("T00")).alias("start_date"),
        F.concat(F.date_add(F.lit("1800-01-01").cast("date"), F.col("id").cast("int")).cast("string"), F.lit("T23")).alias("end_date"), F.lit(True).alias("history_flag"),
    )
    assert [tuple(r) for r in audit_history(versions).collect()] == [(1, "no_open", 100_000)]


def test_repaired_history_is_sound(spark, odd):
    for history in (spark.createDataFrame(made_history(), SCHEMA), ParquetCatalog(spark, odd).table("customer_history")):
        kept, left_out = split_history(history)
        assert audit_history(kept).count() == 0
        assert kept.count() + left_out.count() == history.count()
        again, nothing = split_history(kept)
        assert nothing.count() == 0 and Counter(map(tuple, again.collect())) == Counter(map(tuple, kept.collect()))
    rows = [(1, "a", None, "2024-01-05T1", "9", True), (1, "b", "x", "2024-01-05T2", "1", False), (1, "c", None, "2024-02-01", "1", True), (1, "d", None, "soon", "1", False)]
    kept, left_out = split_history(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, kept.collect())) == [
        (1, "b", "x", "2024-01-05T00:00:00.0000Z", "2024-01-31T23:59:59.0000Z", True), (1, "c", None, "2024-02-01T00:00:00.0000Z", "9999-12-31T23:59:59.999Z", False),
    ]
    assert sorted(r["name"] for r in left_out.collect()) == ["a", "d"]
    assert customers.scd2_history_repair(spark, odd).count() > 0


def test_contact_history(spark, odd):
    landed = contacts.landing_declared(spark, odd)
    extra = landed.limit(3).withColumn("file_name", F.lit("Contact_info_31022024_00001.csv")).withColumn("Identifier", F.lit(77).cast("long"))
    rows = landed.unionByName(extra)
    history, undated = contacts.contact_versions(rows)
    expected, days = set(), defaultdict(set)
    for r in rows.collect():
        text = r["file_name"].split("_")[2]
        try:
            day = date(int(text[4:]), int(text[2:4]), int(text[:2]))
        except ValueError:
            continue
        if r["Identifier"] is not None:
            days[r["Identifier"]].add(day)
            expected.add((r["Identifier"], *(r[c] for c in contacts.ADDRESS), day))
    closed = set()
    for *version, day in expected:
        later = min((d for d in days[version[0]] if d > day), default=None)
        end = f"{later - timedelta(days=1)}T23:59:59.0000Z" if later else "9999-12-31T23:59:59.999Z"
        closed.add((*version, f"{day}T00:00:00.0000Z", end, later is not None))
    got = [tuple(r) for r in history.collect()]
    assert len(got) == len(set(got)) and set(got) == closed and undated.count() == 3
    assert contacts.contact_history_build(spark, odd).count() > 0


def test_load_drift(spark, odd):
    _, loaded = contacts.contact_pair(spark, odd)
    columns = loaded.columns
    rows = {tuple(r) for r in loaded.collect()}
    keys, expected = {r[0] for r in rows}, defaultdict(lambda: [0, 0, 0, 0])
    for r in contacts.landing_declared(spark, odd).select("file_name", *columns).collect():
        known = r[1] in keys and r[1] is not None
        for i, yes in enumerate((True, r[1] is not None, known, known and tuple(r)[1:] not in rows)):
            expected[r["file_name"]][i] += yes
    got = {r["file_name"]: list(tuple(r)[1:]) for r in contacts.contact_load_drift(spark, odd).collect()}
    assert got == dict(expected) and any(v[3] for v in got.values())
