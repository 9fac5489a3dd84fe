"""Drafts, ledgers, manifests and change files against plain Python over the odd
tables and small made-up rows."""

import os
import random
from collections import Counter, defaultdict
from datetime import timezone

import pytest
from pyspark.sql import functions as F

from veritable.operators import checks
from veritable.operators.drafts import kept_rules, match_columns
from veritable.operators.fingerprints import compare_fingerprints, part_fingerprints
from veritable.operators.scd import change_feed
from veritable.plans import customers, drafts, suite, trips
from veritable.plans.contacts import landing_declared
from veritable.plans.publish import published
from veritable.sources.catalog import ParquetCatalog


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def aligned_trips(spark, odd):
    lake, warehouse = trips._tables(spark, odd)
    return [[tuple(r) for r in side.collect()] for side in checks.align_pair(lake, warehouse.drop("LOAD_TS"), "source")], lake.columns


def test_manifest_marks_the_parts_that_differ(spark, odd):
    sides, columns = aligned_trips(spark, odd)
    day, zone = columns.index("tpep_pickup_datetime"), columns.index("PULocationID")
    parts = [defaultdict(Counter) for _ in sides]
    for rows, part in zip(sides, parts):
        for r in rows:
            part[r[day].date(), r[zone]][tuple("nan" if v != v else v for v in r)] += 1
    expected = {p: (parts[0][p].total(), parts[1][p].total(), parts[0][p] != parts[1][p]) for p in {*parts[0], *parts[1]}}
    found = trips.trip_reload_manifest(spark, odd).collect()
    assert {(r["pickup_date"], r["PULocationID"]): (r["source_rows"], r["target_rows"], r["reload"]) for r in found} == expected and len(found) == len(expected)
    for r in found:
        assert (r["source_fingerprint"] is None, r["target_fingerprint"] is None) == (r["source_rows"] == 0, r["target_rows"] == 0)


def test_fingerprints_tell_nulls_and_copies_apart(spark):
    schema = "part int, a string, b string, x double"
    one = [(1, "u", None, 0.0), (1, "v", "w", float("nan")), (2, "u", None, 1.0), (3, "u", "u", 1.0), (3, "u", "u", 1.0), (None, "z", None, None)]
    two = [(1, "v", "w", float("nan")), (1, "u", None, -0.0), (2, None, "u", 1.0), (3, "u", "u", 1.0), (None, "z", None, None), (4, None, None, None)]
    sides = [part_fingerprints(spark.createDataFrame(rows, schema), ["part"]) for rows in (one, two)]
    assert {r["part"]: r["reload"] for r in compare_fingerprints(*sides, ["part"]).collect()} == {1: False, 2: True, 3: True, 4: True, None: False}


def test_ledger_equals_checks_over_all_trips_so_far(spark, odd, tmp_path):
    sides, columns = aligned_trips(spark, odd)
    at, key = columns.index("batch_id"), [columns.index(c) for c in trips.TRIP_KEY]
    expected = {}
    for batch in sorted({r[at] for rows in sides for r in rows}):
        s, t = (Counter(tuple(r[i] for i in key) for r in rows if r[at] <= batch) for rows in sides)
        expected[batch] = (s.total(), t.total(), sum(n > 1 for n in t.values()), (t - s).total(), (s - t).total())
    got = lambda df: {r[0]: tuple(r)[1:] for r in df.collect()}
    assert got(trips.trip_key_ledger(spark, odd)) == expected and len(expected) > 2
    for name in (trips.LAKE, trips.WAREHOUSE):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    order = random.Random(3).sample(sorted(expected), len(expected))
    for batch in [*order, order[0]]:
        last = trips.trip_key_ledger(spark, str(tmp_path), [batch])
    assert got(last) == expected


def feed_by_hand(old, new):
    loads, found = [defaultdict(Counter), defaultdict(Counter)], Counter()
    for rows, load in zip((old, new), loads):
        for r in rows:
            load[r[0]][r] += 1
    for k in {*loads[0], *loads[1]}:
        was, now = loads[0].get(k), loads[1].get(k)
        if was != now:
            change = "insert" if was is None else "delete" if now is None else "update"
            found.update({(*r, change): n for r, n in (now or was).items()})
    return found


def test_change_feed(spark, odd):
    catalog = ParquetCatalog(spark, odd)
    old, new = ([tuple(r) for r in catalog.table(t).select(*customers.DIM_COLUMNS).collect()] for t in ("customer_master", "customer_dimension"))
    found = Counter(map(tuple, customers.dimension_change_feed(spark, odd).collect()))
    assert found == feed_by_hand(old, new) and found
    old = [(1, "a"), (1, "a"), (2, None), (3, "c"), (None, "x"), (5, "e")]
    new = [(1, "a"), (2, None), (3, "c "), (None, "x"), (4, "d"), (4, "d")]
    frames = [spark.createDataFrame(rows, "k long, v string") for rows in (old, new)]
    assert Counter(map(tuple, change_feed(*frames, "k").collect())) == feed_by_hand(old, new)
    assert change_feed(frames[0], frames[0], "k").count() == 0


def test_drafted_cases_pass_on_their_own_tables(spark, odd, tmp_path):
    drafted = drafts.control_sheet_draft(spark, odd).collect()
    assert {r["target"] for r in drafted} == set(drafts.DRAFTED_TABLES)
    sheet = published(spark, "drafts/control_sheet", odd)
    assert set(sheet.columns) == set(ParquetCatalog(spark, odd).table("test_cases").columns)
    results = suite.run_suite(spark, sheet, suite.TableResolver(spark, odd), str(tmp_path / "run")).results.collect()
    assert len(results) == len(drafted) and {r["status"] for r in results} == {"PASS"}


def test_rules_that_columns_keep(spark):
    nan = float("nan")
    rows = [(1, "Ann", None, -0.0, "x", nan), (2, "Bo", None, 2.5, " ", 1.0), (3, None, None, None, "y", 2.0)]
    df = spark.createDataFrame(rows, "id int, name string, empty string, size double, `a b` string, odd double")
    expected = {
        ("null_value_check", "id", None, None), ("check_range", "id", 1.0, 3.0), ("uniqueness_check", "id", None, None), ("name_check", "name", None, None),
        ("uniqueness_check", "name", None, None), ("check_range", "size", 0.0, 2.5), ("uniqueness_check", "size", None, None), ("uniqueness_check", "a b", None, None),
        ("uniqueness_check", "odd", None, None),
    }
    rules = kept_rules(df)
    assert {tuple(r) for r in rules} == expected and len(rules) == len(expected)
    assert {tuple(r) for r in kept_rules(df.union(df))} == {r for r in expected if r[0] != "uniqueness_check"}
    assert kept_rules(df.limit(0)) == []


def matches_by_hand(source, target):
    """Shares of all pairs of columns, compared one by one."""
    kind = lambda df, c: {"string": "text", "int": "integer", "bigint": "integer"}.get(df.schema[c].dataType.simpleString())
    lower = [{c.lower() for c in df.columns} for df in (source, target)]
    held = [{c: {r[0] for r in df.select(F.col(f"`{c}`")).distinct().collect()} - {None} for c in df.columns if c.lower() not in other} for df, other in ((source, lower[1]), (target, lower[0]))]
    share = {(a, b): len(x & y) / (len(x | y) or 1) for a, x in held[0].items() for b, y in held[1].items() if kind(source, a) == kind(target, b) is not None}
    best = {p: v for p, v in share.items() if v >= 0.5 and all(v > w for q, w in share.items() if q != p and (q[0] == p[0] or q[1] == p[1]))}
    rows = {(c, next(d for d in target.columns if d.lower() == c.lower()), "name", None) for c in source.columns if c.lower() in lower[1]}
    rows |= {(a, b, "values", round(v, 9)) for (a, b), v in best.items()}
    rows |= {(a, None, "none", None) for a in held[0] if a not in {p[0] for p in best}}
    return rows | {(None, b, "none", None) for b in held[1] if b not in {p[1] for p in best}}


def test_renamed_columns_are_known_by_their_values(spark, odd):
    exact = lambda matches: {(*m[:3], None if m[3] is None else round(m[3], 9)) for m in matches}
    catalog = ParquetCatalog(spark, odd)
    source, target = landing_declared(spark, odd).withColumnsRenamed(drafts.FILE_HEADINGS), catalog.table("contact_warehouse")
    expected = matches_by_hand(source, target)
    found = [tuple(r) for r in drafts.column_mapping_draft(spark, odd).collect()]
    assert exact(r[1:] for r in found if r[0] == "contacts") == expected and ("sno", "Identifier") in {r[1:3] for r in found}
    assert exact(r[1:] for r in found if r[0] == "customers") == matches_by_hand(catalog.table("customer_master"), catalog.table("customer_history"))
    # Two columns with the same values: neither is the better counterpart.
    one = spark.createDataFrame([("a", 1, 1.5), ("b", 2, 2.5)], "v string, n int, x double")
    two = spark.createDataFrame([("a", "a", 1, 1.5), ("b", "b", 2, 2.5)], "p string, q string, m long, y double")
    assert exact(match_columns(one, two)) == matches_by_hand(one, two)
    assert ("n", "m", "values", 1.0) in match_columns(one, two) and ("v", None, "none", None) in match_columns(one, two)


def cell_text(value):
    if isinstance(value, float):
        return str(value + 0.0).replace("nan", "NaN")
    if hasattr(value, "hour"):
        return (value.astimezone(timezone.utc) if value.tzinfo else value).strftime("%Y-%m-%d %H:%M:%S")
    return None if value is None else str(value)


def test_cells_of_failed_comparisons(spark, odd):
    found = defaultdict(Counter)
    for r in suite.suite_cell_differences(spark, odd).collect():
        found[r["test_case_id"]][(tuple(r["key_values"]), *tuple(r)[2:])] += 1
    failed = {r["test_case_id"] for r in suite.validation_suite_run(spark, odd).where("validation_type = 'data_compare' AND status = 'FAIL'").collect()}
    assert set(found) <= failed and found
    case = next(r for r in suite._sheet(spark, odd).collect() if r["validation_Type"] == "data_compare" and r["source"] == "customer_master")
    catalog = ParquetCatalog(spark, odd)
    sides = [defaultdict(list), defaultdict(list)]
    for name, side in zip(("customer_master", "customer_dimension"), sides):
        for r in catalog.table(name).select(*customers.DIM_COLUMNS).collect():
            side[r[0]].append(tuple(r))
    expected = Counter()
    for k in {*sides[0], *sides[1]}:
        ours, theirs = sides[0].get(k, []), sides[1].get(k, [])
        if k is not None and Counter(ours) != Counter(theirs):
            for a in ours or [None]:
                for b in theirs or [None]:
                    for i, c in enumerate(customers.DIM_COLUMNS[1:], 1):
                        if a is None or b is None or a[i] != b[i]:
                            expected[(cell_text(k),), c, a and cell_text(a[i]), b and cell_text(b[i]), a is not None, b is not None] += 1
    assert found[case["test_case_id"]] == expected
