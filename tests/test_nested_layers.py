"""Flattening, layered loads and audit stamping on rows built here."""

from collections import Counter
from datetime import datetime, timezone

from pyspark.sql import types as T
from veritable.context import RunContext
from veritable.operators import layers
from veritable.sources.declared import CONTACT_COLUMNS

PEOPLE = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("people", T.ArrayType(T.StructType([T.StructField("age", T.LongType()), T.StructField("name", T.StringType())]))),
    T.StructField("household", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("address", T.StructType([T.StructField("city", T.StringType())])),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ])),
])
DOCS = [
    (1, [(30, "a"), (40, "b")], (10, ("x",), ["t1", "t2"])),
    (2, [], None),
    (3, None, (30, None, [])),
    (4, [(None, None)], (40, ("y",), None)),
]


CTX = RunContext.at(datetime(2024, 7, 2, 1, 30, tzinfo=timezone.utc), "tester")


def _landing(spark, rows):
    schema = ", ".join(f"`{c}` string" for c in CONTACT_COLUMNS) + ", file_name string, line_no bigint"
    return spark.createDataFrame(rows, schema)


def _row(ident, surname="Smith", city="boston", phone="+1-555-123-4567", month="7", zipcode="02134", prev_city=None):
    values = [ident, surname, "jo", "", "", "12", "Main St", city, "MA", zipcode, None, None, prev_city, None, None,
              "j@x.org", phone, month]
    return (*values, "f.csv", 2)


def test_layers(spark):
    # made-up contact rows with unparsable and oversized identifiers
    rows = [_row("1000000001"), _row(" 1000000002 ", surname="élan"), _row("12ab"), _row(""), _row(None),
            _row("12345678901", month="10"), _row("1000000001")]
    raw = layers.layer_raw(_landing(spark, rows), CTX)
    assert raw.count() == 4
    assert set(raw.columns[-5:]) == {"batch_date", "create_date", "update_date", "create_user", "update_user"}
    bronze = layers.layer_bronze(raw, CTX)
    got = {(r.identifier, r.surname, r.city, r.phone, r.birthmonth) for r in bronze.collect()}
    assert (None, "SMITH", "BOSTON", "15551234567", "10000000") in got
    assert any(s == "ÉLAN" for _, s, _, _, _ in got)
    silver = layers.layer_silver(bronze, CTX)
    flags = Counter(r.current_ind for r in silver.collect())
    # duplicates collapse; every distinct contact keeps a previous-address row
    assert flags == Counter({"Y": 3, "N": 3})
    stamp = silver.select("batch_date", "create_date").distinct().collect()
    assert len(stamp) == 1 and stamp[0].batch_date == "20240702013000"


def test_contact_field_rules_brute_force(spark):
    import re

    from veritable.operators.profile import rule_profile
    from veritable.plans.contacts import contact_field_rules

    # made-up landed rows: one clean, one broken in every field, one sparse
    clean = ["1234567890", "Smith", "Jo", "", "Jr", "12", "Main St", "Boston", "MA", "02134",
             None, None, None, None, None, "jo@x.org", "+1-555-123-4567 x12", "7"]
    broken = ["0123", "", "x" * 51, "ab", "toolongsfx", "12a", "", "y" * 51, "Mass", "2134",
              "abc", "", "z" * 51, "m", "123456", "a@b@c", "555-1234", "13"]
    sparse = [" 1234567890", None, None, None, None, None, None, None, None, None,
              "", "", "", "", "", None, None, None]
    rows = [(*r, "f.csv", i) for i, r in enumerate([clean, broken, sparse])]
    df = _landing(spark, rows)

    def blank(v):
        return v is None or v.strip(" ") == ""

    def phone_ok(v):
        digits = re.sub(r"[^0-9]", "", re.sub(r"\s*(x|ext\.?)\s*[0-9]+$", "", v))
        return bool(re.fullmatch(r"1?[0-9]{10}", digits)) and len(digits) in (10, 11)

    rules = {
        "Identifier": lambda v: blank(v) or not re.fullmatch(r"[1-9][0-9]{9}", v),
        "Surname": lambda v: blank(v) or len(v) > 50,
        "middle_initial": lambda v: not blank(v) and not re.fullmatch(r"[A-Za-z]", v),
        "state": lambda v: blank(v) or not re.fullmatch(r"[A-Z]{2}", v),
        "zipcode_prev": lambda v: not blank(v) and not re.fullmatch(r"[0-9]{5}", v),
        "Email": lambda v: blank(v) or not re.fullmatch(r"[^@]+@[^@]+", v),
        "Phone": lambda v: blank(v) or not phone_ok(v),
        "birthmonth": lambda v: blank(v) or not re.fullmatch(r"0?[1-9]|1[0-2]", v),
    }
    got = {r.column_name: r.failed for r in rule_profile(df, contact_field_rules(df)).collect()}
    for name, fails in rules.items():
        index = CONTACT_COLUMNS.index(name)
        assert got[name] == sum(1 for r in rows if fails(r[index])), name
