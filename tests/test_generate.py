"""Generated contact rows are repeatable, independent of partitioning, and
follow each field's rule."""

import re

from veritable.operators import generate
from veritable.sources.declared import CONTACT_COLUMNS


def test_repeatable_and_partition_independent(spark):
    a = generate.valid_rows(spark, 500, 7, CONTACT_COLUMNS).repartition(7).collect()
    b = generate.valid_rows(spark, 500, 7, CONTACT_COLUMNS).coalesce(1).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    c = generate.valid_rows(spark, 500, 8, CONTACT_COLUMNS).collect()
    assert sorted(map(tuple, a)) != sorted(map(tuple, c))


def test_valid_rules(spark):
    for r in generate.valid_rows(spark, 2000, 7, CONTACT_COLUMNS).collect():
        assert re.fullmatch(r"[1-9][0-9]{9}", r.Identifier)
        assert re.fullmatch(r"[A-Za-z]{1,50}", r.Surname) and re.fullmatch(r"[A-Za-z]{1,50}", r.given_name)
        assert re.fullmatch(r"[A-Za-z]?", r.middle_initial)
        assert r.suffix in {"", *generate.SUFFIXES}
        assert re.fullmatch(r"[0-9]{1,5}", r.Primary_street_number)
        assert re.fullmatch(r"[A-Z]{2}", r.state) and re.fullmatch(r"[0-9]{5}", r.zipcode)
        assert r.Email.count("@") == 1 and re.fullmatch(r".+@.+", r.Email)
        assert len(re.sub(r"[^0-9]", "", r.Phone)) == 10
        assert 1 <= int(r.birthmonth) <= 12


def test_invalid_rules(spark):
    for r in generate.invalid_rows(spark, 2000, 7, CONTACT_COLUMNS).collect():
        assert re.fullmatch(r"[0-9]{8}|[0-9]{11}", r.Identifier)
        assert r.Surname == "" or re.fullmatch(r"[A-Za-z]{60}", r.Surname)
        assert re.fullmatch(r"[A-Za-z]{2}|[A-Za-z]{5}", r.middle_initial)
        assert re.fullmatch(r"[A-Za-z]{10}", r.suffix)
        assert re.fullmatch(r"[A-Za-z]{2}|[A-Za-z]{20}", r.Primary_street_number)
        assert r.primary_street_name == "" and re.fullmatch(r"[A-Za-z]{60}", r.city)
        assert re.fullmatch(r"[A-Za-z]{3,4}", r.state) and re.fullmatch(r"[A-Za-z]{3,4}", r.zipcode)
        assert (r.Email, r.Phone) == ("invalid_email", "invalid_phone_number")
        assert 13 <= int(r.birthmonth) <= 99


def test_mixed_halves(spark):
    mixed = generate.mixed_rows(spark, 9, 7, CONTACT_COLUMNS)
    rows = sorted(mixed.collect(), key=lambda r: r.row_id)
    assert len(rows) == 10
    valid = {tuple(r)[1:] for r in generate.valid_rows(spark, 5, 7, CONTACT_COLUMNS).collect()}
    invalid = {tuple(r)[1:] for r in generate.invalid_rows(spark, 5, 7, CONTACT_COLUMNS).collect()}
    assert {tuple(r)[1:] for r in rows[:5]} == valid and {tuple(r)[1:] for r in rows[5:]} == invalid


def test_written_file_named_by_run_date(spark, tmp_path):
    from datetime import datetime, timezone

    from veritable.context import RunContext

    ctx = RunContext.at(datetime(2024, 7, 2, 1, 30, tzinfo=timezone.utc), "tester")
    rows = generate.mixed_rows(spark, 6, 7, CONTACT_COLUMNS)
    path = generate.write_contact_file(rows, str(tmp_path), ctx)
    assert path.endswith("/Contact_info_02072024.csv")
    back = spark.read.option("header", True).csv(path)
    assert back.columns == CONTACT_COLUMNS and back.count() == 6
