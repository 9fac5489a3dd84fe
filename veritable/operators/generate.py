"""Repeatable contact test data generated as Spark jobs.

Each field is derived from a hash of (seed, row id, field), so the rows depend
only on the parameters, never on partitioning, and generation scales out
with ``spark.range``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veritable.context import RunContext

# Syllables that compose invented person, street and city names.
SYLLABLES = [
    "al", "ber", "cor", "dan", "el", "fin", "gar", "hol", "is", "jen", "kal", "lor", "mar",
    "nel", "or", "pel", "quin", "ros", "sal", "tor", "ul", "ven", "wes", "yor", "zan",
]
# Name suffixes a valid row may carry (or none).
SUFFIXES = ["Jr", "Sr", "II", "III", "IV"]
STREET_KINDS = ["Street", "Avenue", "Road", "Lane", "Way", "Court", "Drive", "Place"]
# Two-letter codes of the US states.
STATES = [
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA", "HI", "ID", "IL", "IN", "IA", "KS", "KY",
    "LA", "ME", "MD", "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV", "NH", "NJ", "NM", "NY", "NC", "ND",
    "OH", "OK", "OR", "PA", "RI", "SC", "SD", "TN", "TX", "UT", "VT", "VA", "WA", "WV", "WI", "WY",
]
DOMAINS = ["example.com", "example.org", "example.net"]
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Roles of the 18 contact columns, in file order.
ROLES = [
    "identifier", "surname", "given_name", "middle_initial", "suffix", "street_number", "street_name",
    "city", "state", "zipcode", "street_number_prev", "street_name_prev", "city_prev", "state_prev",
    "zipcode_prev", "email", "phone", "birthmonth",
]


class _Fields:
    def __init__(self, seed: int, row_id: Column):
        self.seed = seed
        self.row_id = row_id

    def hash(self, field: str, k: int = 0) -> Column:
        return F.xxhash64(F.lit(self.seed), self.row_id, F.lit(field), F.lit(k))

    def pick(self, field: str, n: int, k: int = 0) -> Column:
        return F.pmod(self.hash(field, k), F.lit(n))

    def choice(self, field: str, values: list[str], k: int = 0) -> Column:
        return F.element_at(F.array(*[F.lit(v) for v in values]), (self.pick(field, len(values), k) + 1).cast("int"))

    def letters(self, field: str, length: Column | int) -> Column:
        """Up to 64 pseudo-random lower-case letters."""
        digest = F.sha2(F.concat_ws("|", F.lit(str(self.seed)), self.row_id.cast("string"), F.lit(field)), 256)
        text = F.translate(digest, "0123456789abcdef", "abcdefghijklmnop")
        if isinstance(length, int):
            return F.substring(text, 1, length)
        return F.substr(text, F.lit(1), length)

    def digits(self, field: str, low: int, span: int) -> Column:
        return (F.lit(low) + F.pmod(self.hash(field), F.lit(span))).cast("string")

    def name(self, field: str) -> Column:
        parts = [self.choice(field, SYLLABLES, k) for k in range(3)]
        three = self.pick(field, 2, 9) == 1
        return F.initcap(F.when(three, F.concat(*parts)).otherwise(F.concat(parts[0], parts[1])))


def _valid(f: _Fields) -> dict[str, Column]:
    given, surname = f.name("given_name"), f.name("surname")
    ten = F.lpad(F.pmod(f.hash("phone"), F.lit(10_000_000_000)).cast("string"), 10, "0")
    phone_format = f.pick("phone_format", 4)
    phone = (
        F.when(phone_format == 0, ten)
        .when(phone_format == 1, F.concat_ws("-", F.substring(ten, 1, 3), F.substring(ten, 4, 3), F.substring(ten, 7, 4)))
        .when(phone_format == 2, F.concat(F.lit("("), F.substring(ten, 1, 3), F.lit(") "), F.substring(ten, 4, 3), F.lit("-"), F.substring(ten, 7, 4)))
        .otherwise(F.concat_ws(".", F.substring(ten, 1, 3), F.substring(ten, 4, 3), F.substring(ten, 7, 4)))
    )

    def street(field):
        return F.concat(f.name(field), F.lit(" "), f.choice(field + "_kind", STREET_KINDS))

    return {
        "identifier": f.digits("identifier", 1_000_000_000, 9_000_000_000),
        "surname": surname,
        "given_name": given,
        "middle_initial": F.when(f.pick("middle_initial", 3) == 0, F.lit("")).otherwise(
            F.substring(F.lit(ALPHABET), (f.pick("middle_initial", 26, 1) + 1).cast("int"), 1)
        ),
        "suffix": F.when(f.pick("suffix", 4) == 0, f.choice("suffix", SUFFIXES, 1)).otherwise(F.lit("")),
        "street_number": f.digits("street_number", 1, 99_999),
        "street_name": street("street_name"),
        "city": f.name("city"),
        "state": f.choice("state", STATES),
        "zipcode": F.lpad(f.pick("zipcode", 100_000).cast("string"), 5, "0"),
        "street_number_prev": f.digits("street_number_prev", 1, 99_999),
        "street_name_prev": street("street_name_prev"),
        "city_prev": f.name("city_prev"),
        "state_prev": f.choice("state_prev", STATES),
        "zipcode_prev": F.lpad(f.pick("zipcode_prev", 100_000).cast("string"), 5, "0"),
        "email": F.concat(F.lower(given), F.lit("."), F.lower(surname), f.pick("email", 1000).cast("string"), F.lit("@"), f.choice("email_domain", DOMAINS)),
        "phone": phone,
        "birthmonth": (F.lit(1) + f.pick("birthmonth", 12)).cast("string"),
    }


def _either(f: _Fields, field: str, a: int, b: int) -> Column:
    return F.when(f.pick(field + "_len", 2) == 0, F.lit(a)).otherwise(F.lit(b))


def _invalid(f: _Fields) -> dict[str, Column]:
    def letters_of(field, a, b):
        return f.letters(field, _either(f, field, a, b))

    def blank_or_long(field):
        return F.when(f.pick(field + "_blank", 2) == 0, F.lit("")).otherwise(f.letters(field, 60))

    short = f.pick("identifier_len", 2) == 0
    return {
        "identifier": F.when(short, f.digits("identifier", 10_000_000, 90_000_000)).otherwise(
            f.digits("identifier", 10_000_000_000, 90_000_000_000)
        ),
        "surname": blank_or_long("surname"),
        "given_name": blank_or_long("given_name"),
        "middle_initial": letters_of("middle_initial", 2, 5),
        "suffix": f.letters("suffix", 10),
        "street_number": letters_of("street_number", 2, 20),
        "street_name": F.lit(""),
        "city": f.letters("city", 60),
        "state": F.upper(letters_of("state", 3, 4)),
        "zipcode": letters_of("zipcode", 3, 4),
        "street_number_prev": letters_of("street_number_prev", 2, 20),
        "street_name_prev": F.lit(""),
        "city_prev": f.letters("city_prev", 60),
        "state_prev": F.upper(letters_of("state_prev", 3, 4)),
        "zipcode_prev": letters_of("zipcode_prev", 3, 4),
        "email": F.lit("invalid_email"),
        "phone": F.lit("invalid_phone_number"),
        "birthmonth": (F.lit(13) + f.pick("birthmonth", 87)).cast("string"),
    }


def _rows(spark: SparkSession, start: int, end: int, offset: int, seed: int, columns: list[str], valid: bool) -> DataFrame:
    if len(columns) != len(ROLES):
        raise ValueError(f"expected {len(ROLES)} contact columns, got {len(columns)}")
    base = spark.range(start, end).withColumnRenamed("id", "row_id")
    fields = _Fields(seed, F.col("row_id") - F.lit(offset))
    values = _valid(fields) if valid else _invalid(fields)
    return base.select("row_id", *[values[role].alias(name) for role, name in zip(ROLES, columns)])


def valid_rows(spark: SparkSession, n: int, seed: int, columns: list[str]) -> DataFrame:
    """``n`` well-formed contact rows, row_id 0..n-1, every field text."""
    return _rows(spark, 0, n, 0, seed, columns, True)


def invalid_rows(spark: SparkSession, n: int, seed: int, columns: list[str]) -> DataFrame:
    """``n`` contact rows breaking every field's rule, row_id 0..n-1."""
    return _rows(spark, 0, n, 0, seed, columns, False)


def mixed_rows(spark: SparkSession, n: int, seed: int, columns: list[str]) -> DataFrame:
    """``n`` rounded up to even: the first half valid rows, the second half
    the invalid rows of ``row_id - half``."""
    total = n + (n % 2)
    half = total // 2
    return _rows(spark, 0, half, 0, seed, columns, True).unionByName(
        _rows(spark, half, total, half, seed, columns, False)
    )


def contact_file_name(ctx: RunContext) -> str:
    """``Contact_info_ddMMyyyy.csv`` for the run date."""
    return "Contact_info_" + ctx.run_date.strftime("%d%m%Y") + ".csv"


def write_contact_file(rows: DataFrame, folder: str, ctx: RunContext) -> str:
    """Write generated rows (without row_id) as a headered CSV named by run
    date; returns the path written."""
    path = f"{folder.rstrip('/')}/{contact_file_name(ctx)}"
    rows.drop("row_id").write.mode("overwrite").option("header", True).csv(path)
    return path
