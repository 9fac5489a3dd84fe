"""Drafts made from data: the rules that a table keeps, and the mapping between
the columns of two tables.

Both read their tables in Spark and bring back a few figures per column.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veritable.operators import checks
from veritable.operators.checks import Labels
from veritable.operators.columns import col


class Rule(NamedTuple):
    """A check that every row of a table passes."""

    validation_type: str
    column_name: str
    min_val: float | None = None
    max_val: float | None = None


def _column_figures(df: DataFrame, fields: list[T.StructField]) -> list[dict]:
    """Counts and bounds of a few columns, in one scan that reads only these."""
    figures = []
    for i, f in enumerate(fields):
        value, number = col(f.name), col(f.name).cast("double") if isinstance(f.dataType, T.NumericType) else None
        found = {"rows": F.count(F.lit(1)), "values": F.count(value), "missing": F.count_if(checks.rule_failing(df, "null_value_check", f.name))}
        if not isinstance(f.dataType, T.MapType):
            found["distinct"] = F.approx_count_distinct(value, 0.02)
        if isinstance(f.dataType, T.StringType):
            found["unnamed"] = F.count_if(checks.rule_failing(df, "name_check", f.name))
        if number is not None:
            found |= {"least": F.min(number), "greatest": F.max(number), "nan": F.count_if(F.isnan(number))}
        figures.append(F.struct(*[figure.alias(name) for name, figure in found.items()]).alias(f"column{i}"))
    return [column.asDict() for column in df.agg(*figures).first()]


def kept_rules(df: DataFrame, at_once: int = 4) -> list[Rule]:
    """The null, range, name and uniqueness rules that all rows of ``df`` keep.

    The columns are read ``at_once`` at a time: together their aggregates would
    be too much code for the JVM to compile.  That also estimates each column's
    distinct values; only columns that have about as many as rows are then
    tested for repeated values exactly, since that shuffles the column.  An
    empty table keeps no rules.
    """
    fields, rules, perhaps_unique = df.schema.fields, [], []
    figures = [found for i in range(0, len(fields), at_once) for found in _column_figures(df, fields[i: i + at_once])]
    if not figures or not figures[0]["rows"]:
        return []
    for f, found in zip(fields, figures):
        values = found["values"]
        if not found["missing"]:
            rules.append(Rule("null_value_check", f.name))
        if values and found.get("nan") == 0:
            # Adding zero turns -0.0 into 0.0.
            rules.append(Rule("check_range", f.name, found["least"] + 0.0, found["greatest"] + 0.0))
        if values and found.get("unnamed") == 0:
            rules.append(Rule("name_check", f.name))
        if found["rows"] - values < 2 and found.get("distinct", -1) >= values / 2:
            perhaps_unique.append(f.name)
    if perhaps_unique:
        tested = checks.uniqueness_check(df, perhaps_unique, Labels("", "")).summary
        rules += [Rule("uniqueness_check", r["column"]) for r in tested.where("status = 'PASS'").select("column").collect()]
    return rules


class ColumnMatch(NamedTuple):
    """A column of one table and its counterpart in another, if it has one."""

    source_column: str | None
    target_column: str | None
    matched_by: str
    share: float | None = None


_KINDS = {T.StringType: "text", T.ByteType: "integer", T.ShortType: "integer", T.IntegerType: "integer", T.LongType: "integer"}


def _values(df: DataFrame, side: str, columns: list[str]) -> DataFrame:
    cells = [
        F.struct(F.lit(side).alias("side"), F.lit(_KINDS[type(df.schema[c].dataType)]).alias("kind"), F.lit(c).alias("name"), col(c).cast("string").alias("value"))
        for c in columns
    ]
    return df.select(F.inline(F.array(*cells))).where("value IS NOT NULL")


def _shared_values(source: DataFrame, target: DataFrame, ours: list[str], theirs: list[str]) -> DataFrame:
    """For columns ``a`` of source and ``b`` of target with values in common, the
    share of common ones among all distinct values of the two.

    Each distinct value is reduced to the names of the columns that hold it, and
    equal lists of names are counted before any two columns are paired.
    """
    names = lambda side: F.sort_array(F.collect_set(F.when(F.col("side") == side, F.col("name"))))
    held = _values(source, "source", ours).unionByName(_values(target, "target", theirs)).groupBy("kind", "value").agg(names("source").alias("a"), names("target").alias("b"))
    lists = held.groupBy("kind", "a", "b").agg(F.count(F.lit(1)).alias("n"))
    # A NULL beside the names stands for any column: its lines hold each column's own count.
    some = lambda c: F.explode(F.concat(F.col(c), F.array(F.lit(None).cast("string")))).alias(c)
    pairs = lists.select("kind", some("a"), "b", "n").select("kind", "a", some("b"), "n").groupBy("kind", "a", "b").agg(F.sum("n").alias("n"))
    own = lambda one, other: F.max(F.when(F.col(other).isNull(), F.col("n"))).over(Window.partitionBy("kind", one))
    counted = pairs.select("*", own("a", "b").alias("in_a"), own("b", "a").alias("in_b")).where("a IS NOT NULL AND b IS NOT NULL")
    return counted.select("a", "b", (F.col("n") / (F.col("in_a") + F.col("in_b") - F.col("n"))).alias("share"))


def match_columns(source: DataFrame, target: DataFrame, least_share: float = 0.5) -> list[ColumnMatch]:
    """Pair the columns of two tables by name, then by their values.

    Names match without regard to case.  Of the other columns, two of text or
    two of integers match if at least ``least_share`` of their distinct values
    are common to both, and neither shares as much with another column.  Columns
    without a counterpart are listed too.
    """
    named = {c.lower(): c for c in target.columns}
    matches = [ColumnMatch(c, named[c.lower()], "name") for c in source.columns if c.lower() in named]
    taken = {m.source_column for m in matches} | {m.target_column for m in matches}
    ours, theirs = ([c for c in df.columns if c not in taken] for df in (source, target))
    typed = [[c for c in columns if type(df.schema[c].dataType) in _KINDS] for df, columns in ((source, ours), (target, theirs))]
    if all(typed):
        alone_on_top = lambda c: F.count(F.lit(1)).over(Window.partitionBy(c).orderBy(F.col("share").desc())) == 1
        shares = _shared_values(source, target, *typed).withColumn("best", alone_on_top("a") & alone_on_top("b"))
        matches += [ColumnMatch(r["a"], r["b"], "values", r["share"]) for r in shares.where(F.col("best") & (F.col("share") >= least_share)).collect()]
    found = [{m[side] for m in matches} for side in (0, 1)]
    return [
        *matches, *[ColumnMatch(c, None, "none") for c in ours if c not in found[0]], *[ColumnMatch(None, c, "none") for c in theirs if c not in found[1]],
    ]
