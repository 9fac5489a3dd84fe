"""A corpus cleaned and mixed for training, as stages over the documents table.

Each stage takes the documents that the one before it kept and returns those
that remain, with the same columns; the last returns the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veritable.llm import language, secrets
from veritable.llm.decontamination import find_leaks
from veritable.llm.mixing import mix_sources
from veritable.llm.near_duplicates import near_duplicate_classes
from veritable.llm.tables import keep
from veritable.sources.catalog import ParquetCatalog


def _digest() -> Column:
    """Tells texts apart where ids are missing or repeat."""
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def _set_apart(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with plain names for all columns but ``used``, so that no column
    of a table shares a name with one that an operator adds."""
    return docs.toDF(*[c if c in used else f"kept_{i}" for i, c in enumerate(docs.columns)])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text has a language; those without a letter go.  Where no
    document names its language none can be learned, and all with a letter stay."""
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = _set_apart(docs, "text")
    found = language.identify(rows, model, keep=tuple(rows.columns))
    return found.where(F.col("lang_pred") != language.UNKNOWN).select(rows.columns).toDF(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every near-duplicate class: that with the smallest id,
    then text digest; those without an id come last.  Ids may repeat."""
    rows = _set_apart(docs, "doc_id", "text")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", _digest().alias("digest"), F.xxhash64(*rows.columns).alias("rest"))
    marked = rows.withColumn("row", row)
    kept = near_duplicate_classes(marked, "row").select(F.col("class_id").alias("row")).distinct()
    return marked.join(kept, "row", "left_semi").dropDuplicates(["row"]).select(rows.columns).toDF(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, verbatim or reworded."""
    rows = _set_apart(docs, "text")
    marked = rows.withColumn("digest", _digest())
    leaks = find_leaks(marked, ParquetCatalog(spark, sf_dir).table("benchmark"), "digest")
    return marked.join(leaks.select("digest").distinct(), "digest", "left_anti").select(rows.columns).toDF(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their secrets masked; ``n_chars`` follows the new text."""
    rows = _set_apart(docs, "text", "n_chars")
    masked = secrets.scan(rows, keep=tuple(c for c in rows.columns if c != "text"), mask="[SECRET]")
    length = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return masked.withColumn("n_chars", length).select(rows.columns).toDF(*docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How often the training mix repeats each document."""
    return mix_sources(docs)


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("secret masking", without_secrets),
    ("source mixing", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, each result stored before the next one reads it."""
    docs = ParquetCatalog(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
