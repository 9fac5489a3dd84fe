"""Named corpus jobs over stored tables: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veritable.context import shared_dir
from veritable.llm import compression, fill_in_middle, language, main_text, ngram_model, secrets
from veritable.llm.decontamination import find_leaks
from veritable.llm.mixing import mix_sources
from veritable.llm.near_duplicates import near_duplicate_classes
from veritable.llm.periodic_runs import collapse_runs
from veritable.llm.vector_search import quantised, top_k
from veritable.llm.warc import read_chunks, with_revisits, write_archives
from veritable.sources.catalog import ParquetCatalog


def page_archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and list what the archives hold.

    One row per page: payload length and SHA-1, and whether the payload is
    stored (``response``) or refers to the page that stores it (``revisit``).
    A page without an id comes back without one.
    """
    pages = ParquetCatalog(spark, folder).table("pages")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    path = shared_dir(spark, "llm/archives")
    write_archives(with_revisits(pages.select(F.col("page_id").alias("id"), F.col("url").alias("uri"), payload.alias("payload"))), path)
    chunks = read_chunks(spark, path, with_data=False).where("is_last")
    return chunks.select(
        F.col("record_id").try_cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").try_cast("bigint").alias("refers_to"), "intact",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all documents takes from each, by source weight."""
    return mix_sources(ParquetCatalog(spark, folder).table("documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(ParquetCatalog(spark, folder).table("documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five closest vectors of every fiftieth vector, by exact inner product."""
    vectors = quantised(ParquetCatalog(spark, folder).table("embeddings"), "vec_id", "embedding")
    return top_k(vectors.where(F.pmod(F.col("id"), F.lit(50)) == 0), vectors)


def _labelled_score(spark: SparkSession, folder: str, label: str, both: bool, threshold: float) -> DataFrame:
    catalog = ParquetCatalog(spark, folder)
    docs, labels = catalog.table("documents"), catalog.table("labels")
    apart = language.held_out(F.col("doc_id"), 5, 0)
    model = compression.train(docs, labels.where(~apart), "doc_id", "text", label, both=both)
    return compression.classify(docs, model, "doc_id", "text").select(
        "doc_id", apart.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a document is of good quality, learned from four fifths of the labels."""
    return _labelled_score(spark, folder, "quality", True, 0.3)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a document is toxic, learned from four fifths of the labels."""
    return _labelled_score(spark, folder, "toxic", False, 0.5)


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of those with a known one."""
    docs = ParquetCatalog(spark, folder).table("documents")
    apart = language.held_out(F.col("doc_id"), 3, 1)
    found = language.identify(docs, language.train(docs.where(~apart)))
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and digest of those of known form, and all spans."""
    found = secrets.scan(ParquetCatalog(spark, folder).table("documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    base = F.filter("spans", lambda s: s["kind"] != "novel")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(written(base), 256).alias("base_sha256"), written("spans").alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or reworded."""
    catalog = ParquetCatalog(spark, folder)
    return find_leaks(catalog.table("documents"), catalog.table("benchmark"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    found = main_text.extract(ParquetCatalog(spark, folder).table("pages"), main_text.default_model())
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training: its form, the
    lengths of its parts, and digests of the result and of the text rebuilt from it."""
    found = fill_in_middle.rearrange(ParquetCatalog(spark, folder).table("documents"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in every document: their number, the longest one,
    and digests of all runs and of the text without the repeats."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("l"), r["start"].alias("start"), r["period"].alias("period"))))
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    found = collapse_runs(docs).withColumn("longest", longest).withColumn("length", -F.col("longest.l"))
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "longest.start", "length", "longest.period",
        F.floor(1000 * F.col("length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document, by single words and by word
    pairs, learned from four fifths of the documents."""
    docs = ParquetCatalog(spark, folder).table("documents")
    apart = language.held_out(F.col("doc_id"), 5, 1)
    model = ngram_model.train(docs.where(~apart))
    return ngram_model.score(docs, model).select(
        "doc_id", apart.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score"
    )
