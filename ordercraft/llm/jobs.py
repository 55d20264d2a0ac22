"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ordercraft.llm.extraction import extract_pages
from ordercraft.llm.mixing import copies, expected_tokens, fit_domains, fit_mix
from ordercraft.llm.packing import pack_documents
from ordercraft.llm.quality import fit_quality, quality
from ordercraft.llm.repeated_passages import remove_repeated
from ordercraft.llm.resampling import resample
from ordercraft.llm.search import nearest_neighbours
from ordercraft.llm.secret_scan import KINDS, find_secrets, span_text
from ordercraft.llm.shared import held_out, table
from ordercraft.llm.sharding import shard_by_bytes
from ordercraft.llm.simhash import near_duplicates
from ordercraft.llm.toxicity import fit_toxicity, toxicity
from ordercraft.llm.vector_duplicates import vector_near_duplicates

#: Share of the tokens that each language should have.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}
#: The language classifier learns from so many documents at most.
LANGUAGE_EXAMPLES = 20_000


def vocabulary() -> str:
    """The byte-level BPE ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _scored(docs: DataFrame, score, least: float) -> DataFrame:
    return (
        docs.select("doc_id", held_out().alias("held_out"), score(F.col("text")).alias("score"))
        .withColumn("predicted", (F.col("score") >= least).cast("int"))
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; 1 is predicted from 0.3."""
    docs = table(spark, folder, "documents")
    model = fit_quality(docs, table(spark, folder, "labels"))
    return _scored(docs, lambda text: quality(text, model), 0.3)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; 1 is predicted from 0.5."""
    docs = table(spark, folder, "documents")
    model = fit_toxicity(docs, table(spark, folder, "labels"))
    return _scored(docs, lambda text: toxicity(text, model), 0.5)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest number among its near-duplicates."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, their digest and all spans."""
    found = find_secrets(table(spark, folder, "documents"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("spans", lambda s: s["kind"] < KINDS.index("random"))
    return found.select(
        "doc_id", *(of_kind(k).alias(f"n_{KINDS[k]}") for k in range(3)),
        F.sha2(span_text(known).cast("binary"), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"),
    )


def language_model(docs: DataFrame, labels: DataFrame):
    """Language classifier learned from the labelled documents, a bounded number of them."""
    known = labels.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(LANGUAGE_EXAMPLES)
    examples = docs.select("doc_id", "text", F.col("lang").alias("domain")).join(F.broadcast(known), "doc_id")
    return fit_domains(examples, list(LANGUAGE_WEIGHTS))


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Language memberships of every document and how often to take it so that the
    languages reach their weights."""
    docs = table(spark, folder, "documents")
    model = language_model(docs, table(spark, folder, "labels"))
    expected = docs.select("doc_id", expected_tokens(F.col("text"), model).alias("tokens"))
    mix = fit_mix(expected.select("tokens"), LANGUAGE_WEIGHTS)
    return expected.select(
        "doc_id", *(F.col("tokens")[k].alias(f"{d}_tokens") for k, d in enumerate(mix.domains)),
        mix.rate(F.col("tokens")).alias("rate"),
    ).withColumn("copies", copies(F.col("rate"), F.col("doc_id")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 1,024 tokens, with a checksum of their ids."""
    pieces = pack_documents(table(spark, folder, "documents"), vocabulary())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight contiguous shards of nearly equal bytes."""
    return shard_by_bytes(table(spark, folder, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.95 or more."""
    return vector_near_duplicates(table(spark, folder, "embeddings"), 0.95)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0), 10)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their words are like the benchmark's."""
    return resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in repeated passages, and a digest of the rest."""
    cleaned = remove_repeated(table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
