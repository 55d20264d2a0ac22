"""Training corpus from raw documents: toxic texts out, one of each group of
near-duplicates kept, secrets masked, languages mixed, and the rest packed.

Every stage takes (spark, docs, folder), where ``folder`` holds the labelled rows, and
returns documents for the next; the last returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ordercraft.llm import jobs
from ordercraft.llm.mixing import copies, expected_tokens, fit_mix
from ordercraft.llm.packing import pack_documents
from ordercraft.llm.secret_scan import mask_secrets, randomness_limits
from ordercraft.llm.shared import table, written
from ordercraft.llm.simhash import near_duplicates
from ordercraft.llm.toxicity import fit_toxicity, toxicity
from ordercraft.sources.scratch import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents scored under 0.5; NULL and empty texts are scored alike."""
    model = fit_toxicity(docs, table(spark, folder, "labels"))
    return docs.where(toxicity(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest number of each group of near-duplicates.

    Documents are told apart by number and text, so a number that two texts share costs
    neither its place, and of rows that repeat both only one stays.
    """
    own, mark = F.struct("doc_id", F.xxhash64("text").alias("text")), "near-duplicate mark"
    found = near_duplicates(docs.select(own.alias("doc_id"), "text")).groupBy("doc_id", "component_id").count()
    first = F.col("doc_id") == F.col("component_id")
    # written, so that Spark broadcasts the exceptions if they are few and texts stay in place
    odd = written(found.where(~first | (F.col("count") > 1)).select(F.col("doc_id").alias(mark), first.alias("first")), "near-duplicates")
    marked = docs.withColumn(mark, own)
    repeated = marked.join(odd.where("first"), mark, "left_semi").dropDuplicates([mark])
    return marked.join(odd, mark, "left_anti").unionByName(repeated).drop(mark)


def mask_all_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a mark in place of every secret; NULL texts stay NULL.

    ``n_chars``, the length of the text, follows it where the documents have it.
    """
    masked = docs.withColumn("text", mask_secrets(F.col("text"), randomness_limits(docs)))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents as often as the language weights ask for; those without words once."""
    model = jobs.language_model(docs, table(spark, folder, "labels"))
    expected = expected_tokens(F.col("text"), model)
    mix = fit_mix(docs.select(expected), jobs.LANGUAGE_WEIGHTS)
    taken = F.explode(F.array_repeat(F.lit(0), copies(mix.rate(expected), F.col("doc_id"))))
    return docs.select("*", taken.alias("copy of a document")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents in sequences of 1,024."""
    return pack_documents(docs, jobs.vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", mask_all_secrets),
    ("mixing", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``, each stage's result written before the next."""
    docs, target = table(spark, folder, "documents"), run_folder(spark, "corpus")
    for at, (_, stage) in enumerate(STAGES):
        path = f"{target}/{at}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
