"""Corpus preparation: from raw documents to packed training sequences, one stage after another.

Each stage is a function of (spark, docs, data_dir).  All but the last return documents with the
columns they got, so a stage can be left out or repeated; ``run`` writes each stage's result and reads it back for the
next one, which bounds what a lost executor costs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontaminate, language, near_duplicates, packing, secrets, token_counts
from strata.llm.frames import free_name, read_table, row_hash
from strata.session import new_run_root


def with_row_id(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add what tells documents apart, and its name: the id, or its absence, and the text's hash.

    Documents that share an id, or have none, but not the text are thus judged one by one.
    """
    name = free_name(docs, "row")
    parts = [F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), row_hash(F.col("text")).alias("text_hash")]
    return docs.withColumn(name, F.struct(*parts)), name


def without(named: DataFrame, name: str, gone: DataFrame) -> DataFrame:
    """The documents whose row id is not in ``gone`` (one column), without the row id."""
    return named.join(gone.toDF(name).distinct(), name, "left_anti").drop(name)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no known language, empty ones included."""
    named, name = with_row_id(docs)
    found = language.identify_languages(
        named, F.col(name), F.col("text"), F.col("lang"), F.col("source"), F.lit(None).cast("string")
    )
    return without(named, name, found.where(F.col("language") == language.UNKNOWN).select("key"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates; one without an id only if none has one."""
    named, name = with_row_id(docs)
    groups = near_duplicates.near_duplicates(named, name)
    return without(named.dropDuplicates([name]), name, groups.where("doc_id <> class_id").select("doc_id"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    named, name = with_row_id(docs)
    found = decontaminate.find_passages(named, read_table(spark, data_dir, "benchmark"), name)
    return without(named, name, found.select("doc_id"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a placeholder; every document stays."""
    clean = secrets.redact(secrets.find_secrets(docs)).withColumn("n_chars", F.char_length("text").cast("long"))
    return clean.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put what is left into length buckets and token-budget batches."""
    return packing.pack_texts(docs, token_counts.tokenizer_path())


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_copies),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed sequences."""
    docs, root = read_table(spark, data_dir, "documents"), new_run_root(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
