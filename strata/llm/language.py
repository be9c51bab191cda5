"""Naming the language of documents by joining several kinds of evidence with Bayes' rule.

* The text: per language, a naive Bayes model over hashed byte trigrams, counted over all documents
  with a declared language.  A further candidate, ``und``, has no preferred trigrams and wins for
  texts in no known language.
* The declared language, from markup or metadata, right with a given trust.
* The address: how often each host's documents are in each language by their texts, smoothed towards
  the same shares for the address suffix, and those towards the shares of the whole corpus.

Only the models' counts, of bounded size, reach the driver; host counts stay in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.frames import bound_arrow_batches, read_table
from strata.session import cut_lineage

DECLARED_SHARE = 0.001  # of all declarations; there are thus at most 1000 languages
UNKNOWN = "und"
BUCKETS = 1 << 14
TRUST = 0.9
HOST_WEIGHT = 20.0
#: Each trigram shares characters with two others, so a third of the log-likelihood counts.
TRIGRAM_SHARE = 1 / 3


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram buckets of all texts' lower-case bytes, with each text's first place and end in them.

    Trigrams with a digit or mark are in the bucket after the last, which tells nothing.
    """
    plain = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    offsets = np.frombuffer(plain.buffers()[1], dtype=np.int64)[plain.offset : plain.offset + len(plain) + 1]
    data = np.frombuffer(plain.buffers()[2] or b"", dtype=np.uint8)[: offsets[-1]].astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, dtype=np.int64), np.zeros(len(plain), np.int64), np.zeros(len(plain), np.int64)
    mixed = data[:-2] * np.uint32(2654435761) + data[1:-1] * np.uint32(2246822519) + data[2:] * np.uint32(3266489917)
    buckets = (mixed >> np.uint32(18)).astype(np.int64)
    letter = (data >= 97) & (data <= 122) | (data >= 128) | (data == 32)
    buckets[~(letter[:-2] & letter[1:-1] & letter[2:])] = BUCKETS
    first = np.minimum(offsets[:-1], len(buckets))
    return buckets, first, np.maximum(offsets[1:] - 2, first)


def declared_languages(rows: DataFrame, share: float = DECLARED_SHARE) -> tuple[str, ...]:
    """The languages that at least ``share`` of all rows with a declaration name, in order."""
    named = rows.where(~F.col("declared").isin("", UNKNOWN)).groupBy("declared").agg(F.count("*").alias("n"))
    common = named.where(F.col("n") >= named.agg(F.sum("n")).scalar() * share)
    return tuple(sorted(r["declared"] for r in common.collect()))


def trigram_counts(docs: DataFrame, languages: tuple[str, ...]) -> np.ndarray:
    """Counts by language and trigram bucket over all rows of (text, declared); languages x buckets values."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), BUCKETS), dtype=np.int64)
        for batch in batches:
            for row, language in enumerate(languages):
                own = batch.column("text").filter(pc.fill_null(pc.equal(batch.column("declared"), language), False))
                buckets, first, end = trigrams(own)
                inside = np.zeros(len(buckets) + 1, dtype=np.int64)
                np.add.at(inside, first[end > first], 1)
                np.add.at(inside, end[end > first], -1)
                total[row] += np.bincount(buckets[np.cumsum(inside[:-1]) > 0], minlength=BUCKETS + 1)[:BUCKETS]
        row, bucket = np.nonzero(total)
        yield pa.RecordBatch.from_pydict(
            {"language": pa.array(row, pa.int32()), "bucket": pa.array(bucket, pa.int32()), "n": total[row, bucket]}
        )

    parts = docs.select("text", "declared").mapInArrow(count, "language int, bucket int, n long")
    sums = parts.groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros((len(languages), BUCKETS))
    out[sums["language"], sums["bucket"]] = sums["n"]
    return out


def trigram_model(counts: np.ndarray) -> np.ndarray:
    """Log-probabilities by language and bucket; the last row, for no known language, is even.

    The added last column is for the bucket that tells nothing.
    """
    smooth = counts + 0.5
    known = np.log(smooth / smooth.sum(axis=1, keepdims=True))
    even = np.full(counts.shape[1], -np.log(counts.shape[1]))
    known[counts.sum(axis=1) == 0] = even - 1  # no document to learn from: below no known language
    return np.pad(np.vstack([known, even]), ((0, 0), (0, 1))).astype(np.float32)


def text_evidence(model: np.ndarray):
    """An Arrow function from texts to their log-likelihood in each language; NULL and empty texts give no scores."""

    def evidence(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays:
            buckets, first, end = trigrams(texts)
            scores = np.zeros((len(texts), len(model)))
            for column, table in enumerate(model):
                sums = np.concatenate([[0.0], np.cumsum(table[buckets], dtype=np.float64)])
                scores[:, column] = (sums[end] - sums[first]) * TRIGRAM_SHARE if len(buckets) else 0
            filled = pc.greater(pc.fill_null(pc.binary_length(texts), 0), 0).to_pylist()
            yield pa.array([s if text else [] for s, text in zip(scores, filled)], pa.list_(pa.float64()))

    return F.arrow_udf(evidence, "array<double>")


def _shares(scores: Column) -> Column:
    """Scores in logarithms as shares that add up to 1."""
    top = F.array_max(scores)
    weights = F.transform(scores, lambda s: F.exp(s - top))
    total = F.aggregate(weights, F.lit(0.0), lambda a, b: a + b)
    return F.transform(weights, lambda w: w / total)


def _sums(name: str, size: int) -> Column:
    return F.array(*[F.sum(F.col(name)[i]) for i in range(size)])


def _smoothed(counts: str, prior: Column) -> Column:
    """Shares of the counts with ``HOST_WEIGHT`` rows added by the prior; no counts leave the prior."""
    total = F.aggregate(F.col(counts), F.lit(HOST_WEIGHT), lambda a, b: a + b)
    mixed = F.zip_with(F.col(counts), prior, lambda n, p: (n + p * HOST_WEIGHT) / total)
    return F.coalesce(mixed, prior)


def identify_languages(
    docs: DataFrame, key: Column, text: Column, declared: Column, host: Column, suffix: Column,
    languages: tuple[str, ...] | None = None, trust: float = TRUST,
) -> DataFrame:
    """(key, language, probability): each row's most probable language, or ``und`` for none of ``languages``.

    By default these are the languages that enough rows declare; where none does, every row is ``und``.
    A NULL or empty text is ``und`` with probability 1; for one without words, the other evidence decides.
    A NULL or unlisted declaration says nothing; NULL hosts and suffixes each count as one.  Repeated rows
    are each answered; an empty table gives no rows; other columns of ``docs`` are not looked at.
    """
    bound_arrow_batches(docs.sparkSession)
    tag = F.lower(F.regexp_extract(declared, r"^\s*([A-Za-z]+)", 1))
    rows = docs.select(
        key.alias("key"), text.alias("text"), F.coalesce(tag, F.lit("")).alias("declared"),
        F.coalesce(host, F.lit("")).alias("host"), F.coalesce(suffix, F.lit("")).alias("suffix"),
    )
    languages = declared_languages(rows) if languages is None else languages
    names, size = [*languages, UNKNOWN], len(languages) + 1
    model = trigram_model(trigram_counts(rows, languages))
    scored = cut_lineage(rows.withColumn("scores", text_evidence(model)(F.col("text"))).drop("text"))
    by_text = scored.where(F.size("scores") > 0).select("host", "suffix", _shares(F.col("scores")).alias("share"))
    hosts = cut_lineage(by_text.groupBy("host", "suffix").agg(_sums("share", size).alias("host_counts")))
    suffixes = hosts.groupBy("suffix").agg(_sums("host_counts", size).alias("suffix_counts"))
    whole = hosts.agg(_sums("host_counts", size)).first()[0]
    rows_seen = sum(x or 0 for x in whole)
    overall = F.array(*[F.lit(((x or 0) + 1 / size) / (rows_seen + 1)) for x in whole])
    priors = hosts.join(suffixes, "suffix").select(
        "host", "suffix", _smoothed("host_counts", _smoothed("suffix_counts", overall)).alias("prior")
    )
    stated = F.array(
        *[F.when(F.col("declared") == name, F.log(F.lit(trust * (size - 1) / (1 - trust)))).otherwise(F.lit(0.0))
          for name in names]
    )
    evidence = F.zip_with(
        F.zip_with("scores", F.transform("prior", lambda p: F.log(p)), lambda a, b: a + b), stated, lambda a, b: a + b
    )
    joined = scored.join(priors, ["host", "suffix"], "left").withColumn(
        "shares", F.when(F.size("scores") > 0, _shares(evidence))
    )
    best = F.array_position("shares", F.array_max("shares")).cast("int")
    return joined.select(
        "key",
        F.coalesce(F.get(F.array(*map(F.lit, names)), best - 1), F.lit(UNKNOWN)).alias("language"),
        F.coalesce(F.array_max("shares"), F.lit(1.0)).alias("probability"),
    )


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language; its ``lang`` is the declaration and its source the host.

    ``accepted`` is false for documents in no known language.
    """
    named = identify_languages(
        read_table(spark, data_dir, "documents"), F.col("doc_id"), F.col("text"), F.col("lang"), F.col("source"),
        F.lit(None).cast("string"),
    )
    return named.select(
        F.col("key").alias("doc_id"), "language", "probability", (F.col("language") != UNKNOWN).alias("accepted")
    )


def identify_page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page's language, from its text, its ``lang`` attribute, its host and its host's suffix."""
    pages = read_table(spark, data_dir, "pages")
    html = F.col("html")
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    declared = F.regexp_extract(html, r"""(?is)<html\b[^>]*?\blang\s*=\s*["']?([a-z]+)""", 1)
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z]+://(?:[^/@]*@)?([^/:?#]+)", 1))
    named = identify_languages(pages, F.col("page_id"), text, declared, host, F.substring_index(host, ".", -1))
    return named.withColumnRenamed("key", "page_id")
