"""Counting the tokens of whole texts with a public tokenizer, without keeping the tokens.

An Arrow function encodes texts in batches of about equal bytes and returns lengths only.  Texts
are split before a single space that stands between a visible ASCII character and an unaccented letter or
digit, and between such a letter or digit and a mark that ends a clause: a byte-level tokenizer always starts
a new word there, so the counts of the pieces add up to the whole text's.  Equal pieces are encoded once and their counts remembered by the Python worker.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.frames import bound_arrow_batches, read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
BATCH_BYTES = 1 << 20
REMEMBERED_CHARACTERS = 1 << 25
PIECE_OVERHEAD = 32  # what remembering a piece takes besides its characters
_IS_PLAIN = np.array([chr(byte).isascii() and chr(byte).isalnum() for byte in range(256)])
_IS_VISIBLE = np.array([0x20 < byte < 0x7F for byte in range(256)])
_ENDS_CLAUSE = np.isin(np.arange(256), list(b",.;:!?"))


def safe_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """(pieces, offsets): the texts cut at boundaries that no token crosses, and where each text's pieces start and end."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, ends, data = texts.buffers()
    edges = np.frombuffer(ends, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data or b"", dtype=np.uint8)[edges[0] : edges[-1]]
    plain = _IS_PLAIN[raw]
    cut = np.zeros(len(raw) + 1, dtype=bool)
    cut[1:-2] = (raw[1:-1] == ord(" ")) & _IS_VISIBLE[raw[:-2]] & plain[2:]
    cut[1:-1] |= plain[:-1] & _ENDS_CLAUSE[raw[1:]]
    cut[edges - edges[0]] = True  # an empty text has no piece
    cuts = np.nonzero(cut)[0] + edges[0]
    pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), data)
    return pieces, np.searchsorted(cuts, edges)


class PieceCounter:
    """Token counts of texts through the counts of their pieces; ``encode`` maps texts to token lists."""

    def __init__(self, encode: Callable[[list[str]], Iterable], remembered: int = REMEMBERED_CHARACTERS):
        self.encode, self.remembered, self.known, self.held = encode, remembered, {}, 0

    def count(self, texts: pa.Array) -> np.ndarray:
        pieces, offsets = safe_pieces(texts)
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        if self.held > self.remembered:
            self.known, self.held = {}, 0
        counts = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        unknown = np.flatnonzero(counts < 0)
        new = distinct[unknown].tolist()
        lengths = list(map(len, self.encode(new)))
        counts[unknown] = lengths
        self.held += sum(map(len, new)) + PIECE_OVERHEAD * len(new)
        self.known.update(zip(new, lengths, strict=True))
        sums = np.concatenate([[0], np.cumsum(counts[coded.indices.to_numpy()])])
        return sums[offsets[1:]] - sums[offsets[:-1]]


@lru_cache(maxsize=4)
def _counter(path: str) -> PieceCounter:
    """The counter for a tokenizer file, made once per Python worker; Spark gives the parallel work."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return PieceCounter(lambda texts: tokenizer.encode_batch_fast(texts, add_special_tokens=False))


def byte_batches(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """The texts in order, in slices of up to ``limit`` bytes or of one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield texts.slice(start, end - start)
        start = end


def token_counter(path: str):
    """An Arrow function from a text column to its token counts."""

    @F.arrow_udf("long")
    def n_tokens(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays:
            counts = [_counter(path).count(batch) for batch in byte_batches(texts)]
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *counts]), pa.int64())

    return n_tokens


def count_tokens(docs: DataFrame, path: str, text: str = "text", limit: int = 512) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to every row.

    A NULL or empty text has 0 of each.  Strings of special tokens inside a text are read as the
    tokenizer's library reads them by default.  Existing columns of these names are replaced.
    """
    bound_arrow_batches(docs.sparkSession)
    counted = docs.withColumn("n_bytes", F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long"))
    return counted.withColumn("n_tokens", token_counter(path)(F.col(text))).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """The tokenizer's file; its folder defaults to TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def count_document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_path(tokenizer_dir)).select("doc_id", "n_bytes", "n_tokens", "over_limit")
