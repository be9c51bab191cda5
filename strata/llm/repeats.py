"""Removing passages that documents repeat word for word, wherever they start and end.

Every run of ``min_words`` words is hashed, from every word on, and the hashes are compared over the whole
corpus.  The earliest occurrence of a run, by document id and place, stays; later ones whose starts
follow word on word form one passage.  So each passage is found to its last word, and each of its
words stood among the same ``min_words`` words before.  Words count without case and outer punctuation.
Spans refer to the original text.

Hashes travel in packed blocks, one for each batch of texts and range of hashes.  What a batch repeats
within itself is settled there, so that a very common line is sent once a batch, not once a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.frames import bound_arrow_batches, free_name, read_table, row_hash
from strata.llm.words import gram_hashes, word_places

MIN_WORDS = 10
#: Text whose hashes one task compares at a time.
RANGE_BYTES = 8 << 20
_PLACE = [np.uint32] * 4  # document in its batch, start, characters to the next word, characters to the end
_HASHED, _REPEATED = [np.uint64, *_PLACE], [*_PLACE, np.uint32, np.uint32]  # the latter: source in ids, its start


def _pack(columns: list[np.ndarray], kinds: list[type]) -> bytes:
    """Numbers as bytes, those of equal weight side by side, which compresses well."""
    wide = [np.ascontiguousarray(c, dtype=k) for c, k in zip(columns, kinds, strict=True)]
    return b"".join(c.view(np.uint8).reshape(len(c), c.itemsize).T.tobytes() for c in wide)


def _unpack(data: bytes, kinds: list[type]) -> list[np.ndarray]:
    widths = [np.dtype(k).itemsize for k in kinds]
    rows = np.frombuffer(data, dtype=np.uint8).reshape(sum(widths), -1)
    parts = np.split(rows, np.cumsum(widths)[:-1])
    return [np.ascontiguousarray(p.T).view(k).ravel() for p, k in zip(parts, kinds, strict=True)]


def _unpack_all(blocks: pa.ChunkedArray, kinds: list[type]) -> tuple[list[np.ndarray], np.ndarray]:
    """(columns of all blocks, number of the block of each row)."""
    parts = [_unpack(block.as_py(), kinds) for block in blocks]
    columns = [np.concatenate([p[i] for p in parts]) for i in range(len(kinds))]
    return columns, np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])


def _ranks(ids: pa.Array) -> np.ndarray:
    """The order of ids from 1, equal ones together and NULL first."""
    return pc.rank(ids, sort_keys="ascending", null_placement="at_start", tiebreaker="dense").to_numpy().astype(np.int64)


def _heads(values: np.ndarray) -> np.ndarray:
    """For each place of a sorted array, where its run of equal values starts."""
    new = np.append(True, values[1:] != values[:-1])[: len(values)]
    return np.nonzero(new)[0][np.cumsum(new) - 1]


def _hash_batch(ids: pa.Array, texts: pa.Array, min_words: int, ranges: int) -> Iterator[tuple[int, pa.Array, bytes]]:
    """(range, ids, block): the batch's first occurrences by range of hashes; under -1, what it repeats itself."""
    hashes, offsets, start, end = word_places(texts)
    grams = gram_hashes(hashes, min_words)
    doc = np.repeat(np.arange(len(texts)), np.diff(offsets))
    at = np.nonzero(doc[: len(grams)] == doc[len(doc) - len(grams) :])[0]  # runs within one text
    following = np.maximum(np.diff(start, append=0), 0)  # of no meaning after a text's last word
    place = [doc[at], start[at], following[at], end[at + min_words - 1] - start[at]]
    when = (_ranks(ids)[doc[at]] << 32) | start[at]
    order = np.argsort(when, kind="stable")
    order = order[np.argsort(grams[at][order], kind="stable")]
    grams, when, place = grams[at][order], when[order], [p[order] for p in place]
    head = _heads(grams)
    again, first = when > when[head], head == np.arange(len(head))
    yield -1, ids, _pack([*(p[again] for p in place), place[0][head[again]], place[1][head[again]]], _REPEATED)
    grams, place = grams[first], [p[first] for p in place]
    own = ((grams >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    cuts = np.searchsorted(own, np.arange(ranges + 1, dtype=np.uint64))
    for number in np.nonzero(np.diff(cuts))[0].tolist():
        part = slice(cuts[number], cuts[number + 1])
        yield number, ids.take(pa.array(np.unique(place[0][part]))), _pack([grams[part], *(p[part] for p in place)], _HASHED)


def _compare(table: pa.Table) -> pa.Table:
    """The blocks of one range of hashes in, and out what each batch repeats of earlier documents."""
    if table["range"][0].as_py() < 0:
        return table
    (grams, *place), block = _unpack_all(table["data"], _HASHED)
    ids = pa.concat_arrays([x.values for x in table["ids"]])
    _, owner = np.unique((block << 32) | place[0], return_inverse=True)  # blocks list their documents in order
    when = (_ranks(ids)[owner] << 32) | place[1]
    order = np.lexsort((when, grams))
    head = order[_heads(grams[order])]
    again = when[order] > when[head]
    order, head = order[again], head[again]
    by_place = np.lexsort((place[1][order], place[0][order], block[order]))
    order, head = order[by_place], head[by_place]
    cuts = np.searchsorted(block[order], np.arange(len(table) + 1))
    found, sources = [], []
    for number in range(len(table)):
        mine, source = order[cuts[number] : cuts[number + 1]], head[cuts[number] : cuts[number + 1]]
        used, index = np.unique(owner[source], return_inverse=True)
        found.append(_pack([*(p[mine] for p in place), index, place[1][source]], _REPEATED))
        sources.append(used)
    lists = pa.LargeListArray.from_arrays(np.cumsum([0, *map(len, sources)]), ids.take(pa.array(np.concatenate(sources))))
    return pa.table(
        [table["range"], table["batch"], lists.cast(table.schema.field("ids").type), pa.array(found, table.schema.field("data").type)],
        schema=table.schema,
    )


def _join_runs(table: pa.Table, min_words: int, schema: pa.Schema) -> pa.Table:
    """The passages of one batch from all that it repeats."""
    table = table.sort_by("range")  # first what the batch repeats itself, with the ids of all its documents
    (doc, start, step, size, source, source_start), block = _unpack_all(table["data"], _REPEATED)
    ids = pa.concat_arrays([x.values for x in table["ids"]])
    source = source + np.cumsum([0, *(len(x) for x in table["ids"])])[block]
    key = (doc.astype(np.int64) << 32) | start
    own = block == 0
    order = np.argsort(key[~own])
    known = np.nonzero(~own)[0][order]
    if len(known):  # a source in the batch may itself repeat an earlier one
        wanted = (source[own] << 32) | source_start[own]
        at = known[np.minimum(np.searchsorted(key[known], wanted), len(known) - 1)]
        earlier = key[at] == wanted
        source[own] = np.where(earlier, source[at], source[own])
        source_start[own] = np.where(earlier, source_start[at], source_start[own])
    order = np.argsort(key, kind="stable")
    doc, start, step, size, source, source_start = (x[order] for x in (doc, start, step, size, source, source_start))
    if not len(doc):
        return schema.empty_table()
    new = np.append(True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + step[:-1]))
    rank = _ranks(ids)[source]
    stretch = np.nonzero(new | np.append(True, rank[1:] != rank[:-1]))[0]
    first, passage = np.nonzero(new)[0], np.cumsum(new) - 1
    last = np.append(first[1:], len(doc)) - 1
    longest = np.lexsort((stretch, -np.diff(np.append(stretch, len(doc))), passage[stretch]))
    best = stretch[longest[np.unique(passage[stretch][longest], return_index=True)[1]]]
    columns = [
        ids.take(pa.array(doc[first])), start[first], start[last] + size[last], last - first + min_words,
        ids.take(pa.array(source[best])), source_start[best],
    ]
    return pa.table([pa.array(c).cast(f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """(doc_id, start, end, n_words, first_doc_id, first_start): passages that occur earlier in the corpus.

    Every ``min_words`` consecutive words of a passage stood together earlier; the earlier occurrence named is
    that of the longest stretch with one source.  Two passages of a document may overlap by less than
    ``min_words`` words.  Rows of one id count as one document, so an exact repeat of a row repeats
    nothing; a NULL id ranks first.  NULL and empty texts have no passages, an empty table gives no
    rows, and other columns are not looked at.
    """
    bound_arrow_batches(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))
    ranges = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES
    kind = rows.schema["doc_id"].dataType.simpleString()
    blocks = f"range long, batch long, ids array<{kind}>, data binary"

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches, TaskContext.get().partitionId() << 32):
            for own, ids, data in _hash_batch(batch.column("doc_id"), batch.column("text"), min_words, ranges):
                listed = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
                own = own if own >= 0 else -1 - number
                columns = [pa.array([own]), pa.array([number]), listed, pa.array([data], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["range", "batch", "ids", "data"])

    def joined(table: pa.Table) -> pa.Table:
        id_type = table.schema.field("ids").type.value_type
        types = [id_type, pa.int32(), pa.int32(), pa.int64(), id_type, pa.int32()]
        names = ["doc_id", "start", "end", "n_words", "first_doc_id", "first_start"]
        return _join_runs(table, min_words, pa.schema(list(zip(names, types, strict=True))))

    return (
        rows.mapInArrow(hashed, blocks)
        .groupBy("range").applyInArrow(_compare, blocks)
        .groupBy("batch").applyInArrow(
            joined, f"doc_id {kind}, start int, end int, n_words long, first_doc_id {kind}, first_start int"
        )
        .distinct()
    )


def without_passages(
    docs: DataFrame, passages: DataFrame, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Cut the passages out of the texts and add ``kept``: the (start, end) spans that stay, as they were.

    Documents without passages keep their text, NULL included, and have NULL in ``kept``; an existing column of that name
    is replaced.  So do rows of one id, or without one, that differ in their texts: no passage tells whose it is.
    """
    key, cuts = free_name(docs, "key"), free_name(docs, "cuts")
    by_doc = passages.groupBy(F.col("doc_id").alias(key)).agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias(cuts)
    )
    digest, same = row_hash(F.col(text)), free_name(docs, "same")
    clear = docs.groupBy(F.col(id_column).alias(same)).agg(F.min(digest).alias("low"), F.max(digest).alias("high"))
    by_doc = by_doc.join(clear.where("low = high"), F.col(key).eqNullSafe(F.col(same)), "left_semi")
    starts = F.concat(F.array(F.lit(0)), F.col(f"{cuts}.end"))
    ends = F.concat(F.col(f"{cuts}.start"), F.array(F.char_length(text)))
    kept = F.filter(F.arrays_zip(starts.alias("start"), ends.alias("end")), lambda s: s["start"] < s["end"])
    left = F.transform("kept", lambda s: F.substr(F.col(text), s["start"] + 1, s["end"] - s["start"]))
    return (
        docs.join(by_doc, F.col(id_column).eqNullSafe(F.col(key)), "left")
        .withColumn("kept", F.when(F.col(cuts).isNotNull(), kept))
        .withColumn(text, F.when(F.col("kept").isNotNull(), F.array_join(left, "")).otherwise(F.col(text)))
        .drop(key, cuts)
    )


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of the documents that an earlier document, or an earlier place, already has."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
