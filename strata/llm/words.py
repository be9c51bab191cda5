"""Hashing the words of a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

OUTER_MARKS = ".,;:!?\"'()[]{}"
_IS_MARK = np.isin(np.arange(256), list(OUTER_MARKS.encode()))
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_OTHER_SPACES = r"[\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def string_hashes(strings: pa.Array) -> np.ndarray:
    """64-bit hashes of strings without their outer marks, eight bytes at a time over all strings at once."""
    _, offsets, data = strings.cast(pa.large_string()).buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[strings.offset : strings.offset + len(strings) + 1]
    raw = np.concatenate([np.frombuffer(data or b"", dtype=np.uint8), np.zeros(8, dtype=np.uint8)])
    start, end = ends[:-1].copy(), ends[1:].copy()
    for edge, step, byte in ((start, 1, 0), (end, -1, -1)):
        marked = np.nonzero(_IS_MARK[raw[edge + byte]] & (start < end))[0]
        while len(marked):
            edge[marked] += step
            marked = marked[_IS_MARK[raw[edge[marked] + byte]] & (start[marked] < end[marked])]
    only_marks = start >= end
    start[only_marks], end[only_marks] = ends[:-1][only_marks], ends[1:][only_marks]
    eights = np.ndarray(len(raw) - 7, dtype="<u8", buffer=raw, strides=(1,))
    hashes, open_ = (end - start).astype(np.uint64) * _MIX, np.nonzero(start < end)[0]
    while len(open_):
        left = np.minimum(end[open_] - start[open_], 8).astype(np.uint64)
        part = eights[start[open_]] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - left * np.uint64(8)))
        mixed = (hashes[open_] ^ part) * _MIX
        hashes[open_] = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xC4CEB9FE1A85EC53)
        start[open_] += 8
        open_ = open_[start[open_] < end[open_]]
    return hashes ^ (hashes >> np.uint64(33))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets): the 64-bit hashes of all words, and where each text's words start and end.

    Words stand between white space and count without case and outer punctuation.  NULL and blank
    texts have none.  Each distinct word of the batch is hashed once.
    """
    plain = pc.utf8_trim_whitespace(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")))
    parts = pc.utf8_split_whitespace(plain)
    counts = np.diff(parts.offsets.to_numpy())
    blank = pc.equal(pc.binary_length(plain), 0).to_numpy(zero_copy_only=False)
    words = parts.flatten().dictionary_encode()
    hashes = string_hashes(words.dictionary)[words.indices.to_numpy()]
    if blank.any():
        hashes = hashes[~np.repeat(blank, counts)]
        counts = np.where(blank, 0, counts)
    return hashes, np.concatenate([[0], np.cumsum(counts)])


def word_places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, offsets, starts, ends): ``word_hashes`` and the span of each word in its text, in code points."""
    plain = pc.replace_substring_regex(pc.fill_null(texts.cast(pa.large_string()), ""), _OTHER_SPACES, " ")
    hashes, offsets = word_hashes(plain)
    _, ends, data = plain.buffers()
    edges = np.frombuffer(ends, dtype=np.int64)[plain.offset : plain.offset + len(plain) + 1]
    raw = np.frombuffer(data or b"", dtype=np.uint8)[edges[0] : edges[-1]]
    edges = edges - edges[0]
    inside = np.concatenate([[False], ~_IS_SPACE[raw], [False]])
    cut = np.zeros(len(raw) + 1, dtype=bool)  # texts lie side by side
    cut[edges] = True
    first = np.nonzero(inside[1:] & (~inside[:-1] | cut))[0]
    end = np.nonzero(inside[:-1] & (~inside[1:] | cut))[0]
    points = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    before = np.repeat(points[edges[:-1]], np.diff(offsets))
    return hashes, offsets, points[first] - before, points[end] - before


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` words, by the place where the run starts."""
    if len(hashes) < size:
        return np.zeros(0, dtype=np.uint64)
    mixed = np.zeros(len(hashes) - size + 1, dtype=np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[k : len(hashes) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed
