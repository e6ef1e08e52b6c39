"""Words of whole Arrow batches as arrays of positions in their UTF-8 bytes.

Tasks that need every word of every text work on these arrays: one NumPy operation then
covers thousands of texts, and no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = 32
SEPARATES = np.zeros(256, bool)
SEPARATES[[SPACE, *range(9, 14)]] = True
#: Texts are taken together up to so many bytes; a longer text is taken alone, and whole.
CHUNK_BYTES = 2_000_000
_BASE, _LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """``data[starts[i]:ends[i]]`` is word i; document d has the words from firsts[d] to firsts[d + 1].

    The words of ``data`` are separated by one space each, and every document's last word is
    followed by one too.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins, with the end of the last."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about CHUNK_BYTES bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
            yield batch.slice(at, upto - at)
            at = upto


def words(column: pa.Array) -> Words:
    """Split texts at ASCII white space."""
    data, offsets = text_bytes(column)
    inside = np.zeros(len(data) + len(offsets), bool)  # with one separator after each text
    shifted = np.full(len(inside), SPACE, np.uint8)
    place = np.arange(len(data)) + np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    shifted[place] = data
    np.logical_not(SEPARATES[shifted], out=inside)
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    kept = inside.copy()
    kept[ends] = True
    shifted[~inside] = SPACE
    compact = shifted[kept]
    at = np.flatnonzero(compact == SPACE)
    starts = np.concatenate([[0], at[:-1] + 1]) if len(at) else at
    firsts = np.searchsorted(ends, offsets + np.arange(len(offsets)), "right")
    return Words(compact, starts, at, firsts)


def sums_by_document(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``values`` from each document's first to the next one's; 0 for none."""
    out = np.zeros((len(firsts) - 1, *values.shape[1:]), np.result_type(values.dtype, np.int64))
    some = np.flatnonzero(np.diff(firsts))
    if len(some):
        out[some] = np.add.reduceat(values, firsts[some], axis=0, dtype=out.dtype)
    return out


def join_hashes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of two hashes in a row."""
    mixed = a * _LEFT + (b ^ (b >> np.uint64(31))) * _RIGHT
    return (mixed ^ (mixed >> np.uint64(29))) * _BASE


def word_hashes(found: Words) -> np.ndarray:
    """Hashes of words, from running sums of their bytes times powers of an odd number."""
    power = np.cumprod(np.full(len(found.data) + 1, _BASE))
    inverse = np.cumprod(np.full(len(found.data) + 1, np.uint64(pow(int(_BASE), -1, 2**64))))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((found.data.astype(np.uint64) + np.uint64(1)) * power[:-1])])
    return join_hashes((sums[found.ends] - sums[found.starts]) * inverse[found.starts], (found.ends - found.starts).astype(np.uint64))


def of_width(width: int, single: np.ndarray, combine) -> np.ndarray:
    """``combine`` over every ``width`` neighbours, from runs of doubling lengths."""
    out, done, run, size = None, 0, single, 1
    while True:
        if width & size:
            out = run if out is None else combine(out[: len(run) - done], run[done:][: len(out)])
            done += size
        if done == width:
            return out
        run, size = combine(run[: len(run) - size], run[size:]), 2 * size
