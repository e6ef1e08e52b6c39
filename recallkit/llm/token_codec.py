"""Lossless compression of token ids by context mixing and range coding.

Ids are cut into blocks with a checksum and a range coder each. The blocks of a frame, or of
each even share of a very long one, advance together, one id each, as lanes of NumPy arrays. Three predictions are mixed for every id: the
id that last followed the two ids before it in any lane (order 2), the one that last followed
the id before it (order 1), and the ids' overall frequencies (order 0). How often orders 1 and
2 were right so far in a block sets their weights there. As lanes share what they learn, text
that returns in another block is predicted too, and the tables stay small enough for a
processor's cache.

A frame is: ``IDS2``; the counts of ids, distinct ids and blocks and the byte length of the
packed tables (four 32-bit numbers); the tables (distinct ids, their frequencies out of
2 ** 20, and for each block its CRC-32 and its length in 32-bit words), deflated; the blocks.
All numbers are little-endian and unsigned.
"""

from __future__ import annotations

import zlib

import numpy as np

MAGIC = b"IDS2"
BLOCK_IDS = 1024
#: Blocks that advance together: about so many, if a frame has them.
LANES = 2048
FREQUENCY_BITS = 20
#: Weights of the three predictions are parts of 256, so that a mixed total is a power of two.
TOTAL_BITS = FREQUENCY_BITS + 8
#: Pairs of ids share so many places for what followed them.
PAIRS = 1 << 17
#: The weights follow the counts of right predictions every so many ids.
REWEIGH = 16
#: A range below 2 ** 32 is widened by one word, and that word of its start is written.
WORD, LOW_WORD = np.uint64(32), np.uint64(2**32 - 1)


def _frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids and frequencies that add up to 2 ** FREQUENCY_BITS, each 1 at least."""
    counts = np.bincount(ids)
    distinct = np.flatnonzero(counts)
    counts = counts[distinct]
    spare = (1 << FREQUENCY_BITS) - len(distinct)
    if spare < 0:
        raise ValueError(f"a frame has more than {1 << FREQUENCY_BITS} distinct ids")
    frequencies = 1 + counts * spare // counts.sum()
    frequencies[counts.argmax()] += (1 << FREQUENCY_BITS) - frequencies.sum()
    return distinct, frequencies


class _Mixer:
    """The predictions of all lanes. Symbols are places in the table of distinct ids, plus 1."""

    def __init__(self, lanes: int, frequencies: np.ndarray) -> None:
        self.frequency = np.concatenate([[0], frequencies]).astype(np.int64)
        self.start = np.cumsum(self.frequency) - self.frequency
        # Until something has followed, the most frequent symbol is predicted.
        common = self.frequency.argmax()
        self.after_one, self.after_two = np.full(len(self.frequency), common, np.int32), np.full(PAIRS, common, np.int32)
        self.last, self.pair = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.right_one, self.right_two, self.steps = np.ones(lanes, np.int32), np.ones(lanes, np.int32), 0

    def predict(self) -> None:
        if self.steps % REWEIGH == 0:
            one, two = ((1 + 230 * right / (self.steps + 12)).astype(np.int64) for right in (self.right_one, self.right_two))
            self.rest = 256 - one - two
            self.one, self.two, self.predicted = one << FREQUENCY_BITS, two << FREQUENCY_BITS, (one + two) << FREQUENCY_BITS
        self.steps += 1
        self.guess_one, self.guess_two = self.after_one.take(self.last), self.after_two.take(self.pair)

    def interval(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the symbols' probabilities begin, and how wide they are, in 2 ** TOTAL_BITS."""
        start, width = self.start.take(symbols), self.frequency.take(symbols)
        start *= self.rest
        start += self.predicted
        width *= self.rest
        hit = self.guess_one == symbols
        at = np.flatnonzero(hit)
        start[at], width[at] = self.two[at], self.one[at]
        at = np.flatnonzero(self.guess_two == symbols)
        start[at], width[at] = 0, self.two[at] + self.one[at] * hit[at]
        # Order 1 counts only where order 2 is wrong, so that both weights stay below 256.
        hit[at] = False
        self.right_one += hit
        self.right_two[at] += 1
        return start.view(np.uint64), width.view(np.uint64)

    def symbols_at(self, value: np.ndarray, symbol_of: np.ndarray) -> np.ndarray:
        """The symbols whose intervals hold the values; ``symbol_of`` has one for each part of 2 ** FREQUENCY_BITS."""
        rest = value - self.predicted
        symbols = symbol_of.take((rest / self.rest).astype(np.int64), mode="clip").astype(np.int64)
        at = np.flatnonzero(rest < 0)
        symbols[at] = np.where(value[at] < self.two[at], self.guess_two[at], self.guess_one[at])
        return symbols

    def learn(self, symbols: np.ndarray) -> None:
        self.after_one[self.last] = symbols
        self.after_two[self.pair] = symbols
        self.pair = self.last * 30011
        self.pair += symbols * 40503
        self.pair >>= 4
        self.pair &= PAIRS - 1
        self.last = symbols


def _encode_lanes(symbols: np.ndarray, frequencies: np.ndarray) -> list[bytes]:
    """Code the rows of ``symbols``, one block each."""
    lanes, length = symbols.shape
    mixer = _Mixer(lanes, frequencies)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    # Words are kept in 64 bits, as later ones may carry into them; each row has a spare word first.
    out = np.zeros((lanes, length + 2), np.uint64)
    words, first = out.reshape(-1), np.arange(lanes) * (length + 2) + 1
    at = first.copy()
    for now in np.ascontiguousarray(symbols.T):
        mixer.predict()
        start, width = mixer.interval(now)
        span >>= np.uint64(TOTAL_BITS)
        start *= span
        span *= width
        low += start
        words[at[low < start] - 1] += np.uint64(1)
        ready = np.flatnonzero(span <= LOW_WORD)
        settled, place = low[ready], at[ready]
        words[place] = settled >> WORD
        at[ready] = place + 1
        low[ready] = settled << WORD
        span[ready] <<= WORD
        mixer.learn(now)
    last = low + LOW_WORD  # the range is wider, so the first word of this alone lies in it
    words[at[last < low] - 1] += np.uint64(1)
    words[at] = last >> WORD
    sizes = at - first + 1
    out = out[:, : sizes.max() + 1].copy()
    while (carry := out[:, 1:] >> WORD).any():
        out &= LOW_WORD
        out[:, :-1] += carry
    return [row[1 : n + 1].astype("<u4").tobytes() for row, n in zip(out, sizes.tolist(), strict=True)]


def _decode_lanes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int, frequencies: np.ndarray) -> np.ndarray:
    lanes = len(starts)
    mixer = _Mixer(lanes, frequencies)
    symbol_of = np.repeat(np.arange(1, len(frequencies) + 1, dtype=np.min_scalar_type(len(frequencies))), frequencies)
    span, code = np.full(lanes, 2**64 - 1, np.uint64), np.zeros(lanes, np.uint64)
    at = starts.copy()

    def read(which: np.ndarray) -> None:
        place = at[which]
        at[which] = place + 1
        word = words.take(place, mode="clip").astype(np.uint64)
        word[place >= ends[which]] = 0
        code[which] = code[which] << WORD | word

    for _ in range(2):
        read(np.arange(lanes))
    out = np.zeros((length, lanes), np.int32)
    for step in range(length):
        mixer.predict()
        span >>= np.uint64(TOTAL_BITS)
        value = np.minimum(code // span, np.uint64((1 << TOTAL_BITS) - 1)).view(np.int64)
        now = mixer.symbols_at(value, symbol_of)
        start, width = mixer.interval(now)
        start *= span
        code -= start
        span *= width
        ready = np.flatnonzero(span <= LOW_WORD)
        read(ready)
        span[ready] <<= WORD
        mixer.learn(now)
        out[step] = now
    return out.T


def _shares(blocks: int) -> list[tuple[int, int]]:
    """The first block of each group that advances together, and the one after its last."""
    bounds = np.linspace(0, blocks, max(1, round(blocks / LANES)) + 1).astype(int).tolist()
    return list(zip(bounds, bounds[1:])) if blocks else []


def encode_ids(ids: np.ndarray) -> bytes:
    """One frame of ids, which are those of a vocabulary: from 0 to some millions."""
    ids = np.asarray(ids, np.int64)
    blocks, checks = [], []
    distinct = frequencies = np.zeros(0, np.int64)
    if len(ids):
        distinct, frequencies = _frequencies(ids)
        place = np.zeros(distinct[-1] + 1, np.int64)
        place[distinct] = np.arange(1, len(distinct) + 1)
        symbols = place[ids]
        padded = np.concatenate([symbols, np.full(-len(ids) % BLOCK_IDS, symbols[-1])]).reshape(-1, BLOCK_IDS)
        for first, end in _shares(len(padded)):
            blocks += _encode_lanes(padded[first:end], frequencies)
        checks = [zlib.crc32(ids[k : k + BLOCK_IDS].astype("<u4").tobytes()) for k in range(0, len(ids), BLOCK_IDS)]
    tables = np.concatenate([distinct, frequencies, checks, [len(b) // 4 for b in blocks]]).astype("<u4").tobytes()
    packed = zlib.compress(tables, 1)
    header = np.array([len(ids), len(distinct), len(blocks), len(packed)], "<u4").tobytes()
    return b"".join([MAGIC, header, packed, *blocks])


def decode_ids(frame: bytes) -> np.ndarray:
    """The ids of a frame; raises ValueError if it is damaged."""
    if frame[:4] != MAGIC:
        raise ValueError("not a frame of token ids")
    count, n_distinct, n_blocks, packed = np.frombuffer(frame, "<u4", 4, 4).tolist()
    tables = np.frombuffer(zlib.decompress(frame[20 : 20 + packed]), "<u4").astype(np.int64)
    distinct, frequencies, checks, sizes = np.split(tables, np.cumsum([n_distinct, n_distinct, n_blocks]))
    words, ends = np.frombuffer(frame[20 + packed :], "<u4"), np.cumsum(sizes)
    parts = [
        _decode_lanes(words, (ends - sizes)[first:end], ends[first:end], BLOCK_IDS, frequencies).ravel()
        for first, end in _shares(n_blocks)
    ]
    ids = distinct[np.concatenate(parts)[:count] - 1] if parts else np.zeros(0, np.int64)
    for block, check in enumerate(checks.tolist()):
        if zlib.crc32(ids[block * BLOCK_IDS : (block + 1) * BLOCK_IDS].astype("<u4").tobytes()) != check:
            raise ValueError(f"block {block} is damaged")
    return ids
