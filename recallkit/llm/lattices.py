"""The best segmentations of many parts of texts at once.

The parts stand side by side, the longest first, so that the n-th letters of all parts are
neighbours in memory. One NumPy operation then takes the lattices of all parts a letter further.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from recallkit.llm.pieces import Pieces

#: Parts are taken together up to so many letters; a longer part is taken alone, and whole.
LETTERS = 100_000
_LETTER_BITS, _END = 21, 0x1FFFFF  # every code point is below _END


class Segmented(NamedTuple):
    """The best segmentation of each of some parts, and how much the second best falls short of it."""

    ids: np.ndarray  # of all parts, one after the other
    sizes: np.ndarray  # how many of the ids each part has
    scores: np.ndarray
    losses: np.ndarray


def utf8_sizes(letters: np.ndarray) -> np.ndarray:
    """How many bytes each code point has in UTF-8."""
    return 1 + (letters > 0x7F) + (letters > 0x7FF) + (letters > 0xFFFF)


class Lattices:
    """Finds pieces letter by letter in a tree of their beginnings, held as sorted arrays."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces = pieces
        nodes = {"": 0}
        for piece in pieces.known:
            for n in range(1, len(piece) + 1):
                nodes.setdefault(piece[:n], len(nodes))
        steps = sorted((nodes[text[:-1]] << _LETTER_BITS | ord(text[-1]), node) for text, node in nodes.items() if text)
        self.steps, self.after = np.array([*steps, (np.iinfo(np.int64).max, 0)], np.int64).T.copy()
        self.piece, self.gain = np.full(len(nodes), -1), np.zeros(len(nodes))
        for piece, (number, score) in pieces.known.items():
            self.piece[nodes[piece]], self.gain[nodes[piece]] = number, score

    def best(self, parts: list[str]) -> Iterator[Segmented]:
        """The best segmentations of all parts, in batches and in the order of the parts."""
        upto = np.cumsum([len(part) for part in parts])
        at = 0
        while at < len(parts):
            end = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + LETTERS, "right")))
            yield self._best(parts[at:end])
            at = end

    def _edges(self, letters: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All pieces by where they begin: begin, end, id and score; a letter without a piece has id -1."""
        begin = upto = np.flatnonzero(letters != _END)
        node, found = np.zeros(len(begin), np.int64), []
        while len(begin):
            step = node << _LETTER_BITS | letters[upto]
            place = np.searchsorted(self.steps, step)
            known = self.steps[place] == step
            if not found:
                odd = begin[~known | (self.piece[self.after[place]] < 0)]
                found.append((odd, following[odd], np.full(len(odd), -1), utf8_sizes(letters[odd]) * self.pieces.byte_score))
            begin, node, upto = begin[known], self.after[place[known]], following[upto[known]]
            whole = self.piece[node] >= 0
            found.append((begin[whole], upto[whole], self.piece[node[whole]], self.gain[node[whole]]))
        begin, end, piece, gain = map(np.concatenate, zip(*found, strict=True))
        order = np.argsort(begin, kind="stable")
        return begin[order], end[order], piece[order], gain[order]

    def _best(self, parts: list[str]) -> Segmented:
        sizes = np.array([len(part) for part in parts])
        order = np.argsort(-sizes, kind="stable")
        sizes = sizes[order]
        # Place t of part i is columns[t] + i; the place after a part's last letter belongs to it too.
        heights = np.searchsorted(-sizes, -np.arange(sizes[0] + 1), "right")
        columns = np.concatenate([[0], np.cumsum(heights)])
        row = np.repeat(np.arange(len(parts)), sizes)
        column = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        letters = np.full(columns[-1], _END)
        letters[columns[column] + row] = np.frombuffer("".join([parts[i] for i in order]).encode("utf-32-le"), "<u4")
        last = columns[sizes] + np.arange(len(parts))

        begin, end, piece, gain = self._edges(letters, np.arange(columns[-1]) + np.repeat(heights, heights))
        firsts = np.flatnonzero(np.diff(begin, prepend=-1))  # of the edges from each place that has a letter
        letters_upto = np.concatenate([[0], np.cumsum(heights[1:])])
        bounds = np.append(firsts, len(begin))[letters_upto]

        best, back = np.full(columns[-1], -np.inf), np.zeros(columns[-1], np.int64)
        best[: len(parts)] = 0
        for low, high in zip(bounds, bounds[1:]):
            score, to = best[begin[low:high]] + gain[low:high], end[low:high]
            better = np.flatnonzero(score > best[to])
            best[to[better]], back[to[better]] = score[better], better + low

        chosen, place = np.zeros(len(begin), bool), last
        while len(place):
            edge = back[place]
            chosen[edge] = True
            place = begin[edge]
            place = place[place >= len(parts)]

        # Any other segmentation has a piece that the best one lacks.
        rest, second = np.full(columns[-1], -np.inf), np.full(len(parts), -np.inf)
        rest[last] = 0
        for t in range(sizes[0] - 1, -1, -1):
            low, high, height = bounds[t], bounds[t + 1], heights[t + 1]
            groups, after = firsts[letters_upto[t] : letters_upto[t + 1]] - low, rest[end[low:high]]
            rest[columns[t] : columns[t] + height] = np.maximum.reduceat(gain[low:high] + after, groups)
            other = np.where(chosen[low:high], -np.inf, best[begin[low:high]] + gain[low:high] + after)
            np.maximum(second[:height], np.maximum.reduceat(other, groups), out=second[:height])

        edges = np.flatnonzero(chosen)
        column = np.searchsorted(columns, begin[edges], "right") - 1
        row = order[begin[edges] - columns[column]]
        sorting = np.lexsort((column, row))
        edges, row = edges[sorting], row[sorting]
        ids, counts = self._ids(piece[edges], letters[begin[edges]])
        score, loss = np.empty(len(parts)), np.empty(len(parts))
        score[order], loss[order] = best[last], np.maximum(best[last] - second, 0.0)
        return Segmented(ids, np.bincount(np.repeat(row, counts), minlength=len(parts)), score, loss)

    def _ids(self, piece: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids, with byte pieces for letters without a piece, and how many ids each piece has."""
        odd, counts = piece < 0, np.ones(len(piece), np.int64)
        if odd.any():
            counts[odd] = utf8_sizes(letter[odd])
            code = "".join(map(chr, letter[odd].tolist())).encode()
            piece, odd = np.repeat(piece, counts), np.repeat(odd, counts)
            piece[odd] = np.frombuffer(code, np.uint8).astype(np.int64) + self.pieces.first_byte
        return piece.astype(np.int32), counts
