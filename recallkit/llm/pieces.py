"""Unigram segmentation over the vocabulary of a SentencePiece model.

A text's white space becomes ``▁`` and one is put before it, as SentencePiece does. Any way
to cut the text into pieces of the vocabulary is a segmentation; its score is the sum of its
pieces' log probabilities. Characters outside the vocabulary are written as byte pieces.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from sentencepiece import SentencePieceProcessor

SPACE = "▁"


@dataclass(frozen=True)
class Pieces:
    """A vocabulary: each piece's id and log probability, the byte pieces, and how texts may be cut."""

    known: dict[str, tuple[int, float]]
    texts: tuple[str, ...]
    first_byte: int
    byte_score: float
    longest: int
    parts: re.Pattern

    def cut(self, text: str) -> list[str]:
        """Parts of a text that no piece reaches across, so that each is segmented on its own."""
        return self.parts.findall(SPACE + text.replace(" ", SPACE)) if text else []


def load_pieces(model: bytes) -> Pieces:
    """Read a SentencePiece model with byte pieces.

    A merge (BPE) model scores pieces by rank. Ranks become log probabilities by Zipf's law,
    as pieces are learned in falling order of frequency. Unigram scores are used as they are.
    """
    model = SentencePieceProcessor(model_proto=model)
    ids = range(model.get_piece_size())
    normal = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = [model.get_score(i) for i in normal]
    if all(s.is_integer() for s in scores):
        total = sum(1 / (rank + 2.7) for rank in range(1, len(normal) + 1))
        scores = [-math.log((rank + 2.7) * total) for rank in range(1, len(normal) + 1)]
    known = {model.id_to_piece(i): (i, s) for i, s in zip(normal, scores, strict=True)}

    # No piece joins what comes after white space to what came before. Most vocabularies do not
    # join letters to ASCII signs and digits either; characters that some piece does join to them count as signs.
    signs = {chr(c) for c in range(128) if not chr(c).isalpha()}
    bodies = [p.lstrip(SPACE) for p in known]
    signs |= {c for p in bodies if signs & set(p) for c in p}
    mixed = any(set(p) & signs and set(p) - signs for p in bodies) or any(SPACE in p for p in bodies)
    kind = "".join(re.escape(c) for c in sorted(signs))
    parts = rf"{SPACE}*[^{SPACE}]+|{SPACE}+" if mixed else rf"{SPACE}*[^{kind}{SPACE}]+|{SPACE}*[{kind}]+|{SPACE}+"
    if any(SPACE in p for p in bodies):
        parts = r"(?s:.+)"
    texts = tuple("" if model.is_control(i) else model.id_to_piece(i) for i in ids)
    return Pieces(known, texts, model.piece_to_id("<0x00>"), min(scores) - 10, max(map(len, known)), re.compile(parts))
