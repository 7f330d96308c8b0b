"""Pieces of a public SentencePiece vocabulary, and probabilities for them."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

#: Stands for a space inside pieces.
SPACE = "▁"


def read_file(path: str) -> bytes:
    """A vocabulary file from the submitting machine; tasks get its bytes, not its path."""
    return Path(path).read_bytes()


@dataclass(frozen=True)
class Pieces:
    """``ids`` and ``ranks`` of ordinary pieces by text (rank 0 is the most frequent), the text
    of every id in UTF-8, and the ids of the 256 pieces that stand for single bytes."""

    ids: dict[str, int]
    ranks: dict[str, int]
    utf8: list[bytes]
    byte_ids: list[int]


@lru_cache(maxsize=2)
def pieces_of(model: bytes) -> Pieces:
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids, ranks, utf8, byte_ids = {}, {}, [], []
    for i in range(processor.get_piece_size()):
        piece = processor.id_to_piece(i)
        if processor.is_byte(i):
            byte_ids.append(i)
            utf8.append(bytes([int(piece[1:-1], 16)]))
        elif processor.is_control(i) or processor.is_unknown(i):
            utf8.append(b"")
        else:
            ids[piece] = i
            ranks[piece] = round(-processor.get_score(i))
            utf8.append(piece.replace(SPACE, " ").encode())
    return Pieces(ids, ranks, utf8, byte_ids)


@lru_cache(maxsize=2)
def log_probabilities(model: bytes, byte_share: float = 0.001) -> tuple[dict[str, float], float]:
    """Natural log probability of each ordinary piece, and that of each single byte.

    The vocabulary states frequency ranks only, so Zipf's law turns them into
    probabilities: the piece of rank r has weight 1 / (r + 2.7). All bytes together get
    ``byte_share``; everything adds up to 1.
    """
    ranks = pieces_of(model).ranks
    total = math.log(sum(1 / (r + 2.7) for r in ranks.values()) / (1 - byte_share))
    return {p: -math.log(r + 2.7) - total for p, r in ranks.items()}, math.log(byte_share / 256)
