"""Read a public SentencePiece vocabulary file."""

from __future__ import annotations

import os
from dataclasses import dataclass

SPACE = "▁"  # how a vocabulary writes a space


@dataclass(frozen=True)
class Vocabulary:
    """Ordinary pieces with their ids and scores, and the ids of the 256 bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: tuple[int, ...]
    unknown_id: int


def default_model_file() -> str:
    """The piece vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Read a vocabulary on the driver; tasks get it with their function, so
    executors need no copy of the file."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=model_file or default_model_file())
    ids, scores, byte_ids = {}, {}, {}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            ids[piece], scores[piece] = i, model.get_score(i)
    return Vocabulary(ids, scores, tuple(byte_ids[b] for b in sorted(byte_ids)), model.unk_id())
