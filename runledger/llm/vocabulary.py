"""Reading the pieces of a public tokenizer's vocabulary."""

from __future__ import annotations

import os

import sentencepiece

WORD_START = "▁"  # marks pieces that begin a word
DEFAULT_FILE = "piece_bpe_32k.model"


def read_pieces(path: str | None = None) -> list[str]:
    """The text pieces of the vocabulary at ``path``, without control, byte and unknown pieces.

    By default the file ``DEFAULT_FILE`` in the folder that TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    return [model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
