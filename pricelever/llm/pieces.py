"""Load a SentencePiece vocabulary as plain arrays that can be broadcast, so executors do not need the model file."""

import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
NO_PIECE = -1


class Vocabulary(NamedTuple):
    """Piece attributes indexed by id, plus a byte-level trie in which state 0 is both the root and "no match"."""

    surfaces: pa.Array
    lengths: np.ndarray
    log_weights: np.ndarray
    is_character: np.ndarray
    byte_pieces: np.ndarray
    transitions: np.ndarray
    piece_of_state: np.ndarray
    # Whether two bytes are adjacent in any piece, indexed by 256 * first + second.
    joinable: np.ndarray


def _scores_to_log_weights(scores: np.ndarray, is_normal: np.ndarray) -> np.ndarray:
    """Convert piece scores to log weights.

    Unigram scores are already log probabilities. BPE models only have a merge order, so their weights are estimated
    with Zipf's law.
    """
    if np.array_equal(scores, np.round(scores)):
        inverse_rank = 1 / np.maximum(np.cumsum(is_normal), 1)
        scores = np.log(inverse_rank / inverse_rank[is_normal].sum())
    return np.where(is_normal, scores, scores[is_normal].min())


def _build_trie(
    surfaces: dict[int, bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    prefixes = sorted(
        {
            surface[:size]
            for surface in surfaces.values()
            for size in range(len(surface) + 1)
        }
    )
    state_ids = {
        prefix: state_id for state_id, prefix in enumerate(sorted(prefixes, key=len))
    }
    transitions = np.zeros((len(state_ids), 256), np.min_scalar_type(len(state_ids)))
    joinable = np.zeros(256 * 256, bool)
    for prefix in prefixes[1:]:
        transitions[state_ids[prefix[:-1]], prefix[-1]] = state_ids[prefix]
        if len(prefix) > 1:
            joinable[int.from_bytes(prefix[-2:])] = True
    piece_of_state = np.full(len(state_ids), NO_PIECE, np.int32)
    piece_of_state[[state_ids[surface] for surface in surfaces.values()]] = list(
        surfaces
    )
    return transitions, piece_of_state, joinable


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a SentencePiece model, which must have byte fallback. Defaults to `DEFAULT_MODEL` in `$TOKENIZER_DIR`."""
    if model_file is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "Give the path of a SentencePiece model, or set TOKENIZER_DIR."
            )
        model_file = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    byte_pieces = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    if not all(map(model.is_byte, byte_pieces)):
        raise ValueError(
            f"{model_file} has no byte fallback, so it cannot encode every text."
        )

    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    texts = {
        i: model.id_to_piece(i).replace(SPACE_MARK, " ")
        for i in ids
        if not any(check(i) for check in special_checks)
    }
    normal_surfaces = {i: text.encode() for i, text in texts.items()}
    surfaces = normal_surfaces | {
        i: bytes([value]) for value, i in enumerate(byte_pieces)
    }
    return Vocabulary(
        pa.array([surfaces.get(i, b"") for i in ids]),
        np.array([len(surfaces.get(i, b"")) for i in ids], np.int32),
        _scores_to_log_weights(
            np.array([model.get_score(i) for i in ids]),
            np.array([i in texts for i in ids]),
        ),
        np.array([len(texts.get(i, "")) == 1 for i in ids]),
        np.array(byte_pieces, np.int32),
        *_build_trie(normal_surfaces),
    )
