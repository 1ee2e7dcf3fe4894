"""A common interface to byte-level BPE and SentencePiece tokenizers: token ids and the bytes each id represents.

Most tokenizers never merge a word with the following space. For these, texts are split into words, and a worker
calls the tokenizer only for words that are not in its cache.
"""

import itertools
import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from pricelever.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    group_sums,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
)
from pricelever.llm.pieces import SPACE_MARK

REMEMBERED_TOKENS = 3_000_000
WORDS_PER_CALL = 32
# The last byte of each character that a tokenizer may treat as whitespace; text is never split after one.
_IS_WHITESPACE_LAST_BYTE = np.isin(
    np.arange(256), [chr(c).encode()[-1] for c in range(0x3001) if chr(c).isspace()]
)
_WORD_BREAK = re.compile(
    b"(?s)[^%s] (?=.)" % bytes(np.flatnonzero(_IS_WHITESPACE_LAST_BYTE).tolist())
)


class TokenBatch(NamedTuple):
    """Token `ids` for a batch of texts, with per-text `offsets` and the byte offsets of token boundaries (`bounds`)."""

    ids: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray


class _TokenizerModel(NamedTuple):
    surfaces: pa.Array
    splits_at_spaces: bool
    encode: Callable[[list[str]], list[list[int]]]


def read_tokenizer(file: str) -> bytes:
    """Read a tokenizer definition from a `.json` or `.model` file. Relative paths resolve against `TOKENIZER_DIR`."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), file).read_bytes()


def _load_byte_level_model(definition: bytes) -> _TokenizerModel:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(definition)
    config = json.loads(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Printable Latin-1 bytes map to themselves, and the others to consecutive code points from U+0100.
    alphabet = sorted(tokenizers.pre_tokenizers.ByteLevel.alphabet())
    non_printable = [value for value in range(256) if chr(value) not in alphabet]
    vocab = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    byte_decoder = dict(enumerate(non_printable, 256))
    pre_tokenizer = config["pre_tokenizer"] or {}
    return _TokenizerModel(
        pa.array(
            [
                token.translate(byte_decoder).encode("latin-1", "replace")
                for token in vocab
            ]
        ),
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True),
        lambda words: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ],
    )


def _load_sentencepiece_model(definition: bytes) -> _TokenizerModel:
    model = sentencepiece.SentencePieceProcessor(model_proto=definition)
    pieces = [
        model.id_to_piece(i).replace(SPACE_MARK, " ")
        for i in range(model.get_piece_size())
    ]
    return _TokenizerModel(
        pa.array(
            [
                bytes.fromhex(piece[3:5]) if model.is_byte(i) else piece.encode()
                for i, piece in enumerate(pieces)
            ]
        ),
        not any(re.search("[^ ] ", piece) for piece in pieces),
        # Strip the leading space, since the model adds its own.
        lambda words: model.encode([word[1:] for word in words], num_threads=1),
    )


class Encoder:
    """A worker-local wrapper around one tokenizer."""

    def __init__(self, definition: bytes):
        self.model = (
            _load_byte_level_model
            if definition.lstrip().startswith(b"{")
            else _load_sentencepiece_model
        )(definition)
        self.lengths = pc.binary_length(self.model.surfaces).to_numpy()

    def _one_by_one(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = pa.array(
            self.model.encode(words.cast(pa.string()).to_pylist()), pa.list_(pa.int32())
        )
        decoded = pc.binary_join(
            to_list_array(self.model.surfaces.take(encoded.values), encoded.offsets),
            b"",
        )
        is_lossless = pc.equal(decoded, words).to_numpy(zero_copy_only=False)
        sizes = encoded.value_lengths().to_numpy()
        return encoded.values.to_numpy()[
            np.repeat(is_lossless, sizes)
        ], sizes_to_offsets(sizes * is_lossless)

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for space-prefixed words. A word that does not round-trip gets no ids."""
        if self.model.splits_at_spaces:
            data, bounds = flatten_bytes(words)
            is_boundary = np.arange(len(bounds))[::-1] % WORDS_PER_CALL == 0
            is_boundary |= np.append(
                True, _IS_WHITESPACE_LAST_BYTE.take(data.take(bounds[1:] - 1))
            )
            ids, _ = self._one_by_one(to_binary_array(data, bounds[is_boundary]))
            if (token_bounds := sizes_to_offsets(self.lengths.take(ids)))[-1] == len(
                data
            ):
                return ids, np.searchsorted(token_bounds, bounds)
        return self._one_by_one(words)


class CachedEncoders:
    """Multiple tokenizers, each with a cache of token ids for previously seen words."""

    def __init__(self, definitions: Sequence[bytes]):
        self.encoders = list(map(Encoder, definitions))
        self.numbers = {}
        self.spellings = [(np.empty(0, np.int32), np.zeros(1, np.int64))] * len(
            definitions
        )
        self.splits_at_spaces = all(
            encoder.model.splits_at_spaces for encoder in self.encoders
        )

    def stretches(self, text: bytes, size: int) -> Iterator[bytes]:
        """Yield chunks of `size` bytes or slightly more that tokenize like the full text, omitting separating spaces."""
        start = 0
        while self.splits_at_spaces and (
            match := _WORD_BREAK.search(text, start + size)
        ):
            yield text[start : match.start() + 1]
            start = match.end()
        yield text[start:]

    def _forget(self) -> None:
        """Evict the newest cache entries. The earliest words are kept, as they tend to be the most frequent."""
        word_limits = [
            np.searchsorted(starts, REMEMBERED_TOKENS // 2)
            for _, starts in self.spellings
        ]
        count = min(len(self.numbers) // 2, *word_limits)
        self.numbers = dict(itertools.islice(self.numbers.items(), count))
        self.spellings = [
            (ids[: starts[count]], starts[: count + 1])
            for ids, starts in self.spellings
        ]

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the `spellings` cache, encoding and adding any misses. Words must be distinct."""
        if (
            max(len(ids) + len(starts) for ids, starts in self.spellings)
            > REMEMBERED_TOKENS
        ):
            self._forget()
        keys = words.to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(
            map(self.numbers.get, keys.tolist(), itertools.repeat(-1)),
            np.int64,
            len(keys),
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.numbers) + np.arange(len(misses))
        new_encodings = [
            encoder.encode(words.take(misses)) for encoder in self.encoders
        ]
        self.spellings = [
            (np.append(ids, new_ids), np.append(starts, len(ids) + new_starts[1:]))
            for (ids, starts), (new_ids, new_starts) in zip(
                self.spellings, new_encodings, strict=True
            )
        ]
        self.numbers.update(
            zip(keys[misses].tolist(), cache_indices[misses].tolist(), strict=True)
        )
        return cache_indices

    def tokenize(self, texts: pa.Array) -> list[TokenBatch]:
        """Prefix texts with a space and run each tokenizer. Texts that are empty or do not round-trip get no tokens."""
        texts = texts.cast(pa.binary())
        data, offsets = flatten_bytes(
            pc.if_else(
                pc.equal(texts, b""), texts, pc.binary_replace_slice(texts, 0, 0, b" ")
            )
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.splits_at_spaces:
            is_boundary[1:-1] = (data[1:] == ord(" ")) & ~_IS_WHITESPACE_LAST_BYTE.take(
                data[:-1]
            )
            # A lone space cannot be passed to a model that adds its own leading space.
            is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        word_indices = words.indices.to_numpy().astype(np.int64)
        word_offsets = np.searchsorted(boundaries, offsets)

        cache_indices = self._look_up(words.dictionary)
        token_ranges = [
            (starts.take(cache_indices), starts.take(cache_indices + 1))
            for _, starts in self.spellings
        ]
        is_lossy = np.any([starts == ends for starts, ends in token_ranges], axis=0)
        is_valid = np.repeat(
            group_sums(is_lossy.take(word_indices), word_offsets) == 0,
            np.diff(word_offsets),
        )
        results = []
        for encoder, (cached_ids, _), (starts, ends) in zip(
            self.encoders, self.spellings, token_ranges, strict=True
        ):
            sizes = (ends - starts).take(word_indices) * is_valid
            ids = cached_ids.take(concat_ranges(starts.take(word_indices), sizes))
            results.append(
                TokenBatch(
                    ids,
                    sizes_to_offsets(sizes)[word_offsets],
                    sizes_to_offsets(encoder.lengths.take(ids)),
                )
            )
        return results
