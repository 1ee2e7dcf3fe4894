"""Score texts by their likelihood under language models trained on the corpus."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, monotonically_increasing_id

from pricelever.llm import context_tree
from pricelever.llm.arrays import (
    to_binary_array,
    sliding_uint64,
    flatten_bytes,
    group_sums,
    sizes_to_offsets,
)
from pricelever.llm.frames import text_or_empty
from pricelever.llm.lookups import (
    KeyExtractor,
    count_keys,
    sum_frequent_keys,
    sum_rare_keys,
)
from pricelever.workspace import materialize

SPACE, END = ord(" "), ord("\n")
# A byte and its context must fit in a signed 64-bit integer.
MAX_DEPTH = 6


def _build_token_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of the normalised texts. Each word ends with a space and each text with `END`."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(pc.ascii_lower(texts), " ", " ")
    )
    in_word = (data != SPACE) & ((data < ord("\t")) | (data > ord("\r")))
    stream = np.where(in_word, data, SPACE)
    stream[offsets[1:] - 1] = END
    keep_mask = stream != SPACE
    keep_mask[1:] |= in_word[:-1]
    return stream[keep_mask], sizes_to_offsets(group_sums(keep_mask, offsets))


def _extract_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    stream, offsets = _build_token_stream(texts)
    token_offsets = np.append(
        0, np.flatnonzero((stream == SPACE) | (stream == END)) + 1
    )
    return to_binary_array(stream, token_offsets), np.searchsorted(
        token_offsets, offsets
    )


def _extract_byte_ngrams(texts: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    """Pack each byte and its `depth` preceding bytes into an integer, left-padding each text with `END`."""
    stream, offsets = _build_token_stream(texts)
    ngrams = sliding_uint64(np.concatenate([np.zeros(7, np.uint8), stream])).view(
        np.int64
    )
    ngrams &= 256 ** (depth + 1) - 1
    for prefix_len in range(1, depth + 1):
        prefix_ends = offsets[:-1][np.diff(offsets) >= prefix_len] + prefix_len - 1
        ngrams[prefix_ends] = ngrams[prefix_ends] % 256**prefix_len + int.from_bytes(
            bytes([END] * (depth + 1 - prefix_len) + [0] * prefix_len)
        )
    return pa.array(ngrams), offsets


def score_texts(
    docs: DataFrame, learn_from: Column, depth: int = 5, max_broadcast_keys: int = 2**19
) -> DataFrame:
    """Score each full text under two language models trained on all rows where `learn_from` is true.

    ASCII letters are lower-cased. Texts are tokenised on ASCII whitespace, plus one end-of-text token. Output columns:

    - `score`: the log10 probability under context-tree weighting with up to `depth` bytes of context, and
      `bits_per_byte`, the same value expressed as a code length;
    - `base_score`: the log10 probability under a baseline unigram model with add-half smoothing;
    - `n_tokens`, `n_known` (tokens seen in training) and `train_tokens` (total tokens in the training data).

    Each input row produces one output row. Rows with a null or duplicate `doc_id` are kept, and also count in training.
    Null text is treated as empty. Without training data, every byte costs 8 bits. Other columns are ignored.
    `max_broadcast_keys` limits the number of keys broadcast per model; the remaining keys are joined.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from 0 to {MAX_DEPTH}.")
    texts = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        coalesce(learn_from, lit(False)).alias("counted"),
    )
    token_extractor = KeyExtractor(_extract_tokens, "BINARY", 2**23)
    ngram_extractor = KeyExtractor(
        partial(_extract_byte_ngrams, depth=depth), "BIGINT", 2**18
    )

    # A token's value is its log10 probability relative to an unseen token.
    vocabulary = materialize(
        count_keys(texts.filter("counted"), token_extractor)
    ).selectExpr("*", "log10(2 * n + 1) AS value")
    train_tokens, vocab_size = vocabulary.selectExpr(
        "coalesce(sum(n), 0)", "count(*)"
    ).first()
    unseen_log_prob = -math.log10(2 * train_tokens + vocab_size + 1)
    ngram_model = materialize(
        context_tree.add_log_probabilities(count_keys(texts, ngram_extractor), depth)
    )

    partial_sums = materialize(
        texts.select(
            "doc_id",
            sum_frequent_keys(
                col("text"), token_extractor, vocabulary, max_broadcast_keys
            ).alias("tokens"),
            sum_frequent_keys(
                col("text"), ngram_extractor, ngram_model, max_broadcast_keys
            ).alias("grams"),
        ).withColumn("row", monotonically_increasing_id())
    )
    return (
        partial_sums.selectExpr(
            "row",
            "doc_id",
            "tokens.size AS n_tokens",
            "tokens.size - size(tokens.rare) AS n_frequent",
            "tokens.total AS frequent_tokens_total",
            "grams.size AS n_bytes",
            "grams.total AS frequent_grams_total",
        )
        .join(sum_rare_keys(partial_sums, "tokens", vocabulary), "row", "left")
        .join(sum_rare_keys(partial_sums, "grams", ngram_model), "row", "left")
        .withColumn("score", expr("frequent_grams_total + coalesce(grams_total, 0)"))
        .selectExpr(
            "doc_id",
            "n_tokens",
            "n_frequent + coalesce(tokens_found, 0) AS n_known",
            f"{train_tokens}L AS train_tokens",
            f"frequent_tokens_total + coalesce(tokens_total, 0) + n_tokens * {unseen_log_prob!r}D AS base_score",
            "score",
            "-score * log2(10) / n_bytes AS bits_per_byte",
        )
    )
