"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are stored transposed,
so each slot is a bitmask of languages and ANDing an n-gram's slots gives all languages that contain it. The
prediction is the language with the most hits after correcting for false positives. Eight languages of similar size
share one *plane* of byte masks, so small languages use little memory compared with large ones.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, make_valid_utf8, struct, when

from pricelever.llm.arrays import (
    GOLDEN_RATIO_64,
    blocks,
    mix64,
    sizes_to_offsets,
    owners,
    to_struct_array,
    preaggregate_counts,
)
from pricelever.llm.frames import blockwise_udf, broadcast_if_small, map_batches
from pricelever.llm.words import normalize
from pricelever.workspace import materialize

UNDETERMINED_LANGUAGE = "und"
NGRAM_ORDERS = (3, 4)
# An n-gram's slot indices are the low bits of its hash after each of these shifts.
PROBE_SHIFTS = (0, 32)
# Target number of slots per n-gram of a plane's largest language, subject to the model size limit.
SLOTS_PER_GRAM = 64
MIN_SLOT_BITS = 10
MAX_MODEL_BYTES = 48 * 2**20
# Given n documents or occurrences, a rate's lower confidence bound is rate * (1 - CONFIDENCE_MARGIN / sqrt(n))^2.
CONFIDENCE_MARGIN = 1.5
# Penalty for each factor of ten less training text, as a share of the text's n-grams plus a fixed n-gram count.
HANDICAP_SHARE, HANDICAP_GRAMS = 0.02, 3
# Sentinel hash used to count documents. No n-gram has this hash.
_DOCUMENT_COUNT_KEY = 0


@dataclass(frozen=True)
class LanguageFilters:
    """A fitted model. Language `i` uses bit `i % 8` of `planes[i // 8]` and was trained on `totals[i]` n-grams."""

    languages: list[str]
    totals: np.ndarray
    planes: list[np.ndarray]
    false_positive_rates: np.ndarray


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes and their source row indices for each order. N-grams consist of letters and word breaks."""
    code_points, offsets = normalize(texts, np.strings.isalpha)
    row_idx = owners(offsets)
    rolling_hash = code_points.astype(np.uint64)
    for order in range(2, max(NGRAM_ORDERS) + 1):
        rolling_hash = rolling_hash[:-1] * GOLDEN_RATIO_64 + code_points[order - 1 :]
        if order in NGRAM_ORDERS:
            is_same_row = row_idx[: len(rolling_hash)] == row_idx[order - 1 :]
            yield mix64(rolling_hash[is_same_row]), row_idx[order - 1 :][is_same_row]


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_block_counts() -> Iterator[pa.Table]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = (
                    batch["text"]
                    .filter(pc.equal(batch["lang"], language))
                    .cast(pa.string())
                )
                yield pa.table(
                    {
                        "lang": pa.repeat(language, 1),
                        "gram": [_DOCUMENT_COUNT_KEY],
                        "n": [len(texts)],
                    }
                )
                for block in blocks(texts):
                    for hashes, _ in _hash_ngrams(texts[block]):
                        ngrams, counts = np.unique(
                            hashes.view(np.int64), return_counts=True
                        )
                        yield pa.table(
                            {
                                "lang": pa.repeat(language, len(ngrams)),
                                "gram": ngrams,
                                "n": counts,
                            }
                        )

    return preaggregate_counts(iter_block_counts(), ["lang", "gram"])


def _compute_language_stats(counts_df: DataFrame, min_coverage: float) -> DataFrame:
    """Compute each language's n-gram `total`, `documents` count and count cutoff (`floor`) for `min_coverage`."""
    # A language with N n-grams has fewer than sqrt(2 N) distinct counts, so the window partitions stay small.
    histogram_df = counts_df.groupBy("lang", "n").agg(
        expr(f"sum(n) FILTER (WHERE gram != {_DOCUMENT_COUNT_KEY}) AS mass"),
        expr(f"sum(n) FILTER (WHERE gram = {_DOCUMENT_COUNT_KEY}) AS documents"),
    )
    lang_window = Window.partitionBy("lang")
    coverage = F.sum("mass").over(lang_window.orderBy(desc("n"))) / F.sum("mass").over(
        lang_window
    )
    by_lang = histogram_df.withColumn(
        "floor", when(coverage >= min_coverage, col("n"))
    ).groupBy("lang")
    agg_exprs = [
        F.sum("mass").alias("total"),
        F.max("documents").alias("documents"),
        F.max("floor").alias("floor"),
    ]
    return by_lang.agg(*agg_exprs).filter("total > 0")


def _select_language_ngrams(
    counts_df: DataFrame, stats_df: DataFrame, min_ratio: float
) -> DataFrame:
    """Select the n-grams to insert into each language's filter."""
    rate_lower_bound = expr(
        f"n / total * pow(greatest(1 - {CONFIDENCE_MARGIN} / sqrt(least(n, documents)), 0), 2)"
    )
    return (
        counts_df.filter(f"gram != {_DOCUMENT_COUNT_KEY}")
        .join(stats_df, "lang")
        .filter("n >= floor")
        .withColumn(
            "top_rate", F.max(rate_lower_bound).over(Window.partitionBy("gram"))
        )
        .filter(col("n") / col("total") >= min_ratio * col("top_rate"))
        .select("lang", "gram", "total")
    )


def _compute_plane_sizes(ngram_counts: np.ndarray, max_bytes: int) -> np.ndarray:
    """Compute the number of slots per plane from per-language n-gram counts in descending order.

    The largest planes are halved until the total fits in `max_bytes`.
    """
    bits = np.maximum(
        np.ceil(np.log2(SLOTS_PER_GRAM * ngram_counts[::8])), MIN_SLOT_BITS
    ).astype(np.int64)
    while (2**bits).sum() > max_bytes:
        bits = np.minimum(bits, bits.max() - 1)
    return 2**bits


def _build_filter_words(ngrams_df: DataFrame, layout_df: DataFrame) -> DataFrame:
    """Build the non-zero 64-bit words (eight slots each) of the concatenated planes."""
    slot_exprs = ", ".join(
        f"start + (shiftrightunsigned(gram, {shift}) & (slots - 1))"
        for shift in PROBE_SHIFTS
    )
    slots_df = ngrams_df.join(layout_df, "lang").selectExpr(
        "bit", f"explode(array({slot_exprs})) AS slot"
    )
    bits = expr("bit_or(shiftleft(1L, int(slot % 8 * 8 + bit))) AS bits")
    return slots_df.groupBy(expr("slot DIV 8 AS word")).agg(bits)


def fit(
    docs: DataFrame,
    max_bytes: int = MAX_MODEL_BYTES,
    min_ratio: float = 0.2,
    min_coverage: float = 0.99,
) -> LanguageFilters:
    """Fit Bloom filters on all rows with a non-null `text` and `lang`. Rows are not deduplicated.

    Each language's candidates are its most frequent n-grams, up to a cumulative share of `min_coverage`. A candidate
    is kept if its rate is at least `min_ratio` times its lower confidence bound in every other language. Without this
    check, quotations and mislabelled documents would eventually add every n-gram to every filter. A label with only
    one or two documents has a lower bound of zero, so it never excludes n-grams from other languages.

    The model never exceeds `max_bytes`. Filters that are shrunk to fit keep all their n-grams but have a higher false
    positive rate. Raises `ValueError` if `max_bytes` does not allow at least 128 bytes per language.
    """
    labelled_df = docs.selectExpr(
        "string(lang) AS lang", "make_valid_utf8(text) AS text"
    ).dropna()
    partial_counts_df = map_batches(
        labelled_df, _count_ngrams, "lang STRING, gram BIGINT, n BIGINT"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    stats_df = materialize(_compute_language_stats(counts_df, min_coverage))
    if not (n_labels := stats_df.count()):
        return LanguageFilters([], np.zeros(0), [], np.zeros(0))
    if -(-n_labels // 8) << MIN_SLOT_BITS > max_bytes:
        raise ValueError(
            f"{max_bytes} bytes cannot hold filters for the {n_labels} values of the column lang."
        )

    ngrams_df = materialize(
        _select_language_ngrams(
            counts_df, broadcast_if_small(stats_df, n_labels), min_ratio
        )
    )
    langs = ngrams_df.groupBy("lang", "total").count().toArrow()
    langs = langs.sort_by([("count", "descending"), ("lang", "ascending")])
    sizes, (plane, bit) = _compute_plane_sizes(
        langs["count"].to_numpy(), max_bytes
    ), np.divmod(np.arange(len(langs)), 8)
    layout = pa.table(
        {
            "lang": langs["lang"],
            "start": sizes_to_offsets(sizes)[plane],
            "slots": sizes[plane],
            "bit": bit,
        }
    )
    words = _build_filter_words(
        ngrams_df,
        broadcast_if_small(docs.sparkSession.createDataFrame(layout), n_labels),
    ).toArrow()
    masks = np.zeros(sizes.sum() // 8, "<i8")
    masks[words["word"].to_numpy()] = words["bits"].to_numpy()

    planes = np.split(masks.view(np.uint8), sizes_to_offsets(sizes)[1:-1])
    set_bit_counts = np.array(
        [np.count_nonzero(planes[i // 8] & (1 << i % 8)) for i in range(len(langs))]
    )
    fp_rates = (set_bit_counts / sizes[plane]) ** len(PROBE_SHIFTS)
    return LanguageFilters(
        langs["lang"].to_pylist(), langs["total"].to_numpy(), planes, fp_rates
    )


def _count_filter_hits(
    texts: pa.Array, planes: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's Bloom filter hit count per language and its total n-gram count."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    hits = np.zeros((len(texts), len(planes), 8), np.int64)
    ngram_counts = np.zeros(len(texts), np.int64)
    for hashes, row_idx in _hash_ngrams(texts):
        probes, bin_offsets = [
            (hashes >> shift).view(np.int64) for shift in PROBE_SHIFTS
        ], row_idx * 256
        ngram_counts += np.diff(np.searchsorted(row_idx, np.arange(len(texts) + 1)))
        for plane_idx, plane in enumerate(planes):
            lang_masks = np.bitwise_and.reduce(
                [plane.take(probe & (len(plane) - 1)) for probe in probes]
            )
            histogram = np.bincount(
                bin_offsets + lang_masks, minlength=256 * len(texts)
            )
            hits[:, plane_idx] += histogram.reshape(-1, 256) @ byte_to_bits
    return hits.reshape(len(texts), -1), ngram_counts


def identify_language(text: Column, model: LanguageFilters) -> Column:
    """Predict the whole text's language as a struct of `lang_pred` and `score`, the share of n-grams in that language.

    Ties go to the language with the most training text, and languages with far less incur a small penalty. Returns
    `und` with score 0 if the text is null or has no letters, or if the model has no languages.
    """
    if not model.languages:
        return struct(
            lit(UNDETERMINED_LANGUAGE).alias("lang_pred"), lit(0.0).alias("score")
        )
    broadcast_planes = SparkSession.active().sparkContext.broadcast(model.planes)
    by_size = np.argsort(-model.totals, kind="stable")
    labels = [*(model.languages[i] for i in by_size), UNDETERMINED_LANGUAGE]
    fp_rates = model.false_positive_rates[by_size]
    penalty = np.floor(np.log10(model.totals.max() / model.totals[by_size]))

    def predict(texts: pa.Array) -> pa.Array:
        hits, ngram_counts = _count_filter_hits(texts, broadcast_planes.value)
        hit_rates = hits[:, by_size] / np.maximum(ngram_counts, 1)[:, None]
        scores = np.clip(
            (hit_rates - fp_rates) / np.maximum(1 - fp_rates, np.finfo(float).eps), 0, 1
        )
        best = (
            (scores - HANDICAP_SHARE * penalty) * ngram_counts[:, None]
            - HANDICAP_GRAMS * penalty
        ).argmax(axis=1)
        predictions = pa.array(labels).take(
            np.where(ngram_counts > 0, best, len(fp_rates))
        )
        return to_struct_array(
            lang_pred=predictions, score=scores[np.arange(len(texts)), best]
        )

    return blockwise_udf(
        predict, make_valid_utf8(text), "lang_pred STRING, score DOUBLE"
    )
