"""Find benchmark passages in training documents by winnowing, using only built-in Spark functions.

Both sides keep the smallest k-gram hash of every sliding window (Schleimer, Wilkerson and Aiken, 2003). A shared
span as long as the guarantee threshold contains a full window, so both sides select the same k-gram in it. Each
fingerprint match is extended to the surrounding passage and verified against the actual words.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pricelever.llm.frames import (
    ascii_words,
    bind_once,
    broadcast_if_small,
    broadcast_or_salted_join,
    shingles,
    text_or_empty,
)
from pricelever.workspace import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PASSAGE_WORDS = 13
MIN_HIT_PERCENT = 5
NARROW_ROW_BYTES = 64
_POSITION_MASK = 2**31 - 1


def _tokenize_words() -> Column:
    return ascii_words(text_or_empty(), WORD_PATTERN)


def _document_key() -> Column:
    """Build a key that distinguishes documents even when ids are null or duplicated."""
    return concat_ws(
        ":", col("doc_id").cast("string"), F.hex(xxhash64(text_or_empty()))
    )


def _sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce every sliding window of `width` values, by repeatedly doubling the width covered."""

    def combine_shifted(step: int, array: Column) -> Column:
        count = greatest(F.size(array) - step, lit(0))
        return zip_with(
            F.slice(array, 1, count),
            F.slice(array, 1 + step, count),
            lambda a, b: combine(a, b),
        )

    covered = 1
    while step := min(covered, width - covered):
        values = bind_once(values, partial(combine_shifted, step))
        covered = covered + step
    return values


def winnow(words: Column, guarantee: int) -> Column:
    """Select k-grams (1-based `position`, `fingerprint` hash) so that any `guarantee` consecutive words contain one.

    The selection depends only on those words: it is the k-gram with the smallest hash, or the leftmost on a tie.
    """
    gram_size = guarantee // 2 + 1
    window_size = guarantee - gram_size + 1

    def select_fingerprints(grams: Column) -> Column:
        # Store the position in the low bits, so that the minimum hash also gives its index.
        ranks = transform(
            grams, lambda gram, index: gram.bitwiseAND(~_POSITION_MASK) + index
        )
        minima = array_distinct(_sliding_reduce(ranks, window_size, least))
        indices = transform(
            minima, lambda rank: rank.bitwiseAND(_POSITION_MASK).cast("int")
        )
        return transform(
            indices,
            lambda i: struct((i + 1).alias("position"), grams[i].alias("fingerprint")),
        )

    return bind_once(
        _sliding_reduce(
            transform(words, lambda word: xxhash64(word)), gram_size, xxhash64
        ),
        select_fingerprints,
    )


def _extract_passages(benchmark: DataFrame, passage_words: int) -> DataFrame:
    """Return the distinct (`item`, `passage`) pairs, with each passage's words joined by spaces."""
    item = col("item_id").cast("string").alias("item")
    return benchmark.select(
        item, explode(shingles(_tokenize_words(), passage_words)).alias("passage")
    ).distinct()


def _build_seeds(
    passages: DataFrame, passage_words: int
) -> tuple[DataFrame, list[int]]:
    """Return passage fingerprints with their offset (`lead`) and passage `length`, and the guarantee thresholds used.

    A short passage is looked up by its longest power-of-two prefix, so only a few thresholds are needed.
    """
    tokenized = passages.selectExpr("split(passage, ' ') AS words").selectExpr(
        "words",
        f"if(size(words) = {passage_words}, size(words), shiftleft(1, length(bin(size(words))) - 1)) AS guarantee",
    )
    guarantees = sorted(
        row.guarantee for row in tokenized.select("guarantee").distinct().collect()
    ) or [passage_words]
    seed = coalesce(
        *[
            when(tokenized.guarantee == size, get(winnow(tokenized.words, size), 0))
            for size in guarantees
        ]
    )
    seeds = tokenized.select(seed.alias("seed"), F.size("words").alias("length"))
    return (
        seeds.selectExpr(
            "seed.fingerprint", "seed.position - 1 AS lead", "length"
        ).distinct(),
        guarantees,
    )


def _find_candidate_spans(
    docs: DataFrame, seeds: DataFrame, guarantees: list[int]
) -> DataFrame:
    """Return each document's `n_words` and `suspects`, the candidate spans (`start`, `length`) for a passage match."""

    def fingerprint_document(words: Column) -> Column:
        fingerprints = concat(*[winnow(words, guarantee) for guarantee in guarantees])
        return F.array(struct(_document_key(), F.size(words), fingerprints))

    fingerprints = (
        docs.select(
            "doc_id",
            inline(bind_once(_tokenize_words(), fingerprint_document)).alias(
                "document", "n_words", "prints"
            ),
        )
        .selectExpr(
            "doc_id",
            "document",
            "n_words",
            "posexplode_outer(prints) AS (ordinal, print)",
        )
        .selectExpr("doc_id", "document", "n_words", "ordinal", "print.*")
    )
    return (
        broadcast_or_salted_join(
            fingerprints, seeds, "fingerprint", "document, ordinal", "left"
        )
        # Keep each document's first row even if unmatched, so that every document appears in the output.
        .filter("length IS NOT NULL OR coalesce(ordinal, 0) = 0")
        .groupBy("document", "doc_id", "n_words")
        .agg(
            expr(
                "collect_set(if(position > lead, struct(position - lead AS start, length), NULL)) AS suspects"
            )
        )
    )


def _extract_candidate_passages(
    docs: DataFrame, candidate_spans: DataFrame
) -> DataFrame:
    """Extract the words of every candidate span, as `document`, `start`, `length` and `passage`."""
    candidates = candidate_spans.filter("size(suspects) > 0").select(
        "document", "suspects"
    )
    num_spans = candidates.selectExpr("coalesce(sum(size(suspects)), 0)").first()[0]

    def extract_spans(words: Column) -> Column:
        def with_passage(span: Column) -> Column:
            span_words = transform(
                sequence(span["start"], span["start"] + span["length"] - 1),
                lambda n: words[n - 1],
            )
            return span.withField("passage", array_join(span_words, " "))

        valid_spans = F.filter(
            "suspects", lambda span: span["start"] + span["length"] - 1 <= F.size(words)
        )
        return transform(valid_spans, with_passage)

    texts = docs.select(_document_key().alias("document"), "text").join(
        broadcast_if_small(candidates, num_spans), "document"
    )
    return texts.select("document", inline(bind_once(_tokenize_words(), extract_spans)))


def _verify_candidates(candidates: DataFrame, passages: DataFrame) -> DataFrame:
    """Return `n_hit` and `items` for each document that contains a benchmark passage."""
    size_estimate = passages.selectExpr(
        f"coalesce(sum(1 + octet_length(passage) DIV {NARROW_ROW_BYTES}), 0)"
    ).first()[0]
    matches = broadcast_or_salted_join(
        candidates, passages, "passage", "document, start", size=size_estimate
    )
    hits = matches.groupBy("document").agg(
        expr("sort_array(collect_set(struct(start, start + length AS stop))) AS spans"),
        expr("sort_array(collect_set(item)) AS items"),
    )
    coverage_expr = """aggregate(spans, struct(0 AS n, 0 AS reach),
        (seen, span) -> struct(seen.n + greatest(span.stop - greatest(span.start, seen.reach), 0) AS n,
                               greatest(seen.reach, span.stop) AS reach)).n"""
    return hits.selectExpr("document", f"{coverage_expr} AS n_hit", "items")


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    passage_words: int = PASSAGE_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Measure how much of each document overlaps with the `benchmark` (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A passage is
    `passage_words` consecutive words of an item, or the whole item if shorter. The result has `doc_id`, `n_words`,
    `n_hit` (words covered by any passage match), `items` (matched item ids as sorted strings), `contaminated`
    (at least one word and at least `min_hit_percent` of the words match) and `document`, a key built from id and text.

    A null text has no words, on either side. Rows are deduplicated by id and text; a null `doc_id` is treated like
    any other id. An item with a null id produces hits but is not listed. Other columns are ignored. Empty `docs`
    gives no rows, and an empty benchmark gives no hits.
    """
    passages = materialize(_extract_passages(benchmark, passage_words))
    seeds, guarantees = _build_seeds(passages, passage_words)
    candidate_spans = materialize(
        _find_candidate_spans(docs, materialize(seeds), guarantees)
    )
    hits = _verify_candidates(
        _extract_candidate_passages(docs, candidate_spans), passages
    )
    return candidate_spans.join(hits, "document", "left").selectExpr(
        "doc_id",
        "bigint(n_words) AS n_words",
        "coalesce(n_hit, 0L) AS n_hit",
        "coalesce(items, array()) AS items",
        f"coalesce(100L * n_hit >= {min_hit_percent} * bigint(n_words), false) AS contaminated",
        "document",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    passage_words: int = PASSAGE_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the rows that `find_overlap` flags as contaminated. Keeps all columns and does not deduplicate."""
    overlap = find_overlap(docs, benchmark, passage_words, min_hit_percent)
    flagged = broadcast_if_small(
        materialize(overlap.filter("contaminated").select("document"))
    )
    return docs.join(flagged, _document_key() == flagged["document"], "left_anti")
