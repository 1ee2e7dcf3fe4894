"""Test token alignment against a reference that encodes whole texts and intersects their token offsets."""

import hashlib
import itertools
import json
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, inline
from tokenizers import Tokenizer

from pricelever.llm import alignment, encoders, queries
from pricelever.llm.pieces import DEFAULT_MODEL
from tests.llm.corpora import make_documents_df, edge_case_rows, random_text

TOKENIZER_DEFINITIONS = [
    encoders.read_tokenizer(name) for name in (queries.BYTE_LEVEL_MODEL, DEFAULT_MODEL)
]
LEXICON = encoders.CachedEncoders(TOKENIZER_DEFINITIONS)
A = Tokenizer.from_buffer(TOKENIZER_DEFINITIONS[0])
B = sentencepiece.SentencePieceProcessor(model_proto=TOKENIZER_DEFINITIONS[1])
A.encode_special_tokens = True
FRAGMENTS = [
    *" \n\r\t\x0b\x1c\x85\xa0᠎\u2003\u2028\u3000a7.é中😀\0",
    " ",
    "  ",
    "'s",
    "the",
    "<s>",
    "<|endoftext|>",
]


def get_token_groups(text):
    """Return the token IDs from tokenizers A and B for each aligned group."""
    if not text or "▁" in text:
        return []
    a = A.encode(f" {text}", add_special_tokens=False)
    b = B.encode(text)
    ends_a = list(itertools.accumulate(map(len, a.tokens)))
    sizes_b = [
        1 if B.is_byte(i) else len(B.id_to_piece(i).replace("▁", " ").encode())
        for i in b
    ]
    ends_b = list(itertools.accumulate(sizes_b))
    shared_boundaries = set(ends_a) & set(ends_b)

    def split_at_boundaries(ids, ends):
        stops = [
            position for position, end in enumerate(ends, 1) if end in shared_boundaries
        ]
        return [ids[start:stop] for start, stop in itertools.pairwise([0, *stops])]

    return list(
        zip(
            split_at_boundaries(a.ids, ends_a),
            split_at_boundaries(b, ends_b),
            strict=True,
        )
    )


def brute_force(rows):
    groups_by_doc = [get_token_groups(text) for _, text in rows]
    links_by_doc = [
        Counter(pair for group in groups for pair in itertools.product(*group))
        for groups in groups_by_doc
    ]
    doc_counts = Counter(itertools.chain(*links_by_doc))
    max_counts = defaultdict(int)
    for (a, _), count in doc_counts.items():
        max_counts[a] = max(max_counts[a], count)
    return Counter(
        (
            doc_id,
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            doc_links.total(),
            sum(
                n
                for pair, n in doc_links.items()
                if doc_counts[pair] == max_counts[pair[0]]
            ),
            sum(n * doc_counts[pair] for pair, n in doc_links.items()),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
        )
        for (doc_id, _), groups, doc_links in zip(
            rows, groups_by_doc, links_by_doc, strict=True
        )
    )


def build_alignment_report(docs_df, **options):
    summary = alignment.summarize(alignment.align(col("text"), *TOKENIZER_DEFINITIONS))
    support_df = alignment.with_link_support(
        docs_df.select("*", inline(array(summary))), **options
    )
    return support_df.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"
    )


@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "▁"]), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
@settings(deadline=None, max_examples=500)
def test_per_word_encoding_matches_whole_text_encoding(texts):
    a, b = LEXICON.tokenize(pa.array(texts))
    for tokenizer_index, tokens in enumerate((a, b)):
        actual = [ids.tolist() for ids in np.split(tokens.ids, tokens.offsets[1:-1])]
        assert actual == [
            [i for group in get_token_groups(text) for i in group[tokenizer_index]]
            for text in texts
        ]


@given(st.sets(st.integers(1, 79)), st.sets(st.integers(1, 79)))
@settings(deadline=None, max_examples=300)
def test_finds_all_shared_boundaries(ends_a, ends_b):
    boundaries = [np.array(sorted(ends | {0, 30, 80})) for ends in (ends_a, ends_b)]
    a, b = (
        encoders.TokenBatch(None, np.searchsorted(ends, [0, 0, 30, 80]), ends)
        for ends in boundaries
    )
    for ends, shared_indices in zip(
        boundaries, alignment.find_shared_boundaries(a, b), strict=True
    ):
        assert ends[shared_indices].tolist() == sorted(ends_a & ends_b | {0, 30, 80})


@pytest.mark.parametrize("max_broadcast", [0, 40, 10**6])
def test_edge_cases_and_duplicate_rows_match_brute_force(spark, max_broadcast):
    rng = random.Random(31)
    rows = [
        (i, "".join(rng.choices(FRAGMENTS, k=30))) for i in range(40)
    ] + edge_case_rows()
    rows += [
        (50, random_text(rng, 50, "bb")),
        (None, random_text(rng, 50, "cc")),
        (None, "<0x41> </s>"),
        *rows[:3],
    ]
    actual = build_alignment_report(
        make_documents_df(spark, rows), max_broadcast=max_broadcast
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force(rows)


def test_chunked_alignment_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(alignment, "STRETCH_BYTES", 20)
    monkeypatch.setattr(alignment, "TOKENS_AT_ONCE", 16)
    rng = random.Random(36)
    rows = [
        (i, "".join(rng.choices(FRAGMENTS, k=rng.choice([0, 2, 150]))))
        for i in range(60)
    ]
    rows += [
        (60, f"{random_text(rng, 30)} ▁ {random_text(rng, 30)}"),
        (61, "z" * 21 + " "),
        (62, None),
    ]
    assert Counter(
        map(tuple, build_alignment_report(make_documents_df(spark, rows)).collect())
    ) == brute_force(rows)


def test_groups_cover_the_text(spark):
    text = "Unbelievably naïve 中文 😀"
    actual = (
        make_documents_df(spark, [(1, text)])
        .select(alignment.align(col("text"), *TOKENIZER_DEFINITIONS))
        .first()[0]
    )
    assert (
        sum(actual.n_bytes) == len(text.encode()) + 1 and B.decode(actual.b_ids) == text
    )
    assert list(zip(actual.a_sizes, actual.b_sizes, strict=True)) == [
        (len(a), len(b)) for a, b in get_token_groups(text)
    ]


def test_counts_links_in_large_group_without_enumerating_them(spark):
    n = 300_000
    aligned = ([1, 2] * (n // 2), [3] * n, [n], [n], [n])
    df = spark.createDataFrame(
        [(aligned,)], f"aligned STRUCT<{alignment.ALIGNMENT_TYPE}>"
    )
    actual = df.select(alignment.summarize(col("aligned"))).first()[0]
    assert (actual.n_links, actual.pair_links) == (n * n, [n * n // 2] * 2)


def test_tokenizer_with_cross_word_merges_encodes_whole_texts(monkeypatch):
    monkeypatch.setattr(encoders, "REMEMBERED_TOKENS", 0)
    definition = json.loads(TOKENIZER_DEFINITIONS[0])
    definition["pre_tokenizer"]["use_regex"] = False
    definition["added_tokens"] = []
    definition["model"] |= {"vocab": {"a": 0, "Ġ": 1, "aĠ": 2}, "merges": ["a Ġ"]}
    cached_encoders = encoders.CachedEncoders([json.dumps(definition).encode()])
    for _ in range(2):
        [tokens] = cached_encoders.tokenize(pa.array(["a a", "b"]))
        assert (tokens.ids.tolist(), tokens.offsets.tolist()) == ([1, 2, 0], [0, 3, 3])


def test_cache_eviction_does_not_change_tokens(monkeypatch):
    monkeypatch.setattr(encoders, "REMEMBERED_TOKENS", 500)
    rng = random.Random(35)
    for text in (random_text(rng, 60, "bb") for _ in range(20)):
        a, b = LEXICON.tokenize(pa.array([text]))
        assert (a.ids.tolist(), b.ids.tolist()) == (
            A.encode(f" {text}").ids,
            B.encode(text),
        )
        assert len(LEXICON.numbers) < 300


def test_aligns_empty_and_full_tables(spark, small_dir):
    assert build_alignment_report(make_documents_df(spark, [])).isEmpty()
    rows = (
        queries.read(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (*row[:-1], row[-1] and hashlib.sha256(row[-1].encode()).hexdigest())
        for row in brute_force(rows)
    ]
    assert sorted(
        map(tuple, queries.token_alignment(spark, small_dir).collect())
    ) == sorted(expected)


def test_spans_cover_each_text_and_match_token_byte_offsets(spark):
    rng = random.Random(34)
    rows = (
        [(i, "".join(rng.choices(FRAGMENTS, k=30))) for i in range(40)]
        + edge_case_rows()
        + [(41, "a▁b")]
    )
    spans = alignment.spans(alignment.align(col("text"), *TOKENIZER_DEFINITIONS))
    for text, actual in make_documents_df(spark, rows).select("text", spans).collect():
        groups = get_token_groups(text)
        ends = [
            end - 1
            for end in itertools.accumulate(
                sum(len(A.id_to_token(i)) for i in a) for a, _ in groups
            )
        ]
        expected = [
            (*offsets, *group)
            for offsets, group in zip(
                itertools.pairwise([0, *ends]), groups, strict=True
            )
        ]
        assert list(map(tuple, actual)) == expected
        assert not groups or actual[-1].end == len(text.encode())
    assert make_documents_df(spark, [(1, None)]).select(spans).first()[0] == []
