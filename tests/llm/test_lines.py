"""Test fuzzy line deduplication against a brute-force comparison of all pairs."""

import itertools
import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from pricelever.llm import collisions, lines, queries
from pricelever.llm.edit_distance import are_similar
from pricelever.llm.line_matching import LineMatching
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    random_text,
    brute_force_components,
)


def is_similar(first, second, similarity):
    return are_similar(pa.array([first, second]), np.array([[0], [1]]), similarity)[0]


def bit_parallel_levenshtein(first, second):
    """Compute the edit distance over the full DP matrix, encoding each column as two bit vectors."""
    char_masks = Counter()
    for index, character in enumerate(first):
        char_masks[character] |= 1 << index
    full_mask = (1 << len(first)) - 1
    vert_pos, vert_neg = full_mask, 0
    for character in second:
        match_mask = char_masks[character]
        diagonal = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = ((vert_neg | ~(diagonal | vert_pos)) << 1) | 1
        horiz_neg = (vert_pos & diagonal) << 1
        vert_pos = (horiz_neg | ~(diagonal | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diagonal & full_mask
    return len(second) + vert_pos.bit_count() - vert_neg.bit_count()


def dp_levenshtein(first, second):
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(second, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def brute_force(rows, matching=LineMatching()):
    """Return the line numbers to remove from each document, based only on edit similarity."""
    occurrences = {}
    for doc_id, text in sorted(rows):
        for line_no, line in enumerate((text or "").split("\n")):
            if words := regex.findall(
                r"[\p{L}\p{N}][\p{L}\p{N}\p{Mn}\p{Mc}]*", line.lower()
            ):
                occurrences.setdefault(" ".join(words), []).append((doc_id, line_no))
    counts = {
        line: Counter(line[i : i + 3] for i in range(len(line) - 2))
        for line in occurrences
    }
    trigrams = {
        line: {f"{gram}{i}" for gram, n in counts[line].items() for i in range(n)}
        for line in occurrences
    }

    def is_match(a, b):
        max_length = max(len(a), len(b))
        max_edits = int((1 - matching.min_similarity) * max_length + 1e-9)
        # An edit changes the length by at most one and affects at most three trigrams, so these bounds never reject a match.
        return (
            abs(len(a) - len(b)) <= max_edits
            and len(trigrams[a] & trigrams[b]) >= max_length - 2 - 3 * max_edits
            and bit_parallel_levenshtein(a, b) <= max_edits
        )

    pairs = [
        (occurrences[a][0], occurrences[b][0])
        for a, b in itertools.combinations(occurrences, 2)
        if is_match(a, b)
    ]
    canonical = set(
        brute_force_components(
            [locations[0] for locations in occurrences.values()], pairs
        ).values()
    )
    duplicates = sorted(set(itertools.chain(*occurrences.values())) - canonical)
    return {
        doc_id: [
            line_no for line_doc_id, line_no in duplicates if line_doc_id == doc_id
        ]
        for doc_id, _ in rows
    }


def edit_random_words(rng, line):
    words = line.split()
    words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


@given(
    st.text("ab", max_size=70),
    st.text("abé", max_size=70),
    st.sampled_from([0.5, 0.75, 1.0]),
)
@settings(deadline=None, max_examples=300)
def test_edit_distance_matches_dp_reference(first, second, similarity):
    distance = dp_levenshtein(first, second)
    assert bit_parallel_levenshtein(first, second) == distance
    assert is_similar(first, second, similarity) == (
        distance <= (1 - similarity) * max(len(first), len(second))
    )


def mutate_characters(rng, text, n_edits):
    chars = list(text)
    for _ in range(n_edits):
        pos = rng.randrange(len(chars) + 1)
        chars[pos : pos + rng.randrange(2)] = rng.choices("ab中", k=rng.randrange(2))
    return "".join(chars)


@pytest.mark.parametrize("similarity", [0.1, 0.6, 0.8, 0.95])
def test_are_similar_handles_mixed_lengths_in_one_batch(similarity):
    rng, texts = random.Random(29), []
    for size in [*range(70), *range(70, 2000, 23)]:
        text = "".join(rng.choices("abc", k=size))
        shifted = text[size // 11 :] + "c" * (size // 11)
        texts += [
            text,
            mutate_characters(rng, text, rng.randrange(size // 2 + 1)),
            shifted,
        ]
    index_pairs = np.array(
        [(a, b) for a in range(len(texts)) for b in range(max(a - 3, 0), a)]
    )
    text_pairs = [(texts[a], texts[b]) for a, b in index_pairs]
    expected = [
        bit_parallel_levenshtein(*pair) <= (1 - similarity) * max(map(len, pair)) + 1e-9
        for pair in text_pairs
    ]
    assert (
        are_similar(pa.array(texts), index_pairs.T, similarity).tolist() == expected
        and len(set(expected)) == 2
    )


def test_long_lines_sharing_only_a_prefix_are_not_similar():
    rng = random.Random(26)
    prefix = random_text(rng, 6000)
    assert not is_similar(prefix + "x" * 120_000, prefix + "y" * 120_000, 0.8)


def test_dedup_matches_brute_force_across_group_sizes(spark, both_joins, monkeypatch):
    monkeypatch.setattr(collisions, "KEYS_AT_ONCE", 1000)
    rng = random.Random(16)
    boilerplate = random_text(rng, 60)
    edit_chain = list(
        itertools.accumulate(
            range(40),
            lambda line, _: edit_random_words(rng, line),
            initial=random_text(rng, 70),
        )
    )
    all_lines = [
        *edit_chain,
        *(edit_random_words(rng, boilerplate) for _ in range(200)),
        *(random_text(rng, 12) for _ in range(100)),
        "",
        "---",
    ] * 2
    all_lines += [
        boilerplate.upper().replace(" ", ", "),
        *(" ".join(rng.sample(boilerplate.split(), 60)) for _ in range(30)),
    ]
    rng.shuffle(all_lines)
    rows = [
        *enumerate("\n".join(chunk) for chunk in itertools.batched(all_lines, 5)),
        *edge_case_rows(),
    ]

    actual = lines.remove_duplicate_lines(
        make_documents_df(spark, rows), slice_rows=8
    ).collect()
    assert {row.doc_id: row.removed_lines for row in actual} == brute_force(rows)
    for row in actual:
        original_text = dict(rows)[row.doc_id]
        expected_text = original_text and "\n".join(
            line
            for i, line in enumerate(original_text.split("\n"))
            if i not in row.removed_lines
        )
        assert (row.text, row.node) == (expected_text, "extra")


def test_removes_most_long_lines_differing_by_one_word(spark):
    rng = random.Random(17)
    originals = [random_text(rng, 80) for _ in range(100)]
    rows = [
        (1, "\n".join(originals)),
        (2, "\n".join(edit_random_words(rng, line) for line in originals)),
    ]
    original_doc, edited_doc = (
        lines.remove_duplicate_lines(make_documents_df(spark, rows))
        .sort("doc_id")
        .collect()
    )
    assert not original_doc.removed_lines and len(edited_doc.removed_lines) >= 85


def test_removes_near_duplicates_across_line_lengths(spark):
    rng = random.Random(27)
    # Synthetic near-duplicates: misspelt lines, lines with up to 15% of the words replaced, and truncated lines.
    pairs = [("colour", "color"), ("recieve the pakage", "receive the package")]
    for n_words, n_edits in [(7, 1), (20, 3), (100, 5), (100, 15), (1000, 50)] * 6:
        line = edited_line = random_text(rng, n_words)
        for _ in range(n_edits):
            edited_line = edit_random_words(rng, edited_line)
        pairs.append((line, edited_line))
    pairs += [
        (line := random_text(rng, 400)[:size], line[: size * 5 // 6])
        for size in (36, 100, 400, 1600)
    ]
    rows = [
        (doc_id, "\n".join(doc_lines))
        for doc_id, doc_lines in enumerate(zip(*pairs, strict=True))
    ]
    expected = brute_force(rows)
    deduped_df = lines.remove_duplicate_lines(make_documents_df(spark, rows)).select(
        "doc_id", "removed_lines"
    )
    assert len(expected[1]) > 30 and dict(deduped_df.collect()) == expected


def add_character_noise(rng, line, noise_rate):
    """Add synthetic noise by replacing a fraction of the line's characters with random digits."""
    chars = list(line)
    for pos in rng.sample(range(len(line)), int(noise_rate * len(line))):
        chars[pos] = rng.choice(string.digits)
    return "".join(chars)


@pytest.mark.parametrize(
    ("matching", "least"),
    [
        (LineMatching(), (98, 75, 30, 5)),
        (LineMatching(blocks=256), (100, 98, 80, 40)),
        (LineMatching(min_similarity=0.94), (98, 0, 0, 0)),
        (LineMatching(exact=True), (100, 100, 100, 100)),
    ],
)
def test_recall_under_random_character_noise(spark, matching, least):
    rng = random.Random(30)
    originals = {
        noise_rate: [random_text(rng, rng.randint(8, 60)) for _ in range(100)]
        for noise_rate in (0.05, 0.1, 0.15, 0.2)
    }
    noisy_texts = [
        "\n".join(add_character_noise(rng, line, noise_rate) for line in batch)
        for noise_rate, batch in originals.items()
    ]
    rows = enumerate(["\n".join(itertools.chain(*originals.values())), *noisy_texts])
    deduped_df = lines.remove_duplicate_lines(
        make_documents_df(spark, rows), matching
    ).sort("doc_id")
    n_originals_removed, *counts = (
        len(row.removed_lines) for row in deduped_df.collect()
    )
    assert n_originals_removed == 0 and all(
        count >= min_count for count, min_count in zip(counts, least, strict=True)
    ), counts


def test_combining_marks_distinguish_words(spark):
    text = "दिल\nदाल\nดี\nดู\nदिल!\n\u0301\n\u0301\n❤\ufe0f\n✔\ufe0f"
    assert lines.remove_duplicate_lines(
        make_documents_df(spark, [(1, text)])
    ).first().removed_lines == [4]


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "ka lo"),
        (1, "ka lo\nKa, lo!"),
        (1, "ka lo\nKa, lo!"),
        (2, "mi\nka lo"),
        (3, None),
    ]
    deduped_df = lines.remove_duplicate_lines(
        make_documents_df(spark, rows).select("doc_id", "text")
    ).sort("doc_id")
    assert list(map(tuple, deduped_df.collect())) == [
        (None, "ka lo", []),
        (1, "ka lo", [1]),
        (2, "mi", [1]),
        (3, None, []),
    ]


def test_dedup_on_empty_and_full_tables(spark, small_dir):
    assert lines.remove_duplicate_lines(make_documents_df(spark, [])).isEmpty()
    rows = (
        queries.read(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    deduped_df = queries.fuzzy_line_dedup(spark, small_dir).select(
        "doc_id", "removed_lines"
    )
    assert dict(deduped_df.collect()) == brute_force(rows)
