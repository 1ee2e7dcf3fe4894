"""Test that integer key counts and lookups are exact regardless of hash slot collisions."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pricelever.llm import lookups

INT64_SAMPLES = np.array([0, 1, -1, 2**63 - 1, -(2**63), *range(2, 200)])


@pytest.fixture(autouse=True, params=[1, 4, 20])
def slot_bits(request, monkeypatch):
    monkeypatch.setattr(lookups, "SLOT_BITS", request.param)


def test_counts_are_exact_and_include_zero_count_keys():
    rng = np.random.default_rng(29)
    batches = [
        (np.array([0]), False),
        *[
            (rng.choice(INT64_SAMPLES, size), size % 2 == 0)
            for size in (0, 90, 41, 150, 7)
        ],
    ]
    actual, expected = Counter(), Counter()
    for table in lookups._count_integer_keys(
        (pa.array(keys), is_counted) for keys, is_counted in batches
    ):
        actual.update({row["key"]: row["n"] for row in table.to_pylist()})
    for keys, is_counted in batches:
        expected.update(
            {key: n * is_counted for key, n in Counter(keys.tolist()).items()}
        )
    assert dict(actual) == dict(expected)


@pytest.mark.parametrize("known", [slice(0), slice(100), slice(50, None)])
def test_frequent_key_index_finds_only_indexed_keys(known):
    frequent_keys = INT64_SAMPLES[known]
    index = lookups._FrequentKeyIndex(
        pa.table({"key": frequent_keys, "value": np.ones(len(frequent_keys))})
    )
    position_by_key = {key: pos for pos, key in enumerate(frequent_keys)}
    assert index.positions(pa.array(INT64_SAMPLES)).tolist() == [
        position_by_key.get(key, -1) for key in INT64_SAMPLES
    ]
