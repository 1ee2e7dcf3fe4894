"""Context-tree weighting over bytes, computed from a table of n-gram counts.

A byte is encoded as eight binary decisions. Each decision has a tree of contexts, from empty to the last `depth`
bytes. Every node holds a Krichevsky-Trofimov estimate and weights it against its children by how well each
explains the training counts (Willems, Shtarkov and Tjalkens, 1995).

An n-gram is packed into an integer: the lowest byte is the predicted one and the rest are its context, oldest first.
The tree is processed one level at a time, and a context has at most 256 n-grams, so no group is ever large.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from pricelever.llm.arrays import owners, run_offsets
from pricelever.llm.buckets import map_groups
from pricelever.workspace import materialize

BIT_POSITIONS = range(8)
GRAMS_PER_BATCH = 50_000


def _expand_per_bit(template: str) -> list[str]:
    return [template.format(bit=bit) for bit in BIT_POSITIONS]


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct = np.unique(values)
    return np.array([math.lgamma(value) for value in distinct])[
        np.searchsorted(distinct, values)
    ]


def _kt_log_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a binary sequence with these counts."""
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )


def _compute_node_weights(level: pa.RecordBatch, is_deepest: bool) -> pa.RecordBatch:
    """Compute the node's probability `estimate`, mixture `weight` and `evidence` for each n-gram and bit.

    Evidence is the node's weighted log probability. It is set only on the node's first n-gram, so it can be summed.
    """
    level = level.sort_by("key")
    gram = level["key"].to_numpy()
    count = level["n"].to_numpy()
    columns = {"key": gram, "n": count}
    for bit in BIT_POSITIONS:
        offsets = run_offsets(gram >> (8 - bit))
        node_starts, node = offsets[:-1], owners(offsets)
        is_one = (gram >> (7 - bit)) & 1
        total = np.add.reduceat(count, node_starts)
        ones = np.add.reduceat(count * is_one, node_starts)
        weighted_log_prob = kt_log_prob = _kt_log_probability(total - ones, ones)
        weight = np.ones(len(node_starts))
        if not is_deepest:
            children_log_prob = np.add.reduceat(
                level[f"evidence{bit}"].to_numpy(), node_starts
            )
            weighted_log_prob = np.logaddexp(kt_log_prob, children_log_prob) - math.log(
                2
            )
            weight = np.exp(-np.logaddexp(0, children_log_prob - kt_log_prob))
        evidence = np.zeros(len(gram))
        evidence[node_starts] = weighted_log_prob
        columns[f"estimate{bit}"] = (
            np.where(is_one, ones[node], (total - ones)[node]) + 0.5
        ) / (total[node] + 1)
        columns[f"weight{bit}"] = weight[node]
        columns[f"evidence{bit}"] = evidence
    return pa.record_batch(columns)


def _build_weighted_levels(counts: DataFrame, depth: int) -> list[DataFrame]:
    """Return the weighted n-grams for every context length from 0 to `depth`, computed bottom-up."""
    fields = _expand_per_bit(
        "estimate{bit} DOUBLE, weight{bit} DOUBLE, evidence{bit} DOUBLE"
    )
    schema = ", ".join(["key BIGINT, n BIGINT", *fields])
    sums = [
        F.sum(name).alias(name) for name in ["n", *_expand_per_bit("evidence{bit}")]
    ]
    levels = []
    for length in range(depth, -1, -1):
        by_context = counts.withColumn("context", shiftright("key", 8))
        compute_weights = partial(_compute_node_weights, is_deepest=length == depth)
        level = materialize(
            map_groups(by_context, "context", compute_weights, schema, GRAMS_PER_BATCH)
        )
        counts = level.groupBy((col("key") % 256**length).alias("key")).agg(*sums)
        levels.append(level)
    return levels[::-1]


def add_log_probabilities(counts: DataFrame, depth: int) -> DataFrame:
    """Add `value`, the log10 probability of the last byte, to each n-gram (`key`, `n`) with `depth` context bytes.

    `n` is the count in the training text. It is 0 for an n-gram that only needs scoring.
    """
    root, *deeper_levels = _build_weighted_levels(counts, depth)
    # Along each path, `mixed` is the accumulated probability and `rest` is the weight remaining for longer contexts.
    update_exprs = [
        *_expand_per_bit(
            "mixed{bit} + rest{bit} * weight{bit} * estimate{bit} AS mixed{bit}"
        ),
        *_expand_per_bit("rest{bit} * (1 - weight{bit}) AS rest{bit}"),
    ]
    initial = root.selectExpr(
        "*", *_expand_per_bit("0D AS mixed{bit}"), *_expand_per_bit("1D AS rest{bit}")
    )
    paths = initial.selectExpr("key", "n", *update_exprs)
    for length, level in enumerate(deeper_levels, 1):
        parent_paths = paths.drop("n").withColumnRenamed("key", "suffix")
        joined = level.withColumn("suffix", col("key") % 256**length).join(
            parent_paths, "suffix"
        )
        paths = joined.selectExpr("key", "n", *update_exprs)
    return paths.selectExpr(
        "key", "n", f"log10({' * '.join(_expand_per_bit('mixed{bit}'))}) AS value"
    )
