"""Fit iterative models to many groups with heavily skewed sizes.

Running one Spark job per iteration would scan every row dozens of times, while fitting each group in a
single task would fail on the largest groups. Rows are therefore packed into blocks of bounded size.
Single-block (`whole`) groups converge within one task, vectorized across the batch. Only multi-block
groups need a job per iteration, in which every block contributes its partial sums.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from pricelever.functions.formulas import add_derived_columns, to_aliased_columns
from pricelever.functions.numbers import double
from pricelever.operators.skew import get_hot_key_threshold, salted_join
from pricelever.workspace import materialize

# A fit that has not converged within this limit raises an error instead of returning a result.
MAX_PASSES = 300
MAX_BROADCAST_GROUPS = 50_000


@dataclass(frozen=True)
class IterativeAlgorithm:
    """An algorithm that alternates between summing over a group's points and updating a small state.

    `start` maps each state variable to its initial value. States and sums have one row per variable and one
    column per point or group.
    `terms(state, *values)` returns each point's contribution to each sum.
    `update(state, sums)` returns the next state and a per-group flag indicating whether it is final.
    """

    start: dict[str, float]
    terms: Callable[..., Sequence[np.ndarray]]
    update: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

    def initial(self, groups: int) -> np.ndarray:
        """Return the initial state matrix for the given number of groups."""
        return np.tile(np.array([list(self.start.values())], dtype=float).T, groups)


class PackedBlocks(NamedTuple):
    """Blocks (key, `lane`, `block`, `points`) of single-block groups (`whole`) and multi-block groups (`split`)."""

    whole: DataFrame
    split: DataFrame
    split_groups: int


def pack_blocks(
    points: DataFrame,
    groups: DataFrame,
    key: str,
    point_id_sql: str,
    value_exprs: Sequence[str],
    sizes: DataFrame | None,
) -> PackedBlocks:
    """Evaluate `value_exprs` for each group's points and pack the results into arrays of bounded length.

    See `salted_join` for `groups` and `sizes`. In both, `n` must be at least the group's number of points.
    `value_exprs` may reference columns of `groups`.

    `point_id_sql` lists expressions that uniquely identify a point within its group. It alone determines
    a point's block, so block assignment is independent of the input partitioning.
    """
    block_size = get_hot_key_threshold(points.sparkSession)
    assigned_points = salted_join(
        points, groups, [key], point_id_sql, sizes=sizes
    ).select(
        key,
        "lane",
        *to_aliased_columns(
            block=f"pmod(hash({point_id_sql}), ceil(n / lanes / {block_size}))",
            whole=f"n <= {block_size}",
            point=f"struct({', '.join(f'double({expr}) AS v{i}' for i, expr in enumerate(value_exprs))})",
        ),
    )
    packed = assigned_points.groupBy(key, "lane", "block", "whole").agg(
        *to_aliased_columns(points="collect_list(point)")
    )
    num_split_groups = groups.filter(f"n > {block_size}").count()
    if not num_split_groups:
        return PackedBlocks(packed, packed.limit(0), 0)
    packed = materialize(packed)
    return PackedBlocks(
        packed.filter("whole"),
        materialize(packed.filter("NOT whole")),
        num_split_groups,
    )


def unpack_blocks(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of points in each block and a matrix of their values with one row per field."""
    points = batch["points"]
    values = [
        field.to_numpy(zero_copy_only=False) for field in points.flatten().flatten()
    ]
    return points.value_lengths().to_numpy(), np.stack(values)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert `matrix` to an Arrow array with one list per column."""
    return pa.FixedSizeListArray.from_arrays(matrix.T.ravel(), len(matrix)).cast(
        pa.list_(pa.float64())
    )


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert Arrow lists to matrix columns. Inverse of `matrix_to_lists`."""
    return lists.flatten().to_numpy().reshape(len(lists), -1).T


def _compute_block_sums(
    algorithm: IterativeAlgorithm,
    state: np.ndarray,
    lengths: np.ndarray,
    values: np.ndarray,
) -> np.ndarray:
    with np.errstate(all="ignore"):
        terms = np.stack(algorithm.terms(np.repeat(state, lengths, axis=1), *values))
        return np.add.reduceat(terms, np.cumsum(lengths) - lengths, axis=1)


def _update_state(
    algorithm: IterativeAlgorithm, state: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(all="ignore"):
        return algorithm.update(state, sums)


def _iterate_to_convergence(
    algorithm: IterativeAlgorithm, lengths: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the final states of single-block groups. Converged groups are skipped in later iterations."""
    state = algorithm.initial(len(lengths))
    active = np.arange(len(lengths))
    for _ in range(MAX_PASSES):
        active_state = state[:, active]
        state[:, active], done = _update_state(
            algorithm,
            active_state,
            _compute_block_sums(algorithm, active_state, lengths, values),
        )
        active = active[~done]
        values = values[:, np.repeat(~done, lengths)]
        lengths = lengths[~done]
        if not len(active):
            return state
    raise ArithmeticError(
        f"{len(active)} groups had not converged after {MAX_PASSES} passes."
    )


def _solve_single_block_groups(
    blocks: DataFrame, key: str, key_ddl: str, algorithm: IterativeAlgorithm
) -> DataFrame:
    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    key: batch[key],
                    "state": matrix_to_lists(
                        _iterate_to_convergence(algorithm, *unpack_blocks(batch))
                    ),
                }
            )

    return blocks.select(key, "points").mapInArrow(
        solve_batches, f"{key_ddl}, state ARRAY<DOUBLE>"
    )


def _solve_multi_block_groups(
    blocks: DataFrame,
    key: str,
    key_ddl: str,
    algorithm: IterativeAlgorithm,
    num_groups: int,
) -> DataFrame:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = _compute_block_sums(
                algorithm, lists_to_matrix(batch["state"]), *unpack_blocks(batch)
            )
            yield pa.record_batch(
                {
                    key: batch[key],
                    "state": batch["state"],
                    "sums": matrix_to_lists(sums),
                }
            )

    def update_group_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            state, done = _update_state(
                algorithm,
                lists_to_matrix(batch["state"]),
                lists_to_matrix(batch["sums"]),
            )
            yield pa.record_batch(
                {key: batch[key], "state": matrix_to_lists(state), "done": done}
            )

    schema = f"{key_ddl}, state ARRAY<DOUBLE>"
    dummy_point = np.ones((len(blocks.schema["points"].dataType.elementType), 1))
    num_sums = len(algorithm.terms(algorithm.initial(1), *dummy_point))
    sums_expr = (
        f"array({', '.join(f'sum(sums[{index}])' for index in range(num_sums))})"
    )
    active = add_derived_columns(
        blocks.select(key).distinct(),
        state=f"array({', '.join(map(double, algorithm.start.values()))})",
    )
    final_states = []
    for _ in range(MAX_PASSES):
        active_blocks = blocks.join(
            broadcast(active) if num_groups <= MAX_BROADCAST_GROUPS else active, key
        )
        states = materialize(
            active_blocks.mapInArrow(
                compute_partial_sums, f"{schema}, sums ARRAY<DOUBLE>"
            )
            .groupBy(key)
            .agg(*to_aliased_columns(state="first(state)", sums=sums_expr))
            .mapInArrow(update_group_states, f"{schema}, done BOOLEAN")
        )
        final_states.append(states.filter("done").drop("done"))
        active = states.filter("NOT done").drop("done")
        if not (num_groups := active.count()):
            return reduce(DataFrame.union, final_states)
    raise ArithmeticError(
        f"{num_groups} groups had not converged after {MAX_PASSES} passes."
    )


def solve(
    algorithm: IterativeAlgorithm,
    points: DataFrame,
    groups: DataFrame,
    key: str,
    point_id_sql: str,
    value_exprs: Sequence[str],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return `groups` with the final state of `algorithm`, one column per variable. See `pack_blocks` for the arguments."""
    blocks = pack_blocks(points, groups, key, point_id_sql, value_exprs, sizes)
    key_ddl = f"{key} {groups.schema[key].dataType.simpleString()}"
    states = _solve_single_block_groups(blocks.whole, key, key_ddl, algorithm)
    if blocks.split_groups:
        states = states.union(
            _solve_multi_block_groups(
                blocks.split, key, key_ddl, algorithm, blocks.split_groups
            )
        )
    state_exprs = {
        name: f"state[{index}]" for index, name in enumerate(algorithm.start)
    }
    return groups.join(states.select(key, *to_aliased_columns(**state_exprs)), key)
