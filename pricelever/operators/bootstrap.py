"""Bootstrap confidence intervals for slopes, which assume neither normal errors nor a large sample.

Each resample is exactly n draws from a product's n rows. Rows are packed into blocks of bounded size, and each
block independently derives its share of the n draws from the product's seed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricelever.functions.formulas import add_derived_columns, to_aliased_columns
from pricelever.operators import blocks
from pricelever.operators.estimation import fit_groups, filter_reliable
from pricelever.operators.ordering import (
    RunningAggregate,
    with_running_aggregates_by_key,
)
from pricelever.operators.refits import count_distinct_points
from pricelever.operators.skew import salted_join
from pricelever.operators.tallies import compute_statistics
from pricelever.settings import DEFAULTS, Settings
from pricelever.workspace import materialize

BLOCK_ROWS = 50_000
BLOCK_MERGE_FAN_IN = 256
MAX_DRAWS_IN_MEMORY = 1_000_000
# A resample's price variation is treated as rounding noise below this fraction of its raw sum of squares.
MIN_PRICE_SPREAD = 1e-13

_NUM_SUMS = 5
_SUMS_SCHEMA = "product STRING, block BIGINT, sums ARRAY<DOUBLE>"
_BOUNDS_SCHEMA = "product STRING, boot_low DOUBLE, boot_high DOUBLE"


def count_draws_before(
    row_index: int, n: int, seed: int, num_resamples: int
) -> np.ndarray:
    """Count how many of each resample's n draws select a row before `row_index`.

    The row range is bisected repeatedly with a deterministic seed per split, so all blocks agree on the counts.
    """
    low, high = 0, n
    draws_before = np.zeros(num_resamples, np.int64)
    draws_in_range = np.full(num_resamples, n)
    while low < row_index < high:
        middle = (low + high) // 2
        left_draws = np.random.default_rng([seed, 0, low, high]).binomial(
            draws_in_range, (middle - low) / (high - low)
        )
        if row_index < middle:
            high, draws_in_range = middle, left_draws
        else:
            low = middle
            draws_before = draws_before + left_draws
            draws_in_range = draws_in_range - left_draws
    return draws_before if row_index == low else draws_before + draws_in_range


def _compute_resampled_sums(
    points: np.ndarray, start: int, n: int, seed: int, num_resamples: int
) -> np.ndarray:
    """Compute one block's partial sums of 1, x, y, x^2 and xy, with one column per resample."""
    counts, x, y = points[:, np.lexsort(points)]
    draws = count_draws_before(
        start + int(counts.sum()), n, seed, num_resamples
    ) - count_draws_before(start, n, seed, num_resamples)
    terms = np.stack([np.ones_like(x), x, y, x * x, x * y])
    rng = np.random.default_rng([seed, 1, start])
    chunks = np.array_split(draws, -(-num_resamples * len(x) // MAX_DRAWS_IN_MEMORY))
    return np.hstack(
        [terms @ rng.multinomial(chunk, counts / counts.sum()).T for chunk in chunks]
    )


def _compute_percentile_bounds(sums: np.ndarray, confidence: float) -> np.ndarray:
    """Compute the slope's percentile interval over the resamples with more than one distinct price."""
    draws, sum_x, sum_y, sum_xx, sum_xy = sums
    with np.errstate(all="ignore"):
        sxx = sum_xx - sum_x * sum_x / draws
        slopes = np.where(
            sxx > MIN_PRICE_SPREAD * sum_xx,
            (sum_xy - sum_x * sum_y / draws) / sxx,
            np.nan,
        )
    last_index = max(np.isfinite(slopes).sum() - 1, 0)
    return np.sort(slopes)[
        np.rint(last_index * np.array([1 - confidence, 1 + confidence]) / 2).astype(int)
    ]


def _merge_block_sums(partial_sums: DataFrame, max_blocks: int) -> DataFrame:
    """Tree-aggregate each product's `sums` across blocks, in a fixed order to keep floating-point results deterministic."""
    sorted_sums = "sort_array(collect_list(struct(block, sums))).sums"
    merge_lambda = (
        "(total, part) -> zip_with(total, part, (a, b) -> coalesce(a, 0D) + b)"
    )
    while max_blocks > 1:
        grouped = partial_sums.groupBy(
            "product", *to_aliased_columns(block=f"block DIV {BLOCK_MERGE_FAN_IN}")
        )
        partial_sums = grouped.agg(
            *to_aliased_columns(
                sums=f"aggregate({sorted_sums}, CAST(array() AS ARRAY<DOUBLE>), {merge_lambda})"
            )
        )
        max_blocks = -(-max_blocks // BLOCK_MERGE_FAN_IN)
    return partial_sums


def compute_bootstrap_intervals(
    df: DataFrame,
    settings: Settings = DEFAULTS,
    num_resamples: int = 300,
    seed: int = 0,
) -> DataFrame:
    """Compute the bootstrap percentile interval of each reliable product's slope. The result is deterministic."""

    def resample_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, points = blocks.unpack_blocks(batch)
            block_metadata = batch.select(["start", "n", "seed"]).to_pylist()
            block_inputs = zip(
                np.hsplit(points, np.cumsum(lengths)[:-1]), block_metadata, strict=True
            )
            sums = [
                _compute_resampled_sums(
                    block, meta["start"], meta["n"], meta["seed"], num_resamples
                ).ravel()
                for block, meta in block_inputs
            ]
            yield batch.select(["product", "block"]).append_column(
                "sums", blocks.matrix_to_lists(np.array(sums).T)
            )

    def compute_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = blocks.lists_to_matrix(batch["sums"]).T.reshape(
                -1, _NUM_SUMS, num_resamples
            )
            low, high = np.array(
                [
                    _compute_percentile_bounds(sums, settings.confidence)
                    for sums in totals
                ]
            ).T
            yield pa.record_batch(
                {"product": batch["product"], "boot_low": low, "boot_high": high}
            )

    product_stats = materialize(compute_statistics(df, ["product"], settings))
    reliable_fits = filter_reliable(fit_groups(product_stats, settings)).select(
        "product", "n", "elasticity", "min_price", "min_demand"
    )
    # Shift the values for numerical stability. Any offset near the data works; the minimum is independent of row order.
    point_expr = (
        "struct(double(copies), ln(price) - ln(min_price), ln(demand) - ln(min_demand))"
    )
    packed = add_derived_columns(
        salted_join(
            count_distinct_points(df),
            reliable_fits,
            ["product"],
            "price, demand",
            sizes=product_stats,
        )
        .groupBy(
            "product",
            "n",
            *to_aliased_columns(
                block=f"pmod(xxhash64(demand, price), ceil(n / {BLOCK_ROWS}))"
            ),
        )
        .agg(
            *to_aliased_columns(
                size="sum(copies)", points=f"collect_list({point_expr})"
            )
        ),
        seed=f"shiftrightunsigned(xxhash64(product, {seed}), 1)",
    )
    max_blocks = reliable_fits.selectExpr(
        f"coalesce(ceil(max(n) / {BLOCK_ROWS}), 1)"
    ).first()[0]
    packed = materialize(packed) if max_blocks > 1 else packed

    # For single-block products, resample and compute the bounds in one task to avoid shuffling the sums.
    single_blocks = add_derived_columns(packed.filter("size = n"), start="0L")
    intervals = single_blocks.mapInArrow(
        lambda batches: compute_bounds(resample_blocks(batches)), _BOUNDS_SCHEMA
    )
    if max_blocks > 1:
        split_blocks = with_running_aggregates_by_key(
            packed.filter("size < n"),
            ["product"],
            ["block"],
            reach=RunningAggregate("sum", "size"),
        )
        partial_sums = add_derived_columns(
            split_blocks, start="reach - size"
        ).mapInArrow(resample_blocks, _SUMS_SCHEMA)
        intervals = intervals.union(
            _merge_block_sums(partial_sums, max_blocks).mapInArrow(
                compute_bounds, _BOUNDS_SCHEMA
            )
        )
    return reliable_fits.join(intervals, "product").select(
        "product", "n", "elasticity", "boot_low", "boot_high"
    )
