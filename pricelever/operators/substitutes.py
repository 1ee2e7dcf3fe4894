"""Estimate cross-price elasticities and cannibalisation within product families."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pricelever.functions import response
from pricelever.functions.formulas import add_derived_columns, to_aliased_columns
from pricelever.functions.numbers import snap_to_zero, double
from pricelever.operators.estimation import fit_partial_stats, filter_reliable
from pricelever.operators.history import compute_monthly_stats
from pricelever.operators.regression import (
    cross_product_name,
    partial_out,
    cross_product_aggregates,
)
from pricelever.operators.skew import salted_join
from pricelever.settings import DEFAULTS, Settings
from pricelever.workspace import materialize

# A pair is fitted only if it has enough overlapping months, over which both prices vary and are not collinear.
MIN_SHARED_MONTHS = 12
MIN_LOG_PRICE_SPAN = 0.01
MAX_PRICE_R2 = 0.99
# Range of cross elasticities accepted as evidence of substitution.
SUBSTITUTE_BOUNDS = (0.05, 10.0)
# The family and catalogue-wide estimates get equal weight when the family's price index has this sum of squares.
HALF_WEIGHT_EVIDENCE = 0.5

PRODUCTS_PER_TILE = 256


def build_monthly_series(
    df: DataFrame, catalog: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Materialise the estimates with their `family_id` and a `series` of monthly mean log price and log demand."""
    series_expr = "collect_list(if(month IS NULL, NULL, struct(month, sum_x / n AS x, sum_y / n AS y)))"
    fits = fit_partial_stats(
        compute_monthly_stats(df, settings), settings, series=series_expr
    )
    estimates = fits.select(
        "product",
        "elasticity",
        "reliable",
        "avg_price",
        "avg_demand",
        "mean_x",
        "series",
    )
    return materialize(
        estimates.join(catalog.select("product", "family_id"), "product", "left")
    )


def _generate_candidate_pairs(members: DataFrame, tile_products: int) -> DataFrame:
    """Generate all ordered pairs of distinct products within each family.

    The output is inherently quadratic, with one row per pair. To avoid skew from large families, the
    self-join is split into tiles of about `tile_products` products per side, and each tile is a join key.
    """
    family_sizes = materialize(
        members.groupBy("family_id").agg(*to_aliased_columns(n="count(*)"))
    )
    tiled = add_derived_columns(
        salted_join(members, family_sizes, ["family_id"], salt="product"),
        tiles=f"ceil(n / {tile_products})",
        own_tile="pmod(xxhash64(product), tiles)",
    )
    all_tiles_expr = "explode(sequence(0L, tiles - 1))"
    products = tiled.select(
        *members.columns,
        *to_aliased_columns(tile_row="own_tile", tile_column=all_tiles_expr),
    )
    rivals = tiled.select(
        "family_id",
        *to_aliased_columns(
            rival="product",
            rival_prices="map_from_arrays(series.month, series.x)",
            tile_row=all_tiles_expr,
            tile_column="own_tile",
        ),
    )
    return products.join(
        rivals.hint("merge"), ["family_id", "tile_row", "tile_column"]
    ).filter("product != rival")


def fit_own_and_cross_elasticities(
    monthly_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Regress y on own log price x and another log price z, for each key where both effects are identifiable."""
    min_span = double(MIN_LOG_PRICE_SPAN)
    covariances = (
        monthly_df.filter("z IS NOT NULL")
        .groupBy(*keys)
        .agg(
            *to_aliased_columns(
                n_months="count(*)",
                span="least(max(x) - min(x), max(z) - min(z))",
                **{
                    a + b: f"covar_pop({a}, {b})"
                    for a, b in ("xx", "xz", "zz", "xy", "zy")
                },
            )
        )
        .filter(
            f"n_months >= {MIN_SHARED_MONTHS} AND span >= {min_span} AND xz * xz <= {double(MAX_PRICE_R2)} * xx * zz"
        )
    )
    slopes = to_aliased_columns(
        own_elasticity=snap_to_zero("try_divide(xy * zz - zy * xz, xx * zz - xz * xz)"),
        cross_elasticity=snap_to_zero(
            "try_divide(zy * xx - xy * xz, xx * zz - xz * xz)"
        ),
    )
    return covariances.select(*keys, "n_months", *slopes)


def fit_cross_effects(
    products: DataFrame,
    carry: Sequence[str] = (),
    tile_products: int = PRODUCTS_PER_TILE,
) -> DataFrame:
    """Fit own-price and cross-price elasticities for ordered (product, rival) pairs within each family.

    `products` comes from `build_monthly_series`. `carry` lists columns to pass through for a pair's first product.
    """
    min_span = double(MIN_LOG_PRICE_SPAN)
    # Filter before pairing: a product that fails these checks on its full history also fails on any subset of months.
    members = products.filter(
        f"""family_id IS NOT NULL AND size(series) >= {MIN_SHARED_MONTHS}
            AND array_max(series.x) - array_min(series.x) >= {min_span}"""
    )
    monthly_df = add_derived_columns(
        _generate_candidate_pairs(members, tile_products).selectExpr(
            "*", "inline(series)"
        ),
        z="rival_prices[month]",
    )
    # Include the tile in the grouping keys to reuse the join's partitioning and avoid a shuffle.
    pairs = fit_own_and_cross_elasticities(
        monthly_df, ["family_id", "tile_row", "tile_column", "product", "rival", *carry]
    )
    return pairs.select(
        "product",
        "rival",
        "family_id",
        "n_months",
        "own_elasticity",
        "cross_elasticity",
        *carry,
    )


def compute_cannibalization(
    products: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each reliable product's revenue gain from the default discount, net of its substitutes' losses."""
    ratio, (lower_bound, upper_bound) = double(1 + settings.default_change), map(
        double, SUBSTITUTE_BOUNDS
    )
    reliable = add_derived_columns(
        filter_reliable(products),
        base=response.BASE_REVENUE,
        gain=response.revenue_gain(ratio),
    )
    losses = (
        fit_cross_effects(reliable, carry=["base"])
        .filter(
            f"cross_elasticity >= {lower_bound} AND cross_elasticity <= {upper_bound}"
        )
        .groupBy(*to_aliased_columns(product="rival"))
        .agg(
            *to_aliased_columns(
                substitutes="count(*)",
                loss=f"sum(base * (1 - pow({ratio}, cross_elasticity)))",
            )
        )
    )
    return reliable.join(losses, "product", "left").select(
        "product",
        *to_aliased_columns(
            own_gain=snap_to_zero("gain"),
            n_substitutes="coalesce(substitutes, 0)",
            substitute_loss=snap_to_zero("coalesce(loss, 0D)"),
            net_gain=snap_to_zero("gain - coalesce(loss, 0D)"),
        ),
    )


def fit_family_cross_elasticities(products: DataFrame) -> DataFrame:
    """Return each family's size (`members`) and the elasticity of demand to the other members' mean log price.

    No pairwise join is needed. The elasticity is fitted on reliable products, controlling for own price,
    and is shrunk towards the catalogue-wide estimate. A member with no observations in a month is assumed
    to be at its mean log price.
    """
    members = products.filter("family_id IS NOT NULL")
    family_sizes = (
        members.groupBy("family_id")
        .agg(*to_aliased_columns(n="count(*)"))
        .filter("n > 1")
    )
    price_levels = (
        members.selectExpr("family_id", "mean_x", "inline(series)")
        .groupBy("family_id", "month")
        .agg(*to_aliased_columns(level="sum(x - mean_x)"))
        .groupBy("family_id")
        .agg(
            *to_aliased_columns(
                levels="map_from_entries(collect_list(struct(month, level)))"
            )
        )
    )
    joined_df = salted_join(
        filter_reliable(members),
        materialize(family_sizes.join(price_levels, "family_id")),
        ["family_id"],
        "product",
    )
    monthly_df = add_derived_columns(
        joined_df.selectExpr("*", "inline(series)"),
        z="(levels[month] - (x - mean_x)) / (n - 1)",
    )
    sums = monthly_df.groupBy("family_id", "n", "product").agg(
        *to_aliased_columns(**cross_product_aggregates(["x", "y", "z"]))
    )
    family_stats = materialize(
        partial_out(sums, ["x"], ["y", "z"], floor="1e-12")
        .groupBy("family_id", *to_aliased_columns(members="n"))
        .agg(
            *to_aliased_columns(
                variation=f"sum({cross_product_name('z', 'z')})",
                response=f"sum({cross_product_name('z', 'y')})",
            )
        )
    )
    prior_weight = double(HALF_WEIGHT_EVIDENCE)
    prior = family_stats.selectExpr(
        f"coalesce(sum(response) / (sum(variation) + {prior_weight}), 0D)"
    ).first()[0]
    shrunk_elasticity = (
        f"(response + {prior_weight} * {double(prior)}) / (variation + {prior_weight})"
    )
    return family_stats.select(
        "family_id", "members", *to_aliased_columns(cross_elasticity=shrunk_elasticity)
    )
