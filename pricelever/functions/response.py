"""SQL expressions for the price response of demand, revenue and margin under constant elasticity.

`ratio` is the new price divided by the old price. The expressions reference the columns of an elasticity estimate.
"""

from pricelever.functions.numbers import double
from pricelever.settings import Settings

# Replaces non-positive ratios, for which the demand curve is undefined.
FALLBACK_PRICE_RATIO = 1e-6

BASE_REVENUE = "(avg_price * avg_demand)"


def price_grid(settings: Settings) -> str:
    """Return the candidate price changes as an array of percentage points."""
    return f"array({', '.join(map(str, settings.grid_points))})"


def is_within_grid(change: str, settings: Settings) -> str:
    """Check whether a fractional price change is within the grid bounds."""
    low = double(settings.lowest_points / 100)
    high = double(settings.highest_points / 100)
    return f"({change} >= {low} AND {change} <= {high})"


def price_ratio(change: str) -> str:
    """Convert a fractional price change to a ratio, using `FALLBACK_PRICE_RATIO` for changes of -100% or less."""
    return f"if(1 + {change} <= 0, {double(FALLBACK_PRICE_RATIO)}, 1 + {change})"


def price_ratio_from_points(points: str) -> str:
    """Convert a grid price change in percentage points to a ratio."""
    return f"(1 + {points} / 100D)"


def demand_change_pct(ratio: str) -> str:
    """Compute the percentage change in demand."""
    return f"((pow({ratio}, elasticity) - 1) * 100)"


def revenue_change_pct(ratio: str, elasticity: str = "elasticity") -> str:
    """Compute the percentage change in revenue."""
    return f"(({ratio} * pow({ratio}, {elasticity}) - 1) * 100)"


def revenue(ratio: str) -> str:
    """Compute revenue at the new price."""
    return f"({BASE_REVENUE} * pow({ratio}, 1 + elasticity))"


def revenue_gain(ratio: str) -> str:
    """Compute revenue at the new price minus revenue at the old price."""
    return f"({BASE_REVENUE} * (pow({ratio}, 1 + elasticity) - 1))"


def margin(ratio: str) -> str:
    """Compute margin at the new price. Requires a `unit_cost` column."""
    return (
        f"((avg_price * {ratio} - unit_cost) * avg_demand * pow({ratio}, elasticity))"
    )


def optimal_change_points(objective: str, settings: Settings) -> str:
    """Find the grid price change that maximises `objective`, a SQL expression over `points`.

    Ties are broken by the smallest absolute change, then by the lower value.
    """
    candidate = (
        f"named_struct('loss', -({objective}), 'size', abs(points), 'points', points)"
    )
    return f"array_min(transform({price_grid(settings)}, points -> {candidate})).points"
