"""Column names, thresholds and price grids shared by every job."""

from dataclasses import dataclass

from pricelever.functions.student_t import t_quantile

# All confidence intervals use the same t distribution, regardless of a product's sample size.
INTERVAL_DEGREES_OF_FREEDOM = 10_000


@dataclass(frozen=True)
class Columns:
    """Names of the four input columns used for fitting. The category column is optional."""

    product: str = "product"
    category: str = "category"
    price: str = "price"
    demand: str = "demand"


@dataclass(frozen=True)
class Settings:
    """Minimum data requirements, reliability thresholds and allowed price changes."""

    # Minimum number of clean rows and distinct prices required to fit a product.
    min_rows: int = 12
    min_prices: int = 3

    # Minimum R-squared and slope bounds for a reliable fit (all inclusive).
    min_r2: float = 0.05
    min_slope: float = -10.0
    max_slope: float = -0.05

    elastic_threshold: float = 1.0
    confidence: float = 0.95
    ranked_products: int = 5

    # Candidate price changes, in percentage points.
    lowest_points: int = -50
    highest_points: int = 20
    step_points: int = 5
    default_points: int = -10
    curve_steps: int = 60

    def __post_init__(self) -> None:
        rules = {
            "min_rows and min_prices must be at least 1": min(
                self.min_rows, self.min_prices
            )
            >= 1,
            "min_r2 must lie between 0 and 1": 0 <= self.min_r2 <= 1,
            "min_slope must not exceed max_slope": self.min_slope <= self.max_slope,
            "confidence must lie strictly between 0 and 1": 0 < self.confidence < 1,
            "ranked_products must be at least 1": self.ranked_products >= 1,
            "curve_steps must be at least 2": self.curve_steps >= 2,
            "price changes must stay above -100 points": min(
                self.lowest_points, self.default_points
            )
            > -100,
            "the price grid must step upwards through 0": self.step_points > 0
            and 0 in self.grid_points,
        }
        violations = [rule for rule, is_valid in rules.items() if not is_valid]
        if violations:
            raise ValueError("; ".join(violations))

    @property
    def critical_value(self) -> float:
        """The two-sided critical t value: the confidence interval's half-width in standard errors."""
        return t_quantile((1 + self.confidence) / 2, INTERVAL_DEGREES_OF_FREEDOM)

    @property
    def grid_points(self) -> range:
        """The candidate price changes, in percentage points."""
        return range(self.lowest_points, self.highest_points + 1, self.step_points)

    @property
    def default_change(self) -> float:
        """The default price change, as a fraction."""
        return self.default_points / 100


STANDARD_COLUMNS = Columns()
DEFAULTS = Settings()
