"""Catalogue-wide demand model based on price, promotion and seasonality.

The model is a two-level ridge regression of ln(demand). Global coefficients are fitted on all products,
and each product's coefficients are shrunk towards them. Training is a single aggregation, and the
model is a table with one row per product, so it never has to fit in memory.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from pricelever.functions.dates import start_of_day_literal
from pricelever.functions.formulas import add_derived_columns, to_aliased_columns
from pricelever.functions.numbers import clamp, double
from pricelever.operators.cleaning import with_log_columns
from pricelever.operators.context import CONTROLS, with_controls
from pricelever.operators.regression import (
    pooled_sum_aggregates,
    coefficient_name,
    prediction_expr,
    fit_ridge,
    cross_product_aggregates,
)
from pricelever.operators.skew import salted_join
from pricelever.workspace import materialize

FEATURES = ("log_price", *CONTROLS)
TARGET = "log_demand"

# Each ridge penalty is the noise variance divided by the coefficient's prior variance across products.
NOISE_STDDEV = 0.35
EFFECT_PRIOR_STDDEVS = dict(zip(FEATURES, (2.0, 0.25, 0.2, 0.2), strict=True))
PENALTIES = {
    feature: (NOISE_STDDEV / stddev) ** 2
    for feature, stddev in EFFECT_PRIOR_STDDEVS.items()
}

# Log prices further than this outside a product's training range are treated as data entry errors and clamped.
PRICE_EXTRAPOLATION_LIMIT = 0.25
_VARIABLES = (*FEATURES, TARGET)


@dataclass(frozen=True)
class DemandModel:
    """Per-product coefficients and training means, with a global fallback (`typical`) for unseen products."""

    products: DataFrame
    typical: dict[str, float | None]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted_log_demand` from the `FEATURES` columns. Predictions are null if the training set was empty."""
        if self.typical[f"{TARGET}_mean"] is None:
            return add_derived_columns(df, predicted_log_demand="double(NULL)")
        clamped_log_price = clamp(
            "log_price",
            f"lowest - {double(PRICE_EXTRAPOLATION_LIMIT)}",
            f"highest + {double(PRICE_EXTRAPOLATION_LIMIT)}",
        )
        product_prediction = (
            f"{TARGET}_mean + {coefficient_name(TARGET, 'log_price')} * ({clamped_log_price} - log_price_mean)"
            f" + {prediction_expr(TARGET, CONTROLS, '{0} - {0}_mean')}"
        )
        # Unseen products have no baseline price to compare with, so the fallback omits the price term.
        global_literals = {name: double(value) for name, value in self.typical.items()}
        control_terms = [
            f"{global_literals[coefficient_name(TARGET, name)]} * ({name} - {global_literals[f'{name}_mean']})"
            for name in CONTROLS
        ]
        fallback_prediction = " + ".join(
            [global_literals[f"{TARGET}_mean"], *control_terms]
        )
        joined = salted_join(
            df, self.products, ["product"], "log_price, spark_partition_id()", "left"
        )
        return joined.select(
            *df.columns,
            *to_aliased_columns(
                predicted_log_demand=f"coalesce({product_prediction}, {fallback_prediction})"
            ),
        )


def train(df: DataFrame) -> DemandModel:
    """Fit a demand model on the `FEATURES` and `log_demand` columns."""
    product_stats = materialize(
        df.groupBy("product").agg(
            *to_aliased_columns(
                n="count(*)",
                lowest="min(log_price)",
                highest="max(log_price)",
                **{f"{name}_mean": f"avg({name})" for name in _VARIABLES},
                **cross_product_aggregates(_VARIABLES),
            )
        )
    )
    mean_aggs = {
        f"{name}_mean": f"sum(n * {name}_mean) / sum(n)" for name in _VARIABLES
    }
    global_params = (
        fit_ridge(
            product_stats.agg(
                *to_aliased_columns(**mean_aggs, **pooled_sum_aggregates(_VARIABLES))
            ),
            [TARGET],
            PENALTIES,
        )
        .first()
        .asDict()
    )
    priors = {
        coefficient_name(TARGET, name): double(
            global_params[coefficient_name(TARGET, name)]
        )
        for name in FEATURES
    }
    return DemandModel(
        fit_ridge(add_derived_columns(product_stats, **priors), [TARGET], PENALTIES),
        global_params,
    )


def forecast(df: DataFrame, promotions: DataFrame, split_date: date) -> DataFrame:
    """Train on rows observed before `split_date` and predict the deduplicated rows from that date onwards."""
    projected = df.select("obs_id", "product", "observed_at", "price", "demand")
    features = with_log_columns(materialize(with_controls(projected, promotions)))
    model = train(features.filter(f"observed_at < {start_of_day_literal(split_date)}"))
    predictions = model.predict(
        features.filter(f"observed_at >= {start_of_day_literal(split_date)}").distinct()
    )
    return predictions.select("obs_id", "product", TARGET, "predicted_log_demand")
