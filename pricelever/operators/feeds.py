"""Data quality metrics and price change detection for incoming merchant feeds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from pricelever.functions.dates import truncate_to_day
from pricelever.functions.formulas import add_derived_columns, to_aliased_columns
from pricelever.operators.cleaning import IS_CLEAN, clean, coerce_numeric
from pricelever.operators.ordering import (
    RunningAggregate,
    first_per_key,
    with_running_aggregates_by_key,
)

LATE_AFTER_HOURS = 24
QUALITY_KEYS = ("received_date", "merchant")
OFFER_KEYS = ("product", "merchant")
OFFER_OBSERVATION_COLUMNS = (
    "obs_id",
    *OFFER_KEYS,
    "observed_at",
    "received_at",
    "price",
    "demand",
)
BATCH_ARRIVAL_ORDER = ("received_at", "obs_id")

_ARRIVAL_ORDER = ("version", *BATCH_ARRIVAL_ORDER)


def compute_daily_quality(raw: DataFrame) -> DataFrame:
    """Count total, clean, undated and late rows by arrival date and merchant. Supports batch and streaming input."""
    return (
        coerce_numeric(raw)
        .groupBy(
            *to_aliased_columns(received_date=truncate_to_day("received_at")),
            "merchant",
        )
        .agg(
            *to_aliased_columns(
                n_rows="count(*)",
                n_clean=f"count_if({IS_CLEAN})",
                n_undated="count_if(observed_at IS NULL)",
                n_late=f"count_if(received_at > observed_at + INTERVAL {LATE_AFTER_HOURS} HOURS)",
            )
        )
    )


def select_offer_observations(
    observations: DataFrame, cleaned: bool = False
) -> DataFrame:
    """Return clean observations that have a merchant and an event time. Skip cleaning if `cleaned` is true."""
    offer_observations = (observations if cleaned else clean(observations)).filter(
        "merchant IS NOT NULL AND observed_at IS NOT NULL"
    )
    return offer_observations.select(*OFFER_OBSERVATION_COLUMNS)


def freshest(seen: DataFrame) -> DataFrame:
    """Return each offer's latest observation by event time, breaking ties by earliest arrival."""
    return first_per_key(seen, OFFER_KEYS, [desc("observed_at"), *_ARRIVAL_ORDER])


def price_moves(seen: DataFrame, sizes: DataFrame | None = None) -> DataFrame:
    """Return observations that change an offer's price and have a later event time than all its earlier arrivals.

    Arrival order is batch `version`, then `received_at`, then `obs_id`. Each observation is compared with the
    earlier arrival that has the latest event time. This is a running maximum, which avoids row-by-row iteration.
    Precomputed product or offer `sizes`, as for `with_running_aggregates_by_key`, save a pass over the data.
    Input without a `version` is treated as one batch, and is not re-sorted if already ordered by offer and arrival.
    """
    order = _ARRIVAL_ORDER
    if "version" not in seen.columns:
        seen = add_derived_columns(seen, version="0L")
        order = BATCH_ARRIVAL_ORDER
    arrival_tiebreaker = (
        "~version, TIMESTAMP_NTZ '1970-01-01 00:00:00' - received_at, ~obs_id"
    )
    previous_latest = RunningAggregate(
        "max",
        f"struct(observed_at, {arrival_tiebreaker}, price, demand, received_at)",
        inclusive=False,
    )
    with_previous = with_running_aggregates_by_key(
        seen, OFFER_KEYS, order, sizes, old=previous_latest
    )
    return with_previous.filter(
        "observed_at > old.observed_at AND price != old.price"
    ).select(
        "version",
        "obs_id",
        *OFFER_KEYS,
        *to_aliased_columns(
            old_price="old.price",
            new_price="price",
            old_demand="old.demand",
            new_demand="demand",
            price_change_pct="price / old.price - 1",
            demand_change_pct="(demand / old.demand - 1) * 100",
            old_received_at="old.received_at",
        ),
    )
