"""Compare each merchant's daily price with its competitors' latest prices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from pricelever.functions.dates import truncate_to_day
from pricelever.functions.formulas import add_derived_columns, to_aliased_columns
from pricelever.functions.numbers import is_finite
from pricelever.operators.ordering import (
    RunningAggregate,
    first_per_key,
    with_running_aggregates_by_key,
    top_n_per_key,
)
from pricelever.operators.skew import repartition_non_hot_keys, salted_join
from pricelever.workspace import materialize

QUOTE_TTL_DAYS = 30
_MARKET_KEYS = ["product", "day"]
# A quote plus its market's active quote count (`n`), cheaper quote count and two cheapest quotes (`leaders`).
_RANKED_QUOTE_COLUMNS = [
    *_MARKET_KEYS,
    "merchant",
    "price",
    "n",
    "n_cheaper",
    "leaders",
]
_EXPLODE_ACTIVE_DAYS_EXPR = (
    "explode(filter(days, day -> day >= quoted AND day <= last_day))"
)


def get_daily_quotes(df: DataFrame) -> DataFrame:
    """Return the latest `price` per product, merchant and `quoted` day (days since the Unix epoch)."""
    valid_rows = df.filter("merchant IS NOT NULL AND observed_at IS NOT NULL")
    with_quote_day = add_derived_columns(
        valid_rows, quoted=f"unix_date({truncate_to_day('observed_at')})"
    )
    keys = ["product", "merchant", "quoted"]
    return first_per_key(
        with_quote_day, keys, [desc("observed_at"), desc("obs_id")]
    ).select(*keys, "price")


def _with_last_active_day(quotes: DataFrame, ttl_days: int) -> DataFrame:
    next_quote_expr = (
        "lead(quoted) OVER (PARTITION BY product, merchant ORDER BY quoted)"
    )
    return add_derived_columns(
        quotes, last_day=f"least(quoted + {ttl_days}, {next_quote_expr} - 1)"
    )


def _explode_active_quotes(quotes: DataFrame, ttl_days: int) -> DataFrame:
    """Explode each quote into one row per active `day` on which any merchant quotes the product.

    A quote is active until the merchant's next quote, for at most `ttl_days`. Each quote therefore yields at most
    `ttl_days + 1` rows, regardless of the number of competitors.
    """
    period_expr = f"floor(quoted / {ttl_days + 1})"
    daily_counts = quotes.groupBy("product", "quoted").agg(
        *to_aliased_columns(n="count(*)")
    )
    # A quote expires in its own period or the next, so list each day under the previous period too.
    by_period = add_derived_columns(
        daily_counts, period=f"explode(array({period_expr}, {period_expr} - 1))"
    ).groupBy("product", "period")
    calendars = materialize(
        by_period.agg(*to_aliased_columns(n="sum(n)", days="collect_list(quoted)"))
    )
    quote_intervals = add_derived_columns(
        _with_last_active_day(quotes, ttl_days), period=period_expr
    )
    return salted_join(
        quote_intervals, calendars, ["product", "period"], "merchant"
    ).select(*quotes.columns, *to_aliased_columns(day=_EXPLODE_ACTIVE_DAYS_EXPR))


def _rank_colocated_quotes(quotes: DataFrame, ttl_days: int) -> DataFrame:
    """Compute `_RANKED_QUOTE_COLUMNS` for quotes already partitioned by product, without shuffling or materializing."""
    lookahead_window = f"PARTITION BY product ORDER BY quoted RANGE BETWEEN CURRENT ROW AND {ttl_days} FOLLOWING"
    quote_intervals = add_derived_columns(
        _with_last_active_day(quotes, ttl_days),
        days=f"collect_set(quoted) OVER ({lookahead_window})",
    )
    active_quotes = quote_intervals.select(
        *quotes.columns, *to_aliased_columns(day=_EXPLODE_ACTIVE_DAYS_EXPR)
    )
    price_window = f"PARTITION BY {', '.join(_MARKET_KEYS)} ORDER BY price"
    market_window = f"OVER ({price_window}, merchant ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    two_lowest_exprs = ", ".join(
        f"nth_value(struct(price, merchant), {rank}) {market_window}" for rank in (1, 2)
    )
    with_market_stats = add_derived_columns(
        active_quotes,
        n=f"count(*) {market_window}",
        leaders=f"array({two_lowest_exprs})",
    )
    return (
        add_derived_columns(
            with_market_stats, n_cheaper=f"rank() OVER ({price_window}) - 1L"
        )
        .filter("day = quoted")
        .select(*_RANKED_QUOTE_COLUMNS)
    )


def _rank_hot_product_quotes(quotes: DataFrame, ttl_days: int) -> DataFrame:
    """Compute `_RANKED_QUOTE_COLUMNS` for products too large for one task, with any number of merchants per day."""
    active_quotes = materialize(_explode_active_quotes(quotes, ttl_days))
    market_sizes = materialize(
        active_quotes.groupBy(*_MARKET_KEYS).agg(*to_aliased_columns(n="count(*)"))
    )
    two_lowest = top_n_per_key(
        active_quotes, _MARKET_KEYS, ["price", "merchant"], 2
    ).groupBy(*_MARKET_KEYS)
    market_stats = two_lowest.agg(
        *to_aliased_columns(leaders="sort_array(collect_list(struct(price, merchant)))")
    ).join(market_sizes, _MARKET_KEYS)

    # Add a zero-weight probe for each same-day quote. It sorts before equal prices, so ties do not count as cheaper.
    offers = active_quotes.select(
        *_MARKET_KEYS, "price", *to_aliased_columns(weight="1", merchant="string(NULL)")
    )
    probes = active_quotes.filter("day = quoted").select(
        *_MARKET_KEYS, "price", *to_aliased_columns(weight="0"), "merchant"
    )
    running_counts = with_running_aggregates_by_key(
        offers.union(probes),
        _MARKET_KEYS,
        ["price", "weight"],
        n_cheaper=RunningAggregate("sum", "weight"),
    )
    return salted_join(
        running_counts.filter("weight = 0"),
        market_stats,
        _MARKET_KEYS,
        "merchant",
        sizes=market_sizes,
    ).select(*_RANKED_QUOTE_COLUMNS)


def compute_price_gaps(df: DataFrame, ttl_days: int = QUOTE_TTL_DAYS) -> DataFrame:
    """Return the competitor count, cheaper count and gap to the cheapest competitor for each daily quote in clean rows.

    Uses each competitor's latest quote from that day or the preceding `ttl_days`. With no competitors, the counts are 0
    and the other competitor columns are null. Price ranks come from a running count, which avoids a merchant self-join.
    """
    non_hot_quotes, hot_quotes = repartition_non_hot_keys(
        materialize(get_daily_quotes(df)), ["product"]
    )
    ranked = _rank_colocated_quotes(non_hot_quotes, ttl_days)
    if hot_quotes is not None:
        ranked = ranked.union(_rank_hot_product_quotes(hot_quotes, ttl_days))
    with_competitor = add_derived_columns(
        ranked, rival="get(filter(leaders, leader -> leader.merchant != merchant), 0)"
    )
    return add_derived_columns(
        with_competitor, gap="(price / rival.price - 1) * 100"
    ).select(
        "product",
        "merchant",
        *to_aliased_columns(quote_date="date_from_unix_date(day)"),
        "price",
        *to_aliased_columns(n_competitors="n - 1"),
        "n_cheaper",
        *to_aliased_columns(
            lowest_price="rival.price", lowest_merchant="rival.merchant"
        ),
        *to_aliased_columns(gap_pct=f"if({is_finite('gap')}, gap, NULL)"),
    )
