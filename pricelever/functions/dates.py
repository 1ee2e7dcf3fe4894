"""Date expressions for TIMESTAMP_NTZ values. All are independent of the session time zone."""

from datetime import date

# Sentinel end timestamp for open-ended periods.
MAX_TIMESTAMP = "TIMESTAMP_NTZ '+100000-01-01 00:00:00'"


def truncate_to_day(timestamp: str) -> str:
    """Truncate a timestamp to its date."""
    return f"CAST({timestamp} AS DATE)"


def truncate_to_month(timestamp: str) -> str:
    """Truncate a timestamp to the first day of its month."""
    return f"trunc({truncate_to_day(timestamp)}, 'month')"


def truncate_to_quarter(timestamp: str) -> str:
    """Truncate a timestamp to the first day of its quarter."""
    return f"trunc({truncate_to_day(timestamp)}, 'quarter')"


def start_of_day_literal(day: date) -> str:
    """Return a TIMESTAMP_NTZ literal for the start of `day`."""
    return f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'"


def cyclical_month_features(timestamp: str) -> dict[str, str]:
    """Encode the month as sine and cosine features so that December is adjacent to January."""
    angle = f"2 * pi() * month({timestamp}) / 12"
    return {"season_sin": f"sin({angle})", "season_cos": f"cos({angle})"}
