"""Fixtures for the corpus operators."""

from collections.abc import Callable

import pytest

from pricelever.llm import components, frames


@pytest.fixture(params=["broadcast", "shuffled"])
def both_joins(
    request: pytest.FixtureRequest,
    monkeypatch: pytest.MonkeyPatch,
    with_options: Callable,
) -> None:
    """Run a test twice: with the default options and with multi-partition shuffle joins, as on large data."""
    if request.param == "shuffled":
        monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
        monkeypatch.setattr(components, "LINKS_AT_ONCE", 50)
        with_options(
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
            }
        )
