"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from pricelever.functions.formulas import to_aliased_columns
from pricelever.operators.skew import salted_join
from pricelever.workspace import materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, member, leader, leader, member) AS (centre, other)"
    )


def _aggregate_neighbourhoods(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.groupBy("centre").agg(
            *to_aliased_columns(n="count(*)", lowest="least(min(other), centre)")
        )
    )


def _relink_to_min_neighbour(
    edges: DataFrame, neighbourhoods: DataFrame, member_expr: str
) -> DataFrame:
    relinked = salted_join(edges, neighbourhoods, ["centre"], "other").select(
        *to_aliased_columns(member=member_expr, leader="lowest")
    )
    return materialize(relinked.distinct())


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `member` to the smallest vertex in its connected component, returned as `leader`.

    `edges` must be distinct and materialized, each pointing from a `member` to a smaller `leader`. A component's
    smallest vertex has no row of its own. The number of iterations is logarithmic in the length of the longest path.
    """
    while (
        not (neighbourhoods := _aggregate_neighbourhoods(_symmetrize_edges(edges)))
        .filter("lowest < centre AND n > 1")
        .isEmpty()
    ):
        edges = _relink_to_min_neighbour(
            _symmetrize_edges(edges).filter("other > centre"), neighbourhoods, "other"
        )
        descending_edges = edges.toDF("centre", "other")
        edges = _relink_to_min_neighbour(
            descending_edges,
            _aggregate_neighbourhoods(descending_edges),
            "if(other = lowest, centre, other)",
        )
    return edges
