"""Small multiple regressions, one per row, solved from centred sums of products.

The sum for variables a and b is held in a column named by `pair`. Elimination is spelled out as column
arithmetic, so millions of regressions are solved inside generated code without gathering any rows.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pricelever.functions.formulas import add_derived_columns
from pricelever.functions.numbers import double


def cross_product_name(a: str, b: str) -> str:
    """The name of the column with the centred sum of a times b."""
    return "__".join(sorted((a, b)))


def cross_product_names(variables: Sequence[str]) -> list[str]:
    """The names of all sums among `variables`."""
    return [
        cross_product_name(a, b) for a, b in combinations_with_replacement(variables, 2)
    ]


def cross_product_aggregates(variables: Sequence[str]) -> dict[str, str]:
    """Aggregates for all sums among `variables`."""
    return {
        cross_product_name(
            a, b
        ): f"coalesce(covar_pop({a}, {b}) * count({variables[0]}), 0D)"
        for a, b in combinations_with_replacement(variables, 2)
    }


def pooled_sum_aggregates(variables: Sequence[str]) -> dict[str, str]:
    """Aggregates that pool groups' sums while leaving every group an intercept of its own."""
    return {
        name: f"coalesce(sum({name}), 0D)" for name in cross_product_names(variables)
    }


def _update_columns(sums: DataFrame, formulas: dict[str, str]) -> DataFrame:
    return sums.withColumns({name: expr(formula) for name, formula in formulas.items()})


def partial_out(
    sums: DataFrame, controls: Sequence[str], others: Sequence[str], floor: str = "0D"
) -> DataFrame:
    """Replace the sums among `others` by those of their residuals on `controls`.

    A control is redundant, and skipped, if the controls before it leave it no more variation than `floor`.
    """
    for done, control in enumerate(controls, start=1):
        pivot = cross_product_name(control, control)
        explained = {
            cross_product_name(
                a, b
            ): f"if({pivot} > {floor}, {cross_product_name(a, control)} * {cross_product_name(b, control)} / {pivot}, 0D)"
            for a, b in combinations_with_replacement([*controls[done:], *others], 2)
        }
        sums = _update_columns(
            sums, {name: f"{name} - {part}" for name, part in explained.items()}
        )
    return sums


def coefficient_name(target: str, feature: str) -> str:
    """The name of the column with the effect of `feature` on `target`."""
    return f"{target}_per_{feature}"


def coefficient_names(targets: Sequence[str], features: Sequence[str]) -> list[str]:
    """The names of all effects of `features` on `targets`."""
    return [
        coefficient_name(target, feature) for target in targets for feature in features
    ]


def prediction_expr(target: str, features: Sequence[str], value: str = "{}") -> str:
    """The sum of each coefficient times `value`, a template that is filled with its feature's name."""
    return (
        "("
        + " + ".join(
            f"{coefficient_name(target, name)} * ({value.format(name)})"
            for name in features
        )
        + ")"
    )


def fit_ridge(
    sums: DataFrame, targets: Sequence[str], penalties: dict[str, float]
) -> DataFrame:
    """Replace the sums by the coefficients of a ridge regression of each target.

    `penalties` names the features. A coefficient is drawn towards the value it already has in `sums`, as
    joined from a broader group, or else towards zero. It gets halfway from there to its least-squares
    value once the feature's sum of squares equals the penalty.
    """
    features, penalized = list(penalties), {}
    for feature, penalty in penalties.items():
        penalized[cross_product_name(feature, feature)] = (
            f"{cross_product_name(feature, feature)} + {double(penalty)}"
        )
        for target in targets:
            if (prior := coefficient_name(target, feature)) in sums.columns:
                penalized[cross_product_name(feature, target)] = (
                    f"{cross_product_name(feature, target)} + {double(penalty)} * {prior}"
                )
    triangular = partial_out(_update_columns(sums, penalized), features, targets).drop(
        *coefficient_names(targets, features)
    )

    solved = {}
    for target in targets:
        for index, feature in reversed(list(enumerate(features))):
            later = [
                f"{cross_product_name(feature, other)} * {coefficient_name(target, other)}"
                for other in features[index + 1 :]
            ]
            remainder = " - ".join([cross_product_name(feature, target), *later])
            solved[coefficient_name(target, feature)] = (
                f"({remainder}) / {cross_product_name(feature, feature)}"
            )
    return add_derived_columns(triangular, **solved).drop(
        *cross_product_names([*features, *targets])
    )
