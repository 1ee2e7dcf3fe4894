"""Student's t distribution."""

from statistics import NormalDist


def t_quantile(probability: float, dof: int) -> float:
    """Approximate the quantile for large degrees of freedom (Abramowitz and Stegun, formula 26.7.5)."""
    z = NormalDist().inv_cdf(probability)
    return (
        z
        + (z**3 + z) / (4 * dof)
        + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * dof**2)
        + (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / (384 * dof**3)
    )


def two_sided_p_value(t: str, dof: str) -> str:
    """Compute P(|T| >= |t|) using the regularized incomplete beta function from Spark's bundled Commons Math."""
    x = f"({dof}) / (({dof}) + pow({t}, 2))"
    beta_method = "'org.apache.commons.math3.special.Beta', 'regularizedBeta'"
    return f"double(reflect({beta_method}, {x}, ({dof}) / 2D, 0.5D))"
