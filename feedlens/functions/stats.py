"""Test statistics and tail probabilities as column expressions.

Tail probabilities come from Apache Commons Math, which ships with Spark, through
``try_reflect``: the two-sided Student tail is the regularized incomplete beta function
``I_x(df/2, 1/2)`` at ``x = df / (df + t^2)`` and the two-sided normal tail is
``erfc(|z| / sqrt 2)``; the chi-square tail is the regularized gamma function ``Q``. ``try_reflect`` yields NULL instead of failing on NULL input.
These run once per test (per group of ``by`` keys), never per event.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.functions.columns import col

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def _reflect(cls: str, method: str, *args: Column) -> Column:
    return F.try_reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def student_two_sided_p(t: str | Column, df: str | Column) -> Column:
    """Two-sided p-value of a t statistic with ``df`` degrees of freedom."""
    t, df = col(t), col(df)
    x = F.try_divide(df, df + t * t)
    ok = t.isNotNull() & df.isNotNull() & (df > 0) & ~F.isnan(t)
    p = _reflect(_BETA, "regularizedBeta", x, df / F.lit(2.0), F.lit(0.5))
    return F.when(ok, F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))


def normal_two_sided_p(z: str | Column) -> Column:
    """Two-sided p-value ``erfc(z / sqrt 2)``, capped at 1, of a statistic already taken as a magnitude.

    ``z`` is ``|x - mean| / sd``, or that minus a continuity correction, which can make it
    slightly negative when ``x`` equals its mean; the p-value is then 1, not the tail of
    ``|z|``.
    """
    z = col(z)
    p = _reflect(_ERF, "erfc", z / F.lit(math.sqrt(2.0)))
    return F.when(z.isNotNull() & ~F.isnan(z), F.least(p, F.lit(1.0)))


def chi_square_upper_p(x: str | Column, df: str | Column) -> Column:
    """Upper tail of the chi-square distribution with ``df`` degrees of freedom."""
    return _reflect(_GAMMA, "regularizedGammaQ", col(df) / F.lit(2.0), col(x) / F.lit(2.0))


def student_t(n_a, mean_a, var_a, n_b, mean_b, var_b) -> tuple[Column, Column]:
    """Pooled-variance t statistic and its degrees of freedom from two samples' moments."""
    n_a, n_b = col(n_a).cast("double"), col(n_b).cast("double")
    df = n_a + n_b - F.lit(2.0)
    pooled = F.try_divide((n_a - 1) * col(var_a) + (n_b - 1) * col(var_b), df)
    se = F.sqrt(pooled * (F.try_divide(F.lit(1.0), n_a) + F.try_divide(F.lit(1.0), n_b)))
    t = F.try_divide(col(mean_a) - col(mean_b), se)
    return t, df


def welch_t(n_a, mean_a, var_a, n_b, mean_b, var_b) -> tuple[Column, Column]:
    """Unequal-variance t statistic and its Welch-Satterthwaite degrees of freedom."""
    n_a, n_b = col(n_a).cast("double"), col(n_b).cast("double")
    q_a = F.try_divide(col(var_a), n_a)
    q_b = F.try_divide(col(var_b), n_b)
    t = F.try_divide(col(mean_a) - col(mean_b), F.sqrt(q_a + q_b))
    df = F.try_divide((q_a + q_b) * (q_a + q_b),
                      F.try_divide(q_a * q_a, n_a - 1) + F.try_divide(q_b * q_b, n_b - 1))
    return t, df


def mann_whitney_z(u: str | Column, n_a, n_b, tie_sum: str | Column) -> Column:
    """Normal approximation of U with tie and continuity corrections.

    ``tie_sum`` is the sum of ``c^3 - c`` over distinct values with ``c`` tied observations.
    """
    n_a, n_b = col(n_a).cast("double"), col(n_b).cast("double")
    n = n_a + n_b
    variance = n_a * n_b / F.lit(12.0) * (n + 1 - F.try_divide(col(tie_sum), n * (n - 1)))
    return F.try_divide(F.abs(col(u) - n_a * n_b / F.lit(2.0)) - F.lit(0.5), F.sqrt(variance))
