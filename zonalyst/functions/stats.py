"""Statistical column expressions built from Spark built-ins.

Spark has no Student-t or normal distribution function, so the two tail
probabilities are written as classical finite series folded with the
``aggregate`` higher-order function. They run JVM-side inside whole-stage
code generation and are evaluated on already-aggregated rows (one per zone
and measure), never on daily data.

Series used (Abramowitz and Stegun):

* Student t, 26.7.3 and 26.7.4: with ``theta = atan(|t| / sqrt(nu))`` and
  ``c = cos(theta)^2``, ``P(|T| <= t)`` is ``2 theta / pi`` for ``nu = 1``,
  ``sin(theta) * S_even`` for even ``nu`` and
  ``2 / pi * (theta + sin(theta) cos(theta) * S_odd)`` for odd ``nu > 1``,
  where the S are nested Horner sums in ``c``.
* Normal, 26.2.11: ``2 Phi(z) - 1 = sqrt(2 / pi) exp(-z^2 / 2) *
  sum_k z^(2k+1) / (1 * 3 * ... * (2k+1))``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Terms of the normal series; 120 terms reach double precision up to z = 8.
_NORMAL_TERMS = 120
# Above this |z| the two-sided normal tail is below 1.3e-15 and is returned as 0.
_NORMAL_CUTOFF = 8.0


def _fold_down(upper: Column, step) -> Column:
    """Fold ``acc = step(acc, k)`` for k from ``upper`` down to 1, starting at 1.0."""
    ks = F.when(
        upper >= 1, F.sequence(upper.cast("int"), F.lit(1), F.lit(-1))
    ).otherwise(F.array().cast("array<int>"))
    return F.aggregate(ks, F.lit(1.0), step)


def student_t_two_sided_p(t: Column, nu: Column) -> Column:
    """Two-sided tail probability ``P(|T| >= |t|)`` of Student's t with ``nu`` degrees of freedom.

    ``nu`` is a positive integer column. Null when either input is null or
    ``nu < 1``. The result is clamped to [0, 1].
    """
    nu_i = nu.cast("int")
    nu_d = nu.cast("double")
    at = F.abs(t.cast("double"))
    theta = F.atan(at / F.sqrt(nu_d))
    c = nu_d / (nu_d + at * at)
    odd = nu_i % 2
    upper = F.floor(nu_i / 2).cast("int") - 1
    acc = _fold_down(
        upper,
        lambda a, k: F.lit(1.0) + a * c * (2 * k - 1 + odd).cast("double") / (2 * k + odd).cast("double"),
    )
    central = (
        F.when(nu_i == 1, 2.0 * theta / F.lit(3.141592653589793))
        .when(odd == 0, F.sin(theta) * acc)
        .otherwise(2.0 / F.lit(3.141592653589793) * (theta + F.sin(theta) * F.cos(theta) * acc))
    )
    p = F.greatest(F.least(F.lit(1.0) - central, F.lit(1.0)), F.lit(0.0))
    return F.when(nu_i.isNull() | (nu_i < 1) | t.isNull(), F.lit(None).cast("double")).otherwise(p)


def normal_two_sided_p(z: Column) -> Column:
    """Two-sided normal tail ``2 (1 - Phi(|z|))``; 0 above |z| = 8, null for null."""
    az = F.abs(z.cast("double"))
    z2 = az * az
    acc = _fold_down(F.lit(_NORMAL_TERMS), lambda a, k: F.lit(1.0) + a * z2 / (2 * k + 1).cast("double"))
    series = F.lit(1.0) - F.sqrt(F.lit(2.0 / 3.141592653589793)) * F.exp(-z2 / 2.0) * az * acc
    p = F.greatest(F.least(series, F.lit(1.0)), F.lit(0.0))
    return F.when(z.isNull(), F.lit(None).cast("double")).when(az > _NORMAL_CUTOFF, F.lit(0.0)).otherwise(p)


def ln_gamma(x: Column) -> Column:
    """Natural logarithm of the gamma function for ``x`` > 0: Stirling's series at x + 10, and the recurrence back to x."""
    y = x + 10.0
    w = 1.0 / (y * y)
    tail = (1 / 12.0 - w * (1 / 360.0 - w * (1 / 1260.0 - w * (1 / 1680.0 - w / 1188.0)))) / y
    steps = F.aggregate(F.sequence(F.lit(0), F.lit(9)), F.lit(0.0), lambda a, k: a + F.ln(x + k.cast("double")))
    return (y - 0.5) * F.ln(y) - y + 0.9189385332046727 + tail - steps


def gamma_share_below(x: Column, shape: Column) -> Column:
    """Share of a gamma distribution of the given shape and scale 1 that lies below ``x``; 0 for ``x`` <= 0.

    The series of the lower incomplete gamma function (Abramowitz and Stegun, 6.5.29), with as many terms
    as its largest ones need. Shapes above 1e5 are so close to normal that the Wilson-Hilferty cube root is exact
    to 1e-8.
    """
    steep = F.sqrt(shape)
    far = x > shape + 12.0 * steep + 60.0
    many = shape > 1e5
    terms = F.when(far | many | (x <= 0), 1).otherwise(F.ceil(F.greatest(x - shape, F.lit(0.0)) + 9.0 * steep + 60.0)).cast("int")
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def add(acc: Column, k: Column) -> Column:
        term = acc["term"] * x / (shape + k.cast("double"))
        return F.struct(term.alias("term"), (acc["sum"] + term).alias("sum"))

    series = F.aggregate(F.sequence(F.lit(1), terms), start, add, lambda acc: acc["sum"])
    share = F.exp(shape * F.ln(x) - x - ln_gamma(shape + 1.0)) * series
    cube = 3.0 * steep * (F.cbrt(x / shape) - 1.0 + 1.0 / (9.0 * shape))
    upper = normal_two_sided_p(cube) / 2.0
    near_normal = F.when(cube > 0, 1.0 - upper).otherwise(upper)
    known = x.isNotNull() & shape.isNotNull()
    # Named once: within a choice, Spark would sum the series again for every mention.
    return F.when(x <= 0, 0.0).when(far, 1.0).when(many, near_normal).when(known, F.least(share, F.lit(1.0)))


# Wichura's rational approximation of the normal quantile (algorithm AS 241): numerator and denominator,
# constant term first, for probabilities within 0.425 of one half, and for those further out.
_QUANTILE_MIDDLE = (
    (3.3871328727963666080, 133.14166789178437745, 1971.5909503065514427, 13731.693765509461125,
     45921.953931549871457, 67265.770927008700853, 33430.575583588128105, 2509.0809287301226727),
    (1.0, 42.313330701600911252, 687.18700749205790830, 5394.1960214247511077,
     21213.794301586595867, 39307.895800092710610, 28729.085735721942674, 5226.4952788528545610),
)
_QUANTILE_OUTER = (
    (1.42343711074968357734, 4.63033784615654529590, 5.76949722146069140550, 3.64784832476320460504,
     1.27045825245236838258, 0.241780725177450611770, 0.0227238449892691845833, 0.000774545014278341407640),
    (1.0, 2.05319162663775882187, 1.67638483018380384940, 0.689767334985100004550,
     0.148103976427480074590, 0.0151986665636164571966, 0.000547593808499534494600, 1.05075007164441684324e-9),
)


def normal_quantile(p: Column, limit: float = 5.0) -> Column:
    """The standard normal quantile of ``p``, kept within ``limit`` (at most 5) on both sides."""

    def ratio(tables, x: Column) -> Column:
        sums = []
        for table in tables:
            value = F.lit(table[-1])
            for c in reversed(table[:-1]):
                value = value * x + c
            sums.append(value)
        return sums[0] / sums[1]

    q = p - 0.5
    out = F.sqrt(-F.ln(F.greatest(F.least(p, 1.0 - p), F.lit(1e-10)))) - 1.6
    far = F.signum(q) * ratio(_QUANTILE_OUTER, out)
    z = F.when(F.abs(q) <= 0.425, q * ratio(_QUANTILE_MIDDLE, 0.180625 - q * q)).otherwise(far)
    return F.when(z > limit, limit).when(z < -limit, -limit).otherwise(z)


def round_half_away(c: Column, places: int) -> Column:
    """Round half away from zero to ``places`` decimals, as the exact decimal value would round.

    Sums and means of values written with a few decimals carry binary noise
    (an exact 421.165 may arrive as 421.16499999999996), so the value is
    first rounded to 9 places, which removes that noise, and then to
    ``places`` with Spark's half-away-from-zero ``round``.
    """
    return F.round(F.round(c, 9), places)


def ols_fit(y: str, x: str, prefix: str) -> list[Column]:
    """Aggregate expressions of an ordinary least-squares fit of ``y`` on ``x``.

    Returns ``<prefix>_n``, ``_sxx``, ``_syy``, ``_sxy``, ``_slope`` and
    ``_intercept`` columns, computed from Spark's decomposable ``regr_*``
    aggregates (rows where either value is null are skipped), so the fit
    runs as a partial plus final aggregate.
    """
    yc, xc = F.col(y), F.col(x).cast("double")
    return [
        F.regr_count(yc, xc).alias(f"{prefix}_n"),
        F.regr_sxx(yc, xc).alias(f"{prefix}_sxx"),
        F.regr_syy(yc, xc).alias(f"{prefix}_syy"),
        F.regr_sxy(yc, xc).alias(f"{prefix}_sxy"),
        F.regr_slope(yc, xc).alias(f"{prefix}_slope"),
        F.regr_intercept(yc, xc).alias(f"{prefix}_intercept"),
    ]


def ols_statistics(prefix: str) -> dict[str, Column]:
    """Slope, intercept, r², standard error and two-sided p-value from :func:`ols_fit` columns.

    Conventions for degenerate series: one point gives nulls; a constant
    series gives slope 0, r² 0, standard error 0 and p 1; a perfect
    non-constant fit (including two points) gives standard error 0 and p 0.
    """
    n = F.col(f"{prefix}_n")
    sxx, syy, sxy = F.col(f"{prefix}_sxx"), F.col(f"{prefix}_syy"), F.col(f"{prefix}_sxy")
    defined = (n >= 2) & (sxx > 0)
    constant = defined & (syy == 0)
    null = F.lit(None).cast("double")
    slope = F.when(constant, F.lit(0.0)).when(defined, F.col(f"{prefix}_slope")).otherwise(null)
    intercept = F.when(defined, F.col(f"{prefix}_intercept")).otherwise(null)
    r2 = F.when(constant, F.lit(0.0)).when(defined, F.least(sxy * sxy / (sxx * syy), F.lit(1.0))).otherwise(null)
    resid = F.greatest(syy - sxy * sxy / sxx, F.lit(0.0))
    nu = n - 2
    stderr = (
        F.when(~defined, null)
        .when(nu <= 0, F.lit(0.0))
        .otherwise(F.sqrt(resid / nu.cast("double") / sxx))
    )
    t = slope / stderr
    p = (
        F.when(~defined, null)
        .when(constant, F.lit(1.0))
        .when(stderr == 0, F.lit(0.0))
        .otherwise(student_t_two_sided_p(t, nu))
    )
    return {"slope": slope, "intercept": intercept, "r_squared": r2, "std_error": stderr, "p_value": p}


def mann_kendall_s(values: Column) -> Column:
    """Mann-Kendall S of an array of doubles in time order: sum of sign(x_j - x_i) over i < j.

    The series is one value per year, so its length is bounded by the
    calendar; the double fold runs on that short array without materialising
    any pair rows.
    """
    n = F.size(values)
    js = F.when(n >= 2, F.sequence(F.lit(2), n)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(
        js,
        F.lit(0.0),
        lambda s, j: s
        + F.aggregate(
            F.slice(values, 1, j - 1),
            F.lit(0.0),
            lambda acc, xi: acc + F.signum(F.element_at(values, j) - xi),
        ),
    )
