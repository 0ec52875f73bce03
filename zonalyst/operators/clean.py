"""Cleaning of daily station weather.

All station-level work is keyed on (zone, city) and expressed with window
functions over one hash partitioning of the daily rows: a station's series
is bounded by its number of days (and repeats), so no window partition grows
with the size of the whole table, while the table itself is spread over as
many tasks as there are stations. Interpolation, the first-of-day flag and
the final dedupe share that single exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonalyst.functions.classify import season
from zonalyst.functions.scalar import one_row
from zonalyst.schemas import COORDINATES, MEASURES, STATION_KEY, require_columns

SENTINEL = -999.0
STATION_ROWS = 300_000  # rows that a task sorts by station, about


def _is_missing(c: Column, sentinel: float) -> Column:
    return c.isNull() | F.isnan(c) | (c == F.lit(sentinel))


def nullify_sentinel(
    df: DataFrame,
    cols: Sequence[str] = (*COORDINATES, *MEASURES),
    sentinel: float = SENTINEL,
) -> DataFrame:
    """Turn the missing-value sentinel and NaN into null in ``cols``; other values stay.

    Row count and order are unchanged; columns absent from ``df`` are skipped.
    """
    present = [c for c in cols if c in df.columns]
    return df.withColumns(
        {c: F.when(_is_missing(F.col(c), sentinel), F.lit(None).cast("double")).otherwise(F.col(c)) for c in present}
    )


def add_calendar(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``year``, ``month`` and ``quarter`` from a date column.

    When there is no date column but ``YEAR``/``MO`` (and optionally ``DY``)
    columns exist, the date is built from them; without a day column every
    row lands on day 1.
    """
    if date_col not in df.columns:
        upper = {c.upper(): c for c in df.columns}
        if "YEAR" in upper and "MO" in upper:
            day = F.col(upper["DY"]) if "DY" in upper else F.lit(1)
            df = df.withColumn(
                date_col, F.make_date(F.col(upper["YEAR"]).cast("int"), F.col(upper["MO"]).cast("int"), day.cast("int"))
            )
        else:
            raise ValueError("no date column and no YEAR/MO columns to build one")
    elif dict(df.dtypes)[date_col] == "string":
        df = df.withColumn(date_col, F.try_to_date(F.col(date_col)))
    d = F.col(date_col)
    return df.withColumns({"year": F.year(d), "month": F.month(d), "quarter": F.quarter(d)})


def add_season(df: DataFrame, month_col: str = "month") -> DataFrame:
    """Add the season name of each row's month."""
    return df.withColumn("season", season(F.col(month_col)))


def _station_window(keys: Sequence[str], order: Sequence[Column]) -> Window:
    return Window.partitionBy(*keys).orderBy(*order)


def spread_stations(df: DataFrame, rows: int, keys: Sequence[str] = STATION_KEY) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt by station over as many tasks as keep each one's share small.

    Windows over stations sort a task's whole share several times, so with a fixed number of tasks the memory
    of each would grow with the table. The rows are left as they are when the session's cores suffice.
    """
    tasks = -(-rows // STATION_ROWS)
    return df.repartition(tasks, *keys) if tasks > df.sparkSession.sparkContext.defaultParallelism else df


def _last_known(cols: Sequence[str], pos: str, window: Window, prefix: str) -> dict[str, Column]:
    """Value and position of the last known row of each of ``cols`` in ``window``, as ``<prefix>_value_<c>`` and ``<prefix>_pos_<c>``.

    They are plain numbers, which a window updates in place; a struct of both would be copied for every row.
    """
    found = {}
    for c in cols:
        found[f"{prefix}_value_{c}"] = F.last(c, True).over(window)
        found[f"{prefix}_pos_{c}"] = F.last(F.when(F.col(c).isNotNull(), F.col(pos)), True).over(window)
    return found


def interpolate_gaps(
    df: DataFrame,
    cols: Sequence[str] = MEASURES,
    keys: Sequence[str] = STATION_KEY,
    order: Sequence[str] = ("date", "seq"),
) -> DataFrame:
    """Linear interpolation of nulls by row position within each series.

    A null at position i between known values (p, vp) and (n, vn) becomes
    ``vp + (vn - vp) * (i - p) / (n - p)``; nulls after the last known value
    take it; nulls before the first stay null. Positions count rows.

    The previous known point comes from a running ``last(..., ignorenulls)``
    over the ascending order, the next one from the same over the descending
    order (a frame running to the partition end would be quadratic). Both
    windows share one partitioning, so the plan holds one exchange.
    """
    present = [c for c in cols if c in df.columns]
    pos = "__pos"
    w_pos = _station_window(keys, [F.col(o).asc() for o in order])
    out = df.withColumn(pos, F.row_number().over(w_pos))
    # The forward running window uses the very ordering that numbered the
    # rows, so it runs on the same sorted data (no second sort) and sees rows
    # in position order. The backward one orders by the position itself, a
    # total order: exact repeats tie on (date, seq), and the nearest known
    # copy must win.
    w_up = w_pos.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_down = _station_window(keys, [F.col(pos).desc()]).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = _last_known(present, pos, w_up, "__prev")
    out = out.withColumns(prev)
    nxt = _last_known(present, pos, w_down, "__next")
    out = out.withColumns(nxt)
    filled = {}
    for c in present:
        pv, pp, nv, np_ = (F.col(f"{side}_{part}_{c}") for side in ("__prev", "__next") for part in ("value", "pos"))
        between = pv + (nv - pv) * (F.col(pos) - pp).cast("double") / (np_ - pp).cast("double")
        filled[c] = (
            F.when(F.col(c).isNotNull(), F.col(c))
            .when(pp.isNull(), F.lit(None).cast("double"))
            .when(np_.isNull(), pv)
            .otherwise(between)
        )
    out = out.withColumns(filled)
    return out.drop(pos, *prev.keys(), *nxt.keys())


def means_after_interpolation(
    df: DataFrame,
    cols: Sequence[str] = MEASURES,
    plain: Sequence[str] = COORDINATES,
    keys: Sequence[str] = STATION_KEY,
    order: Sequence[str] = ("date", "seq"),
) -> DataFrame:
    """One row: the mean of each of ``cols`` as :func:`interpolate_gaps` would fill it, and of ``plain`` as is.

    The interpolated rows are never built. A gap of k nulls between known
    values vp and vn sums to k·(vp + vn)/2, so each known row, seeing only
    the known point before it (a running window over the ascending order),
    adds its value plus the gap that ends on it; the nulls after a station's
    last known value add that value once each. Per-station sums combine in a
    station aggregate on the existing (zone, city) partitioning, then in a
    partial plus final global aggregate: one sort of the rows instead of the
    two that the interpolation itself needs. Columns named ``__mean_<c>``.
    """
    present = [c for c in cols if c in df.columns]
    pos = "__pos"
    w = _station_window(keys, [F.col(o).asc() for o in order])
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    rows = df.withColumn(pos, F.row_number().over(w))
    rows = rows.withColumns(_last_known(present, pos, before, "__before"))
    station_aggs = [F.max(pos).alias("__last_pos")]
    for c in present:
        gap = (F.col(pos) - F.col(f"__before_pos_{c}") - 1).cast("double")
        known = F.col(c).isNotNull()
        station_aggs += [
            F.sum(F.when(known, F.col(c) + F.coalesce(gap * (F.col(f"__before_value_{c}") + F.col(c)) / 2.0, F.lit(0.0)))).alias(f"__s_{c}"),
            F.sum(F.when(known, F.lit(1) + F.coalesce(gap, F.lit(0.0)))).alias(f"__n_{c}"),
            F.max(F.when(known, F.col(pos))).alias(f"__lp_{c}"),
            F.max_by(F.col(c), F.when(known, F.col(pos))).alias(f"__lv_{c}"),
        ]
    for c in plain:
        station_aggs += [F.sum(c).alias(f"__s_{c}"), F.count(c).cast("double").alias(f"__n_{c}")]
    stations = rows.groupBy(*keys).agg(*station_aggs)
    totals = []
    for c in present:
        trailing = (F.col("__last_pos") - F.col(f"__lp_{c}")).cast("double")
        total_s = F.col(f"__s_{c}") + F.coalesce(trailing * F.col(f"__lv_{c}"), F.lit(0.0))
        total_n = F.col(f"__n_{c}") + F.coalesce(trailing, F.lit(0.0))
        totals.append((F.sum(total_s) / F.sum(total_n)).alias(f"__mean_{c}"))
    for c in plain:
        totals.append((F.sum(f"__s_{c}") / F.sum(f"__n_{c}")).alias(f"__mean_{c}"))
    return stations.agg(*totals)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] = ("zone", "city", "date"),
    order: Sequence[str] = ("seq",),
) -> DataFrame:
    """Keep the last row per key in ``order`` (the largest ``seq`` by default).

    Written as ``max_by`` over a struct so that it runs as a partial plus
    final aggregate: map-side combining shrinks a hot key before the
    shuffle, and the result does not depend on row order or repeats.
    """
    others = [c for c in df.columns if c not in keys]
    order_key = F.struct(*[F.col(o) for o in order])
    payload = F.struct(*[F.col(c) for c in others])
    agg = df.groupBy(*keys).agg(F.max_by(payload, order_key).alias("__row"))
    return agg.select(*keys, *[F.col("__row")[c].alias(c) for c in others]).select(*df.columns)


def first_per_key(
    df: DataFrame,
    keys: Sequence[str] = ("zone", "city", "date"),
    order: Sequence[str] = ("seq",),
) -> DataFrame:
    """Keep the first row per key in ``order`` as a partial plus final aggregate (see :func:`latest_per_key`)."""
    others = [c for c in df.columns if c not in keys]
    order_key = F.struct(*[F.col(o) for o in order])
    payload = F.struct(*[F.col(c) for c in others])
    agg = df.groupBy(*keys).agg(F.min_by(payload, order_key).alias("__row"))
    return agg.select(*keys, *[F.col("__row")[c].alias(c) for c in others]).select(*df.columns)


CLEAN_COLUMNS = (
    "zone",
    "city",
    "date",
    "year",
    "month",
    "quarter",
    "season",
    *COORDINATES,
    *MEASURES,
    "seq",
)


def clean_daily(
    df: DataFrame,
    measures: Sequence[str] = MEASURES,
    sentinel: float = SENTINEL,
    coordinates: Sequence[str] = COORDINATES,
) -> DataFrame:
    """Clean raw daily weather into one gap-filled row per station and day.

    A caller that reads few ``measures`` or ``coordinates`` names them: the others are left out, and as
    both passes over the rows then need the same columns, they share one scan and one exchange.

    Steps, in order: sentinel and NaN to null; per station (zone, city),
    rows in (date, seq) order with repeats kept, linear interpolation of the
    measures; remaining nulls of measures and coordinates filled with the
    column mean over all rows after interpolation; per (zone, city, date)
    the row with the smallest seq; calendar columns and season.

    The first-of-day flag is computed in the same ascending window as the
    interpolation (the first row of a date in (date, seq) order has the
    smallest seq), so the whole chain runs on one exchange by station. The
    fill means come from :func:`means_after_interpolation`, a one-row
    aggregate that reads the same exchange, used as a scalar subquery.
    """
    require_columns(df, ["zone", "city", "date", "seq", *coordinates], "daily weather")
    base = nullify_sentinel(df, (*coordinates, *measures), sentinel)
    for m in measures:
        if m not in base.columns:
            base = base.withColumn(m, F.lit(None).cast("double"))
    w = Window.partitionBy(*STATION_KEY).orderBy(F.col("date").asc(), F.col("seq").asc())
    base = base.withColumn(
        "__first_of_day", F.coalesce(F.lag("date").over(w) != F.col("date"), F.lit(True))
    )
    interpolated = interpolate_gaps(base, measures)
    means = one_row(means_after_interpolation(base.drop("__first_of_day"), measures, coordinates))
    fill = (*measures, *coordinates)
    filled = interpolated.withColumns({c: F.coalesce(F.col(c), means[f"__mean_{c}"]) for c in fill})
    kept = filled.filter(F.col("__first_of_day"))
    out = add_season(add_calendar(kept))
    return out.select(*[c for c in CLEAN_COLUMNS if c in fill or c not in (*MEASURES, *COORDINATES)])


QUARANTINE_RULES = ("nan_value", "temperature_order", "negative_rain", "out_of_range")


def quarantine_rule(
    measures: Sequence[str] = MEASURES,
    sentinel: float = SENTINEL,
    low: float = -30.0,
    high: float = 60.0,
) -> Column:
    """The first validation rule a raw daily row breaks, or null when it passes.

    Rules in order: ``nan_value`` (a measure is NaN); ``temperature_order``
    (Tmax below Tmin, both known); ``negative_rain`` (rain below 0);
    ``out_of_range`` (a known temperature outside [low, high] °C). The
    sentinel and null never fail a rule.
    """

    def known(c: str) -> Column:
        return F.col(c).isNotNull() & ~F.isnan(F.col(c)) & (F.col(c) != F.lit(sentinel))

    any_nan = F.lit(False)
    for m in measures:
        any_nan = any_nan | F.coalesce(F.isnan(F.col(m)), F.lit(False))
    temps = ("temperature", "temperature_max", "temperature_min")
    out_of_range = F.lit(False)
    for t in temps:
        out_of_range = out_of_range | (known(t) & ((F.col(t) < low) | (F.col(t) > high)))
    order_bad = known("temperature_max") & known("temperature_min") & (F.col("temperature_max") < F.col("temperature_min"))
    rain_bad = known("precipitation") & (F.col("precipitation") < 0)
    return (
        F.when(any_nan, F.lit("nan_value"))
        .when(order_bad, F.lit("temperature_order"))
        .when(rain_bad, F.lit("negative_rain"))
        .when(out_of_range, F.lit("out_of_range"))
        .otherwise(F.lit(None).cast("string"))
    )


def split_quarantine(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw daily rows into (passing rows unchanged, failing rows with their rule)."""
    tagged = df.withColumn("__rule", quarantine_rule())
    passing = tagged.filter(F.col("__rule").isNull()).drop("__rule")
    failing = tagged.filter(F.col("__rule").isNotNull()).select(
        "seq", "zone", "city", "date", F.col("__rule").alias("rule")
    )
    return passing, failing
