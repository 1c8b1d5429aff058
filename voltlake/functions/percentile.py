"""Fleet-wide percentiles that scale to very large columns.

``exact_percentile`` returns the discrete percentile: the smallest value ``v``
such that at least a fraction ``q`` of the values are at most ``v``.  It never
sorts or collects the column.  Each pass counts the values in a few thousand
ranges and goes on inside the one that holds the answer, until that range is a
single value.  A pass is one small aggregate, whatever the size of the table.

``approx_percentile`` needs one pass.  Tasks keep KLL sketches of what they read, which are
merged in levels, so no task ever holds those of the whole table.  It returns a value
that occurs in the data; with the default size its rank is off by less than 0.1 %.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.functions.columns import clean

#: Values that a sketch keeps at its top level.
SKETCH_SIZE = 4096
#: Groups that the tasks' sketches are merged into, one level after the other, before the last merge.
LEVELS = (4096, 64)
# Value ranges per counting pass, and the width beyond which they grow with the value.
RANGES = 4096
WIDE = 1e6


def approx_profile(df: DataFrame, column: str, q: float = 0.95, size: int = SKETCH_SIZE) -> DataFrame:
    """One row from one pass: min, mean, approximate percentile ``p`` and max of a column.

    NULL and NaN don't count; without other values all four are NULL.
    """
    v = F.col("v")
    merge = [F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.sum("total").alias("total"), F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(size)).alias("sketch")]
    parts = (
        df.select(clean(column).cast("double").alias("v")).where(v.isNotNull()).groupBy(F.spark_partition_id().alias("part"))
        .agg(F.min(v).alias("lo"), F.max(v).alias("hi"), F.sum(v).alias("total"), F.count(v).alias("n"), F.kll_sketch_agg_double(v, F.lit(size)).alias("sketch"))
    )
    for groups in LEVELS:
        parts = parts.groupBy(F.pmod("part", F.lit(groups)).alias("part")).agg(*merge)
    found = F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q)))
    return parts.agg(*merge).select(F.col("lo").alias("min"), (F.col("total") / F.col("n")).alias("mean"), found.alias("p"), F.col("hi").alias("max"))


def approx_percentile(df: DataFrame, column: str, q: float = 0.95, size: int = SKETCH_SIZE) -> float | None:
    """Approximate discrete percentile of the non-null, non-NaN values of a column."""
    return approx_profile(df, column, q, size).first()["p"]


def target_rank(n: int, q: float) -> int:
    """The 1-based rank r such that the answer is the smallest v with count(x <= v) >= r."""
    pct = round(q * 100)
    if abs(pct - q * 100) < 1e-9:
        return max(1, (pct * n + 99) // 100)
    return max(1, math.ceil(q * n - 1e-9))


def _scaled(v: F.Column) -> F.Column:
    return F.signum(v) * F.log1p(F.abs(v))


def exact_percentile(df: DataFrame, column: str, q: float = 0.95) -> float | None:
    """Exact discrete percentile of the non-null, non-NaN values of a column.

    Infinite values count as the smallest or largest.  Three or four passes settle
    measures of ordinary spread.
    """
    if not 0.0 < q <= 1.0:
        raise ValueError("q must lie in (0, 1]")
    v = F.col("v")
    values = df.select(clean(column).cast("double").alias("v")).where(v.isNotNull())
    finite = F.abs(v) != F.lit(math.inf)
    ends = values.agg(F.count("*"), F.min(F.when(finite, v)), F.max(F.when(finite, v)), F.count_if(v == -math.inf), F.count_if(finite)).first()
    n, lo, hi, below, inside = ends
    if n == 0:
        return None
    r = target_rank(n, q)
    if r <= below:
        return -math.inf
    if r > below + inside:
        return math.inf
    while lo < hi:
        scale = _scaled if hi - lo > WIDE and math.log1p(abs(hi)) * (hi > 0 or -1) != math.log1p(abs(lo)) * (lo > 0 or -1) else lambda x: x
        start, end = scale(F.lit(lo)), scale(F.lit(hi))
        # Halved, so that the width of the widest range stays finite.
        place = F.floor((scale(v) / 2 - start / 2) / (end / 2 - start / 2) * RANGES)
        counted = (
            values.where(v.between(lo, hi)).groupBy(F.least(place, F.lit(RANGES - 1)).alias("place"))
            .agg(F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
        )
        for row in sorted(counted.collect()):
            if below + row["n"] >= r:
                lo, hi = row["lo"], row["hi"]
                break
            below += row["n"]
    return lo


def percentile(df: DataFrame, column: str, q: float = 0.95, exact: bool = True):
    """Discrete percentile of a column, exact or from the one-pass sketch."""
    return exact_percentile(df, column, q) if exact else approx_percentile(df, column, q)
