"""Per-series statistics: profiles, quartiles, outliers, distributions and correlations.

Whole-series statistics are either grouped aggregations on the series keys
(partial aggregation first) or whole-partition window aggregates, which reuse
the series partitioning of the input and need no join back to the rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUARTILE_PROBS = (0.25, 0.75)


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, non-missing count (neither NULL nor NaN), total rows."""
    counts = []
    for name, dtype in df.dtypes:
        c = F.col(f"`{name}`")
        cond = c.isNotNull()
        if dtype in ("double", "float"):
            cond = cond & ~F.isnan(c)
        counts.append(F.count_if(cond).alias(name))
    agg = df.agg(F.count(F.lit(1)).alias("__rows"), *counts)
    rows = [
        F.struct(F.lit(name).alias("column_name"), F.lit(dtype).alias("data_type"),
                 F.col(f"`{name}`").cast("bigint").alias("non_missing"), F.col("__rows").alias("rows"))
        for name, dtype in df.dtypes
    ]
    return agg.select(F.inline(F.array(*rows)))


def describe_columns(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Per series and column: count, mean, sample std, min, interpolated quartiles, max.

    Quartiles interpolate linearly at rank ``p·(n−1)`` (exact ``percentile``).
    """
    long = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        list(keys), list(cols), "column_name", "value")
    q = F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (
        long.groupBy(*keys, "column_name")
        .agg(F.count("value").alias("count"), F.avg("value").alias("mean"),
             F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
             q.alias("__q"), F.max("value").alias("max"))
        .select(*keys, "column_name", "count", "mean", "std", "min",
                F.col("__q")[0].alias("p25"), F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p75"), "max")
    )


def quartiles(df: DataFrame, col: str = "close", keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Q1, Q3 and IQR of the present values per series (NULL when there are none)."""
    q = F.percentile(col, F.array(*[F.lit(p) for p in QUARTILE_PROBS]))
    return (df.groupBy(*keys).agg(q.alias("__q"))
            .select(*keys, F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("q3"))
            .withColumn("iqr", F.col("q3") - F.col("q1")))


def iqr_fences(df: DataFrame, col: str = "close", k: float = 1.5, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Tukey fences ``Q1 − k·IQR`` and ``Q3 + k·IQR`` per series."""
    q = quartiles(df, col, keys)
    return q.select(*keys, (F.col("q1") - F.lit(k) * F.col("iqr")).alias("lower_fence"),
                    (F.col("q3") + F.lit(k) * F.col("iqr")).alias("upper_fence"))


def flag_iqr_outliers(df: DataFrame, col: str = "close", k: float = 1.5,
                      keys: Sequence[str] = ("symbol",), order: str = "date") -> DataFrame:
    """Every row with its 0-based ``position`` in the series and an ``is_outlier`` flag.

    Fences come from a whole-partition window aggregate, so the rows are never
    joined back to a statistics table.
    """
    whole = Window.partitionBy(*keys)
    w = Window.partitionBy(*keys).orderBy(order)
    q = F.percentile(col, F.array(*[F.lit(p) for p in QUARTILE_PROBS])).over(whole)
    df = df.withColumns({"position": (F.row_number().over(w) - 1).cast("bigint"), "__q": q})
    iqr = F.col("__q")[1] - F.col("__q")[0]
    lower = F.col("__q")[0] - F.lit(k) * iqr
    upper = F.col("__q")[1] + F.lit(k) * iqr
    flag = F.coalesce((F.col(col) < lower) | (F.col(col) > upper), F.lit(False))
    return df.withColumn("is_outlier", flag).drop("__q")


def iqr_outliers(df: DataFrame, col: str = "close", k: float = 1.5,
                 keys: Sequence[str] = ("symbol",), order: str = "date") -> DataFrame:
    """Rows strictly outside the series' IQR fences, with their 0-based position; nothing removed."""
    return flag_iqr_outliers(df, col, k, keys, order).where("is_outlier").drop("is_outlier")


def outlier_summary(df: DataFrame, col: str = "close", k: float = 1.5,
                    keys: Sequence[str] = ("symbol",), order: str = "date") -> DataFrame:
    """Per series: number of outliers and their positions ascending (empty when none)."""
    flagged = flag_iqr_outliers(df, col, k, keys, order)
    return flagged.groupBy(*keys).agg(
        F.count_if("is_outlier").alias("outliers"),
        F.sort_array(F.collect_list(F.when(F.col("is_outlier"), F.col("position")))).alias("positions"),
    )


def return_histogram(df: DataFrame, col: str = "log_ret", bins: int = 50,
                     keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max; last bin closed, empty bins kept.

    A zero range is widened by 0.5 on each side.  Bin ``b`` covers
    ``[lo + (b−1)w, lo + b·w)``; the assignment is checked against those edges.
    """
    keys = list(keys)
    whole = Window.partitionBy(*keys)
    x = F.col(col)
    df = df.where(x.isNotNull()).withColumns({"__lo": F.min(x).over(whole), "__hi": F.max(x).over(whole)})
    same = F.col("__lo") == F.col("__hi")
    df = df.withColumns({
        "__lo": F.when(same, F.col("__lo") - 0.5).otherwise(F.col("__lo")),
        "__hi": F.when(same, F.col("__hi") + 0.5).otherwise(F.col("__hi")),
    }).withColumn("__w", (F.col("__hi") - F.col("__lo")) / F.lit(float(bins)))
    lo, w = F.col("__lo"), F.col("__w")
    b0 = F.least(F.greatest(F.floor((x - lo) / w) + 1, F.lit(1)), F.lit(bins))
    df = df.withColumn("__b0", b0)
    b = F.col("__b0")
    fixed = (F.when((b > 1) & (x < lo + (b - 1) * w), b - 1)
             .when((b < bins) & (x >= lo + b * w), b + 1).otherwise(b))
    counts = (df.withColumn("bin", fixed.cast("int"))
              .groupBy(*keys, "__lo", "__w", "bin").agg(F.count(F.lit(1)).alias("count"))
              .groupBy(*keys, "__lo", "__w")
              .agg(F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("__m")))
    return (counts.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
            .select(*keys, "bin",
                    (F.col("__lo") + (F.col("bin") - 1) * F.col("__w")).alias("lower"),
                    (F.col("__lo") + F.col("bin") * F.col("__w")).alias("upper"),
                    F.coalesce(F.col("__m")[F.col("bin")], F.lit(0)).cast("bigint").alias("count")))


def return_density(df: DataFrame, col: str = "log_ret", grid: int = 200, bins: int = 50,
                   keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Gaussian kernel density on an even ``grid`` from min to max, bandwidth ``s·n^(−1/5)``.

    ``scaled`` multiplies the density by ``n·(max − min)/bins`` to match the
    histogram's counts.  Series with fewer than 2 values or zero spread give no
    rows.  Each value meets each grid point once and partial aggregation folds
    the products per grid point.
    """
    keys = list(keys)
    whole = Window.partitionBy(*keys)
    x = F.col(col)
    df = (df.where(x.isNotNull())
          .withColumns({"__n": F.count(x).over(whole), "__s": F.stddev_samp(x).over(whole),
                        "__lo": F.min(x).over(whole), "__hi": F.max(x).over(whole)})
          .where((F.col("__n") >= 2) & (F.col("__s") > 0)))
    h = F.col("__s") * F.pow(F.col("__n").cast("double"), F.lit(-0.2))
    df = df.withColumn("__h", h).withColumn("__point", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))))
    g = F.col("__lo") + F.col("__point") * (F.col("__hi") - F.col("__lo")) / F.lit(float(grid - 1))
    df = df.withColumn("__gx", g)
    z = (F.col("__gx") - x) / F.col("__h")
    agg = df.groupBy(*keys, "__point", "__gx", "__n", "__h", "__lo", "__hi").agg(
        F.sum(F.exp(-0.5 * z * z)).alias("__k"))
    density = F.col("__k") / (F.col("__n") * F.col("__h") * F.lit(math.sqrt(2 * math.pi)))
    return agg.select(*keys, F.col("__point").cast("int").alias("point"), F.col("__gx").alias("x"),
                      density.alias("density"),
                      (density * F.col("__n") * (F.col("__hi") - F.col("__lo")) / F.lit(float(bins))).alias("scaled"))


def correlation_matrix(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` per series (``len(cols)²`` rows).

    Each pair uses the rows where both are present; NULL with fewer than 2 such
    rows or zero variance.  Values are first centred by their series mean (a
    whole-partition window, no extra exchange); covariance does not depend on
    the shift, and centring keeps the plain sums well conditioned.  Each row is
    then expanded into its fixed set of column pairs (``k(k+1)/2``, independent
    of the data) and one narrow grouped aggregation of simple sums per
    (series, pair) follows, with partial aggregation before the shuffle.  Zero
    variance is decided exactly with min = max over the pair's rows, so a
    constant column gives NULL rather than rounding noise.
    """
    cols = list(cols)
    whole = Window.partitionBy(*keys)
    centred = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in cols]).withColumns(
        {f"__z_{c}": F.col(c) - F.avg(c).over(whole) for c in cols})
    pairs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            pairs.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                                  F.col(a).alias("va"), F.col(b).alias("vb"),
                                  F.col(f"__z_{a}").alias("za"), F.col(f"__z_{b}").alias("zb")))
    long = centred.select(*keys, F.inline(F.array(*pairs)))
    both = F.col("va").isNotNull() & F.col("vb").isNotNull()
    za, zb = F.when(both, F.col("za")), F.when(both, F.col("zb"))
    va, vb = F.when(both, F.col("va")), F.when(both, F.col("vb"))
    agg = long.groupBy(*keys, "a", "b").agg(
        F.count_if(both).alias("n"), F.sum(za).alias("sa"), F.sum(zb).alias("sb"), F.sum(za * zb).alias("sab"),
        F.sum(za * za).alias("saa"), F.sum(zb * zb).alias("sbb"),
        (F.min(va) < F.max(va)).alias("vary_a"), (F.min(vb) < F.max(vb)).alias("vary_b"))
    n = F.col("n").cast("double")
    sxy = F.col("sab") - F.col("sa") * F.col("sb") / n
    sxx = F.col("saa") - F.col("sa") * F.col("sa") / n
    syy = F.col("sbb") - F.col("sb") * F.col("sb") / n
    ok = (F.col("n") >= 2) & F.col("vary_a") & F.col("vary_b") & (sxx > 0) & (syy > 0)
    value = F.when(ok, F.least(F.greatest(sxy / F.sqrt(sxx * syy), F.lit(-1.0)), F.lit(1.0)))
    forward = F.struct(F.col("a").alias("col_a"), F.col("b").alias("col_b"), value.alias("corr"))
    backward = F.struct(F.col("b").alias("col_a"), F.col("a").alias("col_b"), value.alias("corr"))
    mirrored = F.when(F.col("a") == F.col("b"), F.array(forward)).otherwise(F.array(forward, backward))
    return agg.select(*keys, F.inline(mirrored))


def redundant_pairs(corr: DataFrame, cols: Sequence[str], threshold: float = 0.99) -> DataFrame:
    """Pairs (a before b in ``cols``) correlated at ``threshold`` or above."""
    rank = {c: i for i, c in enumerate(cols)}
    pos = F.create_map(*[x for c, i in rank.items() for x in (F.lit(c), F.lit(i))])
    return corr.where(F.col("col_a").isin(list(cols)) & F.col("col_b").isin(list(cols))
                      & (pos[F.col("col_a")] < pos[F.col("col_b")]) & (F.col("corr") >= threshold))


def return_tails(df: DataFrame, col: str = "log_ret", keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Population skewness and excess kurtosis; fat-tailed when kurtosis > 0.

    NULL with fewer than 2 values or zero variance.
    """
    agg = df.groupBy(*keys).agg(F.count(col).alias("n"), F.var_pop(col).alias("__v"),
                                F.skewness(col).alias("__sk"), F.kurtosis(col).alias("__ku"))
    ok = (F.col("n") >= 2) & (F.col("__v") > 0)
    return agg.select(*keys, "n", F.when(ok, F.col("__sk")).alias("skewness"),
                      F.when(ok, F.col("__ku")).alias("kurtosis"),
                      F.when(ok, F.col("__ku") > 0).alias("fat_tailed"))


def approx_quartiles(df: DataFrame, col: str = "close", keys: Sequence[str] = ("symbol",),
                     accuracy: int = 10000) -> DataFrame:
    """Approximate Q1 and Q3 with rank error about ``n / accuracy``; memory is bounded per series."""
    q = F.percentile_approx(col, F.array(*[F.lit(p) for p in QUARTILE_PROBS]), accuracy)
    return (df.groupBy(*keys).agg(F.count(col).alias("n"), q.alias("__q"))
            .where(F.col("n") >= 1)
            .select(*keys, "n", F.col("__q")[0].alias("q1_est"), F.col("__q")[1].alias("q3_est")))


def approx_distinct(df: DataFrame, col: str, keys: Sequence[str], rsd: float = 0.01,
                    out: str = "distinct_est") -> DataFrame:
    """HyperLogLog++ estimate of distinct ``col`` values per group (relative std ``rsd``)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(col, rsd).alias(out))
