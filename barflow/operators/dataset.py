"""Model-input preparation: min-max scaling, sliding sequences and chronological splits.

Bounds are whole-partition window aggregates over the series, so scaling
needs no join; sequences are ``collect_list`` over a fixed 15-row frame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.operators.cleaning import FEATURES


def minmax_fit(rows: DataFrame, cols: Sequence[str] = FEATURES, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Min and max of each column per series, one row per series and feature."""
    agg = rows.groupBy(*keys).agg(*[F.min(F.col(c).cast("double")).alias(f"{c}__min") for c in cols],
                                  *[F.max(F.col(c).cast("double")).alias(f"{c}__max") for c in cols])
    entries = [F.struct(F.lit(c).alias("feature"), F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
               for c in cols]
    return agg.select(*keys, F.inline(F.array(*entries)))


def scale_to_unit(v: Column, lo: Column, hi: Column) -> Column:
    """``(v − lo)/(hi − lo)``, or 0 when the bounds are equal."""
    return F.when(hi == lo, F.lit(0.0)).otherwise((v - lo) / (hi - lo))


def minmax_scale(rows: DataFrame, cols: Sequence[str] = FEATURES, keys: Sequence[str] = ("symbol",),
                 fit_mask: Column | None = None) -> DataFrame:
    """Scale each column to 0–1 with its series' min and max (from rows where ``fit_mask`` holds)."""
    whole = Window.partitionBy(*keys)
    out = {}
    for c in cols:
        v = F.col(c).cast("double")
        fit = v if fit_mask is None else F.when(fit_mask, v)
        out[c] = scale_to_unit(v, F.min(fit).over(whole), F.max(fit).over(whole))
    return rows.withColumns(out)


def scale_target(rows: DataFrame, target: str = "close", keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """A separate 0–1 scaler for the target: the scaled value with its bounds."""
    whole = Window.partitionBy(*keys)
    v = F.col(target).cast("double")
    return rows.withColumns({f"{target}_min": F.min(v).over(whole), f"{target}_max": F.max(v).over(whole)}) \
        .withColumn(f"{target}_scaled", scale_to_unit(v, F.col(f"{target}_min"), F.col(f"{target}_max")))


def sequence_windows(scaled: DataFrame, cols: Sequence[str] = FEATURES, size: int = 15,
                     keys: Sequence[str] = ("symbol",), order: str = "date", target: str = "close") -> DataFrame:
    """Sample i: ``x`` = rows i … i+size−1 (oldest first), ``y`` = target of row i+size.

    ``date`` and ``sample_id`` belong to the label row; ``x`` and ``y`` are
    single precision.  A series of M rows gives ``max(M − size, 0)`` samples.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    vec = F.array(*[F.col(c).cast("float") for c in cols])
    df = scaled.withColumns({
        "__rn": F.row_number().over(w),
        "x": F.collect_list(vec).over(w.rowsBetween(-size, -1)),
    })
    return (df.where(F.col("__rn") > size)
            .select(*keys, order, (F.col("__rn") - size - 1).cast("bigint").alias("sample_id"),
                    "x", F.col(target).cast("float").alias("y")))


def model_samples(rows: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "date", size: int = 15,
                  train_fraction: float = 0.8, fit_on: str = "all") -> DataFrame:
    """Scaled ``size``-row sequences with next-row close labels and an 80/20 chronological split.

    ``fit_on="all"`` fits the scaler on every kept row; ``fit_on="train"``
    fits it only on the rows training samples touch (rows ``0 … T+size−1``,
    ``T = floor(fraction·S)``; with T = 0 the first ``size`` rows).  The row
    number and series size are computed once and serve the scaler mask, the
    sample ids and the split.
    """
    if fit_on not in ("all", "train"):
        raise ValueError("fit_on must be 'all' or 'train'")
    w = Window.partitionBy(*keys).orderBy(order)
    whole = Window.partitionBy(*keys)
    rn, n = F.col("__m_rn"), F.col("__m_n")
    df = rows.withColumns({"__m_rn": F.row_number().over(w), "__m_n": F.count(F.lit(1)).over(whole)})
    n_train = F.floor(F.greatest(n - size, F.lit(0)) * F.lit(train_fraction))
    mask = rn <= n_train + size if fit_on == "train" else None
    scaled = minmax_scale(df, FEATURES, keys, mask)
    vec = F.array(*[F.col(c).cast("float") for c in FEATURES])
    sample_id = (rn - size - 1).cast("bigint")
    return (scaled.withColumn("x", F.collect_list(vec).over(w.rowsBetween(-size, -1)))
            .where(rn > size)
            .select(*keys, order, sample_id.alias("sample_id"), "x", F.col("close").cast("float").alias("y"),
                    F.when(sample_id < n_train, "train").otherwise("test").alias("split")))


def feature_drift(rows: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "date", size: int = 15,
                  train_fraction: float = 0.8) -> DataFrame:
    """Per series and feature, how far the rows behind the training samples differ from those in them.

    ``drift`` is the greatest difference between the two distributions (Kolmogorov and Smirnov's
    statistic), ``outside`` the share of later rows beyond the range of training rows. Values are
    rounded to 6 decimals first, so rounding noise breaks no ties. Series without a training sample
    have no rows.
    """
    w, whole = Window.partitionBy(*keys).orderBy(order), Window.partitionBy(*keys)
    n_train = F.floor(F.greatest(F.count(F.lit(1)).over(whole) - size, F.lit(0)) * F.lit(train_fraction))
    split = rows.withColumns({"n_train": n_train, "train": F.row_number().over(w) <= n_train + size}).where("n_train >= 1")
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.round(F.col(c).cast("double"), 6).alias("value")) for c in FEATURES])
    counts = (split.select(*keys, "train", F.explode(values).alias("v")).groupBy(*keys, "v.feature", "v.value")
              .agg(F.count_if("train").alias("trained"), F.count_if(~F.col("train")).alias("tested")))
    series = Window.partitionBy(*keys, "feature")
    upto = series.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = {c: F.sum(c).over(upto) / F.sum(c).over(series) for c in ("trained", "tested")}
    seen = F.when(F.col("trained") > 0, F.col("value"))
    compared = counts.withColumns({"gap": F.abs(share["trained"] - share["tested"]),
                                   "beyond": (F.col("value") < F.min(seen).over(series)) | (F.col("value") > F.max(seen).over(series))})
    return compared.groupBy(*keys, "feature").agg(
        F.sum("trained").alias("train_rows"), F.sum("tested").alias("test_rows"), F.max("gap").alias("drift"),
        (F.coalesce(F.sum(F.when(F.col("beyond"), F.col("tested"))), F.lit(0)) / F.sum("tested")).alias("outside"))
