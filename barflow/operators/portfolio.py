"""The mix of a market's series whose value swings least.

Centred returns make a series a point in a space of at most 3,653 days, and the variance of a mix is
its squared distance from zero. An active-set method finds the nearest mix from few points; Spark holds all
series and names those that would still lower the variance. The driver keeps only series that carry
weight, at most one more than there are days, and about as many that were named last.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.session import run_folder

HISTORY_MONTHS = 120
FETCHED = 64
# Points that join a mix at once, at least.
JOINING = 32
# How far the standard deviation of a mix may lie above the smallest possible one.
TOLERANCE = 1e-6


def least_norm_weights(points: np.ndarray, tolerance: float = TOLERANCE, start: np.ndarray | None = None) -> np.ndarray:
    """Weights, none negative and 1 together, of the mix of points (rows) that lies nearest to zero.

    ``start`` holds weights to go on from. Every point gets a tiny axis of its own, far below the tolerance, so that
    copies have one best mix too. Points that would bring the mix nearer join many at once, and those
    that get no weight leave again.
    """
    own = tolerance ** 2 / 16
    if start is None:
        start = np.zeros(len(points))
        start[np.argmin(np.einsum("ij,ij->i", points, points))] = 1.0

    def level_of(weights: np.ndarray) -> float:
        mix = weights @ points
        return float(mix @ mix) + own * float(weights @ weights)

    weights, level = start, level_of(start)
    while True:
        mix = weights @ points
        with_mix, square = points @ mix, float(mix @ mix)
        if square <= tolerance ** 2 or square - with_mix.min() <= tolerance * square ** 0.5:
            return weights
        used = np.flatnonzero(weights)
        room = max(min(max(len(used), JOINING), points.shape[1] + 1 - len(used)), 1)
        others = np.flatnonzero((weights == 0) & (with_mix < level))
        used = np.append(used, others[np.argsort(with_mix[others])[:room]])
        chosen = points[used]
        products = chosen @ chosen.T + own * np.eye(len(used))
        products = products * (len(used) / np.trace(products)) + 1.0
        for mix_of in (_quick_mix, _careful_mix):
            found = np.zeros(len(points))
            found[used] = mix_of(products, weights[used])
            if (reached := level_of(found)) < level:
                break
        else:
            return weights  # no more than rounding is left
        weights, level = found, reached


def _quick_mix(products: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A mix of points with these inner products: what would get a negative weight is dropped together.

    This takes few steps, but may end at a worse mix than the given one.
    """
    kept = np.arange(len(weights))
    while True:
        target = np.linalg.solve(products[np.ix_(kept, kept)], np.ones(len(kept)))
        if (target > 0).all():
            found = np.zeros(len(weights))
            found[kept] = target / target.sum()
            return found
        kept = kept[target > 0]


def _careful_mix(products: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A better mix than the given one: goes towards the best and drops only what reaches zero first."""
    kept = np.ones(len(weights), bool)
    while True:
        inverse = np.zeros_like(products)
        inverse[np.ix_(kept, kept)] = np.linalg.inv(products[np.ix_(kept, kept)])
        exact = True
        while True:
            target = np.where(kept, inverse.sum(axis=1), 0.0)
            target /= target.sum()
            falling = kept & (target <= 0)
            if not falling.any():
                if exact:
                    return target
                weights = target
                break  # once more, without the rounding of the updates
            steps = np.full(len(weights), np.inf)
            steps[falling] = weights[falling] / np.maximum(weights[falling] - target[falling], 1e-300)
            out = steps <= steps.min()
            weights = np.where(out, 0.0, np.maximum(weights + steps.min() * (target - weights), 0.0))
            kept &= ~out
            if steps.min() == 0:
                break
            inverse -= inverse[:, out] @ np.linalg.solve(inverse[np.ix_(out, out)], inverse[out])
            exact = False


def centred_returns(bars: DataFrame, days: np.ndarray, key: str = "symbol", order: str = "date") -> DataFrame:
    """Per series its returns between consecutive days, less their mean, and their sample deviation.

    The price of a day is the latest close up to it. Series without a bar on the last day, with a
    price that is missing, infinite or not above 0 on any day, or with one price throughout are left
    out. The returns are divided by the root of their number less one, so that the inner product
    of two series is their sample covariance.
    """
    def of_series(table: pa.Table) -> pa.Table:
        at, close = table[order].to_numpy().astype("datetime64[D]"), table["close"].to_numpy()
        sequence = np.argsort(at)
        present = sequence[~np.isnan(close[sequence])]
        latest = np.searchsorted(at[present], days, side="right") - 1
        held = at.max() == days[-1] and latest[0] >= 0
        price = close[present[latest]] if held else np.zeros(1)
        held = held and np.isfinite(price).all() and price.min() > 0 and price.min() < price.max()
        change = price[1:] / price[:-1] - 1 if held else np.zeros(1)
        change = (change - change.mean()) / max(len(change) - 1, 1) ** 0.5
        return pa.table({key: table[key][:1], "volatility": [float(np.sqrt(change @ change))],
                         "returns": pa.array([change], pa.list_(pa.float64()))})[:int(held)]

    last = days[-1].item()
    daily = bars.where(F.col(order) <= F.lit(last)).select(key, order, F.col("close").cast("double").alias("close"))
    kind = bars.schema[key].dataType.simpleString()
    return daily.groupBy(key).applyInArrow(of_series, f"`{key}` {kind}, volatility double, returns array<double>")


def least_variance_mix(bars: DataFrame, key: str = "symbol", order: str = "date", months: int = HISTORY_MONTHS,
                       fetched: int = FETCHED, tolerance: float = TOLERANCE) -> DataFrame:
    """Per series its weight in the mix with the smallest deviation of daily returns, and its own volatility.

    bars hold one row per series and day. The period is the given number of months up to the latest
    bar; fewer than three days in it give no rows. The deviation of the mix is at most tolerance
    above the smallest that any weights reach: by Cauchy and Schwarz, no mix has a smaller one than
    the least covariance of a series with this mix, divided by the deviation of this mix.
    """
    spark = bars.sparkSession
    newest = bars.agg(F.max(order).alias("last"))
    period = bars.select(order).distinct().join(F.broadcast(newest), F.col(order) > F.add_months("last", -months))
    days = np.array(sorted(r[0] for r in period.select(order).collect()), dtype="datetime64[D]")
    if len(days) < 3:
        return bars.select(key, F.lit(0.0).alias("weight"), F.lit(0.0).alias("volatility")).limit(0)
    folder = run_folder(spark, "centred-returns")
    centred_returns(bars, days, key, order).write.parquet(folder)
    series = spark.read.parquet(folder)

    names, points, weights = np.empty(0, object), np.empty((0, len(days) - 1)), np.empty(0)
    better, before = series.orderBy("volatility", key), np.inf
    while True:
        # As many again as carry weight, so that few passes over all series do.
        table = better.select(key, "returns").limit(max(fetched, len(names))).toArrow()
        fresh = ~np.isin(table[key].to_numpy(), names)
        if not fresh.any():
            break
        new = table["returns"].combine_chunks().flatten().to_numpy().reshape(-1, len(days) - 1)[fresh]
        names, points = np.append(names, table[key].to_numpy()[fresh]), np.concatenate([points, new])
        weights = least_norm_weights(points, tolerance / 2, np.append(weights, np.zeros(len(new))) if len(weights) else None)
        used = np.flatnonzero(weights)
        names, points, weights = names[used], points[used], weights[used]
        mix = weights @ points
        deviation = float(np.sqrt(mix @ mix))
        if deviation <= tolerance or deviation >= before:
            break
        before = deviation
        with_mix = F.aggregate(F.zip_with("returns", F.lit(mix), lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
        better = (series.withColumn("with_mix", with_mix)
                  .where(F.col("with_mix") < deviation * (deviation - tolerance)).orderBy("with_mix", key))
    chosen = spark.createDataFrame([(n, float(w)) for n, w in zip(names, weights)], f"`{key}` {bars.schema[key].dataType.simpleString()}, weight double")
    return (series.join(F.broadcast(chosen), key, "left")
            .select(key, F.coalesce("weight", F.lit(0.0)).alias("weight"), "volatility"))
