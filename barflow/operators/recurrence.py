"""First-order linear recurrences evaluated with window functions.

Exponential averages follow ``y_t = c_t * y_{t-1} + u_t`` with ``0 < c_t <= 1``
and ``y_{-1} = 0``.  Spark has no recursive window function, so the recurrence
is unrolled: with ``D_t = sum_{i<=t} -ln c_i`` (non-decreasing),

    y_t = sum_{j<=t} u_j * exp(-(D_t - D_j)).

The rows of a series are cut into blocks of constant ``floor(D / B)``.  Inside a
block every exponent lies in ``[0, B)``, so a running sum of
``u_j * exp(D_j - B*block)`` never overflows.  The previous block's last value
carries the history; anything older is weighted by less than ``exp(-B)``
(``B = 42`` gives 6e-19), below double precision for values of similar size.

The whole computation is three window passes over the series (one exchange on
the series keys, reused by every pass), stays in the JVM and streams through
each series without holding it in memory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of one block on the decay scale: history older than one block weighs < e^-42.
BLOCK_DECAY = 42.0


def linear_recurrences(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    groups: Sequence[tuple[str, str, Mapping[str, Column | tuple[Column, str]]]],
) -> DataFrame:
    """Add one column per recurrence.

    ``groups`` holds ``(tag, block_decay, {output: u or (u, decay)})``.  Each
    group cuts its series into blocks of ``floor(block_decay / B)``.  A term
    given as ``(u, decay)`` has its own decay column and shares the group's
    blocks; this is exact to the same ``exp(-B)`` bound provided ``decay``
    grows at least as fast as ``block_decay`` on every row (so its history
    also fades across one block) and at most a few times faster (so its
    exponents stay far from overflow inside a block).  A NULL ``u`` counts as
    0.  The outputs are not masked: rows before the first input hold 0.
    """
    keys = list(keys)
    unbounded = Window.unboundedPreceding
    norm = []
    for tag, block_decay, terms in groups:
        norm.append((tag, block_decay, {
            out: (t if isinstance(t, tuple) else (t, block_decay)) for out, t in terms.items()}))
    for tag, block_decay, terms in norm:
        blk = f"__{tag}_blk"
        df = df.withColumn(blk, F.floor(F.col(block_decay) / BLOCK_DECAY))
        wb = Window.partitionBy(*keys, blk).orderBy(order)
        running = wb.rowsBetween(unbounded, Window.currentRow)
        whole = wb.rowsBetween(unbounded, Window.unboundedFollowing)
        offsets = {}
        for out, (_, decay) in terms.items():
            if decay == block_decay:
                offsets[out] = F.col(blk) * F.lit(BLOCK_DECAY)
            else:
                offsets[out] = F.col(f"__{out}_offset")
        firsts = {f"__{out}_offset": F.first(decay).over(running)
                  for out, (_, decay) in terms.items() if decay != block_decay}
        if firsts:
            df = df.withColumns(firsts)
        cols = {
            f"__{out}_local": F.sum(F.coalesce(u, F.lit(0.0)) * F.exp(F.col(decay) - offsets[out])).over(running)
            * F.exp(offsets[out] - F.col(decay))
            for out, (u, decay) in terms.items()
        }
        cols[f"__{tag}_end"] = F.row_number().over(wb) == F.count(F.lit(1)).over(whole)
        df = df.withColumns(cols).drop(*firsts)

    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(unbounded, -1)
    outs = {}
    drop = []
    for tag, _, terms in norm:
        end = F.col(f"__{tag}_end")
        for out, (_, decay) in terms.items():
            local = F.col(f"__{out}_local")
            prev_local = F.last(F.when(end, local), True).over(before)
            prev_decay = F.last(F.when(end, F.col(decay)), True).over(before)
            outs[out] = local + F.coalesce(prev_local * F.exp(prev_decay - F.col(decay)), F.lit(0.0))
            drop.append(f"__{out}_local")
        drop += [f"__{tag}_blk", f"__{tag}_end"]
    return df.withColumns(outs).drop(*drop)
