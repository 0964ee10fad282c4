"""Mix sources to target weights, as output shards that each hold every source in proportion.

Documents fall into blocks by a hash, more blocks for a larger source. A source takes whole blocks, some
of them several times, and of one last block only the documents below a hash limit. Sources too small
for a block of their own share blocks, and each has a hash limit of its own. Which block goes to which
shard comes from a splitting tree: the exact block counts are divided between two halves of the shards
by a multivariate hypergeometric draw, and so on down to single shards.

Sources, their sizes and their targets stay in DataFrames. The driver handles block totals only, about
MOST_BLOCKS of them whatever the number of sources.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from barflow.llm.corpus import stored
from barflow.sources.tables import read_table

MOST_BLOCKS = 1 << 16
MOST_REPEATS = 3
SHARD_WORDS = 1 << 24
SHARDS_PER_BLOCK = 1 / 16
BLOCK = "owner string, small boolean, at int, shards array<int>, whole int, cut boolean"


def word_count(text: str = "text") -> Column:
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def _keyed(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """columns of docs with source, key (a hash that decides where a document goes) and place, which tells repeated rows apart."""
    return docs.select(*columns, "source", F.xxhash64("doc_id", "text").alias("key"), F.monotonically_increasing_id().alias("place"))


def ranked_sources(totals: DataFrame) -> DataFrame:
    """totals with rank, each source's place by code point from 0, null last.

    Ranges of names are ranked apart and then shifted, so no task sorts all sources.
    """
    last = F.col("source").isNull().alias("last")
    ranges = stored(totals.withColumn("last", last).repartitionByRange("last", "source").withColumn("range", F.spark_partition_id()), "mix-sources")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("range").agg(F.count(F.lit(1)).alias("n")).select("range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("range").orderBy("last", "source")) - 1
    return ranges.withColumn("place", place).join(starts, "range").withColumn("rank", F.col("before") + F.col("place")).drop("range", "last", "before", "place")


def source_targets(totals: DataFrame, weights: dict[str | None, float] | None = None, repeats: float = MOST_REPEATS) -> DataFrame:
    """source, size and target of each source of totals (source, size).

    Sources share the sum of sizes by weight, with none above repeats times its size; others take the
    excess. Without weights these are 1, 2, 3 and again, in order of the sources' names.
    """
    spark = totals.sparkSession
    if weights is None:
        weighed = ranked_sources(totals).withColumn("weight", 1 + F.col("rank") % 3)
    else:
        given = spark.createDataFrame([(k, float(v)) for k, v in weights.items()], "named string, weight double")
        weighed = totals.join(given, F.col("source").eqNullSafe(F.col("named")), "left").withColumn("weight", F.coalesce("weight", F.lit(1.0)))
    weighed = stored(weighed.select("source", "size", F.col("weight").cast("double")), "mix-weights")
    most, full = F.col("size") * repeats, F.lit(False)
    before = -1
    while True:  # each round fills further sources, or ends
        n, left, weight = weighed.agg(F.count_if(full), F.sum("size") - F.coalesce(F.sum(F.when(full, most)), F.lit(0.0)),
                                      F.sum(F.when(~full, F.col("weight")))).first()
        share = F.lit(float(left or 0)) * F.col("weight") / F.lit(weight or 1.0)
        if n == before or not weight:
            return weighed.select("source", "size", F.when(full, most).otherwise(share).cast("double").alias("target"))
        before, full = n, share > most


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal each source's blocks to shards: one row per shard, with the exact quotas as column sums."""
    if shards == 1:
        return quotas[None]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)])


def mixing_plan(docs: DataFrame, weights: dict[str | None, float] | None = None, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """What the mix takes: of each source (how many blocks it has, whole rounds, hash limit), and of each block."""
    spark = docs.sparkSession
    sized = stored(_keyed(docs, word_count().alias("words")), "mix-sizes")
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("words").alias("size")), weights), "mix-targets")
    total = targets.agg(F.sum("size")).first()[0] or 0
    block_words = max(1, -(-total // MOST_BLOCKS))
    planned = targets.withColumn("blocks", F.expr(f"cast(size div {block_words} as int)")).withColumn(
        "rounds", F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(0).cast("int"))

    large = planned.where("blocks > 0")  # at most MOST_BLOCKS sources, and as many blocks
    in_blocks = sized.join(F.broadcast(large.select(F.col("source").alias("of"), "blocks")), F.col("source").eqNullSafe(F.col("of")))
    sizes: dict[str | None, dict[int, int]] = {}
    for r in in_blocks.groupBy("source", F.expr("cast(pmod(key, blocks) as int)").alias("at")).agg(F.sum("words").alias("n")).collect():
        sizes.setdefault(r["source"], {})[r["at"]] = r["n"]
    sources = sorted(large.collect(), key=lambda r: (r.source is None, r.source or ""))

    taken, cuts = [], []  # per large source: how often it takes each block; the last block and what that still gives
    for r in sources:
        own = sorted(sizes[r.source])
        ends = list(accumulate(sizes[r.source][b] for b in own))
        rest = r.target - r.rounds * r["size"]
        whole = bisect_right(ends, rest) if rest > 0 else 0
        taken.append({b: r.rounds + (k < whole) for k, b in enumerate(own)})
        if rest > 0 and whole < len(own):
            cuts.append((r.source, own[whole], rest - (ends[whole - 1] if whole else 0)))
    cut_at = {source: at for source, at, _ in cuts}

    # Small sources are cut as if they were one block.
    cut = spark.createDataFrame(cuts, "of string, cut_at int, rest double").unionByName(
        planned.where("blocks = 0").select(F.col("source").alias("of"), F.lit(0).alias("cut_at"), (F.col("target") - F.col("rounds") * F.col("size")).alias("rest")))
    by_source = planned.join(cut, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("key", "place").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inside = (_with_source(sized, stored(by_source, "mix-cuts")).where("pmod(key, greatest(blocks, 1)) = cut_at")
              .withColumn("upto", upto).where("rest > 0 and upto - words / 2 <= rest"))
    limits = inside.groupBy("source").agg(F.max(F.struct("key", "place")).alias("hash_limit")).withColumnRenamed("source", "of")
    by_source = by_source.join(limits, F.col("source").eqNullSafe(F.col("of")), "left").select("source", "size", "target", "blocks", "rounds", "hash_limit")

    small_words = total - sum(r["size"] for r in sources)
    shared = max(1, small_words // block_words)
    units = [sum(own.values()) + (r.source in cut_at) for r, own in zip(sources, taken)] + [shared * MOST_REPEATS]
    rng = np.random.default_rng(seed)
    shards = max(1, min(total // SHARD_WORDS, int(sum(units) * SHARDS_PER_BLOCK)))
    dealt = split_quotas(np.array(units, dtype=np.int64), shards, rng)
    rows = []
    for k, n in enumerate(units):
        to = iter(np.repeat(np.arange(shards), dealt[:, k])[rng.permutation(n)].tolist())
        if k == len(sources):
            rows += [(None, True, b, [next(to) for _ in range(MOST_REPEATS)], None, True) for b in range(shared)]
            continue
        source = sources[k].source
        for b, times in taken[k].items():
            last = cut_at.get(source) == b
            rows.append((source, False, b, [next(to) for _ in range(times + last)], times, last))
    return stored(by_source, "mix-plan"), spark.createDataFrame(rows, BLOCK).withColumn("shared", F.lit(shared))


def _with_source(docs: DataFrame, by_source: DataFrame) -> DataFrame:
    """docs with what is planned for their source. Spark broadcasts the plan if it is small, and splits large sources if not."""
    return docs.join(by_source.withColumnRenamed("source", "planned"), F.col("source").eqNullSafe(F.col("planned"))).drop("planned")


def _planned(docs: DataFrame, by_source: DataFrame, by_block: DataFrame) -> DataFrame:
    """docs (with source and key) with size, target and the shards that each document goes to."""
    shared = F.lit(by_block.first()["shared"])
    known = _with_source(docs, by_source).withColumn("is_small", F.col("blocks") == 0).withColumn(
        "block", F.pmod("key", F.when(F.col("is_small"), shared).otherwise(F.col("blocks"))).cast("int"))
    owner = F.when(~F.col("is_small"), F.col("source"))
    joined = known.join(F.broadcast(by_block.drop("shared")), owner.eqNullSafe(F.col("owner")) & (F.col("is_small") == F.col("small")) & (F.col("block") == F.col("at")))
    last = F.coalesce(F.col("cut") & (F.struct("key", "place") <= F.col("hash_limit")), F.lit(False)).cast("int")
    return joined.withColumn("shards", F.slice("shards", F.lit(1), F.coalesce("whole", "rounds") + last))


def mix_shares(docs: DataFrame, weights: dict[str | None, float] | None = None, seed: int = 0) -> DataFrame:
    """Per document: doc_id, size in words, source_size, target, taken words, and the shards it goes to.

    Sources share the corpus's total size by weight (1, 2, 3 and again, in order of their names with
    null last, unless weights are given), but none gives more than MOST_REPEATS times its size. A
    document is taken whole, once for each entry of shards. The same rows and seed give the same mix.
    Null and empty texts have size 0. Of repeated rows some may be taken once more than others. docs
    needs doc_id, text and source.
    """
    sized = _keyed(docs, "doc_id", word_count().alias("words"))
    return _planned(sized, *mixing_plan(docs, weights, seed)).select(
        "doc_id", F.col("words").alias("size"), F.col("size").alias("source_size"), "target", (F.col("words") * F.size("shards")).alias("taken"), "shards")


def mixed_documents(docs: DataFrame, weights: dict[str | None, float] | None = None, seed: int = 0) -> DataFrame:
    """The mix itself: documents with all their columns, repeated as often as taken, shard by shard in random order."""
    packed = _keyed(docs, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("d"))
    copies = _planned(packed, *mixing_plan(docs, weights, seed)).select("d", "key", F.posexplode("shards").alias("copy", "shard"))
    spread = F.pmod(F.xxhash64("key", "copy"), F.lit(64))  # a shard is written by several tasks
    return (copies.withColumn("spread", spread).repartition("shard", "spread")
            .sortWithinPartitions("shard", F.xxhash64("key", "copy", F.lit(seed))).select("d.*"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a mix by source takes of every document."""
    return mix_shares(read_table(spark, root, "documents"))
