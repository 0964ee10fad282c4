"""Similarity join of documents on the Jaccard similarity of their word n-grams.

Signatures follow the prefix principle. All n-grams have one order: those of a single document
first, then rare ones, then frequent ones. A document may miss at most a known number of its
n-grams in any partner, so one more than that, taken from the front, must hold a common one. Rare
n-grams are signatures alone. Frequent ones are dealt into groups and indexed as pairs within a
group; the prefix is extended by one n-gram for each group, which makes sure that partners share a
pair. N-grams of a single document are counted, but never indexed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from barflow.llm.code_exchange import BUCKET_CODES, ask_corpus
from barflow.llm.components import connected_components
from barflow.llm.corpus import CHUNK_BYTES, chunked, known_id, row_key, stored, text_size
from barflow.llm.words import WORD_BASE, mix, split_words, window_hashes
from barflow.sources.tables import read_table

WORD_BYTES = 6
RARE = 24
GROUP = 32
MOST_COUNTED = 255
FEATURES = ("doc_id long, key long, n_shingles long, set_code long, n_alone int, signatures array<long>, "
            "shared array<long>")


def shingle_sets(texts: pa.ChunkedArray, size: int) -> list[np.ndarray]:
    """Sorted distinct n-gram codes of each text; a text with fewer words is one n-gram."""
    words = split_words(texts, lower=True)
    codes, at = window_hashes(words, size)
    bounds = np.searchsorted(words.row[at], np.arange(len(words.offsets)))
    sets = [np.unique(codes[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    counts = words.per_row
    first = np.cumsum(counts) - counts
    for row in np.flatnonzero((counts > 0) & (counts < size)).tolist():
        code = np.full(1, counts[row], dtype=np.uint64)
        for word in words.code[first[row]:first[row] + counts[row]]:
            code = code * np.uint64(WORD_BASE) + word
        sets[row] = mix(code)
    return sets


def pair_signatures(codes: np.ndarray, needed: int, size: int, percent: int) -> list[np.ndarray]:
    """Signatures from frequent n-grams in order: pairs within a group, for each size that partners may have.

    The number of groups depends on the smaller partner's size, rounded down to a power of two, so
    both partners deal alike.
    """
    out = []
    smallest, largest = -(-size * percent // 100), size
    for level in range(smallest.bit_length(), largest.bit_length() + 1):
        groups = max(1, (1 << level - 1) // GROUP)
        group = (codes % np.uint64(groups)).astype(np.int64)
        again = np.ones(len(codes), dtype=bool)
        again[np.unique(group, return_index=True)[1]] = False
        upto = int(np.searchsorted(np.cumsum(again), needed)) + 1
        order = np.argsort(group[:upto], kind="stable")
        group, own = group[:upto][order], codes[:upto][order]
        for step in range(1, upto):
            same = group[step:] == group[:-step]
            if not same.any():
                break
            out.append(mix((own[:-step][same] * np.uint64(WORD_BASE) + own[step:][same]) ^ np.uint64(level)))
    return out


def document_features(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Per document: size and code of its n-gram set, and its signatures if it can have a partner."""
    size = text_size(docs)
    words = size // WORD_BYTES + 1
    bits = min(64, words.bit_length() + 6)
    cut = np.uint64(64 - bits)

    def ask(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        codes = np.concatenate(shingle_sets(table["text"], shingle)) >> cut
        return np.unique(codes, return_counts=True)

    def answer(group: np.ndarray, facts: np.ndarray) -> np.ndarray:
        total = np.add.reduceat(facts, np.flatnonzero(np.diff(group, prepend=-1)))
        return np.minimum(total, np.uint64(MOST_COUNTED))[group]

    def use(table: pa.Table, counted: np.ndarray) -> pa.Table:
        sets = shingle_sets(table["text"], shingle)
        spread = counted[np.unique(np.concatenate(sets) >> cut, return_inverse=True)[1]]
        rows, end = [], 0
        for codes in sets:
            n, end = len(codes), end + len(codes)
            found_in = spread[end - n:end]
            alone = int((found_in == 1).sum())
            needed = n - -(-n * percent // 100) + 1 - alone
            code = mix(codes + np.uint64(n)).sum(dtype=np.uint64).view(np.int64) if n else None
            signatures = shared = None
            if needed > 0 and n * (100 - percent) >= percent:  # smaller sets only equal their partners
                rare = codes[(found_in > 1) & (found_in <= RARE)][:needed]
                signatures = [rare]
                if len(rare) < needed:
                    signatures += pair_signatures(codes[found_in > RARE], needed - len(rare), n, percent)
                signatures, shared = np.concatenate(signatures).view(np.int64), codes[found_in > 1].view(np.int64)
            rows.append((n, code, alone, signatures, shared))
        columns = list(zip(*rows))
        return pa.table({
            "doc_id": table["doc_id"], "key": table["key"], "n_shingles": pa.array(columns[0], pa.int64()), "set_code": pa.array(columns[1], pa.int64()),
            "n_alone": pa.array(columns[2], pa.int32()), "signatures": pa.array(columns[3], pa.list_(pa.int64())),
            "shared": pa.array(columns[4], pa.list_(pa.int64())),
        })

    return ask_corpus(chunked(docs, max(1, -(-size // CHUNK_BYTES))), max(1, words // BUCKET_CODES),
                      ask, answer, use, FEATURES, bits)


def _enough(common: Column, percent: int) -> Column:
    """Whether sets a and b with so many common n-grams are similar enough."""
    return common * (100 + percent) >= percent * (F.col("a.n_shingles") + F.col("b.n_shingles"))


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set codes with what their n-gram sets have in common."""
    sets = sets.select("set_code", "n_shingles", "n_alone", "shared")
    common = F.size(F.array_intersect("a.shared", "b.shared"))
    return (pairs.join(sets.alias("b"), F.col("b.set_code") == pairs.b).join(sets.alias("a"), F.col("a.set_code") == pairs.a)
            .select(pairs.a, pairs.b, "b.n_shingles", "b.n_alone", common.alias("common"), _enough(common, percent).alias("similar")))


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar sets, directly or over others.

    Each signature first compares its members with one of them, the hub, which has the fewest
    n-grams of its own. Members of one hub that this leaves in different components are then
    compared with each other, if what they share with the hub and with anyone else allows a link.
    That bound rules out pairs of components first, then members against a whole component, so
    members of one component never meet.
    So a large group of near copies costs about one comparison for each member, not for each pair.
    """
    index = sets.select("set_code", "n_alone", F.explode("signatures").alias("signature"))
    hubs = index.groupBy("signature").agg(F.count("*").alias("n"), F.min(F.struct("n_alone", "set_code")).alias("hub")).where("n > 1")
    stars = (index.join(hubs.select("signature", F.col("hub.set_code").alias("a")), "signature")
             .where("a != set_code").select("a", F.col("set_code").alias("b")).distinct())
    stars = stored(_compared(stars, sets, percent), "hub-pairs")
    near = connected_components(stars.where("similar").select("a", "b"))

    members = (stars.join(near, F.col("node") == F.col("b"), "left")
               .select(F.col("a").alias("hub"), "b", "n_shingles", "common", F.coalesce("component", "b").alias("component"),
                       (F.col("n_shingles") - F.col("common") - F.col("n_alone")).alias("other")))
    parts = members.groupBy("hub", "component").agg(*[F.max(c).alias(c) for c in ("common", "other")], F.min("n_shingles").alias("n_shingles"))
    most = F.least("a.common", "b.common") + F.least("a.other", "b.other")
    apart = (parts.alias("a").join(parts.alias("b"), "hub").where("a.component < b.component").where(_enough(most, percent))
             .select(F.col("a.component").alias("own"), "b.*"))
    ends = (members.alias("a").join(apart.alias("b"), (F.col("a.hub") == F.col("b.hub")) & (F.col("a.component") == F.col("b.own")))
            .where(_enough(most, percent)).select("a.*", F.col("b.component").alias("partner")))
    rest = (ends.alias("a").join(members.alias("b"), (F.col("a.hub") == F.col("b.hub")) & (F.col("a.partner") == F.col("b.component")))
            .where(_enough(most, percent)).select(F.col("a.b").alias("a"), F.col("b.b").alias("b")).distinct())
    return near.union(_compared(rest, sets, percent).where("similar").select("a", "b")).toDF("a", "b")


def _placed(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """doc_id, key and n_shingles of each document with the code of its component (null: no n-grams)."""
    features = stored(document_features(docs, shingle, percent), "ngram-sets")
    sets = features.where("shared is not null").dropDuplicates(["set_code"])
    found = connected_components(similar_sets(sets, percent))
    return (features.select("doc_id", "key", "n_shingles", "set_code").join(found, F.col("set_code") == F.col("node"), "left")
            .select("doc_id", "key", "n_shingles", F.coalesce("component", "set_code").alias("component")))


def near_duplicate_classes(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Two documents link when their sets of distinct n-grams of shingle lower-cased words have a
    Jaccard similarity of at least percent / 100. component_id is the smallest doc_id that links
    reach. A text with fewer words counts as one n-gram; a null text or one without words has
    none and links with nothing. Rows with a null doc_id take part and rank last; a component of
    such rows alone has a null component_id. docs needs doc_id and text; other columns are ignored.
    """
    placed = _placed(docs, shingle, percent)
    first = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(first, "component", "left").select(
        known_id().alias("doc_id"), "n_shingles", known_id("coalesce(component_id, doc_id)").alias("component_id"))


def without_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest doc_id of each component, with all its columns.

    Of rows that agree in doc_id and text one stays, whatever their other columns hold. Texts
    without words have no partner and stay.
    """
    placed = _placed(docs, shingle, percent)
    keys = (placed.where("component is not null").groupBy("component").agg(F.min(F.struct("doc_id", "key")).alias("first"))
            .select("first.key").union(placed.where("component is null").select("key")).distinct())
    rows = docs.select(row_key().alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("d"))
    return rows.join(keys, "key", "left_semi").dropDuplicates(["key"]).select("d.*")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share 85% of their four-word sequences, as components."""
    return near_duplicate_classes(read_table(spark, root, "documents"), shingle=4, percent=85)
