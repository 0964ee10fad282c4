import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from barflow.llm import mixing
from barflow.llm.mixing import mix_shares, mixed_documents, source_targets, split_quotas
from tests.llm.texts import documents, odd_rows, prose


def corpus():
    return odd_rows() + [(1000 + k, prose(k, 5 + k % 60), "en", f"s{min(k % 11, 4)}") for k in range(900)]


def fair_targets(sizes, weights):
    """Shares by weight, stopped at three times the size, one source after another."""
    targets = {}
    while len(targets) < len(sizes):
        left = sum(sizes) - sum(targets.values())
        open_ = [k for k in range(len(sizes)) if k not in targets]
        share = {k: left * weights[k] / sum(weights[j] for j in open_) for k in open_}
        full = [k for k in open_ if share[k] > 3 * sizes[k]]
        targets |= {full[0]: 3 * sizes[full[0]]} if full else share
    return [targets[k] for k in range(len(sizes))]


@pytest.mark.parametrize("most_blocks", [1 << 16, 40, 3])  # with few blocks, most sources share them
def test_takes_each_source_near_its_target(spark, monkeypatch, most_blocks):
    monkeypatch.setattr(mixing, "MOST_BLOCKS", most_blocks)
    monkeypatch.setattr(mixing, "SHARD_WORDS", 5000)
    rows = corpus()
    docs = documents(spark, rows)
    found = mix_shares(docs).collect()
    assert len(found) == len(rows)
    size = Counter()
    for r in rows:
        size[r[3] if len(r) > 3 else None] += len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))
    taken, target = defaultdict(int), {}
    for r in found:
        taken[r.source_size, r.target] += r.taken
        assert r.taken == r.size * len(r.shards) and len(r.shards) <= 3
    names = sorted(size, key=lambda s: (s is None, s or ""))
    wanted = fair_targets([size[s] for s in names], [1 + k % 3 for k in range(len(names))])
    assert sorted(taken) == sorted((size[s], pytest.approx(t)) for s, t in zip(names, wanted))
    longest = max(r.size for r in found)
    for (_, t), words in taken.items():
        assert abs(words - t) <= longest
    again = mix_shares(docs.repartition(7)).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))


def test_mixed_documents_match_the_shares(spark):
    docs = documents(spark, corpus())
    copies = Counter()
    for r in mix_shares(docs).collect():
        copies[r.doc_id] += len(r.shards)
    mixed = mixed_documents(docs)
    assert mixed.schema == docs.schema
    assert Counter(r.doc_id for r in mixed.select("doc_id").collect()) == +copies


@pytest.mark.parametrize("sizes,weights", [([10, 100, 100], [3, 1, 1]), ([1, 1, 298], [1, 1, 1]), ([0, 5], [2, 1]), ([0, 0], [1, 1]), ([3 ** k for k in range(12)], None)])
def test_targets_stop_at_three_times_the_size(spark, sizes, weights):
    names = [chr(0x61 + k) if k else None for k in range(len(sizes))]
    totals = spark.createDataFrame(list(zip(names, sizes)), "source string, size long")
    found = {r.source: r.target for r in source_targets(totals, dict(zip(names, weights)) if weights else None).collect()}
    order = sorted(range(len(sizes)), key=lambda k: (names[k] is None, names[k]))
    own = [1 + k % 3 for k in range(len(sizes))] if weights is None else [weights[k] for k in order]
    assert [found[names[k]] for k in order] == pytest.approx(fair_targets([sizes[k] for k in order], own))


def test_very_many_sources(spark):
    """A hundred thousand small sources beside a large one."""
    docs = spark.range(150_000).selectExpr("id doc_id", "concat('w', id, repeat(' x', int(id % 7))) text", "if(id < 100000, concat('site', id), 'hot') source")
    found = mix_shares(docs).groupBy("source_size").agg({"taken": "sum", "size": "sum", "*": "count"}).collect()
    assert sum(r["count(1)"] for r in found) == 150_000
    hot = max(found, key=lambda r: r.source_size)
    shares = {r.target for r in mix_shares(docs).where(f"source_size = {hot.source_size}").select("target").distinct().collect()}
    assert abs(hot["sum(taken)"] - shares.pop()) <= 7 and not shares
    assert abs(sum(r["sum(taken)"] for r in found) - sum(r["sum(size)"] for r in found)) < 0.1 * sum(r["sum(size)"] for r in found)


def test_quotas_are_dealt_exactly():
    dealt = split_quotas(np.array([7, 0, 500, 31]), 9, np.random.default_rng(1))
    assert dealt.shape == (9, 4) and dealt.sum(axis=0).tolist() == [7, 0, 500, 31] and np.ptp(dealt.sum(axis=1)) <= 8


def test_empty_table(spark):
    assert mix_shares(documents(spark, [])).count() == 0
    assert mixed_documents(documents(spark, [])).count() == 0
