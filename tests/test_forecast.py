import math
from collections import defaultdict

import pytest

from barflow.operators.forecast import close_forecast
from barflow.plans import features, market
from tests.conftest import data_dir


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_baseline_error_and_last_close(spark, sf):
    """The error of expecting no change follows from the stored samples alone."""
    misses, rows = defaultdict(list), market.close_forecast(spark, data_dir(sf)).collect()
    for r in market.model_dataset_train_fit(spark, data_dir(sf)).where("split = 'test'").collect():
        misses[r.symbol].append(r.y - r.x[-1][0])
    newest = {}
    for r in features.model_rows(market.bars(spark, data_dir(sf))).select("symbol", "date", "close").collect():
        newest[r.symbol] = max(newest.get(r.symbol, (r.date, r.close)), (r.date, r.close))
    assert {r.symbol for r in rows} >= misses.keys()
    for r in rows:
        own = misses[r.symbol]
        assert r.test_samples == len(own) and r.date == newest[r.symbol][0]
        assert math.isfinite(r.next_close) and math.isfinite(r.next_price)
        if own:
            assert math.isclose(r.last_close_error, math.sqrt(sum(x * x for x in own) / len(own)), rel_tol=1e-4, abs_tol=1e-6)


def test_learns_a_rule(spark):
    """Closes that swing around a fixed level can be foreseen."""
    bars = spark.range(400).selectExpr(
        "concat('s', id % 2) as symbol", "date_add(date'2023-01-02', cast(id div 2 as int)) as date",
        "100 + 10 * sin((id div 2) * 0.9 + id % 2) as close", "close as open", "close as high", "close as low",
        "1000 + (id * 37) % 101 as volume")
    found = close_forecast(features.model_rows(bars), penalty=1e-4).collect()
    assert len(found) == 2 and all(r.test_samples > 20 and r.error < 0.2 * r.last_close_error for r in found)
    for r in found:
        assert abs(r.next_price - (100 + 10 * math.sin(200 * 0.9 + int(r.symbol[1])))) < 1.5


def test_no_training_sample(spark):
    rows = features.model_rows(market.bars(spark, data_dir("sf0.001")))
    assert close_forecast(rows.limit(0)).count() == 0
