"""Streams that are cut up, replayed or fed malformed input."""

import datetime as dt
import shutil

import pytest

from barflow.plans import market
from barflow.sources import events, landing
from barflow.sources.tables import read_table
from barflow.streaming import price_upsert
from barflow.streaming.price_upsert import merge_batch, read_current
from tests.conftest import data_dir


def test_replayed_price_batch_restores_a_lost_month(spark, tmp_path):
    schema = "symbol string, date date, open double, high double, low double, close double, volume long, updated_at timestamp"
    bar = lambda day, close, hour: ("QTEST", day, close, close, close, close, 10, dt.datetime(2024, 3, 1, hour))
    first = spark.createDataFrame([bar(dt.date(2024, m, d), 1.0, 1) for m in (1, 2) for d in (1, 2, 3)], schema)
    second = spark.createDataFrame([bar(dt.date(2024, 1, 2), 5.0, 2)], schema)
    root = str(tmp_path / "table")
    merge_batch(spark, first, root, 0)
    merge_batch(spark, second, root, 1)
    whole = sorted(map(tuple, read_current(spark, root).collect()))
    assert len(whole) == 6
    shutil.rmtree(f"{root}/current/month=2024-01-01")  # as if the job died while replacing this month
    merge_batch(spark, second, root, 1)
    assert sorted(map(tuple, read_current(spark, root).collect())) == whole


def test_older_price_batch_that_comes_again_changes_nothing(spark, tmp_path):
    schema = "symbol string, date date, open double, high double, low double, close double, volume long, updated_at timestamp"
    bar = lambda day, close, hour: ("QTEST", dt.date(2024, 1, day), close, close, close, close, 10, dt.datetime(2024, 3, 1, hour))
    batches = [spark.createDataFrame(rows, schema) for rows in ([bar(1, 1.0, 1), bar(2, 1.0, 1)], [bar(2, 5.0, 2), bar(3, 5.0, 2)])]
    for batch in (0, 1, 0):
        merge_batch(spark, batches[batch], str(tmp_path), batch)
    assert {r.date.day: r.close for r in read_current(spark, str(tmp_path)).collect()} == {1: 1.0, 2: 5.0, 3: 5.0}


def test_joined_downloads_are_invalid(spark):
    head = ["Price,Close,High,Low,Open,Volume", "Ticker,QX,QX,QX,QX,QX", "Date,,,,,"]
    text = [*head, "2024-01-02,1,1,1,1,5", *head, "2024-01-03,1,1,1,1,5"]
    rows = [(1, "landing/03-01-2024/raw_QX.csv", "QX", dt.date(2024, 1, 3), dt.datetime(2024, 1, 3), k, x) for k, x in enumerate(text)]
    lines = spark.createDataFrame(rows, "version_id long, object_key string, ticker string, snapshot_date date, landed_at timestamp, line_no int, line string")
    status = landing.file_status(landing.annotate_lines(lines)).first()
    assert (status.status_code, status.bar_lines) == (500, 5)


# Deliberately malformed payloads, made up for the test.
@pytest.mark.parametrize("payload,ok", [
    ('{"Records": []}', True), ('{"Records": []} trailing', False), ("{'Records': []}", False), ('{"Records": [', False),
    ('{"Records": []}, {}', False), ("", False), (None, False), (' {"a": 1} ', True),
])
def test_only_whole_json_payloads_count(spark, payload, ok):
    row = spark.createDataFrame([(payload,)], "payload string").select(events.payload_ok().alias("ok"))
    assert row.first().ok is ok


def test_price_stream_keeps_only_the_last_staged_batch(spark, tmp_path):
    prices = read_table(spark, data_dir("sf0.001"), "daily_prices").repartition(40)
    prices.write.parquet(str(tmp_path / "source/daily_prices.parquet"))
    price_upsert.start(spark, str(tmp_path / "source"), str(tmp_path / "table"), str(tmp_path / "checkpoint")).awaitTermination()
    assert len(list((tmp_path / "table/staging").glob("*/try=*"))) == 1 < len(list((tmp_path / "checkpoint/commits").glob("[0-9]*")))
    current = market.current_bars(spark, data_dir("sf0.001")).select(*price_upsert.OUTPUT)
    assert read_current(spark, str(tmp_path / "table")).exceptAll(current).isEmpty()
