"""Round trips and stream/batch equality over the smallest stored tables."""

import datetime as dt
import os

from pyspark.sql import functions as F

from barflow.plans import event_jobs, extraction_jobs, landing_jobs, market
from barflow.sources import extraction
from barflow.sources.history import upsert_history
from barflow.sources.tables import read_table
from barflow.streaming import arrival_cleaning, price_upsert
from tests.conftest import data_dir


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_landing_round_trip_reads_back_exactly(spark, tmp_path):
    root = data_dir("sf0.001")
    out = str(tmp_path / "landing")
    status = extraction_jobs.run_daily_extraction(spark, root, out)
    lines = extraction.read_landing_files(spark, out)
    written = {r.object_key for r in lines.select("object_key").distinct().collect()}
    expected = {r.object_key for r in status.where("status_code = 200").select("object_key").distinct().collect()}
    assert written == expected
    assert status.where("status_code = 404").where("object_key IS NOT NULL").count() == 0
    # Parse the files back and compare with the snapshots of the winning requests.
    requests = read_table(spark, root, "extraction_requests")
    snap = extraction.history_snapshot(requests, read_table(spark, root, "daily_prices"))
    st = extraction.snapshot_status(requests, snap)
    winners = extraction.landing_winners(st)
    want = _rows(snap.join(winners, "request_id").select("object_key", "date", "close", "volume"))
    parsed = lines.where("line_no >= 3").selectExpr(
        "object_key", "to_date(split(line, ',')[0]) AS date",
        "try_cast(nullif(split(line, ',')[1], '') AS double) AS close",
        "try_cast(nullif(split(line, ',')[5], '') AS bigint) AS volume")
    assert _rows(parsed) == want
    header = lines.where("line_no = 0").select("line").distinct().collect()
    assert [r.line for r in header] == ["Price,Close,High,Low,Open,Volume"]


def test_rerun_replaces_landing_file(spark, tmp_path):
    root = data_dir("sf0.001")
    out = str(tmp_path / "landing")
    extraction_jobs.run_daily_extraction(spark, root, out)
    first = _rows(extraction.read_landing_files(spark, out))
    extraction_jobs.run_daily_extraction(spark, root, out)
    assert _rows(extraction.read_landing_files(spark, out)) == first
    files = {os.path.relpath(os.path.join(d, f), out) for d, _, fs in os.walk(out) for f in fs if not f.endswith(".crc")}
    assert files == {key for key, *_ in first}


def test_price_stream_equals_batch(spark):
    root = data_dir("sf0.01")
    cols = ["symbol", "date", "open", "high", "low", "close", "volume", "updated_at"]
    assert _rows(price_upsert.price_stream_upsert(spark, root), cols) == _rows(market.current_bars(spark, root), cols)


def test_price_stream_restart_adds_nothing(spark, tmp_path):
    root = data_dir("sf0.001")
    table, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    price_upsert.start(spark, root, table, ckpt).awaitTermination()
    first = _rows(price_upsert.read_current(spark, table))
    price_upsert.start(spark, root, table, ckpt).awaitTermination()
    assert _rows(price_upsert.read_current(spark, table)) == first


def test_arrival_cleaning_triggers_once(spark):
    root = data_dir("sf0.01")
    got = arrival_cleaning.arrival_triggered_cleaning(spark, root)
    keys = [(r.object_key, r.version_id) for r in got.collect()]
    assert len(keys) == len(set(keys))
    notified = event_jobs.landing_filter(spark, root).select("object_key").distinct().count()
    assert got.select("object_key").distinct().count() == notified
    assert got.where("status_code <> 200 AND trusted_rows > 0").count() == 0
    assert got.where("status_code = 200 AND trusted_rows > 0").count() > 0


def test_dedup_counts_every_delivery(spark):
    root = data_dir("sf0.01")
    dedup = event_jobs.arrival_event_dedup(spark, root)
    total = read_table(spark, root, "arrival_events").count()
    assert sum(r.deliveries for r in dedup.collect()) == total


def test_extraction_files_feed_the_cleaner(spark, tmp_path):
    from barflow.plans import features
    from barflow.sources import landing

    root = data_dir("sf0.001")
    out = str(tmp_path / "landing")
    extraction_jobs.run_daily_extraction(spark, root, out)
    lines = extraction.landed_lines(spark, out)
    ann = landing.annotate_lines(lines)
    status = landing.file_status(ann).collect()
    assert status and all(r.status_code == 200 for r in status)
    bars = landing.valid_bars(ann).select("ticker", "snapshot_date", "date", "close", "volume")
    requests = read_table(spark, root, "extraction_requests")
    snap = extraction.history_snapshot(requests, read_table(spark, root, "daily_prices"))
    st = extraction.snapshot_status(requests, snap)
    want = (snap.join(extraction.landing_winners(st), "request_id").join(st.select("request_id", "as_of"), "request_id")
            .selectExpr("replace(symbol, '.SA', '') AS ticker", "as_of AS snapshot_date", "date", "close", "volume"))
    assert _rows(bars) == _rows(want)
    trusted = features.trusted_features(landing.valid_bars(ann).drop("object_key", "version_id"),
                                        ("snapshot_date", "ticker"), "date")
    assert trusted.count() > 0


def test_arrival_cleaning_restart_and_malformed_counts(spark, tmp_path):
    from barflow.sources import events

    root = data_dir("sf0.01")
    out, ckpt = str(tmp_path / "o"), str(tmp_path / "c")
    lines = read_table(spark, root, "landing_lines")
    arrival_cleaning.start(spark, root, lines, out, ckpt).awaitTermination()
    first = _rows(arrival_cleaning.read_outcomes(spark, out))
    arrival_cleaning.start(spark, root, lines, out, ckpt).awaitTermination()
    assert _rows(arrival_cleaning.read_outcomes(spark, out)) == first
    counted = spark.read.parquet(f"{out}/deliveries").agg(F.sum("malformed")).first()[0]
    bad = read_table(spark, root, "arrival_events").where(~events.payload_ok()).count()
    assert counted == bad


def test_price_upsert_merges_late_and_repeated_prints(spark, tmp_path):
    from barflow.streaming.price_upsert import merge_batch, read_current

    schema = ("symbol string, date date, open double, high double, low double, close double, volume bigint, "
              "updated_at timestamp")
    d, t = dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 21, 0)
    first = [("A", d, 1.0, 1.0, 1.0, 10.0, 100, t), ("B", d, 2.0, 2.0, 2.0, 20.0, 200, t)]
    late_older = [("A", d, 9.0, 9.0, 9.0, 99.0, 900, t - dt.timedelta(hours=1))]
    revision = [("A", d, 1.0, 1.0, 1.0, float("nan"), 150, t + dt.timedelta(days=3))] * 2
    root = str(tmp_path / "t")
    for i, rows in enumerate([first, late_older, revision, revision]):
        merge_batch(spark, spark.createDataFrame(rows, schema), root, i)
    got = {r.symbol: (r.close, r.volume) for r in read_current(spark, root).collect()}
    assert got == {"A": (None, 150), "B": (20.0, 200)}


def test_landed_lines_prunes_run_dates(spark, tmp_path):
    out = str(tmp_path / "landing")
    extraction_jobs.run_daily_extraction(spark, data_dir("sf0.001"), out)
    everything = extraction.landed_lines(spark, out)
    dates = sorted({r.snapshot_date for r in everything.select("snapshot_date").distinct().collect()})
    some = extraction.landed_lines(spark, out, dates[:1])
    assert {r.snapshot_date for r in some.select("snapshot_date").distinct().collect()} == set(dates[:1])
    assert some.count() == everything.where(everything.snapshot_date == dates[0]).count()


def test_files_that_turn_invalid_leave_no_trusted_rows(spark, tmp_path):
    out = str(tmp_path / "o")
    lines = read_table(spark, data_dir("sf0.001"), "landing_lines")
    landing_jobs.clean_lines_to_trusted(spark, lines, out)
    key = spark.read.parquet(f"{out}/status").where("trusted_rows > 0").first().object_key
    bad = lines.withColumn("line", F.when((F.col("object_key") == key) & (F.col("line_no") == 5), "no date").otherwise(F.col("line")))
    before = spark.read.parquet(f"{out}/trusted").select("version_id").distinct().count()
    landing_jobs.clean_lines_to_trusted(spark, bad, out)
    assert spark.read.parquet(f"{out}/trusted").select("version_id").distinct().count() == before - 1


def test_history_takes_each_bar_from_the_newest_snapshot(spark, tmp_path):
    table = str(tmp_path / "history")
    schema = "ticker string, date date, open double, high double, low double, close double, volume bigint, snapshot_date date"

    def land(snapshot, **closes):
        rows = [("A", dt.date(2024, 1, int(day[1:])), 1.0, 1.0, 1.0, close, 5, dt.date(2024, 2, snapshot)) for day, close in closes.items()]
        got = upsert_history(spark, spark.createDataFrame(rows, schema), table).collect()
        return {f"d{r.date.day}": (r.close, r.source_snapshot_date.day) for r in got}

    assert land(5, d1=10.0, d2=20.0) == {"d1": (10.0, 5), "d2": (20.0, 5)}
    assert land(7, d2=None, d3=30.0) == {"d1": (10.0, 5), "d2": (None, 7), "d3": (30.0, 7)}
    assert land(3, d1=99.0, d4=40.0) == {"d1": (10.0, 5), "d2": (None, 7), "d3": (30.0, 7), "d4": (40.0, 3)}
    assert land(7, d3=29.0) == {"d1": (10.0, 5), "d2": (None, 7), "d3": (29.0, 7), "d4": (40.0, 3)}
    os.remove(f"{table}/b/_SUCCESS")  # as if the last merge had failed: its bars land again
    assert land(7, d3=29.0) == {"d1": (10.0, 5), "d2": (None, 7), "d3": (29.0, 7), "d4": (40.0, 3)}


def test_runner_finds_jobs_by_name():
    import pytest

    from barflow.__main__ import find_job

    assert find_job("trusted_features") is market.trusted_features
    assert find_job("landing_to_trusted") is landing_jobs.landing_to_trusted
    with pytest.raises(SystemExit):
        find_job("clean_lines_to_trusted")
