"""How much work the jobs cause: sorts in a plan and files in the stored tables."""

import datetime as dt
import json

from barflow.plans import features
from barflow.streaming import arrival_cleaning

DAY = dt.date(2024, 1, 4)


def test_features_sort_each_series_once(spark):
    day = dt.date(2024, 1, 2)
    bars = spark.createDataFrame([("A", day, 1.0, 5)], "symbol string, date date, close double, volume long")
    plan = features.feature_frame(bars)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1


def _land(spark, root, files: int = 12) -> None:
    """Store made-up landed files of one run date, each with two bars."""
    text = ("Price,Close,High,Low,Open,Volume", "Ticker,,,,,", "Date,,,,,", "2024-01-02,2,3,1,2,5", "2024-01-03,3,3,1,2,6")
    rows = [(n, f"landing/04-01-2024/raw_T{n}.csv", f"T{n}", DAY, dt.datetime(2024, 1, 4, 22), at, line)
            for n in range(1, files + 1) for at, line in enumerate(text)]
    spark.createDataFrame(rows, "version_id long, object_key string, ticker string, snapshot_date date, landed_at timestamp,"
                          " line_no int, line string").write.parquet(f"{root}/landing_lines.parquet")


def test_arrival_cleaning_stores_one_status_file_per_run_date(spark, tmp_path):
    _land(spark, tmp_path)
    records = [{"s3": {"bucket": {"name": "b"}, "object": {"key": f"landing/04-01-2024/raw_T{n}.csv", "versionId": f"{n:x}"}}}
               for n in range(1, 13)]
    spark.createDataFrame([("d", "m", json.dumps({"Records": records}), dt.datetime(2024, 1, 4, 22))],
                          "delivery_id string, message_id string, payload string, received_at timestamp").write.parquet(
        f"{tmp_path}/arrival_events.parquet")
    lines = spark.read.parquet(f"{tmp_path}/landing_lines.parquet")
    arrival_cleaning.start(spark, str(tmp_path), lines, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    assert len(list(tmp_path.glob("out/status/*/*/*.parquet"))) == 1
    assert spark.read.parquet(f"{tmp_path}/out/status").where("status_code = 200").count() == 12
