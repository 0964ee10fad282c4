"""Landed-file, notification and extraction jobs against their DuckDB statements."""

import pytest

from barflow.plans import event_jobs, event_sql, extraction_jobs, landing_jobs, landing_sql
from barflow.streaming import arrival_cleaning
from tests.conftest import data_dir
from tests.frames import assert_frames_match, duck, to_pandas

CASES = {
    "arrival_objects": (event_jobs, event_sql, ("delivery_id", "record_no")),
    "landing_filter": (event_jobs, event_sql, ("delivery_id", "record_no")),
    "trusted_keys": (event_jobs, event_sql, ("object_key",)),
    "arrival_event_dedup": (event_jobs, event_sql, ("message_id",)),
    "landing_keys": (extraction_jobs, event_sql, ("request_id",)),
    "history_snapshot": (extraction_jobs, event_sql, ("request_id", "date")),
    "snapshot_status": (extraction_jobs, event_sql, ("request_id",)),
    "daily_extraction": (extraction_jobs, event_sql, ("request_id",)),
    "request_outcomes_by_day": (extraction_jobs, event_sql, ("as_of",)),
    "extraction_reconciliation": (extraction_jobs, event_sql, ("object_key",)),
    "stale_tickers": (extraction_jobs, landing_sql, ("ticker",)),
    "landing_catalog": (landing_jobs, landing_sql, ("object_key",)),
    "parse_landing_dates": (landing_jobs, landing_sql, ("version_id", "line_no")),
    "flatten_header": (landing_jobs, landing_sql, ("version_id", "position")),
    "read_landing": (landing_jobs, landing_sql, ("snapshot_date", "ticker", "date", "open", "high", "low", "close",
                                                 "volume")),
    "landing_history_merge": (landing_jobs, landing_sql, ("ticker", "date")),
    "snapshot_revisions": (landing_jobs, landing_sql, ("ticker", "snapshot_date", "date")),
    "landing_to_trusted": (landing_jobs, landing_sql, ("snapshot_date", "ticker", "date")),
    "latest_trusted_per_ticker": (landing_jobs, landing_sql, ("ticker", "date")),
    "series_exploration": (landing_jobs, landing_sql, ("snapshot_date", "ticker")),
    "training_dataset": (landing_jobs, landing_sql, ("snapshot_date", "ticker", "sample_id")),
    "extraction_to_trusted": (extraction_jobs, landing_sql, ("snapshot_date", "ticker", "date")),
    "arrival_triggered_cleaning": (arrival_cleaning, landing_sql, ("object_key", "version_id")),
}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, sf):
    jobs, sql, keys = CASES[name]
    root = data_dir(sf)
    got = to_pandas(getattr(jobs, name)(spark, root))
    want = duck(root).execute(getattr(sql, name.upper())).fetchdf()
    assert_frames_match(got, want, keys, rel=1e-6, abs_=1e-9)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_file_status_codes_match_sql(spark, sf):
    root = data_dir(sf)
    got = to_pandas(landing_jobs.file_status(spark, root).drop("reason"))
    want = duck(root).execute(landing_sql.FILE_STATUS).fetchdf().drop(columns=["reason"])
    assert_frames_match(got, want, ("object_key",))
