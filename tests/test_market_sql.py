"""Every vendor-price job against its DuckDB statement at sf0.01."""

import pytest

from barflow.plans import market, market_sql
from tests.conftest import data_dir
from tests.frames import assert_frames_match, duck, to_pandas

SYMBOL_DATE = ("symbol", "date")
CASES = {
    "current_bars": SYMBOL_DATE,
    "bars_as_of": SYMBOL_DATE,
    "bar_revisions": ("symbol", "date", "updated_at"),
    "calendar_features": SYMBOL_DATE,
    "sma": SYMBOL_DATE,
    "ema": SYMBOL_DATE,
    "close_pct_change": SYMBOL_DATE,
    "volume_pct_change": SYMBOL_DATE,
    "price_delta": SYMBOL_DATE,
    "gain_loss": SYMBOL_DATE,
    "wilder_average": SYMBOL_DATE,
    "rsi": SYMBOL_DATE,
    "log_return": SYMBOL_DATE,
    "rolling_volatility": SYMBOL_DATE,
    "exploration_features": SYMBOL_DATE,
    "spike_reversals": SYMBOL_DATE,
    "price_volume_series": SYMBOL_DATE,
    "series_head": SYMBOL_DATE,
    "drop_incomplete": SYMBOL_DATE,
    "select_features": SYMBOL_DATE,
    "trusted_features": SYMBOL_DATE,
    "drop_non_finite": SYMBOL_DATE,
    "minmax_fit": ("symbol", "feature"),
    "minmax_scale": SYMBOL_DATE,
    "scale_target": SYMBOL_DATE,
    "chrono_split": ("symbol", "sample_id"),
    "feature_target_split": SYMBOL_DATE,
    "sequence_windows": ("symbol", "sample_id"),
    "model_dataset": ("symbol", "sample_id"),
    "model_dataset_train_fit": ("symbol", "sample_id"),
    "column_profile": ("column_name",),
    "describe_columns": ("symbol", "column_name"),
    "quartiles": ("symbol",),
    "iqr_fences": ("symbol",),
    "iqr_outliers": SYMBOL_DATE,
    "outlier_summary": ("symbol",),
    "return_histogram": ("symbol", "bin"),
    "return_density": ("symbol", "point"),
    "return_tails": ("symbol",),
    "correlation_matrix": ("symbol", "col_a", "col_b"),
    "redundant_features": ("symbol", "col_a", "col_b"),
}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, sf):
    root = data_dir(sf)
    got = to_pandas(getattr(market, name)(spark, root))
    want = duck(root).execute(getattr(market_sql, name.upper())).fetchdf()
    assert_frames_match(got, want, CASES[name], rel=1e-6, abs_=1e-9)
