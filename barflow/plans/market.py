"""Jobs over the vendor's daily prints (``daily_prices``).

Each job takes ``(spark, root)``, reads ``<root>/daily_prices.parquet`` and
returns a DataFrame.  Series are keyed by ``symbol`` and ordered by ``date``;
bars are the latest print of each (symbol, date) with NaN prices as NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import cleaning, dataset, forecast, indicators as ind, portfolio, risk, stats
from barflow.operators.cleaning import FEATURES
from barflow.plans import features
from barflow.session import by_series
from barflow.sources import vendor
from barflow.sources.tables import read_table

KEYS = ("symbol",)
ORDER = "date"
BAR_OUTPUT = ("symbol", "date", "open", "high", "low", "close", "volume")
EXPLORATION_COLUMNS = ("open", "high", "low", "close", "volume", "log_ret", "volatility")
PRICE_PAIR_COLUMNS = ("open", "high", "low", "close")
# The instant at which point-in-time bars are taken.
AS_OF_INSTANT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def prices(spark: SparkSession, root: str) -> DataFrame:
    """The stored vendor prints."""
    return read_table(spark, root, "daily_prices")


def single_bars(spark: SparkSession, root: str) -> DataFrame:
    """Current bars: latest print per (symbol, date), NaN as NULL."""
    return vendor.latest_bars(prices(spark, root)).select(*BAR_OUTPUT)


def bars(spark: SparkSession, root: str) -> DataFrame:
    """Current bars with each symbol's history in one partition, for windows over series."""
    return by_series(single_bars(spark, root), KEYS)


def current_bars(spark: SparkSession, root: str) -> DataFrame:
    """One current bar per (symbol, date) with its number of distinct prints."""
    return vendor.current_bars(prices(spark, root))


def bars_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Bars as the vendor had published them at the fixed instant ``AS_OF_INSTANT``."""
    return vendor.bars_as_of(prices(spark, root), AS_OF_INSTANT)


def bar_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Every reprint that changed a bar, with the values it replaced."""
    return vendor.bar_revisions(prices(spark, root))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type and non-missing count of each stored column, with the total row count."""
    return stats.column_profile(prices(spark, root))


def risk_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: volatility of daily returns, sensitivity to the market, and the greatest fall from a peak."""
    returns = ind.log_return(bars(spark, root), "close", "log_ret", KEYS, ORDER)
    return risk.risk_profile(returns, KEYS[0], ORDER)


def min_variance_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """The mix of symbols whose value would have swung least over the last ten years."""
    return portfolio.least_variance_mix(single_bars(spark, root), KEYS[0], ORDER)


def close_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's next scaled close, with the model's error on later samples beside that of the last close."""
    return forecast.close_forecast(_model_rows(spark, root), KEYS, ORDER)


def period_bars(spark: SparkSession, root: str) -> DataFrame:
    """Weekly and monthly bars from the current daily ones."""
    return vendor.period_bars(single_bars(spark, root))


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and feature, how far recent values have moved away from those of the training samples."""
    return dataset.feature_drift(_model_rows(spark, root), KEYS, ORDER)


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Weekday (Monday 0) and month of every bar."""
    return ind.calendar_features(single_bars(spark, root)).select("symbol", "date", "day_of_week_num", "month_num")


def sma(spark: SparkSession, root: str) -> DataFrame:
    """5, 15 and 30-bar simple moving averages of close."""
    return ind.sma(bars(spark, root), "close", (5, 15, 30), KEYS, ORDER).select(
        "symbol", "date", "sma_5", "sma_15", "sma_30")


def ema(spark: SparkSession, root: str) -> DataFrame:
    """5, 15 and 30-span exponential averages of close, gaps bridged."""
    return ind.ema(bars(spark, root), "close", (5, 15, 30), KEYS, ORDER).select(
        "symbol", "date", "ema_5", "ema_15", "ema_30")


def close_pct_change(spark: SparkSession, root: str) -> DataFrame:
    """Daily fractional change of close, missing closes carried forward first."""
    return ind.pct_change(bars(spark, root), "close", 1, "variation_pct", KEYS, ORDER).select(
        "symbol", "date", "variation_pct")


def volume_pct_change(spark: SparkSession, root: str) -> DataFrame:
    """Fractional change of volume versus 1 and 10 bars back, carried forward first."""
    df = ind.pct_change(bars(spark, root), "volume", 1, "vol_variation_pct", KEYS, ORDER)
    df = ind.pct_change(df, "volume", 10, "vol_variation_pct_10", KEYS, ORDER)
    return df.select("symbol", "date", "vol_variation_pct", "vol_variation_pct_10")


def price_delta(spark: SparkSession, root: str) -> DataFrame:
    """Change of close from the previous bar."""
    return ind.price_delta(bars(spark, root), "close", "delta", KEYS, ORDER).select("symbol", "date", "delta")


def gain_loss(spark: SparkSession, root: str) -> DataFrame:
    """Positive and negative parts of each close change; 0 when the change is missing."""
    df = ind.gain_loss(ind.price_delta(bars(spark, root), "close", "delta", KEYS, ORDER))
    return df.select("symbol", "date", "gain", "loss")


def wilder_average(spark: SparkSession, root: str) -> DataFrame:
    """Wilder-smoothed gains and losses (period 14), starting from 0."""
    df = ind.gain_loss(ind.price_delta(bars(spark, root), "close", "delta", KEYS, ORDER))
    df = ind.wilder_average(df, ("gain", "loss"), 14, ("avg_gain", "avg_loss"), KEYS, ORDER)
    return df.select("symbol", "date", "avg_gain", "avg_loss")


def rsi(spark: SparkSession, root: str) -> DataFrame:
    """14-bar relative strength index."""
    return ind.rsi(bars(spark, root), "close", 14, "rsi", KEYS, ORDER).select("symbol", "date", "rsi")


def log_return(spark: SparkSession, root: str) -> DataFrame:
    """Daily log return of close."""
    return ind.log_return(bars(spark, root), "close", "log_ret", KEYS, ORDER).select("symbol", "date", "log_ret")


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Sample standard deviation of the last 21 log returns."""
    return features.exploration_features(bars(spark, root), KEYS, ORDER).select("symbol", "date", "volatility")


def exploration_features(spark: SparkSession, root: str) -> DataFrame:
    """Every bar with its log return and 21-bar volatility."""
    return features.exploration_features(bars(spark, root), KEYS, ORDER).select(
        *BAR_OUTPUT, "log_ret", "volatility")


def spike_reversals(spark: SparkSession, root: str) -> DataFrame:
    """One-day peaks more than 10% above both neighbours."""
    return ind.spike_reversals(bars(spark, root), "close", 0.1, KEYS, ORDER).select(
        "symbol", "date", "previous_close", "close", "next_close")


def select_features(spark: SparkSession, root: str) -> DataFrame:
    """The 14 features for every bar, nothing dropped."""
    return features.feature_frame(bars(spark, root), KEYS, ORDER)


def trusted_features(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: the 14 trusted features per symbol on bars where all are present."""
    return features.trusted_features(bars(spark, root), KEYS, ORDER)


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Bars with every price and the volume present."""
    return cleaning.drop_incomplete(single_bars(spark, root), ("open", "high", "low", "close", "volume"))


def drop_non_finite(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows whose 14 values are present and finite."""
    return cleaning.drop_non_finite(features.feature_frame(bars(spark, root), KEYS, ORDER), FEATURES)


def feature_target_split(spark: SparkSession, root: str) -> DataFrame:
    """Trusted rows as a 14-value feature vector and the close target."""
    return cleaning.feature_target_split(features.trusted_features(bars(spark, root), KEYS, ORDER), KEYS, ORDER)


def price_volume_series(spark: SparkSession, root: str) -> DataFrame:
    """Close and volume by date, the data behind the price and volume chart."""
    return cleaning.price_volume_series(single_bars(spark, root), KEYS, ORDER)


def series_head(spark: SparkSession, root: str) -> DataFrame:
    """The first 30 bars of each series with their positions."""
    return cleaning.series_head(bars(spark, root), 30, KEYS, ORDER).select(
        "symbol", "date", "position", "open", "high", "low", "close", "volume")


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of each bar column per symbol."""
    return stats.describe_columns(bars(spark, root), ("open", "high", "low", "close", "volume"), KEYS)


def quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Interpolated Q1, Q3 and IQR of close per symbol."""
    return stats.quartiles(bars(spark, root), "close", KEYS)


def iqr_fences(spark: SparkSession, root: str) -> DataFrame:
    """Tukey fences of close per symbol."""
    return stats.iqr_fences(bars(spark, root), "close", 1.5, KEYS)


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Bars whose close lies outside the symbol's fences, with their positions."""
    return stats.iqr_outliers(bars(spark, root), "close", 1.5, KEYS, ORDER).select(
        "symbol", "date", "position", "close")


def outlier_summary(spark: SparkSession, root: str) -> DataFrame:
    """Number and positions of close outliers per symbol."""
    return stats.outlier_summary(bars(spark, root), "close", 1.5, KEYS, ORDER)


def _returns(spark: SparkSession, root: str) -> DataFrame:
    return ind.log_return(bars(spark, root), "close", "log_ret", KEYS, ORDER)


def return_histogram(spark: SparkSession, root: str) -> DataFrame:
    """50-bin histogram of log returns per symbol, empty bins kept."""
    return stats.return_histogram(_returns(spark, root), "log_ret", 50, KEYS)


def return_density(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of log returns on a 200-point grid per symbol."""
    return stats.return_density(_returns(spark, root), "log_ret", 200, 50, KEYS)


def return_tails(spark: SparkSession, root: str) -> DataFrame:
    """Skewness and excess kurtosis of log returns per symbol."""
    return stats.return_tails(_returns(spark, root), "log_ret", KEYS)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations among prices, volume, log return and volatility per symbol."""
    explored = features.exploration_features(bars(spark, root), KEYS, ORDER)
    return stats.correlation_matrix(explored, EXPLORATION_COLUMNS, KEYS)


def redundant_features(spark: SparkSession, root: str) -> DataFrame:
    """Price column pairs correlated at 0.99 or more."""
    explored = features.exploration_features(bars(spark, root), KEYS, ORDER)
    corr = stats.correlation_matrix(explored, PRICE_PAIR_COLUMNS, KEYS)
    return stats.redundant_pairs(corr, PRICE_PAIR_COLUMNS, 0.99)


def approx_close_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate close quartiles per symbol with bounded rank error."""
    return stats.approx_quartiles(single_bars(spark, root), "close", KEYS)


def _model_rows(spark: SparkSession, root: str) -> DataFrame:
    return features.model_rows(bars(spark, root), KEYS, ORDER)


def minmax_fit(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and feature, the min and max used for 0–1 scaling."""
    return dataset.minmax_fit(_model_rows(spark, root), FEATURES, KEYS)


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """The 14 features of each kept row scaled to 0–1 per symbol."""
    scaled = dataset.minmax_scale(_model_rows(spark, root), FEATURES, KEYS)
    return scaled.select("symbol", "date", *FEATURES)


def scale_target(spark: SparkSession, root: str) -> DataFrame:
    """Close scaled to 0–1 with its own bounds."""
    return dataset.scale_target(_model_rows(spark, root), "close", KEYS).select(
        "symbol", "date", "close_scaled", "close_min", "close_max")


def sequence_windows(spark: SparkSession, root: str) -> DataFrame:
    """15-row windows of scaled features with the next scaled close."""
    scaled = dataset.minmax_scale(_model_rows(spark, root), FEATURES, KEYS)
    return dataset.sequence_windows(scaled, FEATURES, 15, KEYS, ORDER)


def chrono_split(spark: SparkSession, root: str) -> DataFrame:
    """80/20 chronological split of each symbol's samples."""
    return model_dataset(spark, root).select("symbol", "sample_id", "split")


def model_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Scaled 15-bar samples with next-close labels and an 80/20 split; scaler fitted on all rows."""
    return dataset.model_samples(_model_rows(spark, root), KEYS, ORDER, 15, 0.8, "all")


def model_dataset_train_fit(spark: SparkSession, root: str) -> DataFrame:
    """As ``model_dataset`` with the scaler fitted only on rows training samples use."""
    return dataset.model_samples(_model_rows(spark, root), KEYS, ORDER, 15, 0.8, "train")
