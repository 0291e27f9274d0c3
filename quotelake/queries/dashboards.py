"""Dashboard queries: time series, comparisons, market summaries and asset performance."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.analytics import charts, estimates, market, performance
from quotelake.lake import Lake
from quotelake.plans.derived_tables import update_asset_sketches
from quotelake.quality.coverage import find_id_changes
from quotelake.queries import sql_parts as sql
from quotelake.sources.datasets import read_dataset
from quotelake.sources.runs import watched_assets

COMPARED_IDS = ("orvanth", "quelmira", "drovask", "ilthune", "brezzik")
BENCHMARK_ID = "orvanth"


def history_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot with the date, wall-clock time and hour that charts group by."""
    history = read_dataset(spark, data_dir, "asset_history")
    return charts.with_time_parts(
        history.select("id", "source_file", "ingestion_timestamp")
    )


HISTORY_TIME_PARTS_SQL = f"""
    SELECT id, source_file, ingestion_timestamp, {sql.utc_day()} AS reference_date,
           timezone('UTC', ingestion_timestamp) AS reference_datetime,
           hour(reference_datetime)::INT AS reference_hour,
           timezone('America/Sao_Paulo', ingestion_timestamp)::DATE AS local_date
    FROM asset_history"""


def asset_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily and hourly series of each asset's price, volume and market cap."""
    return charts.build_hourly_and_daily_series(
        read_dataset(spark, data_dir, "asset_history")
    )


ASSET_TIME_SERIES_SQL = f"""
    SELECT grain, id, {sql.utc_start("grain")} AS period_start, ingestion_timestamp AS snapshot_at,
           price_usd, volume_usd24_hr, market_cap_usd,
           count(DISTINCT ingestion_timestamp)
               OVER (PARTITION BY grain, id, period_start) AS snapshots
    FROM (SELECT *, unnest(['day', 'hour']) AS grain FROM {sql.HISTORY}) WHERE {sql.KEYS_NOT_NULL}
    QUALIFY row_number() OVER (PARTITION BY grain, id, period_start
                               ORDER BY {sql.NEWEST_FIRST}) = 1"""


def compare_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the daily closing prices of `COMPARED_IDS` into one column per asset."""
    return charts.pivot_daily_closes(
        read_dataset(spark, data_dir, "asset_history"), COMPARED_IDS
    )


COMPARE_ASSETS_SQL = f"""
    FROM (FROM {sql.daily_measures("price_usd")} WHERE id IN {COMPARED_IDS})
    PIVOT (max(price_usd) FOR id IN {COMPARED_IDS} GROUP BY reference_date)"""


def stitched_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each asset's daily closes into a single series across id changes."""
    history = read_dataset(spark, data_dir, "asset_history")
    return charts.stitch_daily_closes(history, find_id_changes(history))


STITCHED_DAILY_CLOSES_SQL = f"""
    WITH RECURSIVE spans AS (
        SELECT id, min({sql.utc_day()}) AS began, max({sql.utc_day()}) AS ended
        FROM {sql.PRICE_POINTS} GROUP BY id),
    successions AS (
        SELECT a.id AS one, b.id AS other FROM spans a JOIN spans b
          ON b.began - a.ended BETWEEN 0 AND 7 AND a.began < b.began AND a.ended < b.ended
        WHERE list_sort([a.id, b.id]) IN (
            SELECT list_sort([id, asset_id_param]) FROM asset_history WHERE id <> asset_id_param)
        QUALIFY count(*) OVER (PARTITION BY one) = 1 AND count(*) OVER (PARTITION BY other) = 1),
    reached(id, other) AS (
        SELECT id, id FROM spans
        UNION SELECT id, links.other FROM reached
        JOIN (FROM successions UNION ALL SELECT other, one FROM successions) links
          ON reached.other = links.one)
    SELECT group_id, {sql.utc_day()} AS reference_date, id, price_usd AS close_usd
    FROM {sql.PRICE_POINTS}
    JOIN (SELECT id, min(other) AS group_id FROM reached GROUP BY id) USING (id)
    QUALIFY row_number() OVER (PARTITION BY group_id, reference_date
                               ORDER BY ingestion_timestamp DESC, price_usd DESC, id DESC) = 1"""


def filter_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quotes of watchlist assets whose price is up."""
    watchlist = watched_assets(read_dataset(spark, data_dir, "ingest_runs"))
    watched_ids = watchlist.withColumnRenamed("asset_id_param", "id")
    return charts.get_current_quotes(
        read_dataset(spark, data_dir, "asset_history"), watched_ids, ["UP"]
    )


FILTER_ASSETS_SQL = f"""
    SELECT id, symbol, name, price_usd, change_percent24_hr, market_cap_usd, ingestion_timestamp,
           {sql.status()} AS price_status
    FROM {sql.LATEST}
    WHERE price_status = 'UP' AND id IN (SELECT unnest({sql.WATCH_LIST}) FROM ingest_runs)"""


def latest_as_of_each_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the latest view as of the end of each day."""
    return charts.build_end_of_day_snapshots(
        read_dataset(spark, data_dir, "asset_history")
    )


LATEST_AS_OF_EACH_DAY_SQL = f"""
    WITH daily AS {sql.DAILY_LATEST},
    lives AS (
        SELECT id, min(day) AS first_day, max(max(day)) OVER () AS last_day FROM daily GROUP BY id),
    calendar AS (
        SELECT id, first_day + unnest(range(last_day - first_day + 1))::INT AS reference_date
        FROM lives)
    SELECT calendar.id, reference_date, ingestion_timestamp AS snapshot_at, rank, price_usd,
           market_cap_usd, (reference_date - day)::INT AS age_days
    FROM calendar ASOF JOIN daily ON calendar.id = daily.id AND reference_date >= day"""


def daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily open, high, low and close (OHLC) prices for each asset."""
    return charts.compute_daily_ohlc(read_dataset(spark, data_dir, "asset_history"))


DAILY_CANDLES_SQL = f"""
    SELECT id, {sql.utc_day()} AS reference_date,
           arg_min(price_usd, ingestion_timestamp) AS open_usd,
           max(price_usd) AS high_usd, min(price_usd) AS low_usd,
           arg_max(price_usd, ingestion_timestamp) AS close_usd, count(*) AS snapshots
    FROM {sql.PRICE_POINTS} GROUP BY ALL"""


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily market totals by market cap band and price direction, with subtotals."""
    return market.compute_market_overview(
        read_dataset(spark, data_dir, "asset_history")
    )


MARKET_OVERVIEW_SQL = f"""
    SELECT day AS reference_date, coalesce(band, 'ALL') AS market_cap_band,
           coalesce(status, 'ALL') AS price_status, count(*) AS assets,
           sum(if({sql.all_finite_positive("market_cap_usd")}, market_cap_usd, 0)) AS total_cap_usd,
           sum(if({sql.all_finite_positive("volume_usd24_hr")}, volume_usd24_hr, 0)) AS total_volume_usd
    FROM (SELECT *, {sql.band()} AS band, {sql.status()} AS status FROM {sql.DAILY_LATEST})
    GROUP BY day, CUBE (band, status)"""


def market_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's daily market cap share, rank and day-over-day rank change."""
    return market.compute_market_dominance(
        read_dataset(spark, data_dir, "asset_history")
    )


MARKET_DOMINANCE_SQL = f"""
    WITH placed AS (
        SELECT *, market_cap_usd / sum(market_cap_usd) OVER (PARTITION BY reference_date)
                   AS cap_share,
               row_number() OVER (PARTITION BY reference_date ORDER BY market_cap_usd DESC, id)
                   AS place
        FROM {sql.daily_measures("market_cap_usd")})
    SELECT today.*, yesterday.place - today.place AS places_gained
    FROM placed today LEFT JOIN placed yesterday
      ON today.id = yesterday.id AND today.reference_date = yesterday.reference_date + 1"""


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day."""
    return market.get_top_movers(read_dataset(spark, data_dir, "asset_history"))


TOP_MOVERS_SQL = f"""
    WITH changes AS (FROM asset_history WHERE {sql.KEYS_NOT_NULL} AND isfinite(change_percent24_hr))
    SELECT reference_date, {sql.status()} AS price_status,
           (row_number() OVER (PARTITION BY reference_date, price_status
                               ORDER BY abs(change_percent24_hr) DESC, id))::INT AS place,
           id, change_percent24_hr
    FROM {sql.get_latest_per_day("changes", "change_percent24_hr")}
    WHERE price_status <> 'STABLE' QUALIFY place <= 10"""


def band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which assets moved between market cap bands."""
    return market.detect_band_changes(read_dataset(spark, data_dir, "asset_history"))


BAND_TRANSITIONS_SQL = f"""
    SELECT id, reference_date, lag(reference_date) OVER days AS previous_date,
           lag(band) OVER days AS from_band, band AS to_band, market_cap_usd
    FROM (SELECT *, {sql.band()} AS band FROM {sql.daily_measures("market_cap_usd")})
    WINDOW days AS (PARTITION BY id ORDER BY reference_date) QUALIFY from_band <> to_band"""


def cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily cap-weighted price index that is unaffected by listings and delistings."""
    return market.compute_chained_index(read_dataset(spark, data_dir, "asset_history"))


CAP_WEIGHTED_INDEX_SQL = f"""
    WITH daily AS (
        SELECT *, dense_rank() OVER (ORDER BY reference_date) AS day_no
        FROM {sql.daily_measures("price_usd", "market_cap_usd")})
    SELECT today.reference_date, count(earlier.id) AS members,
           coalesce(sum(today.price_usd / earlier.price_usd * earlier.market_cap_usd)
                    / sum(earlier.market_cap_usd), 1) AS growth,
           100 * product(growth) OVER (ORDER BY today.reference_date) AS index_level
    FROM daily today LEFT JOIN daily earlier
      ON today.id = earlier.id AND today.day_no = earlier.day_no + 1
     AND today.price_usd / earlier.price_usd BETWEEN 0.2 AND 5
    GROUP BY today.reference_date"""


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages and rolling volatility of each asset's daily close."""
    return performance.compute_rolling_statistics(
        read_dataset(spark, data_dir, "asset_history")
    )


ROLLING_PRICE_STATS_SQL = f"""
    SELECT *, avg(close_usd) OVER (days RANGE INTERVAL 6 DAYS PRECEDING) AS mean_7d,
           avg(close_usd) OVER (days RANGE INTERVAL 29 DAYS PRECEDING) AS mean_30d,
           stddev_samp(log_return) OVER (days RANGE INTERVAL 29 DAYS PRECEDING) AS volatility_30d
    FROM {sql.RETURNS} WINDOW days AS (PARTITION BY id ORDER BY reference_date)"""


def period_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's price change over 1, 7 and 30 days, and since its first snapshot."""
    return performance.compute_price_changes(
        read_dataset(spark, data_dir, "asset_history")
    )


def _price_change_sql(days: int) -> str:
    cutoff_filter = f"ingestion_timestamp <= newest_at - INTERVAL {days * 24} HOURS"
    base_price = f"arg_max(price, ingestion_timestamp) FILTER ({cutoff_filter})"
    return f"price_usd / {base_price} - 1 AS change_{days}d"


PERIOD_PERFORMANCE_SQL = f"""
    WITH points AS (
        SELECT id, ingestion_timestamp, price_usd AS price,
               max(ingestion_timestamp) OVER (PARTITION BY id) AS newest_at
        FROM {sql.PRICE_POINTS})
    SELECT id, newest_at AS snapshot_at, arg_max(price, ingestion_timestamp) AS price_usd,
           {_price_change_sql(1)}, {_price_change_sql(7)}, {_price_change_sql(30)},
           price_usd / arg_min(price, ingestion_timestamp) - 1 AS change_total
    FROM points GROUP BY id, newest_at"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's maximum drawdown with its peak, trough and recovery dates."""
    return performance.compute_max_drawdowns(
        read_dataset(spark, data_dir, "asset_history")
    )


MAX_DRAWDOWN_SQL = f"""
    WITH days AS (
        SELECT *, max(price_usd) OVER (PARTITION BY id ORDER BY reference_date) AS peak
        FROM {sql.daily_measures("price_usd")}),
    troughs AS (
        SELECT id, reference_date AS trough_date, peak, price_usd / peak AS ratio
        FROM days WHERE ratio < 1
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY ratio, reference_date) = 1)
    SELECT id, coalesce(1 - ratio, 0) AS max_drawdown,
           min(reference_date) FILTER (price_usd = troughs.peak) AS peak_date, trough_date,
           min(reference_date) FILTER (reference_date > trough_date AND price_usd >= troughs.peak)
               AS recovered_date
    FROM days LEFT JOIN troughs USING (id) GROUP BY ALL"""


def volume_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when an asset's volume was at least three times its trailing 30-day median."""
    return performance.detect_volume_spikes(
        read_dataset(spark, data_dir, "asset_history")
    )


VOLUME_SURGES_SQL = f"""
    SELECT *, median(volume_usd24_hr) OVER earlier AS usual_volume,
           volume_usd24_hr / usual_volume AS surge_ratio
    FROM {sql.daily_measures("volume_usd24_hr")}
    WINDOW earlier AS (PARTITION BY id ORDER BY reference_date
                       RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
    QUALIFY count(*) OVER earlier >= 7 AND volume_usd24_hr >= 3 * usual_volume"""


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's beta and correlation against the benchmark asset, `BENCHMARK_ID`."""
    return performance.compute_betas(
        read_dataset(spark, data_dir, "asset_history"), BENCHMARK_ID
    )


MARKET_BETA_SQL = f"""
    WITH returns AS (FROM {sql.RETURNS} WHERE log_return IS NOT NULL)
    SELECT own.id, count(*) AS paired_days,
           nullif(regr_slope(own.log_return, market.log_return), 'NaN'::DOUBLE) AS beta,
           nullif(corr(own.log_return, market.log_return), 'NaN'::DOUBLE) AS correlation
    FROM returns own JOIN returns market USING (reference_date)
    WHERE market.id = '{BENCHMARK_ID}' GROUP BY own.id HAVING paired_days >= 14"""


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find asset pairs whose daily returns have a correlation of at least 0.9."""
    return performance.find_correlated_assets(
        read_dataset(spark, data_dir, "asset_history")
    )


def price_trend_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages over each asset's full price series."""
    return performance.compute_trend_signals(
        read_dataset(spark, data_dir, "asset_history")
    )


PRICE_TREND_SIGNALS_SQL = f"""
    WITH RECURSIVE points AS MATERIALIZED (
        SELECT *, row_number() OVER series AS place,
               (epoch_us(ingestion_timestamp) - epoch_us(lag(ingestion_timestamp) OVER series))
                   / 3600000000 AS hours_since,
               pow(0.5, hours_since / 24) AS fast, pow(0.5, hours_since / 168) AS slow
        FROM {sql.PRICE_POINTS} WINDOW series AS (PARTITION BY id ORDER BY ingestion_timestamp)),
    smoothed AS (
        SELECT id, place, ingestion_timestamp, price_usd,
               price_usd AS fast_usd, price_usd AS slow_usd
        FROM points WHERE place = 1
        UNION ALL
        SELECT new.id, new.place, new.ingestion_timestamp, new.price_usd,
               fast * fast_usd + (1 - fast) * new.price_usd,
               slow * slow_usd + (1 - slow) * new.price_usd
        FROM smoothed old JOIN points new ON new.id = old.id AND new.place = old.place + 1)
    SELECT * EXCLUDE (place), fast_usd / slow_usd AS trend_ratio FROM smoothed"""


def approx_asset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct asset counts per day, week and month from stored daily sketches."""
    history = read_dataset(spark, data_dir, "asset_history")
    sketches = update_asset_sketches(history, Lake.scratch(spark))
    return estimates.estimate_distinct_assets_per_period(sketches.read())


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of price, market cap, volume and 24-hour change."""
    return estimates.estimate_daily_quantiles(
        read_dataset(spark, data_dir, "asset_history")
    )
