"""Data quality audits of the history: loads, coverage, asset identity and quote plausibility."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.quality import coverage, loads, prices, ranks
from quotelake.queries import sql_parts as sql
from quotelake.sources.datasets import read_dataset


def daily_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and assets per calendar day, flagging missing or incomplete loads."""
    return loads.summarize_daily_loads(read_dataset(spark, data_dir, "asset_history"))


DAILY_LOAD_REPORT_SQL = f"""
    WITH dated AS (SELECT id, {sql.utc_day()} AS day FROM asset_history),
    calendar AS (
        SELECT min(day) + unnest(range(max(day) - min(day) + 1))::INT AS reference_date FROM dated),
    counted AS (
        SELECT reference_date, count(day) AS snapshots, count(DISTINCT id) AS assets
        FROM calendar LEFT JOIN dated ON day = reference_date GROUP BY ALL)
    SELECT *, list_median((list(assets) FILTER (snapshots > 0) OVER (
               ORDER BY reference_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))[-7:]
           ) AS usual_assets,
           CASE WHEN snapshots = 0 THEN 'missing' WHEN assets < 0.8 * usual_assets THEN 'short'
                ELSE 'normal' END AS load_state
    FROM counted"""


def partition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count misplaced and duplicate rows per history partition to show which need compaction."""
    return loads.check_partition_health(read_dataset(spark, data_dir, "asset_history"))


PARTITION_REPORT_SQL = f"""
    SELECT ingestion_date, count(*) AS stored_rows,
           count(ingestion_timestamp) FILTER ({sql.utc_day()} IS DISTINCT FROM ingestion_date)
               AS misfiled_rows,
           count(*) - count(DISTINCT snapshot) AS surplus_copies
    FROM {sql.HISTORY} snapshot GROUP BY ingestion_date"""


def repeated_bulk_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads that were appended to the bulk table more than once."""
    return loads.find_duplicate_loads(read_dataset(spark, data_dir, "bulk_history"))


REPEATED_BULK_LOADS_SQL = f"""
    SELECT ingestion_timestamp, sum(copies)::BIGINT AS stored_rows, count(*) AS distinct_rows,
           min(copies) AS times_loaded
    FROM (SELECT *, count(*) AS copies FROM {sql.replace_nan_with_null("bulk_history", sql.BULK_MEASURES)}
          WHERE ingestion_timestamp IS NOT NULL GROUP BY ALL)
    GROUP BY ALL HAVING times_loaded > 1"""


def stale_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assets that remain in the latest view but no longer receive updates."""
    return coverage.find_stale_assets(read_dataset(spark, data_dir, "asset_history"))


STALE_ASSETS_SQL = f"""
    WITH seen AS (
        SELECT id, max(ingestion_timestamp) AS last_seen,
               epoch_us(max(last_seen) OVER ()) - epoch_us(last_seen) AS behind
        FROM asset_history WHERE {sql.KEYS_NOT_NULL} GROUP BY id)
    SELECT id, last_seen, behind // 3600000000 AS hours_behind
    FROM seen WHERE behind > 86400000000"""


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps in each asset's history."""
    return coverage.find_date_gaps(read_dataset(spark, data_dir, "asset_history"))


MISSING_DAYS_SQL = f"""
    WITH days AS MATERIALIZED (
        SELECT DISTINCT id, {sql.utc_day()} AS day FROM asset_history WHERE {sql.KEYS_NOT_NULL})
    SELECT covered.id, covered.day + 1 AS gap_start, later.day - 1 AS gap_end,
           (later.day - covered.day - 1)::INT AS days_missing
    FROM days covered ASOF JOIN days later ON covered.id = later.id AND covered.day < later.day
    WHERE days_missing > 0"""


def most_polled_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assets that account for at least 1% of history rows, and hence of the request quota."""
    return coverage.find_heavy_hitters(read_dataset(spark, data_dir, "asset_history"))


MOST_POLLED_ASSETS_SQL = """
    SELECT id, count(*) AS snapshots FROM asset_history WHERE id IS NOT NULL
    GROUP BY id HAVING snapshots * 100 >= (SELECT count(id) FROM asset_history)"""


def symbol_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticker symbols shared by multiple assets, which make filtering by symbol ambiguous."""
    return coverage.find_symbol_collisions(
        read_dataset(spark, data_dir, "asset_history")
    )


SYMBOL_COLLISIONS_SQL = f"""
    WITH normalized AS (
        SELECT id, ingestion_timestamp, upper({sql.strip_whitespace("symbol")}) AS ticker
        FROM asset_history WHERE {sql.KEYS_NOT_NULL} AND ticker <> '')
    SELECT id, last(ticker ORDER BY ingestion_timestamp, ticker) AS symbol,
           count(*) OVER (PARTITION BY symbol) AS sharing_ids
    FROM normalized GROUP BY id QUALIFY sharing_ids > 1"""


def asset_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids of each asset so that its history can be tracked across id changes."""
    return coverage.group_id_aliases(read_dataset(spark, data_dir, "asset_history"))


ASSET_IDENTITY_GROUPS_SQL = """
    WITH RECURSIVE links AS (
        SELECT id AS one, asset_id_param AS other FROM asset_history
        UNION SELECT asset_id_param, id FROM asset_history),
    reachable AS (
        SELECT one AS id, one AS member FROM links WHERE one IS NOT NULL
        UNION SELECT id, other FROM reachable JOIN links ON member = one WHERE other IS NOT NULL)
    SELECT id, min(member) AS group_id, count(*) AS group_size FROM reachable GROUP BY id"""


def market_cap_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assets whose reported market cap does not match price * supply."""
    return prices.find_market_cap_mismatches(
        read_dataset(spark, data_dir, "asset_history")
    )


MARKET_CAP_MISMATCHES_SQL = f"""
    WITH checked AS (
        SELECT *, market_cap_usd / (price_usd * supply) NOT BETWEEN 0.99 AND 1.01 AS mismatch
        FROM asset_history
        WHERE id IS NOT NULL AND {sql.all_finite_positive("price_usd", "supply", "market_cap_usd")})
    SELECT id, count(*) AS checked_rows, count(*) FILTER (mismatch) AS mismatched_rows,
           max(ingestion_timestamp) FILTER (mismatch) AS last_mismatch_at
    FROM checked GROUP BY id HAVING bool_or(mismatch)"""


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated price outliers relative to both the previous and the next quote."""
    return prices.find_price_spikes(read_dataset(spark, data_dir, "asset_history"))


PRICE_SPIKES_SQL = f"""
    SELECT *, lag(price_usd) OVER series AS previous_usd, lead(price_usd) OVER series AS next_usd
    FROM {sql.PRICE_POINTS} WINDOW series AS (PARTITION BY id ORDER BY ingestion_timestamp)
    QUALIFY price_usd >= 5 * previous_usd AND price_usd >= 5 * next_usd
         OR previous_usd >= 5 * price_usd AND next_usd >= 5 * price_usd"""


def frozen_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which the API kept returning the same price for an asset."""
    return prices.find_flat_price_periods(
        read_dataset(spark, data_dir, "asset_history")
    )


FROZEN_QUOTES_SQL = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingestion_timestamp)
                - row_number() OVER (PARTITION BY id, price_usd ORDER BY ingestion_timestamp) AS run
        FROM {sql.PRICE_POINTS})
    SELECT id, min(ingestion_timestamp) AS frozen_from, max(ingestion_timestamp) AS frozen_to,
           price_usd, count(*) AS snapshots
    FROM numbered GROUP BY id, price_usd, run
    HAVING snapshots >= 3 AND frozen_to >= frozen_from + INTERVAL 48 HOURS"""


def reported_change_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots whose reported 24-hour change is inconsistent with the stored prices."""
    return prices.find_price_change_mismatches(
        read_dataset(spark, data_dir, "asset_history")
    )


REPORTED_CHANGE_CHECK_SQL = f"""
    WITH points AS (
        SELECT id, ingestion_timestamp, price_usd,
               if(isfinite(change_percent24_hr), change_percent24_hr, NULL) AS reported
        FROM {sql.select_valid_measures("asset_history", "price_usd")}
        QUALIFY row_number() OVER (PARTITION BY id, ingestion_timestamp
                                   ORDER BY price_usd DESC, reported DESC NULLS LAST) = 1)
    SELECT quote.id, quote.ingestion_timestamp, base.ingestion_timestamp AS base_at,
           quote.reported AS change_percent24_hr,
           (quote.price_usd / base.price_usd - 1) * 100 AS implied_percent
    FROM points quote ASOF JOIN points base
      ON quote.id = base.id
     AND quote.ingestion_timestamp - INTERVAL 24 HOURS >= base.ingestion_timestamp
    WHERE base_at >= quote.ingestion_timestamp - INTERVAL 25 HOURS
      AND abs(quote.reported - implied_percent) > 2"""


def path_price_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bulk-loaded price with the main history's price as of the same timestamp."""
    bulk_history = read_dataset(spark, data_dir, "bulk_history")
    return prices.compare_bulk_to_history(
        bulk_history, read_dataset(spark, data_dir, "asset_history")
    )


PATH_PRICE_AGREEMENT_SQL = f"""
    SELECT bulk.id, bulk.ingestion_timestamp, bulk.price_usd AS bulk_usd,
           max(known.ingestion_timestamp) AS matched_at,
           arg_max(known.price_usd, known.ingestion_timestamp) AS history_usd,
           bulk_usd / history_usd AS price_ratio
    FROM {sql.get_price_points("bulk_history", "priceusd")} bulk LEFT JOIN {sql.PRICE_POINTS} known
      ON bulk.id = known.id AND known.ingestion_timestamp
         BETWEEN bulk.ingestion_timestamp - INTERVAL 24 HOURS AND bulk.ingestion_timestamp
    GROUP BY 1, 2, 3"""


def rank_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assets and days where the reported rank is inconsistent with the market cap order."""
    return ranks.find_rank_mismatches(read_dataset(spark, data_dir, "asset_history"))


RANK_DISAGREEMENTS_SQL = f"""
    WITH daily AS (
        SELECT id, {sql.utc_day()} AS reference_date, rank, market_cap_usd
        FROM {sql.select_valid_measures("asset_history", "market_cap_usd")} WHERE rank >= 1
        QUALIFY row_number() OVER (
            PARTITION BY id, reference_date
            ORDER BY ingestion_timestamp DESC, market_cap_usd DESC, rank) = 1)
    SELECT *, rank() OVER (PARTITION BY reference_date ORDER BY rank) AS reported_place,
           rank() OVER (PARTITION BY reference_date ORDER BY market_cap_usd DESC) AS implied_place,
           reported_place - implied_place AS place_gap
    FROM daily QUALIFY place_gap <> 0"""
