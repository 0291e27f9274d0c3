"""Column names and types of every layer of the lake."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SOURCE_NAME = "quote_api"

# The lake's bookkeeping columns. No snake_case name has two underscores in a row, so no key of
# the service can clash with them.
ASSET_FOLDER = "lake__asset"
BATCH_ID = "lake__batch_id"
DATA_FILE = "lake__file"
LOAD_ID = "lake__load_id"
RAW_PATH = "lake__raw_path"
RECORD_NO = "lake__record_no"
RESPONSE_ID = "lake__response_id"
UTC_DAY = "lake__day"

# The keys of a record in the service's spelling, and the history column that each one fills.
RECORD_KEYS = {
    "id": "id",
    "rank": "rank",
    "symbol": "symbol",
    "name": "name",
    "supply": "supply",
    "maxSupply": "max_supply",
    "marketCapUsd": "market_cap_usd",
    "volumeUsd24Hr": "volume_usd24_hr",
    "priceUsd": "price_usd",
    "changePercent24Hr": "change_percent24_hr",
    "vwap24Hr": "vwap24_hr",
    "explorer": "explorer",
}

MEASURES = (
    "supply",
    "max_supply",
    "market_cap_usd",
    "volume_usd24_hr",
    "price_usd",
    "change_percent24_hr",
    "vwap24_hr",
)

# The bulk path only lower-cases the service's keys.
BULK_TO_HISTORY = {key.lower(): column for key, column in RECORD_KEYS.items()}

# The names under which dashboards see each column. `maior_alta_24hrs` holds the volume-weighted
# mean price, not a daily high.
BUSINESS_NAMES = {
    "id": "cod_id",
    "rank": "ranking",
    "symbol": "cod_symbol",
    "name": "nome_crypto",
    "supply": "suprimento",
    "max_supply": "max_suprimento",
    "market_cap_usd": "cap_mercado_usd",
    "volume_usd24_hr": "volume_usd_24hrs",
    "price_usd": "preco_usd",
    "change_percent24_hr": "percent_mudanca_24hrs",
    "vwap24_hr": "maior_alta_24hrs",
    "explorer": "endereco_eletronico",
    "asset_id_param": "cod_id_crypto",
    "source_file": "arquivo_ref",
    "ingestion_timestamp": "dt_hr_ingestao",
    "reference_date": "dt_referencia",
    "price_status": "status_preco",
    "market_cap_band": "classificacao_market_cap",
}


def column_type(column: str) -> DataType:
    """The type of a history column. Columns that the service adds later are text."""
    if column in MEASURES:
        return DoubleType()
    typed = {
        "rank": LongType(),
        "ingestion_timestamp": TimestampType(),
        "ingestion_date": DateType(),
    }
    return typed.get(column, StringType())


def _schema(columns: tuple[str, ...]) -> StructType:
    return StructType(
        [
            StructField(name, column_type(BULK_TO_HISTORY.get(name, name)))
            for name in columns
        ]
    )


RECORD_COLUMNS = tuple(RECORD_KEYS.values())
LINEAGE_COLUMNS = ("asset_id_param", "source_file", "ingestion_timestamp")
PROCESSED_COLUMNS = (*RECORD_COLUMNS, *LINEAGE_COLUMNS)
HISTORY_COLUMNS = (*PROCESSED_COLUMNS, "source", "ingestion_date")
BULK_COLUMNS = (*BULK_TO_HISTORY, "ingestion_timestamp", "ingestion_date", "source")

HISTORY_SCHEMA = _schema(HISTORY_COLUMNS)
BULK_SCHEMA = _schema(BULK_COLUMNS)
