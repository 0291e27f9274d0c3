"""String helpers for watch lists, column names, file names and folder names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    md5,
    split,
    substring_index,
    transform,
    try_element_at,
    when,
)

from quotelake.functions.common import ColumnOrName, as_column
from quotelake.functions.times import FILE_TIMESTAMP_FORMAT, format_utc

# Word boundaries: an uppercase letter after a lowercase letter or digit (`price|Usd`), the end of
# an acronym (`API|Revision`), and any character that is not an ASCII letter or digit.
_WORD_BOUNDARY = r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])|[^A-Za-z0-9]+"

# All Unicode whitespace characters; the highest is the ideographic space, U+3000.
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_MAX_FOLDER_NAME_LENGTH = 80


def strip(text: ColumnOrName) -> Column:
    """Strip all leading and trailing whitespace; Spark's `trim` removes only spaces."""
    return btrim(text, lit(_WHITESPACE))


def watch_list_entries(asset_ids: ColumnOrName) -> Column:
    """Split a comma-separated list into trimmed, non-empty ids, preserving order and duplicates."""
    entries = transform(split(coalesce(asset_ids, lit("")), ","), strip)
    return array_remove(entries, "")


def snake_case(key: ColumnOrName) -> Column:
    """Convert a key to a per-asset pipeline column name: `volumeUsd24Hr` -> `volume_usd24_hr`."""
    return lower(array_join(array_remove(split(key, _WORD_BOUNDARY), ""), "_"))


def lower_case(key: ColumnOrName) -> Column:
    """Convert a key to a bulk pipeline column name: ` PriceUSD ` -> `priceusd`."""
    return lower(strip(key))


def base_name(path: ColumnOrName) -> Column:
    """Return the last segment of a path."""
    return substring_index(path, "/", -1)


def requested_id(path: ColumnOrName) -> Column:
    """Extract the asset id from a raw path, `.../<asset>/yyyy/MM/dd/<file>`; null if too short."""
    return try_element_at(split(path, "/"), lit(-5))


def raw_file_name(asset_id: ColumnOrName, fetched_at: ColumnOrName) -> Column:
    """Build the source file name that traces a history row back to its API response."""
    timestamp = format_utc(fetched_at, FILE_TIMESTAMP_FORMAT)
    return concat(lit("quotes_"), asset_id, lit("_"), timestamp, lit(".json"))


def asset_folder(asset_id: ColumnOrName) -> Column:
    """Return an asset's folder name: its id if safe on all file systems, otherwise its hash."""
    value = as_column(asset_id)
    is_portable = value.rlike(
        rf"^[a-z0-9][a-z0-9._-]{{0,{_MAX_FOLDER_NAME_LENGTH - 1}}}\z"
    )
    return when(is_portable, value).otherwise(concat(lit("~"), md5(value)))
