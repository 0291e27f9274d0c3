"""Strict per-file parsing of refined CSV.

Spark's CSV source validates records individually and tolerates unclosed quotes and numbers such as
`7d`. A warehouse load is all-or-nothing per file, so files of unknown origin are validated here,
one file per row and without a shuffle.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StructType,
    TimestampType,
)

from quotelake.functions.common import ColumnOrName, evaluate_once
from quotelake.functions.numbers import to_bigint, to_double

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long fields.
_OPEN_QUOTE = r'"(?:[^"]++|"")*+'
_ANY_FIELD = rf'(?:{_OPEN_QUOTE}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"({_ANY_FIELD}(?:,{_ANY_FIELD})*+)(?:\r?\n|\z)"
_WELL_FORMED_FIELD = rf'({_OPEN_QUOTE}"|(?!")[^,]*+),'

_DATE = r"\d{4}-\d\d-\d\d"
_TIMESTAMP = rf"{_DATE}T\d\d:\d\d:\d\d(?:\.\d{{1,6}})?(?:Z|[+-]\d\d(?::?\d\d)?)"


def parse_file(text: ColumnOrName, schema: StructType) -> Column:
    """Parse a CSV file's contents into an array of structs, skipping the header.

    Each struct has `misshapen` (wrong field count or an unclosed quote), `mistyped` (a value that
    cannot be cast to its column type) and the typed `row`.
    """
    body = coalesce(get(split(text, "\n", 2), 1), lit(""))
    lines = array_remove(regexp_extract_all(body, lit(_RECORD), 1), "")
    return transform(
        transform(lines, _split_fields), lambda fields: _validate_record(fields, schema)
    )


def _split_fields(line: Column) -> Column:
    """Split a record into unquoted fields, or return null if its quoting is malformed.

    Most records contain no quotes and only need a plain split.
    """
    terminated = concat(line, lit(","))
    fields = transform(
        regexp_extract_all(terminated, lit(_WELL_FORMED_FIELD), 1), _unquote
    )
    has_valid_quotes = terminated.rlike(rf"\A(?:{_WELL_FORMED_FIELD})++\z")
    return when(~line.contains('"'), split(line, ",")).when(has_valid_quotes, fields)


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _validate_record(fields: Column, schema: StructType) -> Column:
    is_well_formed = array_size(fields).eqNullSafe(len(schema))
    typed_row = struct(
        *(
            _cast_field(fields[i], field.dataType).alias(field.name)
            for i, field in enumerate(schema)
        )
    )

    def build_result(row: Column) -> Column:
        cast_failures = (
            row[name].isNull() & (fields[i] != "")
            for i, name in enumerate(schema.names)
        )
        return struct(
            (~is_well_formed).alias("misshapen"),
            when(is_well_formed, reduce(or_, cast_failures))
            .otherwise(False)
            .alias("mistyped"),
            row.alias("row"),
        )

    return evaluate_once(when(is_well_formed, typed_row), build_result)


def _cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to `data_type`; null if it is empty or invalid. Padded numbers are invalid."""
    match data_type:
        case DoubleType():
            return to_double(text, padded=False)
        case LongType():
            return to_bigint(text, padded=False)
        case TimestampType():
            return when(text.rlike(rf"\A{_TIMESTAMP}\z"), text.try_cast(data_type))
        case DateType():
            return when(text.rlike(rf"\A{_DATE}\z"), text.try_cast(data_type))
    return when(text != "", text)
