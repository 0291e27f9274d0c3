"""Parsing and validation of the API's JSON envelope, `{"data": [<record>, ...]}`.

A document is *readable* if it is a valid JSON object whose `data` is a non-empty array of objects.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    map_entries,
    map_keys,
    map_values,
    md5,
    regexp_count,
    regexp_replace,
    size,
    struct,
    transform,
    transform_values,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from quotelake.functions.common import ColumnOrName, as_column, evaluate_once

# Parses every key of a record, in document order. Nested values are returned as JSON strings.
STRING_MAP_TYPE = MapType(StringType(), StringType())

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_KEY_OR_STRING = rf'"(?:({_STRING_CONTENT})(?="\s*+:)|{_STRING_CONTENT})"'

# The parser converts JSON numbers with a fraction or an exponent to doubles. To preserve the
# original text, they are rewritten as strings prefixed with a Unicode noncharacter as a sentinel.
_NUMBER_SENTINEL = "\ufdd0"
_FLOAT = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?"
_NON_FLOAT = rf'"{_STRING_CONTENT}"|[^":]++|:(?!\s*+{_FLOAT}\s*+[,}}])'
_NEXT_FLOAT = rf"\G((?:{_NON_FLOAT})*+:\s*+)({_FLOAT})"
_MARKED_FLOAT = rf'\A{_NUMBER_SENTINEL}({_FLOAT})\z|"{_NUMBER_SENTINEL}({_FLOAT})"'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def build_string_schema(keys: Iterable[str]) -> StructType:
    """Build a schema with one string field per key. The parser skips all other keys."""
    return StructType([StructField(key, StringType()) for key in keys])


def _parse_document(text: ColumnOrName, document_type: MapType | StructType) -> Column:
    """Parse the text as exactly one JSON object of `document_type`, or return null.

    `from_json` stops after the first value and ignores trailing content. To detect it, the text is
    parsed as the second of three array elements. The other two are guards holding its MD5 digest,
    which the text cannot contain. Both match only if the text neither extends nor closes the array.
    """
    if isinstance(document_type, StructType):
        document_type = StructType(
            [*document_type, StructField("digest", StringType())]
        )
    schema = (
        StructType().add("parts", ArrayType(document_type)).add("corrupt", StringType())
    )

    def parse(body: Column, digest: Column) -> Column:
        guard = concat(lit('{"digest":"'), digest, lit('"}'))
        parts = concat(guard, lit(","), body, lit(","), guard)

        def extract_document(parsed: Column) -> Column:
            first, document, last = (get(parsed["parts"], index) for index in range(3))
            is_well_formed = parsed["corrupt"].isNull() & (
                array_size(parsed["parts"]) == 3
            )
            return when(
                is_well_formed
                & (first["digest"] == digest)
                & (last["digest"] == digest),
                document,
            )

        wrapped = concat(lit('{"parts":['), parts, lit("]}"))
        return evaluate_once(
            from_json(wrapped, schema, _STRICT_JSON_OPTIONS), extract_document
        )

    return evaluate_once(
        as_column(text),
        lambda body: evaluate_once(md5(body), lambda digest: parse(body, digest)),
    )


def parse_records(text: ColumnOrName, record_type: DataType) -> Column:
    """Return a document's records, or null if it is unreadable. The text is parsed once."""
    data = _parse_document(text, StructType().add("data", ArrayType(record_type)))[
        "data"
    ]
    return evaluate_once(
        data,
        lambda records: when((size(records) > 0) & forall(records, isnotnull), records),
    )


def parse_records_lossless(text: ColumnOrName) -> Column:
    """Parse records as maps, preserving the exact source text of JSON numbers."""

    def strip_sentinel(_: Column, value: Column) -> Column:
        stripped = regexp_replace(value, _MARKED_FLOAT, "$1$2")
        return when(value.contains(_NUMBER_SENTINEL), stripped).otherwise(value)

    marked = parse_records(
        regexp_replace(text, _NEXT_FLOAT, f'$1"{_NUMBER_SENTINEL}$2"'), STRING_MAP_TYPE
    )
    return transform(marked, lambda record: transform_values(record, strip_sentinel))


def record_count(text: ColumnOrName) -> Column:
    """Return the number of records in a document, or 0 if it is unreadable."""
    return coalesce(array_size(parse_records(text, build_string_schema([]))), lit(0))


def is_readable(text: ColumnOrName) -> Column:
    """Return whether a document parses to at least one record. Never null."""
    return record_count(text) > 0


def _key_count(text: ColumnOrName) -> Column:
    """Return the number of top-level keys, or null if the text is not a JSON object."""
    return array_size(map_keys(_parse_document(text, STRING_MAP_TYPE)))


def unreadable_reason(text: ColumnOrName) -> Column:
    """Return the reason code for an unreadable document, else null. Only failures are reparsed."""
    reason = evaluate_once(
        _key_count(text),
        lambda num_keys: when(num_keys.isNull(), "invalid_json")
        .when(num_keys == 0, "empty_object")
        .otherwise("no_records"),
    )
    return when(~is_readable(text), reason)


def successful_response_body() -> Column:
    """Return the response `body` if `status` is 200, otherwise null."""
    return when(col("status") == 200, col("body"))


def reject_reason() -> Column:
    """Return a response's rejection reason, or null if it can be loaded."""
    status = col("status")
    return (
        when(status.isNull(), "no_answer")
        .when(status != 200, "http_status")
        .otherwise(unreadable_reason("body"))
    )


def parse_records_with_type_hints(text: ColumnOrName, record_type: DataType) -> Column:
    """Like `parse_records`, but return each record's values (`text`) and type hints (`outline`).

    When parsed as strings, 1 and "1" are indistinguishable, as are an object and a string
    containing one. The type hints blank out every string so `infer_json_type` can tell them apart.
    """
    type_hints = parse_records(
        regexp_replace(text, _KEY_OR_STRING, '"$1"'), record_type
    )
    return zip_with(
        parse_records(text, record_type),
        type_hints,
        lambda record, type_hint: struct(
            record.alias("text"), type_hint.alias("outline")
        ),
    )


def infer_json_type(type_hint: Column) -> Column:
    """Map a type hint to `array`, `boolean`, `number`, `object` or `string`. Null stays null."""
    return (
        when(type_hint == "", "string")
        .when(type_hint.startswith("{"), "object")
        .when(type_hint.startswith("["), "array")
        .when(type_hint.isin("true", "false"), "boolean")
        .when(type_hint.isNotNull(), "number")
    )


def deduplicate_map_entries(record: Column) -> Column:
    """Return a map's entries, keeping the last for each key, as JSON allows duplicate keys."""
    keys = map_keys(record)
    entries = map_entries(record)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    all_distinct = size(array_distinct(keys)) == size(keys)
    return when(all_distinct, entries).otherwise(F.filter(entries, is_last_occurrence))


def flatten_nested_values(record: Column) -> Column:
    """Flatten a record's nested objects, at any depth, into leaf values with `path` and `text`.

    `record` comes from `parse_records_with_type_hints`, parsed as a map. Each iteration flattens
    one level; the number of opening braces is an upper bound on the nesting depth.
    """

    def extract_fields(prefix: Column, values: Column, type_hints: Column) -> Column:
        return zip_with(
            map_entries(values),
            map_values(type_hints),
            lambda entry, type_hint: struct(
                concat(prefix, entry["key"]).alias("path"),
                entry["value"].alias("text"),
                type_hint.alias("outline"),
            ),
        )

    def is_object(field: Column) -> Column:
        return field["outline"].startswith("{")

    def expand_object(field: Column) -> Column:
        parsed_maps = (
            from_json(field[name], STRING_MAP_TYPE) for name in ("text", "outline")
        )
        children = extract_fields(concat(field["path"], lit(".")), *parsed_maps)
        return when(is_object(field), children).otherwise(array(field))

    def flatten_level(fields: Column, _: Column) -> Column:
        flattened = flatten(transform(fields, expand_object))
        return when(exists(fields, is_object), flattened).otherwise(fields)

    def flatten_all_levels(objects: Column) -> Column:
        max_depth = regexp_count(array_join(objects["outline"], ""), lit(r"\{"))
        return aggregate(array_repeat(lit(0), max_depth), objects, flatten_level)

    top_level_fields = extract_fields(lit(""), record["text"], record["outline"])
    return evaluate_once(F.filter(top_level_fields, is_object), flatten_all_levels)
