"""Test column expressions against hand-written cases. All malformed JSON and CSV is synthetic."""

import json
import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import array_size, col, map_values, transform, when

from quotelake.functions import envelope, labels, text, times
from quotelake.functions.numbers import (
    is_finite,
    is_finite_positive,
    to_bigint,
    to_double,
)
from quotelake.functions.refined_csv import parse_file
from quotelake.session import session_settings
from tests.support import at, make_df

INF = float("inf")


def assert_maps_cases(spark, column_fn, cases, input_type="string"):
    """Assert that `column_fn` maps each key of `cases` to its value."""
    inputs = [{"place": index, "x": value} for index, value in enumerate(cases)]
    input_df = make_df(spark, inputs, f"place int, x {input_type}")
    results = (
        input_df.select("place", column_fn(col("x")).alias("y"))
        .toArrow()
        .sort_by("place")
    )
    assert dict(zip(cases, results["y"].to_pylist(), strict=True)) == cases


NUMERIC_CASES = {
    "1": (1.0, 1),
    "1.0": (1.0, 1),
    "1.5": (1.5, None),
    "-.5": (-0.5, None),
    "+3.": (3.0, 3),
    " 2\t": (2.0, 2),
    "1e3": (1000.0, 1000),
    "1e30": (1e30, None),
    "1e-30": (1e-30, None),
    "1e-999999999": (0.0, None),
    "9007199254740993": (9007199254740992.0, 9007199254740993),
    "9007199254740993.5": (9007199254740994.0, None),
    "9223372036854775807": (2.0**63, 2**63 - 1),
    "9223372036854775808": (2.0**63, None),
    "-9223372036854775808.0": (-(2.0**63), -(2**63)),
    "1.0000000000000000001": (1.0, None),
    "0e100": (0.0, 0),
    "1200e-2": (12.0, 12),
    f"0.{'0' * 120}7e121": (7.0, 7),
    "1e99999999999": (INF, None),
    "Infinity": (INF, None),
    "-iNf": (-INF, None),
    **dict.fromkeys(
        ["NaN", "", ".", "abc", "1d", "1f", "1,000", "1_0", "0x10", None], (None, None)
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_casts_return_value_or_null(spark, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_maps_cases(
            spark,
            to_double,
            {raw: double for raw, (double, _) in NUMERIC_CASES.items()},
        )
        assert_maps_cases(
            spark,
            to_bigint,
            {raw: bigint for raw, (_, bigint) in NUMERIC_CASES.items()},
        )


def test_nan_and_infinities_are_not_finite(spark):
    edge_cases = {float("nan"): False, INF: False, -INF: False, None: None}
    assert_maps_cases(spark, is_finite, {**edge_cases, 0.0: True, -1.0: True}, "double")
    assert_maps_cases(
        spark, is_finite_positive, {**edge_cases, 0.0: False, 5e-324: True}, "double"
    )


def test_labels_at_boundary_values(spark):
    statuses = {5e-324: "UP", INF: "UP", -0.01: "DOWN", -0.0: "STABLE", None: "STABLE"}
    bands = {
        1e11: "MEGA CAP",
        1e11 - 1: "LARGE CAP",
        1e10: "LARGE CAP",
        1e10 - 1: "MID CAP",
        1e9: "MID CAP",
        1e9 - 1: "SMALL CAP",
        None: "SMALL CAP",
    }
    assert_maps_cases(spark, lambda _: labels.price_status("x"), statuses, "double")
    assert_maps_cases(spark, lambda _: labels.market_cap_band("x"), bands, "double")


def test_column_names_are_normalized(spark):
    names = {
        "maxSupply": ("max_supply", "maxsupply"),
        "volumeUsd24Hr": ("volume_usd24_hr", "volumeusd24hr"),
        "HTTPStatus": ("http_status", "httpstatus"),
        "aBCdEF": ("a_b_cd_ef", "abcdef"),
        "tokens.1": ("tokens_1", "tokens.1"),
        "preçoUsd": ("pre_o_usd", "preçousd"),
        "\t Price (USD) ": ("price_usd", "price (usd)"),
        "__": ("", "__"),
    }
    assert_maps_cases(
        spark, text.snake_case, {key: snake for key, (snake, _) in names.items()}
    )
    assert_maps_cases(
        spark, text.lower_case, {key: lower for key, (_, lower) in names.items()}
    )


def test_watch_lists_preserve_order_duplicates_and_case(spark):
    cases = {" a, ,B\t,a": ["a", "B", "a"], "x y, ": ["x y"], "": [], None: []}
    assert_maps_cases(spark, text.watch_list_entries, cases)


def test_extracts_base_name_and_requested_id_from_path(spark):
    assert_maps_cases(
        spark, text.base_name, {"a/b/c.json": "c.json", "c.json": "c.json"}
    )
    assert_maps_cases(
        spark, text.requested_id, {"s/raw/a b/2026/01/02/c.json": "a b", "c.json": None}
    )


def test_folder_names_are_portable_and_distinct(spark):
    ids = ["coin-2", "Coin-2", "a/b", "a%2Fb", "..", "", "ação", "x" * 500]
    assets_df = make_df(spark, [{"id": asset} for asset in ids], "id string")
    folders = dict(assets_df.select("id", text.asset_folder("id")).collect())
    assert folders["coin-2"] == "coin-2"
    assert len({name.lower() for name in folders.values()}) == len(ids)
    assert all(
        name.isascii() and "/" not in name and len(name) < 100
        for name in folders.values()
    )


def test_time_functions_ignore_session_time_zone(spark):
    # In the session time zone, 02:30 on this date falls in the daylight saving time gap.
    dst_gap = at("2026-03-08T02:30:00.000007")
    before_epoch = at("1969-12-31T23:59:59.5")
    dates = {dst_gap: date(2026, 3, 8), before_epoch: date(1969, 12, 31), None: None}
    hours = {dst_gap: at("2026-03-08T02:00"), before_epoch: at("1969-12-31T23:00")}
    iso_strings = {dst_gap: "2026-03-08T02:30:00.000007+00:00", None: None}
    local_times = {dst_gap: datetime(2026, 3, 7, 23, 30, 0, 7)}
    assert_maps_cases(spark, lambda _: times.utc_date("x"), dates, "timestamp")
    assert_maps_cases(spark, lambda x: times.period_start(x, 1), hours, "timestamp")
    assert_maps_cases(
        spark,
        lambda x: times.format_utc(x, times.ISO_TIMESTAMP_FORMAT),
        iso_strings,
        "timestamp",
    )
    assert_maps_cases(
        spark, times.wall_clock, {dst_gap: dst_gap.replace(tzinfo=None)}, "timestamp"
    )
    assert_maps_cases(
        spark,
        lambda x: times.wall_clock(x, "America/Sao_Paulo"),
        local_times,
        "timestamp",
    )


def test_unreadable_reason_classifies_invalid_documents(spark):
    invalid = [
        None,
        "",
        "null",
        "[]",
        '{"data":[{}]} x',
        '{"data":[{}]}}',
        '{"data":[{"a":NaN}]}',
    ]
    # These suffixes try to extend or close any JSON wrapper the document is embedded in.
    injection_suffixes = (
        ',"timestamp":1',
        ',"complete":true} <html>',
        ",{}",
        ",{}]} <html>",
        '],"parts":[{},{}',
    )
    invalid += ['{"data":[{"id":"a"}]}' + suffix for suffix in injection_suffixes]
    no_records = [
        '{"x":1}',
        '{"data":[]}',
        '{"data":"[{}]"}',
        '{"data":[{},1]}',
        '{"data":[null]}',
    ]
    cases = {
        **dict.fromkeys(invalid, "invalid_json"),
        **dict.fromkeys(no_records, "no_records"),
        " { } ": "empty_object",
        '\n{"data": [{}], "corrupt": 1, "complete": false}\n': None,
    }
    assert_maps_cases(spark, envelope.unreadable_reason, cases)


def test_parsing_matches_strict_json_parser_on_fuzzed_documents(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def count_records(body):
        try:
            document = json.loads(body, parse_constant=reject_constant)
        except ValueError:
            return None
        data = document.get("data") if isinstance(document, dict) else None
        all_objects = isinstance(data, list) and all(
            isinstance(item, dict) for item in data
        )
        return len(data) if all_objects and data else None

    rng, bodies = random.Random(1), set()
    for _ in range(5_000):
        body = list(
            '{"timestamp": 1, "data": [{"id": "a\\":1.5,", "n": -1.50e3}, {"t": {"1": [2.0]}}]}'
        )
        for _ in range(rng.randrange(1, 4)):
            position = rng.randrange(len(body) + 1)
            inserted_chars = rng.choices('{}[]",:\\ \n01.e-x', k=rng.randrange(3))
            body[position : position + rng.randrange(3)] = inserted_chars
        bodies.add("".join(body))
    expected = {body: count_records(body) for body in bodies}
    assert_maps_cases(
        spark, lambda body: array_size(envelope.parse_records_lossless(body)), expected
    )
    assert_maps_cases(
        spark,
        envelope.is_readable,
        {body: bool(count) for body, count in expected.items()},
    )


def test_json_number_literals_are_preserved(spark):
    literals = [
        "9007199254740993.0",
        "12345678901.10",
        "-1E+2",
        "7",
        '{"a":1.10,"b":"1.10"}',
    ]
    cases = {
        f'{{"data":[{{"s":":1.0,", "v": {value} }}]}}': [":1.0,", value]
        for value in literals
    }
    assert_maps_cases(
        spark, lambda body: map_values(envelope.parse_records_lossless(body)[0]), cases
    )


def test_csv_records_are_validated_individually(spark):
    schema = make_df(spark, [], "name string, price double").schema
    long_name = 'a""\n' * 50_000

    def get_parse_outcomes(file_text):
        return transform(
            parse_file(file_text, schema),
            lambda record: when(record["misshapen"], "misshapen")
            .when(record["mistyped"], "mistyped")
            .otherwise(record["row"]["name"]),
        )

    cases = {
        "": [],
        "header": [],
        'header\r\n\r\n a\\,1\r\n"b,\r\n""",2': [" a\\", 'b,\r\n"'],
        'header\n5" disk,1\n,\n': ['5" disk', None],
        "header\na, 1\na,1,2\n \n": ["mistyped", "misshapen", "misshapen"],
        'header\n"a"b,1\nok,1\n"open,1\nlost,1\n': ["misshapen", "ok", "misshapen"],
        f'header\n"{long_name}",1': [long_name.replace('""', '"')],
    }
    assert_maps_cases(spark, get_parse_outcomes, cases)
