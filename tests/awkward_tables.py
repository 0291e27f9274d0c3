"""A small edge-case dataset. All rows, including the malformed JSON and CSV, are synthetic."""

import json
import random
from datetime import timedelta

import pyarrow.parquet as pq

from quotelake.schemas import BULK_COLUMNS
from tests.support import at, make_response_body

NAN, INF = float("nan"), float("inf")

# The date range crosses a DST transition in the test session's time zone.
START, DAYS = at("2026-02-01"), 45

IDS = (
    ["orvanth"] * 6
    + ["quelmira"] * 3
    + ["pegged"] * 2
    + ["Orvanth", "orvanth ", "", "🚀", None]
)
REQUESTED_IDS = ["orvanth", "a b/c", "ação", "A=1%", "..", "x" * 300]
NAMES = [
    "Plain",
    'Com,ma "q"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    " pad ",
    "#é🚀",
    "",
    None,
]
NUMERIC_STRINGS = [
    "1",
    "2.0",
    "1.5",
    " 3 ",
    "+3.",
    "-.25",
    "1e3",
    "-INF",
    "Infinity",
    "NaN",
    "",
    "7d",
]
NUMERIC_STRINGS += [
    "0x1F",
    "1,250.75",
    "1_0",
    "9007199254740993",
    "1e30",
    7,
    2.5,
    None,
    True,
]

MALFORMED_BODIES = [
    "",
    "<html>",
    "{}",
    "[]",
    "null",
    '{"data": [',
    '{"data": []}',
    '{"data": null}',
    '{"data": {"id": "a"}}',
    '{"data": [{"id": "a"}, 1]}',
    '{"data": [{"id": "a"}, null]}',
    '{"data": [{"id": "a"}]} trailing',
    "{'data': [{'id': 'a'}]}",
    '{"Data": [{"id": "a"}]}',
]


def _random_timestamp(rng, days):
    hour = rng.choice([0, 0, 1, 2, 2.5, 12, 24 - 1 / 3.6e9])
    return START + timedelta(days=rng.randrange(days), hours=hour)


def _random_snapshot(rng, days=DAYS):
    def random_measure(*typical_values):
        edge_values = [None, NAN, INF, -INF, 0.0, -0.0, -1.0]
        return rng.choice(edge_values if rng.random() < 0.15 else typical_values)

    asset = rng.choice(IDS)
    timestamp = (
        _random_timestamp(rng, days - 9 * (asset == "🚀"))
        if rng.random() < 0.95
        else None
    )
    date = timestamp and timestamp.date() + timedelta(days=rng.random() < 0.1)
    return {
        "id": asset,
        "rank": rng.choice([None, 0, 1, 2, 2, 3]),
        "symbol": rng.choice(["ORV"] * 6 + ["orv\t", " ", "", "Q", None]),
        "name": rng.choice(["Plain"] * 20 + NAMES),
        "supply": random_measure(1e8, 1e9),
        "max_supply": random_measure(None, 5e8),
        "market_cap_usd": random_measure(1e9, 999_999_999.0, 1e10, 1e11, 3e11),
        "volume_usd24_hr": random_measure(10.0, 10.0, 11.0, 12.0, 30.0, 90.0),
        "price_usd": random_measure(
            *([1.0] if asset == "pegged" else [10.0, 10.0, 11.0, 9.3, 2.0, 50.0])
        ),
        "change_percent24_hr": random_measure(1.5, -1.5, 10.0),
        "vwap24_hr": random_measure(1e-300, 0.1 + 0.2),
        "explorer": rng.choice(["https://scan.example/"] * 5 + [None]),
        "asset_id_param": rng.choice([asset, asset, None, f"old-{asset}"]),
        "source_file": rng.choice(
            [None, "a.json", "b.json", f"file{rng.randrange(10)}.json"]
        ),
        "ingestion_timestamp": timestamp,
        "source": rng.choice(["quote_api", None]),
        "ingestion_date": date if rng.random() < 0.97 else None,
    }


def _random_run(rng, run_id):
    id_lists = [
        ",".join(REQUESTED_IDS),
        " orvanth,\tação ,,orvanth",
        "a b/c,unknown",
        " , ",
        None,
    ]
    return {
        "run_id": run_id,
        "run_mode": "per_asset" if run_id < 18 else "bulk",
        "logical_ts": _random_timestamp(rng, 2),
        "asset_ids": rng.choice(id_lists[:1] * 3 + id_lists),
        "search_text": rng.choice([None, "", "a+b=100% ~*é"]),
        "page_limit": rng.choice([None, 5]),
        "page_offset": rng.choice([None, 3]),
        "page_count": rng.choice([None, 0, 3]),
        "base_url": rng.choice(["https://api.example/assets"] * 6 + ["", None]),
        "has_api_key": rng.choice([True] * 6 + [False, None]),
    }


def _random_record(rng):
    fields = {
        "id": rng.choice(IDS),
        "name": rng.choice(NAMES),
        **{
            key: rng.choice(NUMERIC_STRINGS)
            for key in ("rank", "priceUsd", "marketCapUsd")
        },
        "PriceUSD": "8",
        " symbol ": "PAD",
        "symbol": "SYM",
        "APIRevision": rng.choice(["v2", 3, None]),
        "a.b `c`": "dotted",
        "tokens": rng.choice([{}, {"1": ["0xa", "0xb"]}, '{"looks": "nested"}']),
        "links": {
            "docs": {
                "Guide": '{"x": 1}',
                "deep": {"er": {"n": 1.5, "none": None, "e": {}}},
            }
        },
        "mixed": {"list": [{"z": 1, "a": "é"}], "flag": False},
    }
    return dict(rng.sample(sorted(fields.items()), rng.randint(0, len(fields))))


def _random_body(rng):
    if rng.random() < 0.3:
        return rng.choice(MALFORMED_BODIES)
    text = make_response_body(*(_random_record(rng) for _ in range(rng.randint(1, 3))))
    return rng.choice(
        [text, json.dumps(json.loads(text), indent=2, ensure_ascii=False) + "\n"]
    )


def _random_response(rng, response_id, **request):
    status = rng.choice([200] * 12 + [203, 429, 500, None])
    return {
        "response_id": response_id,
        **request,
        "url": "https://api.example/assets",
        "status": status,
        "body": _random_body(rng) if rng.random() < 0.95 else None,
        "error": None if status else "timeout",
        "fetched_at": _random_timestamp(rng, 2),
    }


def _random_raw_file(rng, index):
    directory = (
        rng.choice(["orvanth", "Ação b", ""]) + "/2026/02/01/" if index % 9 else ""
    )
    return {
        "file_path": f"site{index}/{directory}file{rng.randrange(30)}.json",
        "file_text": _random_body(rng),
        "modified_at": _random_timestamp(rng, 2) + timedelta(days=DAYS - 1),
    }


def _make_refined_files():
    header = ",".join(BULK_COLUMNS)

    def csv_row(
        rank="1",
        name="n",
        price="1.5",
        time="2026-03-08T02:30:00+00:00",
        day="2026-03-08",
    ):
        return f"a,{rank},,{name},1e3,,-inf,+2.,{price},-.5,inf,,{time},{day},quote_api"

    quoted = csv_row(
        name='"x,""y""\r\nz\\"', rank="12.0", time="2026-03-08T23:59:59.000001-03:00"
    )
    bodies = [
        "",
        f"{csv_row()}\n\n{quoted}\n{csv_row(name=' pad ')}",
        f"{csv_row()}\r\n\r\n{quoted}\r\n",
        csv_row(name='""', rank="", price='"2"', time="", day=""),
        f"{csv_row()}\n{csv_row()},extra\nshort,record\n",
        f"{csv_row()}\n" + csv_row(name='"never closed') + f"\n{csv_row()}\n",
        *(csv_row(price=text) for text in ("n/a", "NaN", "7d")),
        csv_row(rank="1.5"),
        csv_row(time="2026-03-08 02:30:00"),
        csv_row(time="2026-02-30T00:00:00+00:00"),
        csv_row(day="2026-3-8"),
    ]
    texts = ["", header, *(f"{header}\n{body}" for body in bodies)]
    return [
        {"file_path": f"refined/{index}.csv", "file_text": text, "modified_at": START}
        for index, text in enumerate(texts)
    ]
