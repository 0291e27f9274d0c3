"""Test the correlation search kernels without Spark."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from quotelake.operators.correlation_kernels import hash_series, screen_tile

BITS, TABLES = 5, 4


@pytest.mark.parametrize("first_day", [-40, 20_003])
def test_candidate_pairs_are_deduplicated_across_buckets(first_day):
    rng = np.random.default_rng(4)
    base_returns = rng.normal(size=90)
    days_per_asset = [
        np.flatnonzero(rng.random(90) < 0.9)[offset:] for offset in range(30)
    ]
    series = pa.record_batch(
        {
            "id": [f"asset{i:02}" for i in range(30)],
            "days": [days + first_day for days in days_per_asset],
            "values": [
                base_returns[days] + 0.1 * rng.normal(size=len(days))
                for days in days_per_asset
            ],
        }
    )
    (hashed_batch,) = hash_series([series], BITS, TABLES)
    tiles = defaultdict(list)
    single_block_fields = {"block": 0, "low_block": 0, "high_block": 0}
    for row in hashed_batch.to_pylist():
        for bucket in row.pop("buckets"):
            tiles[bucket].append(row | single_block_fields | {"bucket": bucket})

    pair_counts = Counter(
        (pair["id_a"], pair["id_b"])
        for rows in tiles.values()
        for pair in screen_tile(
            pa.Table.from_pylist(rows), 0.9, 14, BITS, TABLES
        ).to_pylist()
    )
    assert pair_counts == Counter(combinations(series["id"].to_pylist(), 2))
    assert sum(len(rows) * (len(rows) - 1) // 2 for rows in tiles.values()) > 10 * len(
        pair_counts
    )
