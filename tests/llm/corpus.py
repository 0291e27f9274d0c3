"""Helpers for building and inspecting small synthetic test corpora."""

import random

from quotelake.llm.frames import BROADCAST_BYTES_CONF_KEY
from quotelake.session import session_settings
from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
BENCHMARK_SCHEMA = "item_id bigint, text string"

# Temporary column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "found",
    "KEPT",
    "place",
    "part",
    "sort_key",
    "visit",
    "text_hash",
    "row",
    "a.b",
)


def random_text(seed, n_words, vocabulary=5000):
    """Generate a text of `n_words` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(text, seed, n_edits):
    """Apply `n_edits` random word substitutions, deletions or insertions to `text`."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        n_deleted, n_inserted = rng.choice([(1, 1), (1, 0), (0, 1)])
        words[position : position + n_deleted] = [
            f"x{rng.randrange(10**6)}"
        ] * n_inserted
    return " ".join(words)


def make_documents(spark, rows):
    """Create a three-partition DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    columns = ("doc_id", "text", "lang", "source")
    return make_df(
        spark, [dict(zip(columns, row, strict=False)) for row in rows], DOCUMENTS_SCHEMA
    ).repartition(3)


def make_benchmark(spark, rows):
    """Create a benchmark DataFrame from (item_id, text) tuples."""
    return make_df(
        spark,
        [{"item_id": item_id, "text": text} for item_id, text in rows],
        BENCHMARK_SCHEMA,
    )


def with_conflicting_columns(docs):
    """Add each of `CONFLICTING_COLUMNS` to `docs`, using the column name as its value."""
    return docs.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def has_conflicting_columns(rows):
    """Return whether `rows` is non-empty and preserves the `with_conflicting_columns` values."""
    return bool(rows) and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def collect_dicts(df):
    """Collect the rows as a list of dicts."""
    return df.toArrow().to_pylist()


def collect_by_id(df):
    """Collect the rows into a dict keyed by `doc_id`."""
    return {row["doc_id"]: row for row in collect_dicts(df)}


def disable_broadcast_joins(spark):
    """Return a context manager that disables size-based broadcast joins."""
    settings = {
        BROADCAST_BYTES_CONF_KEY: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return session_settings(spark, settings)


def physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
