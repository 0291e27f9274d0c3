"""Test the built-in corpus queries on the sample tables."""

import duckdb
import pytest

from quotelake.llm import queries
from quotelake.llm.tokens import Vocabulary
from tests.support import assert_same_table


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def tables(data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        yield connection


@pytest.mark.parametrize(
    "query",
    [queries.jaccard_groups, queries.benchmark_contamination, queries.substring_dedup],
)
def test_queries_match_reference_sql(spark, data_dir, tables, query):
    statement = getattr(queries, f"{query.__name__.upper()}_SQL")
    assert_same_table(
        query(spark, data_dir).toArrow(), tables.sql(statement).to_arrow_table()
    )


def test_toxicity_on_held_out_labels(spark, data_root):
    scores = queries.toxicity_scores(spark, str(data_root / "sf0.1")).filter("held_out")
    labeled = scores.join(
        spark.read.parquet(str(data_root / "sf0.1" / "labels.parquet")), "doc_id"
    )
    positive_rates = dict(labeled.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_language_accuracy_on_held_out_documents(spark, data_dir, tables):
    tables.register("found", queries.document_languages(spark, data_dir).toArrow())
    accuracy_sql = """
        SELECT avg((lang = lang_pred)::int)
        FROM found JOIN documents USING (doc_id) WHERE held_out"""
    assert tables.sql(accuracy_sql).fetchall()[0][0] > 0.98


def test_token_counts_and_sequences_match_tokenizer(spark, data_dir, tables):
    ids, texts = zip(
        *tables.sql("SELECT doc_id, text FROM documents").fetchall(), strict=True
    )
    expected = list(
        map(len, Vocabulary.load("byte_bpe_50k.json").open()[0](list(texts)))
    )
    counts = queries.token_counts(spark, data_dir).select("doc_id", "n_tokens")
    assert dict(counts.collect()) == dict(zip(ids, expected, strict=True))
    total_tokens = (
        queries.training_sequences(spark, data_dir).groupBy().sum("n_tokens").first()[0]
    )
    assert total_tokens == sum(count + 1 for count in expected if count)


def test_shards_cover_all_documents_and_are_balanced_by_bytes(spark, data_dir, tables):
    tables.register("found", queries.balanced_shards(spark, data_dir).toArrow())
    sizes = [
        size
        for (size,) in tables.sql(
            "SELECT sum(size) FROM found GROUP BY shard"
        ).fetchall()
    ]
    corpus_stats = tables.sql(
        "SELECT sum(strlen(text) + 16), max(strlen(text)) FROM documents"
    )
    [(total_bytes, max_doc_bytes)] = corpus_stats.fetchall()
    assert len(sizes) == 40 and sum(sizes) == total_bytes
    assert max(abs(size - total_bytes / 40) for size in sizes) <= max_doc_bytes


def test_mixture_token_shares_match_source_weights(spark, data_dir, tables):
    tables.register("found", queries.source_mixture(spark, data_dir).toArrow())
    source_stats = tables.sql(
        "SELECT sum(n_tokens), max(source_weight) FROM found GROUP BY source"
    ).fetchall()
    total = sum(tokens for tokens, _ in source_stats)
    assert len(source_stats) == 20 and all(
        abs(tokens / total - weight) < 0.01 for tokens, weight in source_stats
    )
