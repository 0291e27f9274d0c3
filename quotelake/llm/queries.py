"""The corpus operators with their production settings, as functions of a session and a data folder.

The folder holds `documents` (doc_id, text, lang, source), `labels` (doc_id, toxic) and `benchmark`
(item_id, text) as `<name>.parquet`. Queries with a DuckDB equivalent are followed by that SQL.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from quotelake.llm.abusive_terms import ABUSIVE_TERMS
from quotelake.llm.decontamination import (
    build_contamination_report,
    find_verbatim_matches,
)
from quotelake.llm.jaccard import SimilarityConfig, cluster_near_duplicates
from quotelake.llm.language import identify_languages, train_language_model
from quotelake.llm.mixing import MixtureConfig, mix_sources, word_count
from quotelake.llm.sharding import shard_by_bytes, stored_size
from quotelake.llm.substrings import remove_repeated_spans
from quotelake.llm.tokens import Vocabulary, count_tokens
from quotelake.llm.toxicity import Lexicon, train_lexicon, score_toxicity
from quotelake.llm.training_shards import write_training_shards
from quotelake.session import create_scratch_folder
from quotelake.sources.datasets import read_dataset

SHARDS = 40
CONTEXT_TOKENS = 512


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether a row is in `fold`, by the CRC-32 of its id. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def build_trained_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Refine the seed lexicon on the labels, holding out one of five folds for evaluation."""
    train_labels = read_dataset(spark, data_dir, "labels").filter(~in_fold(0, 5))
    return train_lexicon(
        read_dataset(spark, data_dir, "documents"), train_labels, known=ABUSIVE_TERMS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag those held out from training."""
    docs = read_dataset(spark, data_dir, "documents")
    return score_toxicity(docs, build_trained_lexicon(spark, data_dir)).select(
        "doc_id",
        in_fold(0, 5).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "n_words",
        "n_hits",
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by at least 90% Jaccard similarity on three-word shingles."""
    docs = read_dataset(spark, data_dir, "documents")
    return cluster_near_duplicates(
        docs, SimilarityConfig(shingle_words=3, percent=90)
    ).drop("n_rows")


# Lowercases ASCII letters only.
_LOWER_TEXT = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"

JACCARD_GROUPS_SQL = rf"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS w FROM documents),
sets AS (
    SELECT doc_id, list_sort(list_distinct(
        [array_to_string(w[i:i + 2], ' ') FOR i IN range(1, greatest(len(w) - 2, sign(len(w))) + 1)]
    )) AS shingles
    FROM words),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.one)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
    if(len(shingles) = 0, doc_id, min(doc_id) OVER (PARTITION BY shingles)) AS class_id
FROM sets
JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's matched word count and benchmark items, by 10-gram overlap."""
    docs, items = (
        read_dataset(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return build_contamination_report(
        find_verbatim_matches(docs, items, window=10)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


_PLAIN_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION_SQL = f"""
WITH
docs AS (SELECT doc_id, {_PLAIN_WORDS} AS w FROM documents),
items AS (
    SELECT item_id::varchar AS item, {_PLAIN_WORDS} AS w, least(len(w), 10) AS n FROM benchmark),
wanted AS (
    SELECT item, unnest([w[i:i + n - 1] FOR i IN range(1, len(w) - n + 2)]) AS gram
    FROM items WHERE n > 0),
offered AS (
    SELECT doc_id, n, unnest(range(1, len(w) - n + 2)) AS place,
        unnest([w[i:i + n - 1] FOR i IN range(1, len(w) - n + 2)]) AS gram
    FROM docs, (SELECT DISTINCT n FROM items WHERE n > 0)),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + n)) AS word
    FROM offered JOIN wanted USING (gram))
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(w) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every document's bytes and tokens, and flag those that exceed the context length."""
    docs = read_dataset(spark, data_dir, "documents")
    counts = count_tokens(docs, Vocabulary.load("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids in training order to a scratch folder, and index the sequences."""
    docs = read_dataset(spark, data_dir, "documents")
    vocabulary = Vocabulary.load("byte_bpe_50k.tiktoken")
    return write_training_shards(docs, create_scratch_folder(spark), vocabulary)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document a position in one of 40 shards balanced by byte size."""
    docs = read_dataset(spark, data_dir, "documents").select(
        "doc_id",
        "text",
        stored_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
    )
    return shard_by_bytes(docs, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 1.5 times the corpus with near-uniform source weights, capped at four epochs."""
    docs = read_dataset(spark, data_dir, "documents").withColumn(
        "n_tokens", word_count()
    )
    config = MixtureConfig(target_entropy=0.999, max_epochs=4, budget_share=1.5)
    return mix_sources(docs, config).select(
        "doc_id",
        "source",
        col("n_tokens").cast("long"),
        "epoch",
        "source_weight",
        "progress",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 13-word span found in an earlier document, and hash the remaining words."""
    docs = read_dataset(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    return remove_repeated_spans(docs, min_words=13).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalized_text), 256).alias("kept_sha256"),
    )


SUBSTRING_DEDUP_SQL = r"""
WITH
docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 11)) AS start,
        unnest([array_to_string(w[i:i + 12], ' ') FOR i IN range(1, len(w) - 11)]) AS gram
    FROM docs),
repeats AS (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY gram)),
removed AS (SELECT doc_id, unnest(range(start, start + 13)) AS place FROM repeats),
words AS (SELECT doc_id, unnest(range(1, len(w) + 1)) AS place, unnest(w) AS word FROM docs),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one of three folds from training."""
    docs = read_dataset(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~in_fold(1, 3)))
    return identify_languages(docs, model).select(
        "doc_id",
        in_fold(1, 3).alias("held_out"),
        "lang_pred",
        "score",
        size("spans").alias("n_spans"),
    )
