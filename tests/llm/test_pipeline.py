"""Test the corpus pipeline end to end on synthetic documents with known quality issues."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from quotelake.llm.frames import checkpoint_frame
from tests.llm.corpus import (
    make_benchmark,
    make_documents,
    apply_random_edits,
    has_conflicting_columns,
    random_text,
    collect_dicts,
    with_conflicting_columns,
)

CLEAN_DOCS = {doc_id: random_text(doc_id, 150, vocabulary=400) for doc_id in range(200)}
TOXIC_DOCS = {
    doc_id: random_text(doc_id, 99, vocabulary=400).replace(" w1", " grux w1")
    for doc_id in range(200, 230)
}
DUPLICATE_DOCS = {230: CLEAN_DOCS[0], 231: apply_random_edits(CLEAN_DOCS[1], 1, 1)}
CONTAMINATED_DOCS = {232: f"{random_text('own', 50)} {random_text('item', 15)}"}
EMPTY_DOCS = {233: None, 234: ""}


def make_data_dir(spark, path, texts):
    rows = [
        (doc_id, text, None, ("hot", "hot", "hot", "cold", None)[doc_id % 5])
        for doc_id, text in texts.items()
    ]
    docs = with_conflicting_columns(make_documents(spark, rows + rows[5:6]))
    labels = docs.selectExpr("doc_id", "int(contains(text, 'grux')) AS toxic")
    items = make_benchmark(spark, [(1, random_text("item", 15))])
    for name, table in (("documents", docs), ("labels", labels), ("benchmark", items)):
        pq.write_table(table.toArrow(), path / f"{name}.parquet")
    return str(path)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    data_dir = make_data_dir(
        spark,
        tmp_path,
        CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | EMPTY_DOCS,
    )
    docs = input_docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    output_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_docs.columns
        docs = checkpoint_frame(stage(spark, docs, data_dir))
        output_ids[name] = sorted(row["doc_id"] for row in collect_dicts(docs))

    assert output_ids["toxicity"] == sorted(
        [5, *CLEAN_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS, *EMPTY_DOCS]
    )
    assert output_ids["near_duplicates"] == sorted(
        CLEAN_DOCS | CONTAMINATED_DOCS | EMPTY_DOCS
    )
    assert output_ids["decontamination"] == sorted(CLEAN_DOCS | EMPTY_DOCS)
    assert (
        len(set(output_ids["mixing"]))
        == len(output_ids["mixing"])
        == pytest.approx(160, abs=3)
    )
    assert sum(doc_id % 5 < 3 for doc_id in output_ids["mixing"]) == pytest.approx(
        80, abs=1
    )
    assert output_ids["sharding"] == output_ids["mixing"] and has_conflicting_columns(
        collect_dicts(docs)
    )


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    result = corpus_pipeline.run_pipeline(spark, make_data_dir(spark, tmp_path, {}))
    assert result.columns[-2:] == ["shard", "slot"] and collect_dicts(result) == []
