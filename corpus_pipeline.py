"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes the previous stage's output and the data directory, which contains `documents`,
`labels` and `benchmark`. Every stage returns an empty DataFrame for empty input and passes extra
columns through; the final stage overwrites `shard` and `slot`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from quotelake.llm.decontamination import drop_contaminated
from quotelake.llm.frames import checkpoint_frame, workspace
from quotelake.llm.jaccard import SimilarityConfig, drop_near_duplicates
from quotelake.llm.mixing import MixtureConfig, mix_sources
from quotelake.llm.queries import SHARDS, build_trained_lexicon
from quotelake.llm.sharding import shard_by_bytes
from quotelake.llm.toxicity import drop_toxic
from quotelake.session import build_session
from quotelake.sources.datasets import read_dataset

NEAR_DUPLICATES = SimilarityConfig(shingle_words=5, percent=80)

# Balance sources as evenly as possible without upsampling, which would reintroduce duplicates.
MIXTURE = MixtureConfig(target_entropy=1.0, max_epochs=1.0, budget_share=0.8)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a lexicon trained on `labels`. Documents with no words are kept."""
    return drop_toxic(docs, build_trained_lexicon(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id.

    Rows with a null id or no words are not clustered.
    """
    return drop_near_duplicates(docs, NEAR_DUPLICATES)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap with a benchmark item. Documents with no words are kept."""
    return drop_contaminated(docs, read_dataset(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources, treating null as a source. Documents with no words are dropped."""
    wrapped = docs.select("doc_id", "text", "source", struct("*").alias("row"))
    return mix_sources(wrapped, MIXTURE).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a unique `slot` in a byte-balanced `shard`."""
    return shard_by_bytes(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_dataset(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with workspace(spark) as materialize:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return checkpoint_frame(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline and write the output partitioned by shard."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args()
    sharded_docs = run_pipeline(build_session("corpus-pipeline"), args.data_dir)
    sorted_docs = sharded_docs.sortWithinPartitions("shard", "slot")
    sorted_docs.write.partitionBy("shard").parquet(args.output)


if __name__ == "__main__":
    main()
