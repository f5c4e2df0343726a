"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the previous stage's output and the data directory containing the labels and benchmark tables.
Stage outputs are written to the session's shared directory, so losing an executor only recomputes part of one stage.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from quoteflow.llm.decontamination import drop_contaminated
from quoteflow.llm.documents import unique_column_name
from quoteflow.llm.jaccard import drop_near_duplicates
from quoteflow.llm.quality import drop_low_quality
from quoteflow.llm.queries import SHARDS, read_table, standard_mix
from quoteflow.llm.sharding import assign_shards, write_shards
from quoteflow.session import build_session, new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the label-validated thresholds, including null and empty texts."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, using five-word shingles and a Jaccard threshold of 0.8."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the standard mix, so each appears zero, one or two times."""
    position_col = unique_column_name(docs, "position")
    return standard_mix(docs).rows(position_col).drop(position_col)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every row, including repeated documents."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline and write its shards."""
    parser = argparse.ArgumentParser(
        description="From raw documents to training shards."
    )
    parser.add_argument(
        "data_dir", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("out_dir", help="new folder for the shards")
    options = parser.parse_args()
    write_shards(run(build_session(), options.data_dir), options.out_dir)


if __name__ == "__main__":
    main()
