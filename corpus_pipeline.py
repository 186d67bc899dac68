"""Turn raw documents into packed training sequences: ``spark-submit corpus_pipeline.py DATA OUT``.

Each stage consumes the full output of the previous one. The first four only filter rows and
preserve the input columns, whatever their names; the last returns the position of each chunk in
the packed sequences. Filtering is based on text, so ids may be duplicated or null; null ids sort
last. Null texts are treated as empty, and one is retained and packed as just the end-of-text token.
Empty input produces empty output.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from evenkeel.llm import corpus
from evenkeel.llm.batches import limit_arrow_batch_size
from evenkeel.llm.decontamination import drop_contaminated
from evenkeel.llm.exact_dedup import drop_exact_duplicates
from evenkeel.llm.jaccard_join import JaccardJoin
from evenkeel.llm.queries import packing_plan
from evenkeel.llm.tiles import JaccardSimilarity
from evenkeel.llm.toxicity import ToxicityModel
from evenkeel.session import build_session
from evenkeel.sources.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on ``docs`` and the ``labels`` table."""
    labels = corpus.read(spark, sf_dir, "labels")
    with limit_arrow_batch_size(spark):
        return ToxicityModel.from_labels(docs, labels).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that match up to whitespace, keeping one row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster.

    Texts are linked when their 5-word shingles reach a Jaccard similarity of 0.8.
    """
    with limit_arrow_batch_size(spark):
        return JaccardJoin.of(
            docs, JaccardSimilarity(width=5, threshold=0.8)
        ).representatives()


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    with limit_arrow_batch_size(spark):
        return drop_contaminated(docs, corpus.read(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 tokens."""
    with limit_arrow_batch_size(spark):
        return packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = corpus.read(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    data_dir, output_dir = sys.argv[1:]
    with build_session("corpus pipeline") as session:
        run(session, data_dir).write.parquet(output_dir)
