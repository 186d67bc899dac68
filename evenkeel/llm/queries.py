"""Queries that run each operator on the full ``documents`` table with production parameters."""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, crc32, lit
from pyspark.sql.types import LongType

from evenkeel.llm import corpus, decontamination, packing, sharding, token_files
from evenkeel.llm.encoding import TOKEN_ID_DTYPE, resolve_tokenizer_path
from evenkeel.llm.exact_dedup import ExactIndex
from evenkeel.llm.jaccard_join import JaccardJoin
from evenkeel.llm.lm_scoring import LanguageModel
from evenkeel.llm.substring_dedup import remove_duplicate_passages
from evenkeel.llm.tiles import JaccardSimilarity
from evenkeel.llm.token_counts import count_tokens
from evenkeel.llm.toxicity import THRESHOLD, ToxicityModel
from evenkeel.sources.workspace import new_scratch_path

END_ID = 2
CONTEXT_TOKENS = 4096
SEQUENCE_TOKENS = 1024
SHARDS = 8


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether the document is kept."""
    return ExactIndex.build(corpus.read(spark, data_dir)).groups().drop("text_key")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking at Jaccard >= 0.85 on 4-word shingles."""
    similarity = JaccardSimilarity(width=4, threshold=0.85)
    return JaccardJoin.of(corpus.read(spark, data_dir), similarity).components()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages of at least 50 words that appear in an earlier document."""
    return remove_duplicate_passages(corpus.read(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity, holding a third of them out of training."""
    docs = corpus.read(spark, data_dir)
    held_out = corpus.in_fold(1, 3)
    labels = corpus.read(spark, data_dir, "labels")
    model = ToxicityModel.from_labels(docs.filter(~held_out), labels.filter(~held_out))
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the likelihood of all documents, holding a seventh of them out of training."""
    docs = corpus.read(spark, data_dir)
    held_out = corpus.in_fold(2, 7)
    scores = LanguageModel.train(docs.filter(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item with at most 20% of its words edited."""
    docs = corpus.read(spark, data_dir)
    benchmark = corpus.read(spark, data_dir, "benchmark")
    return decontamination.flag_leaks(docs, decontamination.find_leaks(docs, benchmark))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    counts = count_tokens(
        corpus.read(spark, data_dir), resolve_tokenizer_path("piece_bpe_32k.model")
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    return packing_plan(corpus.read(spark, data_dir))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Assign the chunks of ``docs`` to sequences, replacing their token ids with a checksum."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    chunks = packing.split_into_chunks(docs, tokenizer_path, SEQUENCE_TOKENS, END_ID)
    checksummed = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.assign_chunks_to_sequences(checksummed, SEQUENCE_TOKENS)


def shard_contents(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write size-balanced shards and list their rows. ``slot`` is a row's position in its shard."""
    docs = corpus.read(spark, data_dir)
    path = path or new_scratch_path(spark, "shards")
    sharding.write_shards(docs, sharding.SlotMap.plan(docs, SHARDS), path)
    return sharding.read_shards(spark, path).select(
        "doc_id",
        sharding.record_bytes().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def token_file_contents(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write token ids as ORC, read them back and return each document's location and checksum."""
    docs = corpus.read(spark, data_dir)
    path = path or new_scratch_path(spark, "token-files")
    token_files.write_token_files(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), path, END_ID
    )
    stored = token_files.read_token_files(spark, path)
    checksum = arrow_udf(_ids_crc32, LongType())
    return stored.withColumn("ids_crc32", checksum("ids")).drop("ids")


def _ids_crc32(id_lists: pa.Array) -> pa.Array:
    ids = id_lists.values.to_numpy().view(TOKEN_ID_DTYPE)
    offsets = id_lists.offsets.to_numpy()
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)], pa.int64()
    )
