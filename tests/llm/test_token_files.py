"""Tests that token files round-trip and that their layout supports selective reads."""

import zlib

import numpy as np
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from evenkeel.llm import corpus, queries
from evenkeel.llm.encoding import resolve_tokenizer_path
from evenkeel.llm.token_files import read_token_files, write_token_files
from evenkeel.settings import overridden
from tests.comparing import assert_same_rows, get_physical_plan
from tests.faults import inject_task_failures
from tests.llm.corpora import make_edge_case_rows, generate_text, table

TOKENIZER_PATH = resolve_tokenizer_path("word_bpe_49k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)


def expected_token_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids + [2]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_round_trip_preserves_order_across_files_and_task_retries(
    spark, tmp_path, rows
):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        docs = inject_task_failures(table(spark, rows).drop("a.b"))
        write_token_files(docs, TOKENIZER_PATH, str(tmp_path), end_id=2)
    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected = [(doc_id, str(expected_token_ids(text))) for doc_id, text in rows]
    assert_same_rows([(row.doc_id, str(row.ids)) for row in stored_rows], expected)
    assert stored_rows == sorted(
        stored_rows, key=lambda row: (row.doc_id is None, row.doc_id)
    )
    end_offsets = np.cumsum([len(row.ids) for row in stored_rows]).tolist()
    assert [row.start + row.n_tokens for row in stored_rows] == end_offsets


def test_orc_stripes_support_parallel_reads_and_predicate_pushdown(spark, tmp_path):
    docs = table(spark, [(2 * i, generate_text(i % 50, 30)) for i in range(5000)])
    write_token_files(
        docs, TOKENIZER_PATH, str(tmp_path), end_id=2, stripe_bytes=100_000
    )
    [orc_path] = (tmp_path / "tokens").glob("*.orc")
    assert orc.ORCFile(orc_path).nstripes > 2
    with overridden(
        spark, {"spark.sql.files.maxPartitionBytes": orc_path.stat().st_size // 3}
    ):
        partition_ids = read_token_files(spark, str(tmp_path)).selectExpr(
            "spark_partition_id()"
        )
        assert partition_ids.distinct().count() > 1

    def count_scanned_rows(doc_id):
        lookup_df = spark.read.orc(str(orc_path)).filter(f"doc_id = {doc_id}")
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    # The odd-numbered ID is within a row group's min/max range, so only the Bloom filter can rule it out.
    assert 0 == count_scanned_rows(4321) < count_scanned_rows(4320) <= 1024
    filtered_df = read_token_files(spark, str(tmp_path)).filter("doc_id = 8")
    assert "EqualTo(doc_id,8)" in get_physical_plan(filtered_df)


def test_query_returns_offset_and_checksum_per_document(spark, sample):
    expected, start = [], 0
    for doc in corpus.read(spark, sample.folder).orderBy("doc_id").collect():
        ids = np.array(expected_token_ids(doc.text), "<u4")
        expected.append((doc.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.token_file_contents(spark, sample.folder), expected)
