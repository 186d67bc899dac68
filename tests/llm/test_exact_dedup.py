"""Tests that the extendible hash index groups texts by their bytes, even with hash collisions."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from evenkeel.llm import queries, sql
from evenkeel.llm.exact_dedup import HashDirectory, ExactIndex, drop_exact_duplicates
from tests.comparing import Tables, assert_same_rows
from tests.llm.corpora import (
    assert_rows_preserved,
    make_edge_case_rows,
    generate_text,
    smallest,
    table,
)

ROWS = [
    *make_edge_case_rows(),
    *((doc_id, generate_text(doc_id % 40, 8)) for doc_id in range(100)),
    *((n, "hot" + " \n"[n % 2] * (1 + n % 3) + "text") for n in range(100, 400)),
    *[(100, "hot  text")] * 30,
    (400, " hot text"),
    (401, "Hot text"),
]


def group_by_content(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append((doc_id, text))
    for members in groups.values():
        members.sort(key=lambda row: (row[0] is None, row[0]))
    return groups


def expected_dedup_rows(rows):
    for content, members in group_by_content(rows).items():
        ids = [row[0] for row in members]
        digest = hashlib.sha256(content.encode()).hexdigest()
        for rank, doc_id in enumerate(ids):
            yield doc_id, smallest(ids), len(ids), rank == 0, digest


def test_query_matches_reference_sql(spark, sample):
    groups = queries.exact_duplicates(spark, sample.folder)
    Tables(sample.folder, ["documents"]).assert_matches(
        groups, sql.EXACT_DUPLICATES_SQL
    )


@pytest.mark.parametrize("hash_bits", [60, 5, 0])
def test_groups_are_exact_with_splits_overflow_pages_and_collisions(spark, hash_bits):
    index = ExactIndex.build(table(spark, ROWS), bucket_bytes=8000, hash_bits=hash_bits)
    assert_same_rows(index.groups().drop("text_key"), expected_dedup_rows(ROWS))
    by_page = spark.read.parquet(f"{index.path}/buckets").groupBy("bucket", "page")
    page_stats = by_page.agg(
        count("*").alias("rows"), F.max("link").alias("chain")
    ).collect()
    assert max(page.rows for page in page_stats) < 100
    assert (max(page.chain for page in page_stats) > 1) == (hash_bits < 60)


def test_split_doubles_directory_only_when_global_depth_increases():
    directory = HashDirectory.even(1).split({0b10})
    assert list(directory.local_depths) == [2, 2, 1, 1]
    assert list(directory.split({0b11}).local_depths) == [2, 2, 2, 2]
    assert list(directory.split({0b101}).local_depths) == [2, 2, 3, 3, 1, 1, 1, 1]


def test_persisted_index_finds_duplicates_in_new_batch(spark, tmp_path):
    ExactIndex.build(table(spark, ROWS), f"{tmp_path}/index", bucket_bytes=100_000)
    new_docs = table(spark, [(1, "hot\ttext"), (2, "new"), (3, None)])
    matches = ExactIndex.open(spark, f"{tmp_path}/index").find(new_docs)
    assert_same_rows(matches, [(1, 100), (2, None), (3, 9000)])


def test_deduplication_keeps_one_complete_row_per_group(spark, as_if_large):
    expected_rows = [members[0] for members in group_by_content(ROWS).values()]
    assert_rows_preserved(drop_exact_duplicates(table(spark, ROWS)), expected_rows)
