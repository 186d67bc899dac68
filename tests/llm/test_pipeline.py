"""Tests that each pipeline stage removes exactly the rows injected for it. The toxic terms are synthetic."""

import pytest

import corpus_pipeline
from evenkeel.sources.tables import table_path
from evenkeel.sources.workspace import materialize
from tests.llm.corpora import (
    assert_rows_preserved,
    apply_random_edits,
    generate_text,
    table,
)

BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_ROWS = [(doc_id, generate_text(doc_id, 120)) for doc_id in range(100)]
EDGE_CASE_ROWS = [
    (500, None),
    (None, "no id"),
    (7, "another text of an id"),
    (501, generate_text("long", 20_000)),
]
INJECTED_ROWS_BY_STAGE = {
    "toxicity": [
        (n, f"zorgish {generate_text(n, 80)} zorgling") for n in range(100, 120)
    ],
    "exact_dedup": [
        CLEAN_ROWS[0],
        (200, CLEAN_ROWS[1][1].replace(" ", "\n")),
        (502, ""),
        (None, None),
    ],
    "ngram_jaccard_join": [
        (300, apply_random_edits(CLEAN_ROWS[2][1], 2, 0)),
        (301, CLEAN_ROWS[3][1].upper()),
    ],
    "benchmark_decontamination": [
        (
            400,
            f"{generate_text('before', 200)} {apply_random_edits(BENCHMARK_ITEM, 3, 0)}",
        )
    ],
}


def write_inputs(spark, folder, rows):
    docs = table(spark, rows)
    labels = docs.filter("doc_id % 4 > 0").selectExpr(
        "doc_id", "int(text LIKE 'zorg%') AS toxic"
    )
    benchmark = table(spark, [(0, BENCHMARK_ITEM)] if rows else []).withColumnRenamed(
        "doc_id", "item_id"
    )
    for name, df in {
        "documents": docs,
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        df.write.parquet(table_path(folder, name))
    return docs


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


def test_each_stage_removes_only_its_injected_rows(spark, folder):
    remaining = dict(INJECTED_ROWS_BY_STAGE)
    docs = write_inputs(
        spark, folder, sum(remaining.values(), CLEAN_ROWS + EDGE_CASE_ROWS)
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    assert [name for name, _ in filters] == list(INJECTED_ROWS_BY_STAGE)
    for name, stage in filters:
        docs = materialize(stage(spark, docs, folder), name)
        del remaining[name]
        assert_rows_preserved(
            docs, sum(remaining.values(), CLEAN_ROWS + EDGE_CASE_ROWS)
        )
    first_chunks = pack(spark, docs, folder).filter("piece = 0").collect()
    assert sorted(str(row.doc_id) for row in first_chunks) == sorted(
        str(n) for n, _ in CLEAN_ROWS + EDGE_CASE_ROWS
    )


def test_pipeline_handles_empty_tables(spark, folder):
    write_inputs(spark, folder, [])
    assignments = corpus_pipeline.run(spark, folder)
    assert not assignments.collect() and assignments.columns[-2:] == [
        "sequence_id",
        "offset",
    ]
