"""Tests for pigeonhole matching against a dynamic programming edit distance reference."""

import re

from hypothesis import given
from hypothesis import strategies as st

from evenkeel.llm import corpus, queries
from evenkeel.llm.decontamination import (
    find_best_match_end,
    drop_contaminated,
    find_leaks,
    flag_leaks,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    assert_rows_preserved,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    deterministic_settings,
    table,
)

QUESTIONS = [generate_text(("item", size), size) for size in (5, 9, 20, 70, 150)]
BENCHMARK_ITEMS = [
    *enumerate(QUESTIONS),
    (0, QUESTIONS[0]),
    (7, "One!"),
    (8, None),
    (None, "la " * 10),
]
ROWS = [
    *(row for row in make_edge_case_rows() if row[0] != 2**40),
    *enumerate(
        f"{generate_text(level, level)} {apply_random_edits(item, len(item.split()) * level // 20, level)} {generate_text(0, 4)}"
        for item in QUESTIONS
        for level in range(8)
    ),
    (
        100,
        f"“{QUESTIONS[2].upper().replace(' ', ',—')}” and {QUESTIONS[1]} {QUESTIONS[1]}",
    ),
    (101, QUESTIONS[2].split(" ", 3)[3]),
    (102, "la " * 300),
    (103, "only one of several words"),
]


def compute_substring_edit_distances(pattern, text):
    """Return the pattern's minimum edit distance to a substring ending at each position."""
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (symbol != pattern_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row


def plain(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def expected_contamination():
    for doc_id, text in ROWS:
        for item_id, item in set(BENCHMARK_ITEMS):
            pattern, words = plain(item), plain(text)
            distance = min(compute_substring_edit_distances(pattern, words))
            if (
                pattern
                and distance <= len(pattern) // 5
                and (len(pattern) > 4 or words == pattern)
            ):
                yield doc_id, item_id, distance


def benchmark(spark, items):
    return table(spark, items).withColumnRenamed("doc_id", "item_id")


@deterministic_settings
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    distances = compute_substring_edit_distances(pattern, text)
    assert find_best_match_end(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


def test_finds_leaks_within_max_edit_distance_across_blocks(spark):
    docs = table(spark, ROWS)
    leaks = find_leaks(docs, benchmark(spark, BENCHMARK_ITEMS), block_bytes=800)
    assert_same_rows(
        leaks.select("doc_id", "item_id", "distance"), expected_contamination()
    )
    spans = leaks.filter("doc_id = 100").select("item_id", "first_word", "end_word")
    assert_same_rows(spans, [(2, 0, 20), (1, 21, 30)])
    flags = [tuple(row) for row in flag_leaks(docs, leaks).collect()]
    assert len(flags) == len(ROWS)
    assert {
        (100, True, 2, 1, 0),
        (101, True, 1, 2, 3),
        (103, False, 0, None, None),
    } <= set(flags)


def test_preserves_clean_rows_sharing_an_id_with_contaminated_rows(spark):
    contaminated_rows = [
        (-7, f"{generate_text('long', 30_000)} {QUESTIONS[3]}"),
        (None, QUESTIONS[3]),
    ]
    docs = table(spark, make_edge_case_rows() + contaminated_rows)
    assert_rows_preserved(
        drop_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS[:5])),
        make_edge_case_rows(),
    )
    assert_rows_preserved(
        drop_contaminated(docs, benchmark(spark, [])),
        make_edge_case_rows() + contaminated_rows,
    )


def test_query_flags_documents_containing_a_benchmark_item(spark, sample):
    items = [
        row.text for row in corpus.read(spark, sample.folder, "benchmark").collect()
    ]
    docs = corpus.read(spark, sample.folder).collect()
    exact_match_ids = {
        doc.doc_id for doc in docs if any(item in doc.text for item in items)
    }
    flagged = (
        queries.benchmark_leaks(spark, sample.folder).filter("contaminated").collect()
    )
    assert exact_match_ids and exact_match_ids <= {row.doc_id for row in flagged}
    assert len(flagged) < len(docs) / 10
