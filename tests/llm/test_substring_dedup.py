"""Tests that substring deduplication removes duplicate paragraphs and passages and preserves all other text."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from evenkeel.llm.substring_dedup import LshBanding, remove_duplicate_passages
from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import generate_text, words_of


def make_near_duplicate(paragraph, seed):
    """Replace one word so that no 50-word window matches exactly but similarity stays above the threshold."""
    words = paragraph.split()
    words[45] = generate_text(seed, 1)
    return " ".join(words)


PASSAGE = generate_text("passage", 50)
SHORT = generate_text("short", 49)
PARAGRAPH = generate_text("paragraph", 90)
MULTILINE_PASSAGE = (
    f"{generate_text('before the break', 30)}\n{generate_text('after the break', 25)}"
)
ROWS = [
    *corpora.make_edge_case_rows(),
    *(
        (n, f"é {generate_text(n, n % 70)} {PASSAGE} {generate_text(-n, 100)}")
        for n in range(10, 600, 13)
    ),
    *(
        (
            n,
            f"{generate_text(n, 70)}\n{make_near_duplicate(PARAGRAPH, n)}\n{generate_text(-n, 9)}",
        )
        for n in range(600, 610)
    ),
    *(
        (n, f"{generate_text(n, 80)} {MULTILINE_PASSAGE} {generate_text(-n, 80)}")
        for n in (700, 701)
    ),
    *(
        (n, f"{generate_text(n, 80)}\n{SHORT}\n{generate_text(-n, 80)}")
        for n in (702, 703)
    ),
    *((n, generate_text("copied", 55).replace("a ", "a\n")) for n in (704, 705)),
    *((n, "a short copy") for n in (706, 707)),
    (708, PASSAGE.upper().replace(" ", "\t ")),
    (709, "\n".join([generate_text("refrain", 60)] * 3)),
]


def expected_words(rows):
    """Yield each row's deduplicated text and word counts by comparing all windows and paragraph pairs."""
    spans_by_window = defaultdict(list)
    paragraphs = []
    for row_idx, (_, text) in enumerate(rows):
        words, line_start = words_of(text), 0
        for pos in range(len(words) - 49):
            spans_by_window[b" ".join(words[pos : pos + 50])].append(
                (row_idx, range(pos, pos + 50))
            )
        for line in map(words_of, (text or "").split("\n")):
            if len(line) >= 50:
                span = row_idx, range(line_start, line_start + len(line))
                paragraphs.append((span, corpora.get_shingles(line, 5)))
            line_start += len(line)
    pairs = combinations(enumerate(shingles for _, shingles in paragraphs), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    components = corpora.components(len(paragraphs), edges)
    removed_positions = defaultdict(set)
    for spans in [
        *spans_by_window.values(),
        *([paragraphs[n][0] for n in component] for component in components),
    ]:
        source_id = corpora.smallest(rows[row_idx][0] for row_idx, _ in spans)
        for row_idx, span in spans:
            removed_positions[row_idx].update(
                span if rows[row_idx][0] != source_id else ()
            )
    for row_idx, (doc_id, text) in enumerate(rows):
        retained_words = [
            word
            for pos, word in enumerate(words_of(text))
            if pos not in removed_positions[row_idx]
        ]
        yield doc_id, b" ".join(retained_words).decode(), len(words_of(text)), len(
            removed_positions[row_idx]
        )


@pytest.fixture(scope="module")
def cleaned(spark):
    return remove_duplicate_passages(corpora.table(spark, ROWS)).collect()


def test_removed_words_match_brute_force(cleaned):
    actual = [
        (
            row.doc_id,
            b" ".join(words_of(row.text)).decode(),
            row.n_words,
            row.removed_words,
        )
        for row in cleaned
    ]
    assert_same_rows(actual, expected_words(ROWS))


def test_reports_removed_spans_and_source_ids(cleaned):
    texts = dict(ROWS)
    results = {row.doc_id: row for row in cleaned}
    for doc_id, removed_text, source_id in [
        (23, PASSAGE, 10),
        (605, make_near_duplicate(PARAGRAPH, 605), 600),
    ]:
        [(start, end)] = results[doc_id].removed_spans
        assert texts[doc_id].encode()[start:end].decode() == removed_text
        assert results[doc_id].text == texts[doc_id].replace(removed_text, "")
        assert results[doc_id].source_ids == [source_id]
    assert [results[doc_id].removed_words for doc_id in (701, 705, 708)] == [55, 55, 50]
    assert all(
        results[n].text == texts[n] for n in (10, 600, 700, 703, 704, 707, 709, 9006)
    )


def test_tuned_lsh_banding_meets_target_recall_at_threshold():
    banding = LshBanding.tuned(0.8, 0.99)
    num_pairs = 4000
    shingle_hashes = np.random.default_rng(1).integers(
        0, 2**64, (num_pairs, 100), np.uint64
    )
    offsets = np.arange(num_pairs + 1) * 90
    left_keys, right_keys = (
        banding.keys(part.ravel(), offsets)
        for part in (shingle_hashes[:, :90], shingle_hashes[:, 10:])
    )
    assert (left_keys == right_keys).any(axis=1).mean() > 0.985
    assert not (left_keys == right_keys[::-1]).any()


def test_empty_input_returns_no_rows(spark):
    assert not remove_duplicate_passages(corpora.table(spark, [])).collect()
