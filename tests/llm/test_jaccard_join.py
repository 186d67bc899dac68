"""Tests that the tiled Jaccard join matches a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations

import pytest

from evenkeel.llm import queries, sql
from evenkeel.llm.jaccard_join import JaccardJoin
from evenkeel.llm.tiles import JaccardSimilarity
from tests.comparing import Tables, assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import apply_random_edits, generate_text, smallest

SLIDING_WINDOW_WORDS = generate_text("sliding", 120).split()
TEXTS = [
    *(
        apply_random_edits(generate_text("large group", 90), seed % 5, seed)
        for seed in range(70)
    ),
    *(
        apply_random_edits(generate_text(size, size), edits, edits)
        for size in (12, 40, 300)
        for edits in range(5)
    ),
    # A chain in which each text is similar only to its neighbours.
    *(" ".join(SLIDING_WINDOW_WORDS[start : start + 50]) for start in range(0, 60, 3)),
    # 20, 17 and 14 shingles: exactly at the similarity threshold, and just below it.
    *(
        " ".join(generate_text("edge", 23).split()[:num_words])
        for num_words in (23, 20, 17)
    ),
    *(
        f"{generate_text('shared passage', 40)} {generate_text(seed, 5)}"
        for seed in range(20)
    ),
    "la " * 500,
    "LA\nla la  la",
]
ROWS = [*corpora.make_edge_case_rows(), *enumerate(TEXTS)]
SHINGLE_SETS = [corpora.get_shingles(corpora.words_of(text), 4) for _, text in ROWS]
SIMILAR_PAIRS = {
    (i, j): Fraction(common, len(a) + len(b) - common)
    for (i, a), (j, b) in combinations(enumerate(SHINGLE_SETS), 2)
    if (common := len(a & b)) and 100 * common >= 85 * (len(a) + len(b) - common)
}
COMPONENTS = corpora.components(len(ROWS), SIMILAR_PAIRS)


def text_id(row):
    return smallest(doc_id for doc_id, text in ROWS if text == ROWS[row][1])


@pytest.fixture(scope="module")
def join(spark):
    """Build a join with about five texts per tile, so the large group spans many tiles."""
    return JaccardJoin.of(
        corpora.table(spark, ROWS), JaccardSimilarity(4, 0.85), tile_weight=3000
    )


def test_query_matches_reference_sql(spark, sample):
    components = queries.near_duplicates(spark, sample.folder)
    Tables(sample.folder, ["documents"]).assert_matches(
        components, sql.NEAR_DUPLICATES_SQL
    )


def test_components_match_brute_force(join):
    expected = [
        (doc_id, len(shingles), smallest(ROWS[member][0] for member in component))
        for (doc_id, _), shingles, component in zip(ROWS, SHINGLE_SETS, COMPONENTS)
    ]
    assert_same_rows(join.components().drop("text_id"), expected)


def test_finds_all_similar_pairs_of_distinct_texts(join):
    expected = [
        (*sorted(map(text_id, pair)), float(similarity))
        for pair, similarity in SIMILAR_PAIRS.items()
        if len({ROWS[row_idx][1] for row_idx in pair}) == 2
    ]
    assert_same_rows(join.links(), set(expected))


def test_keeps_one_representative_row_per_component(join):
    representative_indices = {
        min(component, key=lambda i: (ROWS[i][0] is None, ROWS[i][0]))
        for component in COMPONENTS
    }
    corpora.assert_rows_preserved(
        join.representatives(), [ROWS[i] for i in representative_indices]
    )


@pytest.mark.parametrize("width, threshold", [(0, 0.8), (5, 0), (5, 1.1)])
def test_rejects_invalid_similarity_parameters(width, threshold):
    with pytest.raises(ValueError):
        JaccardSimilarity(width, threshold)
