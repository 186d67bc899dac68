"""Small synthetic corpora and pure-Python reference implementations of the text rules."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from evenkeel.sources.workspace import materialize
from tests.comparing import assert_same_rows

Document = tuple[int | None, str | None]

# Generate the same examples on every run, regardless of machine load.
deterministic_settings = settings(
    derandomize=True,
    max_examples=300,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "text_key",
    "group",
    "keep_id",
    "size",
    "score",
    "block",
    "count",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ONE",
    " two  words\n",
    "É é \u00a0 wide\u2003 \u3000space \x85 e\u0301, İstanbul. ΟΔΟΣ ß 漢字かな 🙂🙂 \U0010fffd",
    "it's 1,234.50... they'll\x00 see\x0b\x0c\x1c, a.b,c ,, x \n y  \n\n",
    "a  <|endoftext|>  b<|startoftext|>. <s></s><unk> <0x41> ▁ ▁▁x",
    "a" * 3001,
    " " * 700 + "=-" * 500,
]


def generate_text(seed: object, word_count: int) -> str:
    """Generate deterministic random text. Different seeds produce almost no common words."""
    rng = random.Random(repr(seed))
    lengths = (rng.randint(3, 11) for _ in range(word_count))
    return " ".join(
        "".join(rng.choices("etaoinshrdlu", k=length)) for length in lengths
    )


def apply_random_edits(text: str, edit_count: int, seed: object) -> str:
    """Apply ``edit_count`` random word substitutions, insertions or deletions to the text."""
    rng = random.Random(repr(seed))
    words = text.split(" ")
    for edit_index in range(edit_count):
        pos = rng.randrange(len(words))
        new_word = generate_text((seed, edit_index), 1)
        words[pos : pos + 1] = rng.choice([[new_word], [new_word, words[pos]], []])
    return " ".join(words)


def make_edge_case_rows() -> list[Document]:
    """Build rows with edge-case and very long texts, null ids, a duplicate row and a reused id."""
    duplicate_row = (-7, generate_text("repeated", 60))
    return [
        *enumerate(EDGE_CASE_TEXTS, start=9000),
        (2**40, generate_text("long", 30_000)),
        (None, None),
        (None, generate_text("nameless", 60)),
        (None, duplicate_row[1]),
        duplicate_row,
        duplicate_row,
        (-7, generate_text("same id", 60)),
    ]


def table(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Materialize the rows in three files, adding ``CONFLICTING_COLUMNS`` as extra columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    docs = spark.createDataFrame(arrow_table).repartition(3)
    return materialize(
        docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS}), "corpus"
    )


def assert_rows_preserved(result: DataFrame, expected_rows: Iterable[Document]) -> None:
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_same_rows(result, [(*row, *CONFLICTING_COLUMNS) for row in expected_rows])


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def get_shingles(words: list[bytes], width: int) -> set[tuple[bytes, ...]]:
    offsets = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[offset : offset + width]) for offset in offsets}


def smallest(ids: Iterable[int | None]) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def components(node_count: int, edges: Iterable[tuple[int, int]]) -> list[set[int]]:
    """Return the connected component of each node, indexed by node id."""
    groups = [{node} for node in range(node_count)]
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            for node in merged:
                groups[node] = merged
    return groups
