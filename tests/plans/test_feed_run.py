"""End-to-end tests for feed loading. All CSV lines, valid or malformed, are synthetic."""

import pytest

from evenkeel.plans.feeds.full_run import FeedTable, feed_load_full_run
from evenkeel.plans.feeds.sql import STORED_ID_LINEAGE
from evenkeel.reporting import StepFailed
from evenkeel.settings import overridden
from evenkeel.sources.csv_files import read_numbered_lines
from tests.comparing import assert_same_rows
from tests.faults import crash_before_commit


def write_landing_file(directory, name, *lines):
    directory.mkdir(exist_ok=True)
    (directory / name).write_bytes(
        "".join(f"{line}\r\n" for line in ["header", *lines]).encode()
    )


def product(product_id, name, size="1"):
    return f"{product_id},{name},N,{size},red,tool,road,garden,7,8,2.50,1.00"


def test_stored_id_lineage_matches_reference_sql(spark, tables):
    tables.assert_matches(feed_load_full_run(spark, tables.folder), STORED_ID_LINEAGE)


def test_late_arriving_file_loads_without_overwriting_newer_records(spark, tmp_path):
    landing_dir = tmp_path / "in"
    table = FeedTable(spark, str(tmp_path / "out"), "product")
    write_landing_file(
        landing_dir,
        "b [1]+%20.csv",
        "01-01-2025;2,,,",
        product("P1", "old"),
        product("P1", "new"),
    )
    assert table.load_folder(str(landing_dir)) == {
        "accepted": 2,
        "skipped": 1,
        "rejected": 0,
    }
    write_landing_file(
        landing_dir, "a.csv", product("P1", "oldest"), product("P2", "only")
    )
    write_landing_file(landing_dir, "_unfinished.csv", product("P3", "half"))
    assert table.load_folder(str(landing_dir)) == {
        "accepted": 2,
        "skipped": 0,
        "rejected": 0,
    }
    assert_same_rows(
        table.read().select("product_id", "product_name", "file_name", "line_no"),
        [("P1", "new", "b [1]+%20.csv", 4), ("P2", "only", "a.csv", 3)],
    )


@pytest.mark.parametrize("commit", [1, 2, 3, 4])
def test_retry_with_new_file_loads_records_exactly_once(spark, tmp_path, commit):
    landing_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    write_landing_file(landing_dir, "a.csv", "1,1,3/2/25", "1,1,3/2/25", "2,x,3/2/25")
    with crash_before_commit(commit), pytest.raises(StepFailed):
        FeedTable(spark, output_dir, "return_order").load_folder(str(landing_dir))
    write_landing_file(landing_dir, "b.csv", "3,3,4/2/25")
    table = FeedTable(spark, output_dir, "return_order")
    assert table.load_folder(str(landing_dir)) == {
        "accepted": 3,
        "skipped": 0,
        "rejected": 1,
    }
    assert_same_rows(
        table.origins().drop("feed"), [("1", 2, "a.csv", 3), ("3", 1, "b.csv", 2)]
    )
    assert_same_rows(
        table.quarantine(), [("a.csv", 4, "invalid_return_order_no", "2,x,3/2/25\r")]
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = ["" if line_no % 7 == 1 else f"line {line_no}" for line_no in range(1, 301)]
    paths = [tmp_path / name for name in ("a.csv", "b.csv")]
    for path in paths:
        path.write_text("\n".join(lines))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 400}):
        result = read_numbered_lines(spark, [str(path) for path in paths])
    assert_same_rows(
        result, [(path.name, *line) for path in paths for line in enumerate(lines, 1)]
    )
