"""Tests for loading CSV files from the landing zone. The malformed lines are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from evenkeel.plans.feeds import landing
from evenkeel.plans.feeds import sql as expected
from evenkeel.settings import overridden
from evenkeel.sources.csv_files import read_csv_lines
from tests.comparing import assert_same_rows, get_physical_plan, parametrize_queries

EXPECTED_BY_FEED = {
    "product": expected.LOADED_PRODUCTS,
    "customer": expected.LOADED_CUSTOMERS,
    "return_order": expected.LOADED_RETURN_ORDERS,
    "return_line": expected.LOADED_RETURN_LINES,
}


@parametrize_queries(
    (landing.csv_structure_audit, expected.LINE_KINDS_PER_FILE),
    (landing.csv_rejection_summary, expected.REJECTIONS_PER_FILE),
)
def test_query_matches_reference_sql(spark, tables, query, sql):
    tables.assert_matches(query(spark, tables.folder), sql)


@pytest.mark.parametrize("feed", EXPECTED_BY_FEED)
def test_loads_valid_records_and_quarantines_invalid(spark, tables, tmp_path, feed):
    lines = landing.read_archived_lines(spark, tables.folder, feed)
    result = landing.load_feed(lines, feed, str(tmp_path))
    tables.assert_matches(result.accepted, EXPECTED_BY_FEED[feed])
    rejections = tables.rows(
        f"SELECT file_name, reason, line_count FROM ({expected.REJECTIONS_PER_FILE})"
        f" WHERE feed = '{feed}'"
    )
    assert_same_rows(
        result.quarantined.groupBy("file_name", "reason").count(), rejections
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_product_file_is_loaded_from_disk(spark, tmp_path, line_end):
    lines = [
        "Id,Name,Flag,Size,Colour,Type,Route,Group,Supplier,Store,Price,Cost",
        "01-02-2025;4,,,,,,,,,,,",
        'P1,"Lamp, 12"" ",Y,3,,,,,40,600,9.9,5',
        ",,,,,,,,,,,",
        "P2,Desk,Y,big,,,,,40,600,1,1",
        'P3,"Cut off',
        ",Nameless,Y,3,,,,,40,600,1,1",
    ]
    file_name = "week 5+6 é.csv"
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / file_name).write_bytes(line_end.join(lines).encode("utf-8-sig"))
    result = landing.load_feed(
        read_csv_lines(spark, f"{tmp_path}/in"), "product", str(tmp_path)
    )
    valid_row = (
        "P1",
        'Lamp, 12"',
        "Y",
        3,
        *[None] * 4,
        40,
        600,
        Decimal("9.90"),
        Decimal("5.00"),
    )
    assert_same_rows(result.accepted, [(file_name, *valid_row)])
    quarantined = [
        (row.reason, row.line_text.rstrip()) for row in result.quarantined.collect()
    ]
    reasons = ["invalid_product_size", "bad_quote", "missing_product_id"]
    assert_same_rows(quarantined, zip(reasons, lines[4:]))
    assert (result.accepted_rows, result.quarantined_rows) == (1, 3)
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_skips_only_header_when_file_is_split_across_tasks(spark, tmp_path):
    (tmp_path / "big.csv").write_text("".join(f"{i},1,3/2/25\n" for i in range(2000)))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
        lines = read_csv_lines(spark, str(tmp_path / "big.csv"))
        assert "Exchange" not in get_physical_plan(lines)
        result = landing.load_feed(lines, "return_order", str(tmp_path))
    assert len(result.accepted.inputFiles()) > 1
    expected_rows = [("big.csv", i, 1, date(2025, 2, 3)) for i in range(1, 2000)]
    assert_same_rows(result.accepted, expected_rows)


def test_reads_lines_verbatim(spark, tmp_path):
    lines = [
        '"open',
        " padded ",
        "#hash",
        "a\rb",
        "back\\",
        "nul\0",
        f"a{chr(0xFFFF)}b",
        '""',
    ]
    (tmp_path / "odd.csv").write_bytes("\n".join(["header", *lines]).encode())
    assert_same_rows(
        read_csv_lines(spark, str(tmp_path)), [("odd.csv", line) for line in lines]
    )


def test_only_first_line_of_each_file_is_treated_as_header(spark, tmp_path):
    contents = {
        "tab.csv": "id\n\t\n1,2,\n  \n",
        "no_header.csv": "\n3,4,\n",
        "empty.csv": "",
    }
    (tmp_path / "in").mkdir()
    for file_name, content in contents.items():
        (tmp_path / "in" / file_name).write_text(content)
    with overridden(spark, {"spark.sql.files.minPartitionNum": 1}):
        lines = read_csv_lines(spark, f"{tmp_path}/in")
        result = landing.load_feed(lines, "return_order", str(tmp_path))
    assert_same_rows(
        result.accepted, [("tab.csv", 1, 2, None), ("no_header.csv", 3, 4, None)]
    )
    assert_same_rows(result.quarantined, [("tab.csv", "wrong_width", "\t")])
