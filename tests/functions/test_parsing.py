"""Tests for strict parsing of dates, numbers and CSV cells. All malformed input is synthetic."""

import csv
import io
import re
from datetime import date
from decimal import Decimal
from itertools import product

from pyspark.sql.functions import array, col
from pyspark.sql.types import DecimalType, IntegerType

from evenkeel.functions import csv_cells, dates


def evaluate_column(spark, texts, column):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column).collect())


def test_parse_iso_date_matches_python_on_mutated_dates(spark):
    def reference_parse(text):
        try:
            return (
                date.fromisoformat(text)
                if re.fullmatch(r"(?a)\d{4}-\d\d-\d\d", text)
                else None
            )
        except ValueError:
            return None

    mutated_dates = {
        iso_date[:index] + character + iso_date[index + removed :]
        for iso_date in ["2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
        for index, removed, character in product(
            range(11), (0, 1), ["", *"039 \t\n\0T-+.:é٣"]
        )
    }
    assert evaluate_column(spark, mutated_dates, dates.parse_iso_date("text")) == {
        t: reference_parse(t) for t in mutated_dates
    }


def test_slash_dates_parse_day_first_with_two_or_four_digit_years(spark):
    format_variants = dict.fromkeys(
        ["03/02/25", "3/2/2025", " 3/02/25  "], date(2025, 2, 3)
    )
    edge_cases = {"31/12/99": date(2099, 12, 31), "29/2/00": date(2000, 2, 29)}
    out_of_range = ["29/2/25", "1/13/25", "0/1/25"]
    malformed = [None, "", "3/2/025", "003/2/25", "3/2/25\n", "3-2-25"]
    expected = format_variants | edge_cases | dict.fromkeys(out_of_range + malformed)
    assert evaluate_column(spark, expected, dates.slashed_day("text")) == expected


def test_integer_parsing_rejects_malformed_and_overflowing_values(spark):
    valid = {"007": 7, "-0": 0, "-2147483648": -(2**31)}
    expected = valid | dict.fromkeys(
        [None, "", "+1", "1.0", "1e3", " 1", "٣", "2147483648"]
    )
    assert (
        evaluate_column(
            spark, expected, csv_cells.parse_strict_number(col("text"), IntegerType())
        )
        == expected
    )


def test_prices_are_never_rounded(spark):
    valid = {"1": Decimal(1), "-1.5": Decimal("-1.5"), "999.99": Decimal("999.99")}
    expected = valid | dict.fromkeys(["1.", ".5", "1.255", "1000", "1,5"])
    price = csv_cells.parse_strict_number(col("text"), DecimalType(5, 2))
    assert evaluate_column(spark, expected, price) == expected


def test_cells_round_trip_from_python_csv_writer(spark):
    expected = {}
    for cells in product(["", " a ", ",", '"', '""', 'x,"y"', "é\\"], repeat=3):
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
            line = io.StringIO()
            csv.writer(line, quoting=quoting, lineterminator="").writerow(cells)
            expected[line.getvalue()] = [cell.strip() or None for cell in cells] + [
                None
            ]
    lines_df = spark.createDataFrame([(line,) for line in expected], "text string")
    split_df = lines_df.withColumn("cells", csv_cells.split_csv_line(col("text")))
    cells = array(*(csv_cells.get_cell_text("cells", index) for index in range(4)))
    assert dict(split_df.select("text", cells).collect()) == expected


def test_malformed_quoting_returns_null(spark):
    malformed = ['"open', 'a"b', '"a"b', ' "a"', '"a" ,b', 'a,"b""', '"""']
    assert evaluate_column(
        spark, malformed, csv_cells.split_csv_line(col("text"))
    ) == dict.fromkeys(malformed)
