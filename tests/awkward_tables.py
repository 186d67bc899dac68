"""Small edge-case input tables with hot keys, duplicates, nulls, NaN and malformed text.

All names, addresses and corrupted lines are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.sources.schemas import TABLES

NAN, INF = float("nan"), float("inf")

EDGE_CASE_KEYS = [
    *[
        None,
        "",
        " ",
        "web",
        "web_main_1",
        "WEB_MAIN",
        "web_main ",
        "app_phone",
        "0042",
        "42",
    ],
    *["a/b=c", "a%2Fb", "é", "é", "￮", "😀", "a", "ab", "tab\there", "NULL"],
    *["__HIVE_DEFAULT_PARTITION__", "long" * 100, "/" * 90],
]
CUSTOMERS = [
    None,
    "",
    "  ",
    "c",
    "bc",
    "k1",
    "K1 ",
    *(f"K{number}" for number in range(1, 120)),
]
PRODUCTS = [
    *[None, "", " ", "p1", "x" * 2000, "01-01-2025;3"],
    *(f"P{number}" for number in range(1, 25)),
]
DISTRICTS = [None, "Nord", "Süd", "😀", "￮"]
AMOUNTS = [None, 0.0, -0.0, -12.5, 0.125, 10.0, 10.0, 99.75, 1e9]
ORDER_DATES = [
    *[
        None,
        "",
        "2025-02-30",
        "2025-3-4",
        "2025-01-02 ",
        "2025-01-02\n",
        "2025-01-02T09:30:00",
    ],
    *["20250102", "2025", "0000-01-01", "+025-01-02", "２０２５-01-02"],
    *(f"2025-01-{day:02}" for day in (1, 2, 2, 3, 3, 3, 5, 6, 6, 9) for _ in range(3)),
]
SLASH_DATES = [
    *[
        None,
        "",
        " ",
        "31/02/2025",
        "1/13/2025",
        "3/2/025",
        "2025-02-03",
        "3/2/2025x",
        "1/1/0000",
    ],
    *[
        "3/2/25",
        "03/02/2025",
        " 13/1/2025 ",
        "29/12/24",
        "29/02/2024",
        "1/1/99",
        "27/01/2025",
    ]
    * 2,
]
DELIVERY_DAYS = [
    date(2024, 12, 30),
    date(2025, 1, 13),
    date(2025, 1, 27),
    date(2025, 2, 10),
]


def to_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all input tables. Omitted tables are empty; larger ones span multiple files."""
    for name, schema in TABLES.items():
        rows = tables.get(name, [])
        path = output_dir / f"{name}.parquet"
        if len(rows) < 400:
            pq.write_table(to_arrow_table(rows, schema), path)
            continue
        path.mkdir()
        for part in range(3):
            pq.write_table(
                to_arrow_table(rows[part::3], schema), path / f"part-{part}.parquet"
            )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    orders = _orders(rng, 900) + [("web_main", "K1", 7, 10.0, "P1", "2025-01-02")] * 500
    rng.shuffle(orders)
    incremental_orders = _orders(rng, 200) + rng.sample(orders, 60)
    return {
        "raw_orders": orders,
        "order_batches": [
            (rng.choice([-1, 0, 10]), *row)
            for row in incremental_orders + rng.sample(incremental_orders, 60)
            if row[-1] != "2025-01-05"
        ],
        "order_stream": _generate_events(rng),
        "key_lookup": [
            (key, rng.choice(DISTRICTS), rng.choice([True, False, None]))
            for key in ["web_main"] * 6 + rng.choices(EDGE_CASE_KEYS, k=60)
        ],
        "product_feed": _generate_product_feed(rng),
        "customer_feed": _generate_customer_feed(rng),
        "return_orders": _generate_return_orders(rng),
        "return_lines": _generate_return_lines(rng),
        "landing_lines": _generate_landing_lines(rng),
    }


def _key(rng: random.Random) -> str | None:
    return "web_main" if rng.random() < 0.35 else rng.choice(EDGE_CASE_KEYS)


def _random_amount(rng: random.Random, key: str | None) -> float | None:
    """Return a random amount. A few keys get only nulls or include non-finite values.

    Finite amounts are multiples of 1/8, so floating-point sums are exact in any order.
    """
    special_amounts = {
        "0042": [None],
        "web": [NAN, 1.0, None],
        "a": [INF, 2.0],
        "ab": [INF, -INF, 3.0],
    }
    if key in special_amounts:
        return rng.choice(special_amounts[key])
    return rng.choice(AMOUNTS) if rng.random() < 0.5 else rng.randrange(4000) / 8


def _orders(rng: random.Random, count: int) -> list[tuple]:
    return [
        (
            key,
            rng.choice(CUSTOMERS[: rng.choice([9, 200])]),
            rng.choice([None, 7, -(2**63), 2**63 - 1, *range(40)]),
            _random_amount(rng, key),
            rng.choice(PRODUCTS),
            rng.choice(ORDER_DATES),
        )
        for key in (_key(rng) for _ in range(count))
    ]


def _generate_events(rng: random.Random) -> list[tuple]:
    """Generate order events around the watermark boundary.

    Drop 2 ends one microsecond before the first daily window closes; drop 3 ends exactly then.
    """
    first_day = datetime(2025, 3, 29)
    window_close_time = first_day + timedelta(hours=25)
    max_time_by_drop = {
        1: first_day + timedelta(hours=20),
        2: window_close_time - timedelta(microseconds=1),
        3: window_close_time,
        7: window_close_time + timedelta(hours=3),
        8: window_close_time + timedelta(hours=50),
    }
    events = [(0, "web_main", 1.0, datetime(1960, 5, 1, 12), 1)]
    for drop_no, max_time in max_time_by_drop.items():
        events.append((drop_no, None, 2.0, max_time, drop_no))
        for _ in range(90):
            key = _key(rng)
            event_time = rng.choice(
                [None, *[max_time - timedelta(minutes=rng.randrange(4000))] * 9]
            )
            event_id = rng.choice([None, *range(50)])
            events.append(
                (event_id, key, _random_amount(rng, key), event_time, drop_no)
            )
        events += [(*event[:-1], drop_no) for event in rng.choices(events, k=20)]
    rng.shuffle(events)
    return events


def _generate_product_feed(rng: random.Random) -> list[tuple]:
    rows = [
        (
            rng.randrange(3),
            rng.choice(DELIVERY_DAYS),
            rng.choice(PRODUCTS[:22]),
            rng.choice([None, "Lamp", "Lamp  ", " Lamp", "Lamp\t"]),
            rng.choice(["Y", "Y", "Y", "y", "Y ", "N", None]),
            *(3, None, "Stocked", "Depot"),
            rng.choice(["Home", "Home", "Home", None]),
            *(rng.choice([1, 1, 1, 2, None]), 600),
            rng.choice([None, Decimal("9999999999.99"), *[Decimal("1.10")] * 4]),
            rng.choice([None, *[Decimal("-0.33")] * 5]),
        )
        for _ in range(130)
    ]
    control_files = [
        *[
            ["30-12-2024;1", "P2"],
            ["30-12-2024;000000002", "P2", "P2", None],
            ["30-12-2024;0"],
        ],
        *[
            ["30-12-2024;2", "P3"],
            ["P3"],
            [None],
            ["30-12-2024;1", "30-12-2024;1", "P3"],
        ],
        *[
            ["30-12-2024;"],
            ["31-02-2025;0"],
            ["1-12-2024;0"],
            ["30-12-2024;1234567890"],
        ],
        *[["30-12-2024;0 "], ["30-12-2024;0\n"], ["30-12-2024;0;0"], [";"]],
    ]
    for file_id, product_ids in enumerate(control_files, start=10):
        rows += [
            (file_id, DELIVERY_DAYS[0], product_id, *[None] * 11)
            for product_id in product_ids
        ]
    rng.shuffle(rows)
    return [(record_id, *row) for record_id, row in enumerate(rows)]


def _generate_customer_feed(rng: random.Random) -> list[tuple]:
    def make_record(
        customer_id: str | None, email: str | None, phone: str | None
    ) -> tuple:
        return (
            rng.choice(DELIVERY_DAYS),
            customer_id,
            *(
                None,
                "Ada",
                rng.choice(["Quill", " Quill ", "Quill", " "]),
                email,
                "1 Row",
            ),
            rng.choice(["Y", "Y", "Y", "y", "Y ", " Y", "N", None]),
            *("Town", "007", rng.choice(["Norvia", "Norvia", "norvia", None])),
            rng.choice(SLASH_DATES) if rng.random() < 0.4 else "1/2/2024",
            phone,
        )

    emails = [None, "", " "]
    emails += [
        "x@shop.example",
        " X@SHOP.example",
        "é@shop.example",
        "É@shop.example",
        "123",
    ]
    phones = [None, None, None, "", "none", "000-000", "(1) 23", "123", "0123", "١٢٣"]
    rows = [
        make_record(rng.choice(CUSTOMERS[:40]), rng.choice(emails), rng.choice(phones))
        for _ in range(130)
    ]
    chained_ids = rng.sample(range(40, 70), 30)
    rows += [
        make_record(
            f"K{number}", f"chain{index // 2}@shop.example", f"555-{(index + 1) // 2}"
        )
        for index, number in enumerate(chained_ids)
    ]
    rows += [
        make_record(f"K{number}", f"own{number}@shop.example", "111-111")
        for number in range(75, 140)
    ]
    rng.shuffle(rows)
    return [(record_id, *row) for record_id, row in enumerate(rows)]


def _generate_return_orders(rng: random.Random) -> list[tuple]:
    column_values = [[None, 1, *range(1, 40)], [None, 5, 6], SLASH_DATES]
    return [tuple(map(rng.choice, column_values)) for _ in range(80)] + [
        (1, 9, "2/1/25")
    ] * 2


def _generate_return_lines(rng: random.Random) -> list[tuple]:
    lines = [
        (
            rng.choice([None, "L1", f"L{number}"]),
            rng.choice([None, 0, -1, 1, 2, 2**31 - 1]),
            rng.choice(["P1"] * 15 + PRODUCTS),
            rng.choice([None, *[1] * 20, *range(50)]),
            number,
            rng.choice([None, *[7] * 4, *range(60)]),
            rng.choice(
                [None, "", "RC10", "RC10", "rc10", " RC10 ", "RC20", "é", "É", "ß"]
            ),
            rng.choice([None, None, " ", "Too big", " Too big ", "too big", "😀", "￮"]),
            rng.choice(SLASH_DATES),
        )
        for number in range(200)
    ]
    return lines + rng.choices(lines, k=30) + [(None,) * 9] * 2


def _generate_landing_lines(rng: random.Random) -> list[tuple]:
    valid_cells_by_feed = {
        "product": "P1,Lamp,Y,3,Red,Stocked,Depot,Home,40,600,9.99,5".split(","),
        "customer": "K1,Dr,Ada,Quill,a@shop.example,1 Row,Y,Ely,007,Norvia,3/2/2024,012".split(
            ","
        ),
        "return_order": ["1", "2", "03/02/25"],
        "return_line": "L1,1,P1,2,3,4,RC10,Too big,3/2/2025".split(","),
        "unknown": ["a", "b", "c"],
    }
    edge_case_cells = [
        *["", " ", '""', '" "', '"a,b"', '"a ""b"" c"', '""""'],
        *[' "a"', '"a" ', 'a"b', '"a', '"a"b"'],
        *[
            " 7 ",
            '" 7"',
            "-0",
            "007",
            "+1",
            "1e3",
            "1.",
            ".5",
            "1.5",
            "-1.25",
            "1.255",
            "--1",
            "-",
        ],
        *["2147483647", "2147483648", "-9223372036854775808", "9223372036854775808"],
        "0" * 45 + "1",
        *["9999999999.99", "10000000000", "\t7", "٣", "é😀", "a\rb", "a\\", "a;b", " "],
        '"' + 'long "" text, ' * 3000 + '"',
        *filter(None, SLASH_DATES),
    ]
    lines = []
    for feed, valid_cells in valid_cells_by_feed.items():
        texts = [
            "",
            "\r",
            "\r\r",
            ",,,",
            " , ",
            '"",""',
            "1-1-25;3",
            "1-1-25;3,,\r",
            "1-1-25;3,x,",
        ]
        texts += [
            ",".join(valid_cells[:-1]),
            ",".join(valid_cells) + ",",
            *[",".join(valid_cells)] * 3,
        ]
        for cell in edge_case_cells:
            for index in rng.sample(range(len(valid_cells)), 3):
                cells = [*valid_cells[:index], cell, *valid_cells[index + 1 :]]
                texts.append(",".join(cells) + rng.choice(["", "\r"]))
        rng.shuffle(texts)
        file_names = [f"{feed}.csv", f"in/{feed} a+b%20=é.csv", f"_{feed}"]
        for part, file_name in enumerate(file_names):
            first_line_no = 2 if part == 2 else 1
            lines += [
                (file_name, feed, *line)
                for line in enumerate(texts[part::3], first_line_no)
            ]
    return lines + [
        ("007", "return_order", line_no, "1,2,3/2/25") for line_no in (0, 1, 25_000)
    ]
