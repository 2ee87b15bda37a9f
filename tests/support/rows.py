"""Landing rows for tests. All invoices, names and malformed values are synthetic."""

import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schemas import LINEAGE_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, WORKBOOK_SCHEMA
from tillhouse.sources.datasets import LEGACY_SCHEMAS

LOADED_AT = datetime(2022, 1, 3, 2, 0, 0, 123456)

# A small sales ledger that covers every cleaning rule and tie-breaker.
_LEDGER = [
    ("1001", "A1", "RED MUG", "2", "2009-12-30 10:00:00", "2.50", "1", "UK", "S1"),
    ("1001", "A1", "RED MUG", "2", "2009-12-30 10:00:00", "2.50", "1", "UK", "S1"),
    (" 1001 ", "A1", "RED MUG ", "2", "2009-12-30 10:00:00", "2.5", "1.0", "UK", "S2"),
    ("1001", "B2", "BLUE BAG", "1", "2009-12-30 10:01:00", "10", "1", "UK", "S1"),
    ("1001", "B2", "BLUE BAG", "1", "2009-12-30 10:02:00", "10", "1", "UK", "S1"),
    (
        "1002",
        "A1",
        "RED MUG XL",
        "4",
        "2010-01-01 09:00:00",
        "2.50",
        "1",
        "France",
        "S1",
    ),
    ("1003", "C3", "PEN", "3", "2010-01-15 12:00:00", "1.00005", "2", "Italy", "S1"),
    ("1004", "C3", "PEN", "1", "2010-03-02 08:00:00", "1", "2", "Spain", "S2"),
    ("1005", "D4", "CUP B", "1", "2010-03-31 23:59:00", "5", "3", "Norway", "S2"),
    ("1005", "D4", "CUP A", "2", "2010-03-31 23:59:00", "5", "3", "Austria", "S2"),
    ("1006", "A1", "RED MUG XL", "1", "2010-03-31 23:59:00", "2.50", "4", "UK", "S2"),
    ("1006", "B2", "BLUE BAG", "1", "2010-04-01 00:01:00", "10", "4", "UK", "S2"),
    ("C1007", "E5", "GIFT", "1", "2010-03-10 10:00:00", "7", "1", "UK", "S2"),
    ("C1008", "A1", "RED MUG", "-2", "2010-01-02 10:00:00", "2.50", "1", "UK", "S1"),
    ("1009", "A1", "RED MUG", "1", "2010-01-03 10:00:00", "0", "1", "UK", "S1"),
    ("1010", "A1", "RED MUG", "1", "2010-01-04 10:00:00", "0.00004", "1", "UK", "S1"),
    ("1011", "A1", "RED MUG", "1", "2010-01-05 10:00:00", "2.50", None, "UK", "S1"),
    ("1012", "A1", "   ", "1", "2010-01-06 10:00:00", "2.50", "1", "UK", "S1"),
    ("1013", "A1", "RED MUG", "2.0", "2010-01-07 10:00:00", "2.50", "1", "UK", "S1"),
    ("1014", "A1", "RED MUG", "1", "2010-01-08 10:00:00", "1e2", "1", "UK", "S1"),
    ("1015", "A1", "RED MUG", "1", "2010-01-09 10:00:00", "2.50", "5.00", "UK", "S1"),
    ("1016", "A1", "RED MUG", "1", "1999-12-31 23:59:59", "2.50", "1", "UK", "S1"),
    ("1017", "A1", None, "1", None, "2.50", "1", "UK", "S2"),
]
LEDGER = [(*row, LOADED_AT, "ledger.xlsx") for row in _LEDGER]


def make_landing_row(**overrides) -> tuple:
    """Return a landing row of valid defaults with the given column overrides."""
    defaults = (
        "1",
        "A1",
        "MUG",
        "1",
        "2021-03-01 10:00:00",
        "2.5",
        "7",
        "UK",
        "S1",
        LOADED_AT,
        "a.xlsx",
    )
    assert set(overrides) <= set(RAW_COLUMNS)
    return tuple(
        overrides.get(name, value) for name, value in zip(RAW_COLUMNS, defaults)
    )


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = RAW_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_dataset(folder: Path, **tables: Iterable[tuple]) -> Path:
    """Write the input tables to `folder` as Parquet. Omitted tables are written empty."""
    schemas = {
        "invoice_raw": RAW_SCHEMA,
        "invoice_raw_next": RAW_SCHEMA,
        "workbooks": WORKBOOK_SCHEMA,
        **{
            name: f"{columns}, {LINEAGE_SCHEMA}"
            for name, columns in LEGACY_SCHEMAS.items()
        },
    }
    for name, schema in schemas.items():
        table = make_arrow_table(tables.get(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return folder


_CODES = ["10", "9", "9a", "9A", "é", "é", "￮", "\U0001f381", "A|1", "B\t"]
_DESCRIPTIONS = ["MUG", "mug", "MUG ", "CUP\n", "'\"", "￮", "\U0001f381"]
_COUNTRIES = ["UK", "uk", "Éire", "Eire\t"]
_DIRTY_VALUES = {
    "invoice": [None, "", "  "],
    "stock_code": [None, " "],
    "description": [None, ""],
    "quantity": [
        None,
        "0",
        "-1",
        "-2",
        "-1",
        "-3",
        "+1",
        "2.0",
        "1\n",
        "１",
        "-2147483648",
    ],
    "invoice_date": [None, " ", "1999-12-31 23:59:59.999999"],
    "price": [None, "0", "-1", "0.00004", ".5", "1e2", "2,5"],
    "customer_id": [None, "", "-1", "5.00", "guest"],
    "country": [None, "  "],
}
_FAULTY_OVERRIDES = [
    {"invoice_date": "2021-02-30"},
    {"invoice_date": "2021-03-01 24:00"},
    {"invoice_date": "junk", "customer_id": None},
    {"quantity": "2147483648"},
    {"price": "99999999.99995"},
    {"customer_id": "9223372036854775808"},
    {"quantity": "1000000", "price": "10000"},
]


def random_landing_rows(seed: int, invoice_numbers: range, faulty: bool) -> list[tuple]:
    """Generate low-cardinality landing rows with frequent ties, duplicates and late-arriving lines.

    An invoice's lines are independent of the seed, which controls which lines are delivered, their
    formatting and their lineage. Only `faulty` loads contain rows that cause a refresh to be rejected.
    """
    load_rng, rows = random.Random(seed), []
    for invoice_no in invoice_numbers:
        invoice_rng = random.Random(invoice_no)
        opened_at = datetime(2020, 9, 26, 23, 59) + timedelta(
            days=invoice_rng.choice([0, 4, 35, 96, 97, 190, 300])
        )
        customer_id = (
            1 if invoice_no % 3 == 0 else invoice_rng.randrange(2, 10 + invoice_no // 4)
        )
        for _ in range(invoice_rng.randrange(1, 14)):
            sold_at = opened_at + timedelta(
                minutes=invoice_rng.choice([0, 0, 0, 1, 151])
            )
            precision = load_rng.choice(["minutes", "seconds"])
            line = {
                "invoice": str(invoice_no),
                "stock_code": invoice_rng.choice([*_CODES, f"N{invoice_no // 20}"]),
                "description": invoice_rng.choice(_DESCRIPTIONS),
                "quantity": invoice_rng.choice(["1", "1", "2", "012"]),
                "invoice_date": sold_at.isoformat(load_rng.choice(" T"), precision),
                "price": invoice_rng.choice(["2.5", "2.50", "1.00005"]),
                "customer_id": f"{customer_id}{load_rng.choice(['', '.0', ' '])}",
                "country": invoice_rng.choice(_COUNTRIES),
            }
            for _ in range(load_rng.choice([0, 1, 1, 1, 2, 3])):
                row = line | {
                    "source_sheet": load_rng.choice(["S1", "S2"]),
                    "_loaded_at": LOADED_AT + timedelta(days=load_rng.randrange(3)),
                    "_source_file": load_rng.choice(
                        ["a.xlsx", "b c.xlsx", "B.xlsx", f"{seed}.xlsx"]
                    ),
                }
                if load_rng.random() < 0.2:
                    column = load_rng.choice([*_DIRTY_VALUES, "quantity", "quantity"])
                    row[column] = load_rng.choice(_DIRTY_VALUES[column])
                if faulty and load_rng.random() < 0.03:
                    row["customer_id"] = str(load_rng.randrange(1, 90))
                rows.append(make_landing_row(**row))
    return rows + [
        make_landing_row(**overrides) for overrides in _FAULTY_OVERRIDES * 2 if faulty
    ]


def random_invalid_legacy_layer(seed: int) -> dict[str, list[tuple]]:
    """Generate a random normalised layer that violates every constraint."""
    rng = random.Random(seed)

    def generate_rows(
        keys: Iterable, *column_values: Iterable, duplicates: int
    ) -> list[tuple]:
        lineage = [LOADED_AT, LOADED_AT + timedelta(days=1)], ["a.csv", "b.csv"]
        value_pools = [[*values] * 3 + [None] for values in (*column_values, *lineage)]
        rows = [(key, *map(rng.choice, value_pools)) for key in keys]
        return rows + rng.sample(rows, duplicates)

    timestamps = [
        datetime(1999, 12, 31, 23, 59),
        datetime(2000, 1, 1),
        datetime(2016, 2, 29, 9),
    ]
    prices = [
        Decimal(text) for text in ("2.5", "2.5", "0.0001", "0", "-1", "99999999.9999")
    ]
    invoice_numbers = [f"I{n}" for n in range(60)]
    return {
        "legacy_countries": generate_rows(range(9), ["UK", "uk", "UK "], duplicates=0),
        "legacy_customers": generate_rows(
            [*range(20), *range(8)], range(11), duplicates=4
        ),
        "legacy_products": generate_rows(
            range(8), _CODES[:4], ["MUG", ""], duplicates=3
        ),
        "legacy_invoices": generate_rows(
            invoice_numbers[:55] + invoice_numbers[:6],
            range(23),
            timestamps,
            duplicates=9,
        ),
        "legacy_invoice_lines": generate_rows(
            range(900),
            invoice_numbers,
            range(10),
            [1, 1, 2, 0, -1, 2**31 - 1],
            prices,
            duplicates=40,
        ),
    }
