"""Generate small edge-case extracts: nulls, duplicates, orphans, ties, boundary dates and text that breaks parsers.

All data is synthetic, including the malformed CSV, JSON and XML.
"""

import json
import random
import uuid
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from salesmart.catalog import (
    TABLES,
    TYPED_TABLES,
    CodeList,
    Field,
    TableSpec,
    Uuid,
    Xml,
)
from salesmart.sources.extracts import (
    ASSIGNMENT_TABLES,
    CART_RECORD_SCHEMA,
    LOOKUP_TABLES,
    VERSIONED_TABLES,
    delivery_schema,
)

TEXTS = [
    *(
        "",
        " ",
        "NA",
        "Null",
        "null",
        r"\N",
        "\\",
        "\\\\N",
        r"\134",
        r"\n",
        "007",
        "#x",
        "\ufeffx",
    ),
    *(
        '"',
        '""',
        '"a',
        'a"',
        'a","b',
        ",",
        "a\nb",
        "a\r\nb",
        "\r",
        " padded ",
        "é😀",
        "😀" * 3,
        "ſ",
        "unknown",
        "none",
    ),
    *("x\0y", "\t", "long " * 70),
]
DOCUMENTS = [
    *(
        "",
        "plain",
        "<a>",
        "<a/><b/>",
        "<a/>tail",
        "<a></A>",
        "<a>&nope;</a>",
        "<a b='1' b='2'/>",
        "<a/><!-- end -->",
    ),
    "<Survey><IncomeBand> LOW </IncomeBand><IncomeBand>high</IncomeBand></Survey>",
    "<Survey><Other><IncomeBand>nested</IncomeBand></Other></Survey>",
    "<Survey><IncomeBand>A &amp; É&#33;</IncomeBand></Survey>",
    "<Survey><IncomeBand><![CDATA[<mid>]]></IncomeBand></Survey>",
    "<Survey><IncomeBand>  </IncomeBand></Survey>",
    '<?xml version="1.0" encoding="ISO-8859-1"?><Survey><IncomeBand>é</IncomeBand></Survey>',
]
TIMESTAMPS = [
    *(
        datetime(2019, 12, 31),
        datetime(2020, 1, 1),
        datetime(2025, 12, 31),
        datetime(2026, 1, 1),
    ),
    *(
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 8, 31, 23, 59, 59, 999999),
        datetime(2024, 9, 1, 0, 0, 0, 100),
    ),
]
AMOUNTS = [
    Decimal(text)
    for text in ("0", "-0.0001", "-12.5", "0.0001", "0.3333", "1", "98765432.1234")
]
DAYS = [date(2021, 12, 30), date(2023, 9, 2), date(2024, 3, 10), date(2024, 6, 30)]
DAYS += [date(2024, 12, 31), date(2025, 1, 2)]
DAYS += [
    date(2024, 8, 28) + timedelta(days=n)
    for n in (0, 2, 3, 3, 4, 4, 5, 7, 8, 10, 11, 40)
]

KEY_COUNTS = {
    "person": 40,
    "employee": 30,
    "product": 16,
    "salesperson": 14,
    "salescustomer": 30,
    "specialofferproduct": 55,
    "salespersonquotahistory": 40,
    "salesterritoryhistory": 50,
    "salesorderheader": 130,
    "salesorderdetail": 400,
    "salesorderheadersalesreason": 200,
}
FIRST_ID = 2**32 - 3
NON_NULL_COLUMNS = {
    "salesorderdetail": "orderqty productid specialofferid unitprice unitpricediscount",
    "salesorderheader": "billtoaddressid customerid duedate freight orderdate revisionnumber shipmethodid "
    "shiptoaddressid status subtotal taxamt",
    "product": "daystomanufacture listprice reorderpoint safetystocklevel sellstartdate standardcost",
    "person": "emailpromotion",
    "employee": "birthdate hiredate sickleavehours vacationhours",
    "salesperson": "bonus commissionpct saleslastyear salesytd",
}


def write_edge_case_extracts(
    output_dir: Path, seed: int = 1, edge_case_rate: float = 0.04
) -> str:
    """Write a full set of extracts in which about ``edge_case_rate`` of the values are edge cases."""
    generator = _DataGenerator(random.Random(seed), edge_case_rate)
    tables = {name: generator.table(TABLES[name]) for name in TYPED_TABLES}
    return write_extracts(
        output_dir,
        currency=generator.responses(),
        shoppingcartitem=generator.cart_records(),
        **tables,
    )


def write_extracts(output_dir: Path, **tables: list[dict]) -> str:
    """Write source table rows as Parquet extracts. Omitted tables are empty and omitted columns are null."""

    def write_extract(extract: str, rows: list[dict], schema: StructType) -> None:
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            output_dir / f"{extract}.parquet",
        )

    def write_union(
        extract: str,
        table_names: tuple[str, ...],
        skip_fields: int,
        extra_fields: StructType,
    ) -> None:
        fields = {
            field.name: field
            for name in table_names
            for field in TABLES[name].schema.fields[skip_fields:]
        }
        rows = [
            {"source_table": name, "lookup_id": row.get(TABLES[name].key[0]), **row}
            for name in table_names
            for row in tables.get(name, [])
        ]
        write_extract(
            extract,
            rows,
            StructType([*extra_fields, *fields.values()]).add(
                "source_table", StringType()
            ),
        )

    output_dir.mkdir(parents=True, exist_ok=True)
    write_union(
        "lookups",
        (*LOOKUP_TABLES, "currency"),
        1,
        StructType().add("lookup_id", LongType()).add("payload", StringType()),
    )
    write_union("assignments", ASSIGNMENT_TABLES, 0, StructType())
    write_extract(
        "shoppingcartitem_csv", tables.get("shoppingcartitem", []), CART_RECORD_SCHEMA
    )
    for name in set(TYPED_TABLES) - {*LOOKUP_TABLES, *ASSIGNMENT_TABLES}:
        write_extract(
            name,
            tables.get(name, []),
            (
                delivery_schema(TABLES[name])
                if name in VERSIONED_TABLES
                else TABLES[name].schema
            ),
        )
    return str(output_dir)


class _DataGenerator:
    def __init__(self, rng: random.Random, edge_case_rate: float):
        self.chance = rng
        self.pick = rng.choice
        self.odd_share = edge_case_rate

    def odd(self, weight: float = 1) -> bool:
        return self.chance.random() < self.odd_share * weight

    def table(self, spec: TableSpec) -> list[dict]:
        rows = []
        for index in range(KEY_COUNTS.get(spec.name, 3)):
            key = self.key(spec, index)
            if spec.name not in VERSIONED_TABLES:
                rows.append(
                    self.row(spec, self.pick(DAYS) if self.odd(3) else DAYS[0]) | key
                )
                continue
            for data_date in sorted(
                set(self.chance.choices(DAYS, k=self.pick([1, 1, 2, 4])))
            ):
                prior_versions = [
                    row for row in rows[-4:] if key.items() <= row.items()
                ]
                row = (
                    self.row(spec, self.pick(DAYS) if self.odd(3) else data_date) | key
                )
                if prior_versions and self.chance.random() < 0.4:
                    row = self.pick(prior_versions) | self.pick(
                        [{}, {"modifieddate": row["modifieddate"]}]
                    )
                rows += [row | {"data_date": data_date}] * (2 if self.odd(3) else 1)
        self.chance.shuffle(rows)
        return rows

    def key(self, spec: TableSpec, index: int) -> dict:
        if spec.name == "salesorderdetail":
            return {
                "salesorderid": self.parent_id("salesorderheader"),
                "salesorderdetailid": index - 5,
            }
        if spec.name == "salesorderheadersalesreason":
            return {
                "salesorderid": FIRST_ID + index % 135,
                "salesreasonid": FIRST_ID + index % 4,
            }
        if spec.name == "specialofferproduct" and index < 46:
            return {
                "specialofferid": FIRST_ID + index % 3,
                "productid": FIRST_ID + index // 3,
            }
        return {} if spec.name in ASSIGNMENT_TABLES else {spec.key[0]: FIRST_ID + index}

    def parent_id(self, parent_table: str) -> int:
        return (
            -7
            if self.odd()
            else FIRST_ID + self.chance.randrange(KEY_COUNTS.get(parent_table, 3))
        )

    def row(self, spec: TableSpec, modified_date: date) -> dict:
        start = datetime.combine(self.pick(DAYS), time())
        required_columns = NON_NULL_COLUMNS.get(spec.name, "").split() + (
            [] if spec.name in LOOKUP_TABLES else ["rowguid"]
        )
        row = {
            field.name: self.value(spec, field, start)
            for field in spec.fields
            if field.name in required_columns
            or not self.odd(2 if field.optional else 0.3)
        }
        for fk_column in ("personid", "storeid", "creditcardid"):
            if self.chance.random() < 0.6:
                row.pop(fk_column, None)
        return row | {
            "modifieddate": datetime.combine(
                modified_date, self.pick([time(), time(2, 30), time.max])
            )
        }

    def value(self, spec: TableSpec, field: Field, start: datetime) -> object:
        parent_tables = {
            column: key.parent for key in spec.foreign_keys for column in key.columns
        }
        parent_tables |= {"productid": "product", "specialofferid": "specialoffer"}
        code_lists = [
            check.codes
            for check in spec.checks
            if isinstance(check, CodeList) and check.column == field.name
        ]
        if field.name in parent_tables:
            return self.parent_id(parent_tables[field.name])
        if code_lists:
            code = self.pick(code_lists[0])
            return self.pick(
                [f" {code}", f"{code}\t", "ſ", ""]
                if self.odd(0.5)
                else [code, f"{code.lower()} "]
            )
        if field.name == "organizationnode":
            path = "/" + "".join(
                self.pick(["1/", "10/", "01/"])
                for _ in range(self.pick([0, 1, 2, 3, 40]))
            )
            return (
                self.pick(["", "/1", "//", "/a/", "/1/\n", "/١/"])
                if self.odd(3)
                else path
            )
        if field.format is Uuid:
            return str(uuid.UUID(int=self.chance.getrandbits(128))) + (
                self.pick("\nx ") if self.odd() else ""
            )
        if field.format is Xml:
            return self.pick(DOCUMENTS)
        return self.plain_value(field, start)

    def plain_value(self, field: Field, start: datetime) -> object:
        if isinstance(field.data_type, StringType):
            return self.pick(TEXTS)
        if isinstance(field.data_type, TimestampNTZType):
            is_end = field.name.endswith(("enddate", "duedate", "shipdate"))
            return (
                self.pick(TIMESTAMPS)
                if self.odd()
                else start + timedelta(days=self.pick([0, 1, 3, 45]) * is_end)
            )
        if isinstance(field.data_type, DecimalType):
            typical_values = [Decimal("0.1235"), Decimal("2.3451"), Decimal("50")]
            return round(
                self.pick(AMOUNTS if self.odd() else typical_values),
                field.data_type.scale,
            )
        if field.name in ("birthdate", "hiredate"):
            boundary_date = self.pick(
                [date(1930, 1, 1), date(1996, 7, 1), date(2007, 1, 1), date(2025, 1, 2)]
            )
            return (
                boundary_date + timedelta(days=self.pick([-1, 0, 1]))
                if self.odd(4)
                else date(2000, 2, 29)
            )
        if isinstance(field.data_type, LongType):
            return FIRST_ID + self.chance.randrange(200)
        typical_values = [1, 2, 4, 5, 6] if field.name == "status" else [1, 2]
        return self.pick(
            [-41, -1, 0, 9, 241, 32767] if self.odd(0.5) else typical_values
        )

    def responses(self) -> list[dict]:
        def make_currency_record() -> dict:
            fields = {
                "currencycode": self.pick(
                    ["AAA", "aaa", "BBB", "AA ", "", "LONG", 840, None, "😀😀😀", "NA"]
                ),
                "name": self.pick([*TEXTS, 7, None]),
                "modifieddate": self.pick(
                    [
                        "2024-03-10 02:30:00",
                        "2023-02-29 00:00:00",
                        "2024-01-01",
                        "",
                        None,
                    ]
                ),
                "symbol": {"nested": [1]},
            }
            return {
                name: value
                for name, value in fields.items()
                if self.chance.random() < 0.9
            }

        valid_json = '{"currencycode": "ZZZ", "name": "never staged"}'
        payloads = [
            json.dumps([make_currency_record() for _ in range(20)]) for _ in range(3)
        ]
        payloads += [
            None,
            "",
            "[]",
            "null",
            valid_json,
            f"[{valid_json}] tail",
            f"[{valid_json}, 1]",
            f"[{valid_json}, null]",
            f"[{valid_json}",
        ]
        self.chance.shuffle(payloads)
        return [
            {
                "lookup_id": index,
                "modifieddate": self.pick(TIMESTAMPS),
                "payload": payload,
            }
            for index, payload in enumerate(payloads)
        ]

    def cart_records(self) -> list[dict]:
        typical_values = {
            "shoppingcartitemid": [*map(str, range(60)), "3.0", "007", '"4"', "-0"],
            "shoppingcartid": [
                "NA",
                "007",
                " a ",
                '"a,b"',
                '"a""b"',
                '""""',
                '"a\nb"',
                r"\N",
                "😀" * 50,
            ],
            "quantity": ["1", "2.0", "2147483647"],
            "productid": [str(FIRST_ID), "-7"],
            "datecreated": ["2024-03-10 02:30:00", "2024-02-29 23:59:59.999999"],
            "modifieddate": ["2024-09-01 00:00:00.5"],
            "Quantity": ["", "ignored"],
        }
        edge_cases = [
            "",
            '""',
            '"open',
            'a"b',
            '"a"b',
            "a\nb",
            "1,2",
            "1.5",
            "1.00",
            "+1",
            " 1",
            "0",
            "١",
            "2147483648",
        ]
        edge_cases += [
            "9" * 20,
            "x" * 51,
            "2023-02-29 00:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01 00:00:00.1234567",
        ]
        records = []
        for data_date in sorted(set(DAYS)):
            header = self.chance.sample(list(typical_values), self.pick([6, 6, 7]))
            edge_case_weight = self.pick([0, 0, 3])
            for _ in range(40 if edge_case_weight else 6):
                text = ",".join(
                    self.pick(
                        edge_cases
                        if self.odd(edge_case_weight)
                        else typical_values[name]
                    )
                    for name in header
                )
                records.append(
                    {
                        "data_date": data_date,
                        "header_line": ",".join(header),
                        "record_text": text,
                    }
                )
        self.chance.shuffle(records)
        return [record | {"record_id": index} for index, record in enumerate(records)]
