"""A minimal synthetic sales dataset that passes every validation rule. Tests extend it with valid or invalid rows."""

import itertools
from datetime import date, datetime, time
from decimal import Decimal

from salesmart.catalog import TABLES, TYPED_TABLES, CodeList
from salesmart.sources.extracts import ExtractSource
from tests.awkward import write_extracts

OPENING_DAY = date(2024, 1, 1)

_SAMPLE_VALUES = {
    "string": "x",
    "date": date(2000, 1, 1),
    "timestamp_ntz": datetime(2024, 1, 1),
    "decimal": Decimal(1),
}
_ORDER_TABLES = ("salesorderheader", "salesorderdetail", "salesorderheadersalesreason")


class Shop:
    """Test data builder that seeds every table except the order tables with a single row with ID 1."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.numbers = itertools.count()
        self.tables = {name: [] for name in TYPED_TABLES}
        for name in TYPED_TABLES:
            if name not in _ORDER_TABLES:
                self.add(name)

    def add(self, table, day=OPENING_DAY, **overrides):
        """Add a row that was modified and delivered on ``day``."""
        spec = TABLES[table]
        row = {
            field.name: _SAMPLE_VALUES.get(field.data_type.typeName(), 1)
            for field in spec.fields
            if not field.format
        }
        row |= {
            check.column: check.codes[0]
            for check in spec.checks
            if isinstance(check, CodeList)
        }
        row |= {
            "rowguid": f"00000000-0000-0000-0000-{next(self.numbers):012}",
            "unitpricediscount": 0,
        }
        self.tables[table].append(
            row
            | {"modifieddate": datetime.combine(day, time(9)), "data_date": day}
            | overrides
        )

    def product(self, productid, day=OPENING_DAY, **overrides):
        self.add("product", day, productid=productid, **overrides)
        if not any(
            row["productid"] == productid for row in self.tables["specialofferproduct"]
        ):
            self.add("specialofferproduct", day, productid=productid)

    def order(
        self,
        salesorderid,
        day=OPENING_DAY,
        products=(1,),
        orderqty=1,
        **header_overrides,
    ):
        """Add an order header and one order line for each of ``products``."""
        self.add("salesorderheader", day, salesorderid=salesorderid, **header_overrides)
        for line_number, productid in enumerate(products):
            line = {
                "salesorderid": salesorderid,
                "salesorderdetailid": line_number,
                "productid": productid,
            }
            self.add("salesorderdetail", day, orderqty=orderqty, **line)

    def extracts(self):
        feed = [
            {
                "lookup_id": 1,
                "modifieddate": datetime(2024, 1, 1),
                "payload": '[{"currencycode":"x","name":"X"}]',
            }
        ]
        folder = self.folder / f"extracts-{next(self.numbers)}"
        return ExtractSource(
            self.spark, write_extracts(folder, currency=feed, **self.tables)
        )
