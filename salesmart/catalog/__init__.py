"""The catalog of source tables: their columns, keys, defaults and staging validation rules."""

from salesmart.catalog.rules import (
    CodeList,
    DateOrder,
    DateWindow,
    MaxLength,
    Range,
    Required,
    RowRule,
    Uuid,
    Xml,
)
from salesmart.catalog.spec import LOAD_TIME, Field, ForeignKey, TableSpec
from salesmart.catalog.tables import (
    CART,
    CURRENCY,
    HEADERS,
    LINES,
    PRODUCTS,
    TABLES,
    TYPED_TABLES,
)

__all__ = [
    "CART",
    "CURRENCY",
    "HEADERS",
    "LINES",
    "LOAD_TIME",
    "PRODUCTS",
    "TABLES",
    "TYPED_TABLES",
    "CodeList",
    "DateOrder",
    "DateWindow",
    "Field",
    "ForeignKey",
    "MaxLength",
    "Range",
    "Required",
    "RowRule",
    "TableSpec",
    "Uuid",
    "Xml",
]
