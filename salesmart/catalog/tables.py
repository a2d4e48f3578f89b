"""Specs for the 19 source tables. To ingest another table, declare it here after its parent tables."""

from datetime import date

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
)

from salesmart.catalog.rules import CodeList, DateOrder, DateWindow, Range, Uuid, Xml
from salesmart.catalog.spec import LOAD_TIME, Field, ForeignKey, TableSpec

ID = LongType()
INT = IntegerType()
SHORT = ShortType()
MONEY = DecimalType(19, 4)
TEXT = StringType()
DAY = DateType()
TIME = TimestampNTZType()

ROWGUID = Field("rowguid", TEXT, format=Uuid)
MODIFIED = Field("modifieddate", TIME, default=LOAD_TIME)


def _positive_rules(*columns: str) -> tuple[Range, ...]:
    return tuple(Range(column, 0, strict=True) for column in columns)


def _non_negative_rules(*columns: str) -> tuple[Range, ...]:
    return tuple(Range(column, 0) for column in columns)


PEOPLE = TableSpec(
    "person",
    key=("businessentityid",),
    fields=(
        Field("businessentityid", ID),
        Field("persontype", TEXT, length=2),
        Field("namestyle", TEXT),
        Field("title", TEXT, optional=True, length=8),
        Field("firstname", TEXT),
        Field("middlename", TEXT, optional=True),
        Field("lastname", TEXT),
        Field("suffix", TEXT, optional=True, length=10),
        Field("emailpromotion", INT, default=0),
        Field("additionalcontactinfo", TEXT, optional=True, format=Xml),
        Field("demographics", TEXT, optional=True, format=Xml),
        ROWGUID,
        MODIFIED,
    ),
    checks=(
        Range("emailpromotion", 0, 2),
        CodeList("persontype", ("SC", "VC", "IN", "EM", "SP", "GC")),
    ),
)

EMPLOYEES = TableSpec(
    "employee",
    key=("businessentityid",),
    fields=(
        Field("businessentityid", ID),
        Field("nationalidnumber", TEXT, length=15),
        Field("loginid", TEXT, length=256),
        Field("jobtitle", TEXT, length=50),
        Field("birthdate", DAY),
        Field("maritalstatus", TEXT, length=1),
        Field("gender", TEXT, length=1),
        Field("hiredate", DAY),
        Field("salariedflag", TEXT),
        Field("vacationhours", SHORT, default=0),
        Field("sickleavehours", SHORT, default=0),
        Field("currentflag", TEXT),
        Field("organizationnode", TEXT, optional=True, default="/"),
        ROWGUID,
        MODIFIED,
    ),
    checks=(
        Range("vacationhours", -40, 240),
        Range("sickleavehours", 0, 120),
        CodeList("maritalstatus", ("M", "S")),
        CodeList("gender", ("M", "F")),
        DateWindow("birthdate", earliest=date(1930, 1, 1), years=-18),
        DateWindow("hiredate", earliest=date(1996, 7, 1), days=1),
    ),
    foreign_keys=(ForeignKey(("businessentityid",), "person"),),
)

PRODUCTS = TableSpec(
    "product",
    key=("productid",),
    fields=(
        Field("productid", ID),
        Field("name", TEXT),
        Field("productnumber", TEXT, length=25),
        Field("makeflag", TEXT),
        Field("finishedgoodsflag", TEXT),
        Field("color", TEXT, optional=True, length=15),
        Field("safetystocklevel", SHORT),
        Field("reorderpoint", SHORT),
        Field("standardcost", MONEY),
        Field("listprice", MONEY),
        Field("size", TEXT, optional=True, length=5),
        Field("sizeunitmeasurecode", TEXT, optional=True, length=3),
        Field("weightunitmeasurecode", TEXT, optional=True, length=3),
        Field("weight", DecimalType(8, 2), optional=True),
        Field("daystomanufacture", INT),
        Field("productline", TEXT, optional=True, length=2),
        Field("class", TEXT, optional=True, length=2),
        Field("style", TEXT, optional=True, length=2),
        Field("productsubcategoryid", ID, optional=True),
        Field("productmodelid", ID, optional=True),
        Field("sellstartdate", TIME),
        Field("sellenddate", TIME, optional=True),
        Field("discontinueddate", TIME, optional=True),
        ROWGUID,
        MODIFIED,
    ),
    checks=(
        *_non_negative_rules("standardcost", "listprice", "daystomanufacture"),
        *_positive_rules("safetystocklevel", "reorderpoint", "weight"),
        CodeList("productline", ("S", "T", "M", "R")),
        CodeList("class", ("L", "M", "H")),
        CodeList("style", ("W", "M", "U")),
        DateOrder("sellenddate", start="sellstartdate"),
    ),
)

SHIP_METHODS = TableSpec(
    "shipmethod",
    key=("shipmethodid",),
    fields=(
        Field("shipmethodid", ID),
        Field("name", TEXT),
        Field("shipbase", MONEY, default=0),
        Field("shiprate", MONEY, default=0),
        ROWGUID,
        MODIFIED,
    ),
    checks=_positive_rules("shipbase", "shiprate"),
)

CURRENCY_RATES = TableSpec(
    "currencyrate",
    key=("currencyrateid",),
    fields=(
        Field("currencyrateid", ID),
        Field("currencyratedate", TIME),
        Field("fromcurrencycode", TEXT, length=3),
        Field("tocurrencycode", TEXT, length=3),
        Field("averagerate", MONEY),
        Field("endofdayrate", MONEY),
        MODIFIED,
    ),
)

SALES_REASONS = TableSpec(
    "salesreason",
    key=("salesreasonid",),
    fields=(
        Field("salesreasonid", ID),
        Field("name", TEXT),
        Field("reasontype", TEXT),
        MODIFIED,
    ),
)

TERRITORIES = TableSpec(
    "salesterritory",
    key=("territoryid",),
    fields=(
        Field("territoryid", ID),
        Field("name", TEXT),
        Field("countryregioncode", TEXT, length=3),
        Field("territorygroup", TEXT, length=50),
        Field("salesytd", MONEY, default=0),
        Field("saleslastyear", MONEY, default=0),
        Field("costytd", MONEY, default=0),
        Field("costlastyear", MONEY, default=0),
        ROWGUID,
        MODIFIED,
    ),
    checks=_non_negative_rules("salesytd", "saleslastyear", "costytd", "costlastyear"),
)

OFFERS = TableSpec(
    "specialoffer",
    key=("specialofferid",),
    fields=(
        Field("specialofferid", ID),
        Field("description", TEXT, length=255),
        Field("discountpct", MONEY, default=0),
        Field("type", TEXT, length=50),
        Field("category", TEXT, length=50),
        Field("startdate", TIME),
        Field("enddate", TIME),
        Field("minqty", INT, default=0),
        Field("maxqty", INT, optional=True),
        ROWGUID,
        MODIFIED,
    ),
    checks=(
        *_non_negative_rules("discountpct", "minqty", "maxqty"),
        DateOrder("enddate", start="startdate"),
    ),
)

SALESPEOPLE = TableSpec(
    "salesperson",
    key=("businessentityid",),
    fields=(
        Field("businessentityid", ID),
        Field("territoryid", ID, optional=True),
        Field("salesquota", MONEY, optional=True),
        Field("bonus", MONEY, default=0),
        Field("commissionpct", MONEY, default=0),
        Field("salesytd", MONEY, default=0),
        Field("saleslastyear", MONEY, default=0),
        ROWGUID,
        MODIFIED,
    ),
    checks=(
        *_positive_rules("salesquota"),
        *_non_negative_rules("bonus", "commissionpct", "salesytd", "saleslastyear"),
    ),
    foreign_keys=(
        ForeignKey(("businessentityid",), "employee"),
        ForeignKey(("territoryid",), "salesterritory"),
    ),
)

STORES = TableSpec(
    "salesstore",
    key=("businessentityid",),
    fields=(
        Field("businessentityid", ID),
        Field("name", TEXT),
        Field("salespersonid", ID, optional=True),
        Field("demographics", TEXT, optional=True, format=Xml),
        ROWGUID,
        MODIFIED,
    ),
    foreign_keys=(ForeignKey(("salespersonid",), "salesperson"),),
)

CUSTOMERS = TableSpec(
    "salescustomer",
    key=("customerid",),
    fields=(
        Field("customerid", ID),
        Field("personid", ID, optional=True),
        Field("storeid", ID, optional=True),
        Field("territoryid", ID, optional=True),
        ROWGUID,
        MODIFIED,
    ),
    foreign_keys=(
        ForeignKey(("personid",), "person"),
        ForeignKey(("storeid",), "salesstore"),
        ForeignKey(("territoryid",), "salesterritory"),
    ),
)

OFFER_PRODUCTS = TableSpec(
    "specialofferproduct",
    key=("specialofferid", "productid"),
    fields=(Field("specialofferid", ID), Field("productid", ID), ROWGUID, MODIFIED),
    foreign_keys=(
        ForeignKey(("specialofferid",), "specialoffer"),
        ForeignKey(("productid",), "product"),
    ),
)

QUOTAS = TableSpec(
    "salespersonquotahistory",
    key=("businessentityid", "quotadate"),
    fields=(
        Field("businessentityid", ID),
        Field("quotadate", TIME),
        Field("salesquota", MONEY),
        ROWGUID,
        MODIFIED,
    ),
    checks=_positive_rules("salesquota"),
    foreign_keys=(ForeignKey(("businessentityid",), "salesperson"),),
)

TERRITORY_HISTORY = TableSpec(
    "salesterritoryhistory",
    key=("businessentityid", "territoryid", "startdate"),
    fields=(
        Field("businessentityid", ID),
        Field("territoryid", ID),
        Field("startdate", TIME),
        Field("enddate", TIME, optional=True),
        ROWGUID,
        MODIFIED,
    ),
    checks=(DateOrder("enddate", start="startdate"),),
    foreign_keys=(
        ForeignKey(("businessentityid",), "salesperson"),
        ForeignKey(("territoryid",), "salesterritory"),
    ),
)

CART = TableSpec(
    "shoppingcartitem",
    key=("shoppingcartitemid",),
    fields=(
        Field("shoppingcartitemid", ID),
        Field("shoppingcartid", TEXT, length=50),
        Field("quantity", INT, default=1),
        Field("productid", ID),
        Field("datecreated", TIME, default=LOAD_TIME),
        MODIFIED,
    ),
    checks=(Range("quantity", 1),),
    foreign_keys=(ForeignKey(("productid",), "product"),),
)

HEADERS = TableSpec(
    "salesorderheader",
    key=("salesorderid",),
    fields=(
        Field("salesorderid", ID),
        Field("revisionnumber", SHORT, default=0),
        Field("orderdate", TIME, default=LOAD_TIME),
        Field("duedate", TIME),
        Field("shipdate", TIME, optional=True),
        Field("status", SHORT, default=1),
        Field("onlineorderflag", TEXT),
        Field("purchaseordernumber", TEXT, optional=True),
        Field("accountnumber", TEXT, optional=True),
        Field("customerid", ID),
        Field("salespersonid", ID, optional=True),
        Field("territoryid", ID, optional=True),
        Field("billtoaddressid", ID),
        Field("shiptoaddressid", ID),
        Field("shipmethodid", ID),
        Field("creditcardid", ID, optional=True),
        Field("creditcardapprovalcode", TEXT, optional=True, length=15),
        Field("currencyrateid", ID, optional=True),
        Field("subtotal", MONEY, default=0),
        Field("taxamt", MONEY, default=0),
        Field("freight", MONEY, default=0),
        Field("totaldue", MONEY, optional=True),
        Field("comment", TEXT, optional=True, length=128),
        ROWGUID,
        MODIFIED,
    ),
    checks=(
        Range("status", 0, 8),
        *_non_negative_rules("subtotal", "taxamt", "freight"),
        DateOrder("duedate", start="orderdate"),
        DateOrder("shipdate", start="orderdate"),
    ),
    foreign_keys=(
        ForeignKey(("customerid",), "salescustomer"),
        ForeignKey(("salespersonid",), "salesperson"),
        ForeignKey(("territoryid",), "salesterritory"),
        ForeignKey(("shipmethodid",), "shipmethod"),
        ForeignKey(("currencyrateid",), "currencyrate"),
    ),
)

LINES = TableSpec(
    "salesorderdetail",
    key=("salesorderid", "salesorderdetailid"),
    fields=(
        Field("salesorderid", ID),
        Field("salesorderdetailid", ID),
        Field("carriertrackingnumber", TEXT, optional=True, length=25),
        Field("orderqty", SHORT),
        Field("productid", ID),
        Field("specialofferid", ID),
        Field("unitprice", MONEY),
        Field("unitpricediscount", MONEY, default=0),
        ROWGUID,
        MODIFIED,
    ),
    checks=(
        *_positive_rules("orderqty"),
        *_non_negative_rules("unitprice", "unitpricediscount"),
    ),
    foreign_keys=(
        ForeignKey(("salesorderid",), "salesorderheader", cascade=True),
        ForeignKey(("specialofferid", "productid"), "specialofferproduct"),
    ),
)

ORDER_REASONS = TableSpec(
    "salesorderheadersalesreason",
    key=("salesorderid", "salesreasonid"),
    fields=(Field("salesorderid", ID), Field("salesreasonid", ID), MODIFIED),
    foreign_keys=(
        ForeignKey(("salesorderid",), "salesorderheader", cascade=True),
        ForeignKey(("salesreasonid",), "salesreason"),
    ),
)

CURRENCY = TableSpec(
    "currency",
    key=("currencycode",),
    fields=(Field("currencycode", TEXT, length=3), Field("name", TEXT), MODIFIED),
)

# Listed in load order: parent tables come before the tables that reference them.
TABLES = {
    spec.name: spec
    for spec in (
        PEOPLE,
        EMPLOYEES,
        PRODUCTS,
        SHIP_METHODS,
        CURRENCY_RATES,
        SALES_REASONS,
        TERRITORIES,
        OFFERS,
        SALESPEOPLE,
        STORES,
        CUSTOMERS,
        OFFER_PRODUCTS,
        QUOTAS,
        TERRITORY_HISTORY,
        CART,
        HEADERS,
        LINES,
        ORDER_REASONS,
        CURRENCY,
    )
}

# Tables whose source data is already typed. Carts arrive as raw CSV and currencies as JSON.
TYPED_TABLES = tuple(name for name in TABLES if name not in (CART.name, CURRENCY.name))
