-- One row per source row and broken rule, leaving out keys, foreign keys and the employee dates.
WITH required_columns(table_name, names) AS (VALUES
    ('person', 'businessentityid persontype namestyle firstname lastname emailpromotion rowguid'),
    ('employee', 'businessentityid nationalidnumber loginid jobtitle birthdate maritalstatus gender hiredate'),
    ('employee', 'salariedflag vacationhours sickleavehours currentflag rowguid'),
    ('product', 'productid name productnumber makeflag finishedgoodsflag safetystocklevel reorderpoint'),
    ('product', 'standardcost listprice daystomanufacture sellstartdate rowguid'),
    ('shipmethod', 'name shipbase shiprate rowguid'),
    ('currencyrate', 'currencyratedate fromcurrencycode tocurrencycode averagerate endofdayrate'),
    ('salesreason', 'name reasontype'),
    ('salesterritory', 'name countryregioncode territorygroup salesytd saleslastyear costytd costlastyear rowguid'),
    ('specialoffer', 'description discountpct type category startdate enddate minqty rowguid'),
    ('salesperson', 'businessentityid bonus commissionpct salesytd saleslastyear rowguid'),
    ('salesstore', 'businessentityid name rowguid'),
    ('salescustomer', 'customerid rowguid'),
    ('specialofferproduct', 'specialofferid productid'),
    ('salespersonquotahistory', 'businessentityid quotadate salesquota'),
    ('salesterritoryhistory', 'businessentityid territoryid startdate'),
    ('salesorderheader', 'revisionnumber orderdate duedate status onlineorderflag customerid billtoaddressid'),
    ('salesorderheader', 'shiptoaddressid shipmethodid subtotal taxamt freight rowguid'),
    ('salesorderdetail', 'orderqty productid specialofferid unitprice unitpricediscount rowguid')
), rule_groups(kind, table_name, names, terms) AS (
    SELECT 'required', table_name, names, [] FROM required_columns
    UNION ALL VALUES
    ('between', 'person', 'emailpromotion', ['0', '2']),
    ('between', 'employee', 'vacationhours', ['-40', '240']),
    ('between', 'employee', 'sickleavehours', ['0', '120']),
    ('between', 'salesorderheader', 'status', ['0', '8']),
    ('positive', 'product', 'safetystocklevel reorderpoint weight', []),
    ('positive', 'shipmethod', 'shipbase shiprate', []),
    ('positive', 'salesperson', 'salesquota', []),
    ('positive', 'salespersonquotahistory', 'salesquota', []),
    ('positive', 'salesorderdetail', 'orderqty', []),
    ('not_negative', 'product', 'standardcost listprice daystomanufacture', []),
    ('not_negative', 'salesterritory', 'salesytd saleslastyear costytd costlastyear', []),
    ('not_negative', 'specialoffer', 'discountpct minqty maxqty', []),
    ('not_negative', 'salesperson', 'bonus commissionpct salesytd saleslastyear', []),
    ('not_negative', 'salesorderheader', 'subtotal taxamt freight', []),
    ('not_negative', 'salesorderdetail', 'unitprice unitpricediscount', []),
    ('code', 'person', 'persontype', ['SC', 'VC', 'IN', 'EM', 'SP', 'GC']),
    ('code', 'employee', 'maritalstatus', ['M', 'S']),
    ('code', 'employee', 'gender', ['M', 'F']),
    ('code', 'product', 'productline', ['S', 'T', 'M', 'R']),
    ('code', 'product', 'class', ['L', 'M', 'H']),
    ('code', 'product', 'style', ['W', 'M', 'U']),
    ('not_before', 'product', 'sellenddate', ['sellstartdate']),
    ('not_before', 'specialoffer', 'enddate', ['startdate']),
    ('not_before', 'salesterritoryhistory', 'enddate', ['startdate']),
    ('not_before', 'salesorderheader', 'duedate shipdate', ['orderdate'])
), checked AS (
    SELECT *, cells ->> column_name AS value, if(kind = 'not_before', cells ->> terms[1], NULL) AS start_value
    FROM source_rows
    JOIN (SELECT *, unnest(string_split(names, ' ')) AS column_name FROM rule_groups) USING (table_name)
)
SELECT table_name, row_key, data_date, is_current, kind, column_name, value, start_value
FROM checked
WHERE CASE kind
    WHEN 'required' THEN value IS NULL
    WHEN 'between' THEN try_cast(value AS DOUBLE) NOT BETWEEN try_cast(terms[1] AS INT) AND try_cast(terms[2] AS INT)
    WHEN 'positive' THEN try_cast(value AS DOUBLE) <= 0
    WHEN 'not_negative' THEN try_cast(value AS DOUBLE) < 0
    WHEN 'code' THEN NOT list_contains(terms, upper(regexp_extract(value, '^([A-Za-z]+) *$', 1)))
    WHEN 'not_before' THEN try_cast(value AS TIMESTAMP) < try_cast(start_value AS TIMESTAMP)
END
