SELECT unnest(names) AS table_name, generate_subscripts(names, 1) AS place
FROM (SELECT [
    'person', 'employee', 'product', 'shipmethod', 'currencyrate', 'salesreason', 'salesterritory', 'specialoffer',
    'salesperson', 'salesstore', 'salescustomer', 'specialofferproduct', 'salespersonquotahistory',
    'salesterritoryhistory', 'salesorderheader', 'salesorderdetail', 'salesorderheadersalesreason'
] AS names)
