SELECT md5(lookup_id::VARCHAR) AS currency_rate_id, lookup_id AS nk_currency_rate,
       currencyratedate AS currency_rate_date, fromcurrencycode AS from_currency_code,
       tocurrencycode AS to_currency_code, modifieddate AS modified_date,
       TIMESTAMP '2025-01-01' AS created_at, TIMESTAMP '2025-01-01' AS updated_at
FROM lookups
WHERE source_table = 'currencyrate'
