SELECT coalesce(tocurrencycode, 'none') AS currency_code, date_trunc('month', orderdate)::DATE AS month_start,
       count(*) AS order_count, sum(totaldue) AS base_total, sum(totaldue * averagerate) AS converted_total
FROM current_headers
LEFT JOIN lookups ON source_table = 'currencyrate' AND lookup_id = currencyrateid
GROUP BY 1, 2
