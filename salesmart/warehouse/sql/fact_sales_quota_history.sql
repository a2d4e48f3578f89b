SELECT md5(rowguid) AS sales_quota_history_id, rowguid AS nk_sales_quota_history,
       (SELECT sales_person_id FROM dim_sales_person WHERE nk_sales_person = businessentityid) AS sales_person_id,
       if(quotadate IN (FROM calendar_days), strftime(quotadate, '%Y%m%d')::INT, NULL) AS quota_date,
       salesquota AS sales_quota, modifieddate AS modified_date,
       TIMESTAMP '2025-01-01' AS created_at, TIMESTAMP '2025-01-01' AS updated_at
FROM assignments
WHERE source_table = 'salespersonquotahistory'
