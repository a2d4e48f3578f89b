SELECT md5(s.businessentityid::VARCHAR) AS sales_person_id, s.businessentityid AS nk_sales_person,
       (SELECT sales_territory_id FROM dim_sales_territory WHERE nk_territory = s.territoryid) AS sales_territory_id,
       e.nationalidnumber AS national_id_number, e.loginid AS login_id, p.persontype AS person_type,
       p.namestyle AS name_style, p.title, p.firstname AS first_name, p.middlename AS middle_name,
       p.lastname AS last_name, p.suffix, e.jobtitle AS job_title, e.birthdate AS birth_date, p.demographics,
       e.maritalstatus AS marital_status, e.gender, e.salariedflag AS salaried_flag, e.vacationhours AS vacation_hours,
       e.sickleavehours AS sick_leave_hours, e.currentflag AS current_flag, e.organizationnode AS organization_node,
       s.salesquota AS sales_quota, s.bonus, s.commissionpct AS commission_pct, s.salesytd AS sales_ytd,
       s.saleslastyear AS sales_last_year, p.modifieddate AS modified_date,
       TIMESTAMP '2025-01-01' AS created_at, TIMESTAMP '2025-01-01' AS updated_at
FROM salesperson s
LEFT JOIN (employee e LEFT JOIN person p USING (businessentityid)) ON e.businessentityid = s.businessentityid
