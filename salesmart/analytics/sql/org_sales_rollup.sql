WITH staff AS (
    SELECT businessentityid, organizationnode AS node, count(salesorderid) AS own_orders,
           coalesce(sum(totaldue), 0) AS own_sales
    FROM employee
    LEFT JOIN current_headers ON salespersonid = businessentityid
    WHERE regexp_full_match(organizationnode, '/([0-9]+/)*')
    GROUP BY 1, 2
)
SELECT boss.businessentityid, (len(string_split(boss.node, '/')) - 2)::INT AS node_depth, count(*) AS team_size,
       sum(member.own_orders)::BIGINT AS team_orders, sum(member.own_sales) AS team_sales, boss.own_sales
FROM staff boss
JOIN staff member ON starts_with(member.node, boss.node)
GROUP BY boss.businessentityid, boss.node, boss.own_sales
