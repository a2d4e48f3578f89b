SELECT businessentityid, 'birthdate' AS column_name, birthdate AS bad_value,
       if(birthdate < DATE '1930-01-01', 'too_early', 'too_late') AS problem
FROM employee
WHERE birthdate NOT BETWEEN DATE '1930-01-01' AND DATE '2007-01-01'
UNION ALL
SELECT businessentityid, 'hiredate', hiredate, if(hiredate < DATE '1996-07-01', 'too_early', 'too_late')
FROM employee
WHERE hiredate NOT BETWEEN DATE '1996-07-01' AND DATE '2025-01-02'
