SELECT
    coalesce(id_plan::VARCHAR, 'ALL') AS plan_label,
    coalesce(type, 'ALL') AS type_label,
    count(*) AS report_rows,
    count(*) FILTER (NOT turn_on) AS disabled_plan_rows,
    count(DISTINCT id) AS subscribers,
    count(DISTINCT uid) AS clients,
    sum(traffic) AS traffic
FROM compromise_report
GROUP BY CUBE (id_plan, type)
HAVING count(*) > 0
