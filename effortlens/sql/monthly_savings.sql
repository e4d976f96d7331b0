SELECT strftime(CAST(time_kpi AS DATE), '%Y-%m') AS yearmonth, CAST(sum(kpi_value) AS BIGINT) AS saved_s,
       count(DISTINCT iid) AS n_projects, count(*) AS n_reports
FROM kpi WHERE kpi_name = 'timesaved' AND time_kpi IS NOT NULL GROUP BY ALL
