SELECT iid,
       CAST(sum(kpi_value) FILTER (WHERE kpi_name = 'timesaved') AS BIGINT) AS timesaved,
       CAST(sum(kpi_value) FILTER (WHERE kpi_name = 'projects') AS BIGINT) AS projects,
       CAST(sum(kpi_value) FILTER (WHERE kpi_name = 'publications') AS BIGINT) AS publications,
       CAST(sum(kpi_value) FILTER (WHERE kpi_name = 'software') AS BIGINT) AS software,
       CAST(sum(kpi_value) FILTER (WHERE kpi_name = 'datasets') AS BIGINT) AS datasets,
       CAST(sum(kpi_value) FILTER (WHERE kpi_name = 'outputs') AS BIGINT) AS outputs,
       CAST(sum(kpi_value) FILTER (WHERE kpi_name = 'timesaved') AS BIGINT) AS timesaved_s
FROM kpi GROUP BY iid
