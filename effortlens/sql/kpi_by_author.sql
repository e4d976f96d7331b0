SELECT n.author.name AS author, CAST(year(k.time_kpi) AS INTEGER) AS year, count(*) AS n_reports,
       CAST(sum(k.kpi_value) FILTER (WHERE k.kpi_name = 'timesaved') AS BIGINT) AS timesaved,
       CAST(sum(k.kpi_value) FILTER (WHERE k.kpi_name = 'projects') AS BIGINT) AS projects,
       CAST(sum(k.kpi_value) FILTER (WHERE k.kpi_name = 'publications') AS BIGINT) AS publications,
       CAST(sum(k.kpi_value) FILTER (WHERE k.kpi_name = 'software') AS BIGINT) AS software,
       CAST(sum(k.kpi_value) FILTER (WHERE k.kpi_name = 'datasets') AS BIGINT) AS datasets,
       CAST(sum(k.kpi_value) FILTER (WHERE k.kpi_name = 'outputs') AS BIGINT) AS outputs
FROM kpi k JOIN cn n ON n.note_id = k.note_id
GROUP BY ALL
