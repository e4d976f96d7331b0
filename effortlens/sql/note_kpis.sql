SELECT note_id, iid,
       arg_max(kpi_value, line_no) FILTER (WHERE kpi_name = 'timesaved') AS timesaved,
       arg_max(kpi_value, line_no) FILTER (WHERE kpi_name = 'projects') AS projects,
       arg_max(kpi_value, line_no) FILTER (WHERE kpi_name = 'publications') AS publications,
       arg_max(kpi_value, line_no) FILTER (WHERE kpi_name = 'software') AS software,
       arg_max(kpi_value, line_no) FILTER (WHERE kpi_name = 'datasets') AS datasets,
       arg_max(kpi_value, line_no) FILTER (WHERE kpi_name = 'outputs') AS outputs
FROM kpi WHERE note_id IS NOT NULL GROUP BY note_id, iid
