SELECT iid, note_id, line_no, kpi_name, kpi_value, time_kpi FROM kpi
