SELECT metadata_value AS contact, count(DISTINCT iid) AS n_projects, list_sort(list(DISTINCT iid)) AS iids
FROM meta WHERE metadata_name = 'contact' AND metadata_value <> '' GROUP BY metadata_value
