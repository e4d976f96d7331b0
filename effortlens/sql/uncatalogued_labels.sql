SELECT label, 'uncatalogued' AS status, count(DISTINCT iid) AS n_issues
FROM (SELECT iid, unnest(labels) AS label FROM ci)
WHERE label NOT IN (SELECT label_name FROM label_catalog)
GROUP BY label
UNION ALL
SELECT label_name AS label, 'unused' AS status, 0 AS n_issues
FROM label_catalog
WHERE label_name NOT IN (SELECT unnest(labels) FROM ci)
