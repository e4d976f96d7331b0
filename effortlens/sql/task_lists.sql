SELECT iid, string_agg(string_split(label, ':')[2], ',' ORDER BY pos) AS tasks
FROM labelled WHERE kind = 'task' GROUP BY iid
