SELECT iid, CAST(pos AS INTEGER) AS pos, string_split(label, ':')[2] AS task FROM labelled WHERE kind = 'task'
