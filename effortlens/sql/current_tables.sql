-- Shared prefix: current issues and notes with instants in UTC, and valid time entries
-- with their reset status. Expects views issues, notes.
WITH ci AS (
    SELECT *, timezone('UTC', CAST(created_at AS TIMESTAMPTZ)) AS created_utc,
              timezone('UTC', CAST(updated_at AS TIMESTAMPTZ)) AS updated_utc
    FROM issues
    QUALIFY row_number() OVER (PARTITION BY iid ORDER BY CAST(updated_at AS TIMESTAMPTZ) DESC) = 1
),
cn AS (
    SELECT *, timezone('UTC', CAST(created_at AS TIMESTAMPTZ)) AS created_utc
    FROM notes
    QUALIFY row_number() OVER (PARTITION BY note_id ORDER BY CAST(updated_at AS TIMESTAMPTZ) DESC) = 1
),
entry AS (
    SELECT note_id, iid, author.name AS author, created_utc,
           regexp_extract(body, '^(added|subtracted) ((?:[0-9]+[a-z]{1,2} ?)+) of time spent(?: at ([0-9]{4}-[0-9]{2}-[0-9]{2}))?\n?$', 1) AS direction,
           regexp_extract(body, '^(added|subtracted) ((?:[0-9]+[a-z]{1,2} ?)+) of time spent(?: at ([0-9]{4}-[0-9]{2}-[0-9]{2}))?\n?$', 2) AS duration,
           nullif(regexp_extract(body, '^(added|subtracted) ((?:[0-9]+[a-z]{1,2} ?)+) of time spent(?: at ([0-9]{4}-[0-9]{2}-[0-9]{2}))?\n?$', 3), '') AS date_text
    FROM cn
    WHERE regexp_matches(body, '^(added|subtracted) ((?:[0-9]+[a-z]{1,2} ?)+) of time spent(?: at ([0-9]{4}-[0-9]{2}-[0-9]{2}))?\n?$')
),
token AS (
    SELECT note_id, t.tok,
           regexp_extract(t.tok, '^(.*?)(mo|w|d|h|m|s)$', 2) AS unit,
           rtrim(regexp_extract(t.tok, '^(.*?)(mo|w|d|h|m|s)$', 1)) AS num
    FROM entry, unnest(regexp_extract_all(duration, '([0-9.-]+ *[a-zA-Z]{1,2})', 1)) AS t(tok)
),
dur AS (
    SELECT note_id,
           bool_and(unit <> '' AND regexp_matches(num, '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')) AS ok,
           sum(CAST(num AS DOUBLE) * CASE unit WHEN 'mo' THEN 576000 WHEN 'w' THEN 144000 WHEN 'd' THEN 28800
                                               WHEN 'h' THEN 3600 WHEN 'm' THEN 60 WHEN 's' THEN 1 END)
               FILTER (WHERE unit <> '' AND regexp_matches(num, '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')) AS total
    FROM token GROUP BY note_id
),
valid AS (
    SELECT e.*, CAST(trunc(CASE WHEN e.direction = 'subtracted' THEN -d.total ELSE d.total END) AS BIGINT) AS seconds,
           CAST(try_strptime(e.date_text, '%Y-%m-%d') AS DATE) AS spent_date
    FROM entry e JOIN dur d USING (note_id)
    WHERE d.ok AND (e.date_text IS NULL OR try_strptime(e.date_text, '%Y-%m-%d') IS NOT NULL)
),
reset AS (
    SELECT iid, note_id, created_utc FROM cn WHERE body = 'removed time spent'
),
entry_status AS (
    SELECT v.*, EXISTS (SELECT 1 FROM reset r WHERE r.iid = v.iid AND
                        (r.created_utc > v.created_utc OR (r.created_utc = v.created_utc AND r.note_id > v.note_id)))
                AS cancelled
    FROM valid v
),
ledger AS (
    SELECT note_id, iid,
           CASE WHEN spent_date IS NOT NULL THEN CAST(spent_date AS TIMESTAMP)
                ELSE timezone('Europe/Helsinki', timezone('UTC', created_utc)) END AS time_spentat,
           author AS spender, seconds AS timespent_s
    FROM entry_status WHERE NOT cancelled AND iid IN (SELECT iid FROM ci)
),
labelled AS (
    SELECT iid, pos, label,
           CASE WHEN contains(label, '::') THEN
                    CASE WHEN len(string_split(label, '::')) <> 2 THEN 'malformed'
                         WHEN string_split(label, '::')[1] IN ('Unit', 'Size', 'Funding', 'Status')
                              THEN lower(string_split(label, '::')[1])
                         ELSE 'other' END
                WHEN contains(label, ':') THEN
                    CASE WHEN len(string_split(label, ':')) <> 2 THEN 'malformed'
                         WHEN string_split(label, ':')[1] = 'Task' THEN 'task'
                         WHEN string_split(label, ':')[1] = 'Imp' THEN 'imp'
                         ELSE 'other' END
                ELSE 'other' END AS kind
    FROM (SELECT iid, l.label, l.pos FROM ci, unnest(labels) WITH ORDINALITY AS l(label, pos))
)
