-- Continues current_tables.sql: every command line typed for each matching definition.
, texts AS (
    SELECT iid, CAST(NULL AS BIGINT) AS note_id, description AS text, CAST(NULL AS TIMESTAMPTZ) AS created_tz
    FROM ci
    UNION ALL
    SELECT iid, note_id, body, CAST(created_at AS TIMESTAMPTZ) FROM cn WHERE iid IN (SELECT iid FROM ci)
),
lines AS (
    SELECT iid, note_id, created_tz, CAST(l.n AS INTEGER) AS line_no, l.line
    FROM texts, unnest(string_split(text, chr(10))) WITH ORDINALITY AS l(line, n)
),
matched AS (
    SELECT l.*, d.position, d.name, d.kind, d.family,
           CASE WHEN d.is_pattern THEN regexp_extract(l.line, '(?s)^(?:' || d.tag || ')(.*)$', 1)
                ELSE substr(l.line, length(d.tag) + 1) END AS rest
    FROM lines l JOIN command_defs d
      ON CASE WHEN d.is_pattern THEN regexp_matches(l.line, '^(?:' || d.tag || ')')
              ELSE starts_with(l.line, d.tag) END
),
valued AS (
    SELECT *, CASE WHEN starts_with(rest, ':') THEN substr(rest, 2) ELSE rest END AS val,
           regexp_replace(CASE WHEN starts_with(rest, ':') THEN substr(rest, 2) ELSE rest END,
               '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
               '', 'g') AS stripped
    FROM matched
),
timed AS (
    SELECT *,
           list_transform(regexp_extract_all(stripped, '([0-9.-]+ *[a-zA-Z]{1,2})', 1),
               lambda t: CASE WHEN regexp_extract(t, '^(.*?)(mo|w|d|h|m|s)$', 2) <> ''
                              AND regexp_matches(rtrim(regexp_extract(t, '^(.*?)(mo|w|d|h|m|s)$', 1)),
                                                 '^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                         THEN CAST(rtrim(regexp_extract(t, '^(.*?)(mo|w|d|h|m|s)$', 1)) AS DOUBLE) *
                              CASE regexp_extract(t, '^(.*?)(mo|w|d|h|m|s)$', 2)
                                  WHEN 'mo' THEN 576000 WHEN 'w' THEN 144000 WHEN 'd' THEN 28800
                                  WHEN 'h' THEN 3600 WHEN 'm' THEN 60 ELSE 1 END
                    END) AS parts
    FROM valued
),
typed AS (
    SELECT iid, note_id, created_tz, line_no, line, position, name, kind, family, stripped, val,
           CASE WHEN kind = 'time' AND len(parts) > 0 AND list_count(parts) = len(parts)
                    THEN CAST(trunc(list_reduce(parts, lambda a, b: a + b)) AS BIGINT)
                WHEN kind = 'int' AND regexp_matches(stripped, '^[+-]?[0-9]+$') THEN TRY_CAST(stripped AS BIGINT)
           END AS int_value
    FROM timed
),
kpi AS (
    SELECT iid, note_id, line_no, name AS kpi_name, int_value AS kpi_value,
           timezone('Europe/Helsinki', created_tz) AS time_kpi, created_tz
    FROM typed WHERE family = 'kpi' AND int_value IS NOT NULL
),
meta AS (
    SELECT iid, note_id, line_no, CAST(1 AS INTEGER) AS item_no, name AS metadata_name,
           stripped AS metadata_value, timezone('Europe/Helsinki', created_tz) AS time_metadata, created_tz
    FROM typed WHERE family = 'metadata' AND kind = 'str'
    UNION ALL
    SELECT iid, note_id, line_no, CAST(it.n AS INTEGER), name,
           regexp_replace(it.item,
               '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
               '', 'g'),
           timezone('Europe/Helsinki', created_tz), created_tz
    FROM typed, unnest(string_split_regex(val, ', *')) WITH ORDINALITY AS it(item, n)
    WHERE family = 'metadata' AND kind = 'list'
)
