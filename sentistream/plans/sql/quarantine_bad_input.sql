-- Reference SQL (DuckDB) over train_lines: rejected pieces and records per batch and reason.
WITH pieces AS (
    SELECT line_id, batch_no, received_at,
           CAST(generate_subscripts(string_split(value, chr(10)), 1) - 1 AS INTEGER) AS piece_no,
           unnest(string_split(value, chr(10))) AS piece
    FROM train_lines
),
parsed AS (
    SELECT *, regexp_replace(piece, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS trimmed
    FROM pieces
),
envelopes AS (
    SELECT *, CAST(trimmed AS JSON) AS j
    FROM parsed
    WHERE trimmed <> '' AND json_valid(trimmed) AND json_type(trimmed) = 'OBJECT'
),
members AS (
    SELECT line_id, batch_no, received_at, piece_no, k AS rec_key, json_extract(j, '$."' || k || '"') AS m
    FROM (SELECT *, unnest(json_keys(j)) AS k FROM envelopes)
),
records AS (
    SELECT line_id, batch_no, received_at, piece_no, rec_key,
           json_type(m) = 'OBJECT' AS is_record,
           CASE WHEN json_type(m) <> 'OBJECT' THEN NULL
                WHEN json_type(m, '$.label') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(m ->> '$.label' AS BIGINT)
                WHEN json_type(m, '$.label') = 'VARCHAR' AND regexp_full_match(m ->> '$.label', '-?[0-9]+')
                    THEN TRY_CAST(m ->> '$.label' AS BIGINT)
           END AS label,
           CASE WHEN json_type(m) = 'OBJECT' AND json_type(m, '$.text') = 'VARCHAR' THEN m ->> '$.text' END AS text
    FROM members
),
bad_pieces AS (
    SELECT batch_no, 'malformed_line' AS reason FROM parsed
    WHERE trimmed <> '' AND NOT COALESCE(json_type(TRY_CAST(trimmed AS JSON)) = 'OBJECT', false)
),
bad_members AS (
    SELECT batch_no, CASE WHEN NOT is_record THEN 'not_record' WHEN text IS NULL THEN 'no_text'
                          WHEN label IS NULL THEN 'no_label' WHEN label NOT IN (0, 4) THEN 'bad_label' END AS reason
    FROM records
)
SELECT batch_no, reason, count(*) AS n
FROM (SELECT * FROM bad_pieces UNION ALL SELECT * FROM bad_members WHERE reason IS NOT NULL)
GROUP BY batch_no, reason
