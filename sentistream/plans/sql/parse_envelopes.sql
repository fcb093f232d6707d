-- Reference SQL (DuckDB) over train_lines: is each non-blank piece a JSON object, and its member count.
WITH pieces AS (
    SELECT line_id, batch_no, received_at,
           CAST(generate_subscripts(string_split(value, chr(10)), 1) - 1 AS INTEGER) AS piece_no,
           unnest(string_split(value, chr(10))) AS piece
    FROM train_lines
),
parsed AS (
    SELECT *, regexp_replace(piece, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS trimmed
    FROM pieces
)
SELECT line_id, batch_no, piece_no,
       COALESCE(json_type(TRY_CAST(trimmed AS JSON)) = 'OBJECT', false) AS is_envelope,
       CASE WHEN json_type(TRY_CAST(trimmed AS JSON)) = 'OBJECT'
            THEN CAST(len(json_keys(TRY_CAST(trimmed AS JSON))) AS INTEGER) END AS n_members
FROM parsed
WHERE trimmed <> ''
