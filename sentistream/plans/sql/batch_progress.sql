-- Reference SQL (DuckDB) over train_lines: non-empty batches numbered with running record counts.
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
valid AS (
    SELECT line_id, batch_no, received_at, piece_no, rec_key, label, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace(replace(replace(regexp_replace(regexp_replace(regexp_replace(text, '^[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'http[^ \t\n\x0B\f\r]+', '', 'g'), '@\w+', '', 'g'), '#', ''), 'RT', ''), ':', ' '), '[^\w ]', ' ', 'g'), '[0-9]', '', 'g'), '\b[a-zA-Z]\b', '', 'g'), '\b[a,p,t,A,P,T,R,S,s,n,N][m,M,H,h,t,T,D,d]\b', '', 'g'), ' +', ' ', 'g'), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS text, text AS raw_text
    FROM records WHERE label IN (0, 4) AND text IS NOT NULL
),
recs AS (SELECT batch_no, count(*) AS n_records FROM valid GROUP BY batch_no)
SELECT batch_no, row_number() OVER (ORDER BY batch_no) AS seq,
       CAST(sum(n_records) OVER (ORDER BY batch_no) AS BIGINT) AS rows_seen,
       row_number() OVER (ORDER BY batch_no) % 1520 AS seq_mod_1520
FROM recs
