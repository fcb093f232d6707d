-- Reference SQL (DuckDB) over train_lines: one row per line-feed separated piece.
SELECT line_id, batch_no, CAST(generate_subscripts(string_split(value, chr(10)), 1) - 1 AS INTEGER) AS piece_no,
       unnest(string_split(value, chr(10))) AS piece
FROM train_lines
