-- Reference SQL (DuckDB) over tweet_corpus: rows and distinct ids per validation status.
SELECT status, count(*) AS n, count(DISTINCT tweet_id) AS ids
FROM (
    SELECT tweet_id, CASE WHEN text IS NULL THEN 'no_text' WHEN label IS NULL THEN 'no_label'
                          WHEN label NOT IN (0, 4) THEN 'bad_label' ELSE 'ok' END AS status
    FROM tweet_corpus
)
GROUP BY status
