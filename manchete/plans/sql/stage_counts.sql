-- uses: prepare_interactions, user_types
WITH listed AS (
    SELECT * FROM reader_histories SEMI JOIN validation_readers USING (user_id, user_type)
), entries AS (
    SELECT * FROM unpack_histories SEMI JOIN validation_readers USING (user_id, user_type)
), counts AS (
    SELECT user_type,
           (SELECT count(*) FROM reader_histories WHERE user_type = t.user_type) AS typed,
           (SELECT count(*) FROM listed WHERE user_type = t.user_type) AS listed,
           (SELECT count(*) FROM entries WHERE user_type = t.user_type) AS entries,
           (SELECT count(*) FROM entries LEFT JOIN articles USING (page) WHERE user_type = t.user_type)
               AS joined,
           (SELECT count(*) FROM prepare_interactions WHERE user_type = t.user_type) AS cleaned,
           (SELECT (count(*) + 49) // 50 FROM prepare_interactions WHERE user_type = t.user_type) AS sampled,
           (SELECT count(DISTINCT user_id) FROM prepare_interactions WHERE user_type = t.user_type)
               AS readers,
           (SELECT count(DISTINCT page) FROM prepare_interactions WHERE user_type = t.user_type) AS pages
    FROM user_types t
)
UNPIVOT counts ON COLUMNS(* EXCLUDE (user_type)) INTO NAME stage VALUE row_count
