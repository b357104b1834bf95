-- uses: unpack_histories
SELECT user_type, count(*) AS entry_count, count(DISTINCT user_id) AS reader_count,
       count(DISTINCT [page]) AS page_count, count(DISTINCT [user_id, page]) AS pair_count
FROM unpack_histories
GROUP BY user_type
