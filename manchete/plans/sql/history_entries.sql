-- The typed entries of every history row that is not ragged, with that row's number.
-- uses: split_histories
WITH pieces AS (
    SELECT row_id, user_id, user_type, unnest(range(len(pages))) AS pos, unnest(pages) AS page,
           unnest(times) AS millis, [unnest(clicks), unnest(stays), unnest(scrolls), unnest(visits)] AS texts
    FROM split_histories
    WHERE NOT ragged
), parsed AS (
    SELECT *, list_transform(texts, lambda text: CASE
        WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
         AND isfinite(try_cast(text AS DOUBLE))
        THEN try_cast(text AS DOUBLE)
    END) AS numbers
    FROM pieces
)
SELECT row_id, user_id, user_type, pos, page,
       CASE WHEN regexp_full_match(millis, '\d{1,13}') THEN epoch_ms(millis::BIGINT) AT TIME ZONE 'UTC' END
           AS read_at,
       numbers[1] AS number_of_clicks, numbers[2] AS time_on_page, numbers[3] AS scroll_percentage,
       numbers[4] AS page_visits_count
FROM parsed
