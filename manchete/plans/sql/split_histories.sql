-- Every history row with its six lists split, and whether they differ in length.
SELECT *, len(list_distinct([len(pages), len(times), len(clicks), len(stays), len(scrolls), len(visits)])) > 1
          AS ragged
FROM (
    SELECT row_number() OVER (ORDER BY h) AS row_id, user_id, user_type, history_size, history,
           coalesce(string_split(history, ', '), [NULL]) AS pages,
           coalesce(string_split(timestamp_history, ', '), [NULL]) AS times,
           coalesce(string_split(number_of_clicks_history, ', '), [NULL]) AS clicks,
           coalesce(string_split(time_on_page_history, ', '), [NULL]) AS stays,
           coalesce(string_split(scroll_percentage_history, ', '), [NULL]) AS scrolls,
           coalesce(string_split(page_visits_count_history, ', '), [NULL]) AS visits
    FROM reader_histories h
)
