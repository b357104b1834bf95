-- Each interaction with its place by clicks, and whether its article is recent, within its reader type.
-- uses: prepare_interactions
SELECT *,
       CASE WHEN number_of_clicks IS NOT NULL THEN row_number() OVER (
           PARTITION BY user_type
           ORDER BY number_of_clicks DESC NULLS LAST, user_id, pos, page, issued, page_visits_count, read_at,
                    scroll_percentage, section, section_group, time_on_page
       ) END AS rank,
       issued >= max(issued) OVER (PARTITION BY user_type) - INTERVAL 720 HOURS AS recent
FROM prepare_interactions
