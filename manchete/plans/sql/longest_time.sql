-- The time on page against which all others are measured.
-- uses: logged_interactions
SELECT nullif(max(time_on_page), 0) FROM logged_interactions
