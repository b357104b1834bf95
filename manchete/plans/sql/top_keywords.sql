-- uses: enriched_articles
SELECT page, keywords FROM enriched_articles
