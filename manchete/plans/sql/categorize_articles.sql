-- uses: labelled_articles
SELECT page, url, section, section_group FROM labelled_articles
