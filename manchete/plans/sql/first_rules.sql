-- The group that wins for each section in each taxonomy.
SELECT taxonomy, section, arg_min(section_group, match_order) AS section_group
FROM section_groups
GROUP BY ALL
