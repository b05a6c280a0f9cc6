SELECT user_id, action, count(*) AS cnt
FROM ${parsed_lines}
WHERE NOT malformed AND (year, month, day) = ('2025', '10', '04')
GROUP BY ALL
ORDER BY cnt DESC, user_id NULLS LAST, action NULLS LAST
LIMIT 100
