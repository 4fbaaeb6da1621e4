-- uses: clean_entries
WITH winners AS (
    SELECT entry_id, min(rule_id) AS rule_id
    FROM clean_entries
    JOIN tag_rules ON contains(lower(title || ' ' || summary), lower(keyword))
    WHERE regexp_matches(lower(title || ' ' || summary),
            '(^|[^\pL\pN_])' || regexp_escape(lower(keyword)) || '($|[^\pL\pN_])')
    GROUP BY entry_id
)
SELECT entry_id, coalesce(crypto, 'ALL') AS crypto, rule_id
FROM clean_entries LEFT JOIN winners USING (entry_id) LEFT JOIN tag_rules USING (rule_id)
