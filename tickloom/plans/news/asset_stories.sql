-- uses: distinct_stories
-- Each tagged asset with its own and the general stories.
SELECT tagged.crypto, story.* RENAME (crypto AS tag)
FROM (SELECT DISTINCT crypto FROM distinct_stories WHERE crypto NOT IN ('', 'ALL')) AS tagged
JOIN distinct_stories AS story ON story.crypto IN (tagged.crypto, 'ALL')
