-- uses: asset_stories
SELECT crypto, bin_no::INTEGER AS bin_no, bin_start, bin_end,
       count(sentiment)
           FILTER ((sentiment >= bin_start OR bin_no = 0) AND (sentiment < bin_end OR bin_no = 19)) AS items
FROM asset_stories, (SELECT n AS bin_no, (n - 10) / 10 AS bin_start, (n - 9) / 10 AS bin_end FROM range(20) AS bins(n))
GROUP BY crypto, bin_no, bin_start, bin_end
