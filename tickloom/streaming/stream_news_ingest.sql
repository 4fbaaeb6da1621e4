-- uses: news_unseen_entries, news_entry_cleaning, news_asset_tags, news_lexicon_sentiment
SELECT entry_id, run_ts AS ts_utc, source, crypto, title, link, sentiment, id
FROM news_unseen_entries
JOIN news_entry_cleaning USING (entry_id, link)
JOIN news_asset_tags USING (entry_id)
JOIN news_lexicon_sentiment USING (entry_id)
