-- uses: latest_signals
SELECT *
FROM (
    SELECT unnest(['', 'zor', 'Fund', 'bank|mira', '^k.*n[.]ns$', '&', '^\d', 'qqq']) AS search_text, *
    FROM latest_signals
)
WHERE regexp_matches(ticker, upper(search_text))
