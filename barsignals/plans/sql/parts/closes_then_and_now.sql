-- uses: closes_by_night, closes_by_session
-- The lookbacks of every delivery day twice: as they were known that night, and with hindsight.
SELECT ticker, {'size': size, 'as_of': {'night': night, 'hindsight': hindsight}, 'trade_date': day} AS part,
       place, close, volume
FROM (
    SELECT *, part.size AS size, part.as_of AS night, part.trade_date AS day, false AS hindsight FROM closes_by_night
    UNION ALL BY NAME
    SELECT *, part.size AS size, true AS hindsight
    FROM closes_by_session
    JOIN (SELECT DISTINCT part.as_of AS night, part.trade_date AS day FROM closes_by_night) ON part.trade_date = day
)
