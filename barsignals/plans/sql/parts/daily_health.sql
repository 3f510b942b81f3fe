SELECT d.trade_date, nvi_black, nvi_red,
       CASE WHEN nvi_black > nvi_red THEN 'STABLE' WHEN ticker IS NOT NULL THEN 'WEAK' END AS health,
       coalesce(health = 'STABLE', true) AS market_bullish
FROM (SELECT DISTINCT trade_date FROM signals) d
LEFT JOIN signals s ON s.trade_date = d.trade_date AND ticker = 'ZORVANE.NS'
