-- uses: indicator_roll_forward
SELECT * EXCLUDE (bars, nvi_black, nvi_red)
FROM indicator_roll_forward
WHERE bars >= 260
