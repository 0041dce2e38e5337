-- uses: held_out_levels
SELECT bin_no, bin_low, bin_high, (bin_low + bin_high) / 2 AS bin_mid, count(*) AS hours,
       avg(is_right::INTEGER) AS accuracy
FROM (SELECT i::INTEGER AS bin_no, (5 + i) / 20 AS bin_low, (6 + i) / 20 AS bin_high
      FROM range(15) bins(i))
JOIN held_out_levels ON confidence > bin_low + 1e-12 AND confidence <= bin_high + 1e-12
GROUP BY ALL HAVING count(*) > 100
