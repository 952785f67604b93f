-- Admitted series with the depth of their round.
SELECT admitted_series.*, coalesce(known.depth, 0) AS depth
FROM admitted_series LEFT JOIN round_depths AS known USING (round)
