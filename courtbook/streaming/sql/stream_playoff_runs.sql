-- Every team's run once all series have arrived.
SELECT * EXCLUDE (max_round_order_that_year) FROM playoff_runs
