-- Raw playoff series that staging admits.
SELECT *
FROM playoff_results
WHERE lgidwinner = 'NBA' AND tmidwinner IS NOT NULL AND tmidloser IS NOT NULL AND year IS NOT NULL
