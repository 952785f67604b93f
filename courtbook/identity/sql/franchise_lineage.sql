-- For each team code, every code that it can reach through shared franchise ids.
WITH RECURSIVE bookings AS (SELECT DISTINCT tmid, franchid FROM admitted_seasons),
reachable AS (
    SELECT tmid AS team_id, tmid AS relative FROM bookings
    UNION
    SELECT team_id, other.tmid
    FROM reachable
    JOIN bookings AS own ON own.tmid = relative
    JOIN bookings AS other USING (franchid)
)
SELECT team_id, min(tmid) AS lineage_id, count(DISTINCT tmid) AS lineage_teams,
       count(DISTINCT franchid) AS lineage_franchises,
       min(year) AS first_season, max(year) AS last_season
FROM reachable JOIN admitted_seasons ON tmid = relative
GROUP BY team_id
