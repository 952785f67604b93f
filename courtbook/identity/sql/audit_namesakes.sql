-- Names borne by several ids, comparing every two biographies of a name.
WITH profiled AS (
    SELECT first_name, last_name, bio_id, year(birth_date) || ':' || college AS profile
    FROM stage_bios WHERE first_name IS NOT NULL
)
SELECT own.first_name, own.last_name, count(DISTINCT own.bio_id) AS id_count,
       count(DISTINCT own.profile) AS profile_count,
       count(DISTINCT own.bio_id) FILTER (twin.bio_id <> own.bio_id) AS suspect_ids,
       id_count - count(DISTINCT own.bio_id) FILTER (own.profile IS NOT NULL) AS unverifiable_ids
FROM profiled AS own
LEFT JOIN profiled AS twin USING (first_name, last_name, profile)
GROUP BY 1, 2
HAVING id_count > 1
