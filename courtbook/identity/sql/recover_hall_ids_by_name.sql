-- Inducted players and coaches without an id, each paired with every biography of that name.
SELECT full_name, category, inductions, count(DISTINCT bio.bio_id) AS candidates,
       if(candidates = 1, min(bio.bio_id), NULL) AS bio_id
FROM (SELECT name AS full_name, category, count(*) AS inductions FROM hall_of_fame
      WHERE hofid IS NULL AND name IS NOT NULL AND category IN ('Player', 'Coach') GROUP BY ALL)
LEFT JOIN stage_bios AS bio
       ON lower(trim(first_name, ' ') || ' ' || trim(last_name, ' ')) = lower(trim(full_name, ' '))
GROUP BY 1, 2, 3
