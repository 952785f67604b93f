-- All-star ids without a biography, each paired with every biography of one of its names.
SELECT player_id, count(DISTINCT row_id) AS appearances, count(DISTINCT bio_id) AS candidates,
       if(candidates = 1, min(bio_id), NULL) AS suggested_id
FROM (SELECT row_number() OVER () AS row_id, player_id,
             nullif(lower(trim(first_name, ' ')), '') AS given,
             nullif(lower(trim(last_name, ' ')), '') AS family
      FROM stage_allstars WHERE player_id NOT IN (SELECT bio_id FROM stage_bios))
LEFT JOIN (SELECT bio_id, lower(trim(unnest([first_name, preferred_name]), ' ')) AS given,
                  lower(trim(last_name, ' ')) AS family
           FROM stage_bios) USING (given, family)
GROUP BY player_id
