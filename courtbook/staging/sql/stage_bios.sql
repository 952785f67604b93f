-- Biographies with an id and a last name, and the birth date where it is a real one.
SELECT bioid AS bio_id, usefirst AS preferred_name, firstname AS first_name, lastname AS last_name,
       pos AS "position", height, weight, college,
       CASE WHEN regexp_full_match(trim(birthdate, ' '), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
                 AND NOT starts_with(trim(birthdate, ' '), '0000')
            THEN try_strptime(trim(birthdate, ' '), '%Y/%m/%d')::DATE END AS birth_date,
       birthcity AS birth_city, birthstate AS birth_state, birthcountry AS birth_country,
       deathdate AS death_date
FROM bios
WHERE bioid IS NOT NULL AND lastname IS NOT NULL
