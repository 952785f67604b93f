-- Nulls and blanks per column and year. A cell is null, true if it is blank, and otherwise false.
WITH team_cells AS (
    SELECT year AS data_year,
           if(typeof(COLUMNS(* EXCLUDE (lgid, year))) = 'VARCHAR',
              COLUMNS(* EXCLUDE (lgid, year))::VARCHAR = '',
              try_cast(COLUMNS(* EXCLUDE (lgid, year)) AS DOUBLE) = 0)
    FROM team_results WHERE lgid = 'NBA' AND year IS NOT NULL
),
draft_cells AS (
    SELECT draftyear AS data_year,
           if(typeof(COLUMNS(* EXCLUDE (lgid, draftyear))) = 'VARCHAR',
              COLUMNS(* EXCLUDE (lgid, draftyear))::VARCHAR = '',
              try_cast(COLUMNS(* EXCLUDE (lgid, draftyear)) AS DOUBLE) = 0)
    FROM drafts WHERE lgid = 'NBA' AND draftyear IS NOT NULL
)
SELECT source_table, column_name, data_year, count(*) AS row_count,
       count(*) FILTER (is_blank IS NULL) AS null_count, count(*) FILTER (is_blank) AS blank_count,
       bool_and(is_blank IS NOT FALSE) AS unusable
FROM (SELECT 'team_results' AS source_table, * FROM team_cells
      UNPIVOT INCLUDE NULLS (is_blank FOR column_name IN (COLUMNS(* EXCLUDE (data_year))))
      UNION ALL
      SELECT 'drafts', * FROM draft_cells
      UNPIVOT INCLUDE NULLS (is_blank FOR column_name IN (COLUMNS(* EXCLUDE (data_year)))))
GROUP BY ALL
