-- The depth of each known playoff round code.
SELECT round, depth::BIGINT AS depth
FROM (VALUES ('RR', 1), ('QF', 2), ('DSF', 2), ('DF', 3), ('SF', 3), ('CFR', 4), ('CSF', 5),
             ('CF', 6), ('F', 7)) AS known(round, depth)
