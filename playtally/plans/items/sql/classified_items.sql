-- The patterns that class an unlabelled item; the lowest rule that matches counts.
WITH rules (rule, class, patterns) AS (
    VALUES (1, 'EXTRA_MOVE', ['%EXTRA%MOVE%', '%KEEP%PLAY%', '%EXTRA%BU%', '%MOVES%']),
           (2, 'LIVE', ['%LIFE%', '%LIVES%']),
           (3, 'OTHERS', ['%HEART%']),
           (4, 'POWER_UP', ['%'])
), cleaned AS (
    SELECT application_cd, priority, upper(trim(resource_cd, ' ')) AS code,
           upper(trim(resource_group_type_cd, ' ')) AS given
    FROM game_resources
)
SELECT application_cd, code AS resource_cd, priority, given IS NULL AS inferred,
       coalesce(
           if(application_cd IN (1111, 2222, 3333, 4444) AND code LIKE '%PLUS%MOVE%'
              AND NOT inferred, 'EXTRA MOVES', given),
           (SELECT arg_min(class, rule)
            FROM (SELECT *, unnest(patterns) AS pattern FROM rules)
            WHERE code LIKE pattern),
           'OTHERS'
       ) AS resource_group_type_cd
FROM cleaned
