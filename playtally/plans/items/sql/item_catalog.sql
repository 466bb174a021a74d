-- needs: classified_items
SELECT application_cd, resource_cd,
       first(resource_group_type_cd ORDER BY priority NULLS LAST, inferred, resource_group_type_cd)
           AS resource_group_type_cd
FROM classified_items
GROUP BY application_cd, resource_cd
