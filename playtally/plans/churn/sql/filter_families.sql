SELECT round_uuid, application_family_name
FROM rounds
WHERE regexp_full_match(application_family_name, 'game [1-4]', 'i')
