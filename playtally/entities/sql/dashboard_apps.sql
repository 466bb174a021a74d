SELECT DISTINCT application_cd
FROM games
WHERE upper(application_family_name) IN ('GAME 1', 'GAME 2', 'GAME 3', 'GAME 4', 'GAME 5')
