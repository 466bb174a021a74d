-- needs: explode_resource_actions
SELECT * FROM explode_resource_actions WHERE upper(action) IN ('BUYWITHGAMECURRENCY', 'USE')
