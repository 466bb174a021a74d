-- needs: delivered_consumption
SELECT * FROM delivered_consumption WHERE resource_cd <> 'COINS'
