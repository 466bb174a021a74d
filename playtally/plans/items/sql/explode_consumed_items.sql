-- needs: delivered_consumption
SELECT * EXCLUDE (first_delivery) FROM delivered_consumption
