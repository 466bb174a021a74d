-- needs: delivered_uses
SELECT * EXCLUDE (first_delivery) FROM delivered_uses
