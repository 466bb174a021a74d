-- needs: segmented_balances
SELECT * FROM segmented_balances
