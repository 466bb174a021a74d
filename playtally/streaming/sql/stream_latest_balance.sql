-- needs: current_balances
SELECT * FROM current_balances
