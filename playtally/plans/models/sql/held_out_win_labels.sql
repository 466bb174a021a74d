-- needs: unique_rounds
SELECT round_uuid, won::INT AS won FROM unique_rounds WHERE round_start_dt >= DATE '2022-08-01'
