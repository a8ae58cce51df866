-- The orders with a user and a time.
SELECT * FROM decoded_orders WHERE problem IS NULL
