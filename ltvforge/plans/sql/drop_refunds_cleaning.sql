-- The caller's cleaning text: every order with a non-negative total.
SELECT * FROM retail_orders WHERE Total >= 0
