-- Costs that are negative or missing.
SELECT prd_cost FROM crm_prd_info WHERE prd_cost < 0 OR prd_cost IS NULL
