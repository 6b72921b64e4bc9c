-- Sales fact: each silver line with the product version of its code valid on the order date
-- (versions of a code ordered by start, ties by id; valid until the day before the next).
WITH versions AS (
  SELECT rtrim(substr(prd_key, 7), ' ') AS code, prd_id, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id,
         prd_start_dt AS valid_from,
         lead(prd_start_dt) OVER (PARTITION BY rtrim(substr(prd_key, 7), ' ')
                                  ORDER BY prd_start_dt, prd_id NULLS FIRST) - 1 AS valid_to
  FROM (SELECT prd_id, prd_key, CAST(prd_start_dt AS DATE) AS prd_start_dt FROM crm_prd_info
        WHERE prd_key IS NOT NULL AND prd_start_dt IS NOT NULL) p),
sales AS ({silver_sales}),
customers AS (SELECT cst_id FROM ({silver_customers}) c)
SELECT s.sls_ord_num AS order_number, v.prd_id AS product_id, s.sls_prd_key AS product_number,
       v.cat_id AS category_id, c.cst_id AS customer_id, s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date,
       s.sls_due_dt AS due_date, s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
FROM sales s
LEFT JOIN versions v ON v.code = rtrim(s.sls_prd_key, ' ') AND s.sls_order_dt >= v.valid_from
                    AND (v.valid_to IS NULL OR s.sls_order_dt <= v.valid_to)
LEFT JOIN customers c ON c.cst_id = s.sls_cust_id
