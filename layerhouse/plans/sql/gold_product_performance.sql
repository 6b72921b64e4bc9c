-- Per order month, category and product code of the sales fact: sales, quantity and the
-- product's share of its category's monthly sales (NULL when that total is 0).
WITH per_product AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, category_id, product_number,
         sum(sales_amount) AS sales_amount, sum(quantity) AS quantity
  FROM ({gold_fact_sales}) f
  WHERE order_date IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT order_month, category_id, product_number, CAST(sales_amount AS BIGINT) AS sales_amount,
       CAST(quantity AS BIGINT) AS quantity,
       round(sales_amount / NULLIF(sum(sales_amount) OVER (PARTITION BY order_month, category_id), 0), 6)
         AS category_share
FROM per_product
