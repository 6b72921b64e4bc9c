-- Monthly totals per category of the sales fact (lines with an order date), with the
-- category name of one category row (greatest) per id.
WITH fact AS ({gold_fact_sales}),
cats AS (SELECT rtrim(id, ' ') AS k, max(cat) AS cat FROM erp_px_cat_g1v2 GROUP BY rtrim(id, ' ')),
monthly AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, category_id,
         sum(sales_amount) AS sales_amount, sum(quantity) AS quantity, count(*) AS order_lines,
         count(DISTINCT customer_id) AS customers
  FROM fact WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT m.order_month, m.category_id, cats.cat AS category, CAST(m.sales_amount AS BIGINT) AS sales_amount,
       CAST(m.quantity AS BIGINT) AS quantity, m.order_lines, m.customers
FROM monthly m LEFT JOIN cats ON cats.k = rtrim(m.category_id, ' ')
