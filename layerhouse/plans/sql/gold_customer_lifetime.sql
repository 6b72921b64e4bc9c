-- Per known customer with dated lines: first and last order month, distinct orders,
-- order lines and total sales of the sales fact.
SELECT customer_id,
       CAST(date_trunc('month', min(order_date)) AS DATE) AS first_order_month,
       CAST(date_trunc('month', max(order_date)) AS DATE) AS last_order_month,
       count(DISTINCT order_number) AS orders, count(*) AS order_lines,
       CAST(sum(sales_amount) AS BIGINT) AS sales_amount
FROM ({gold_fact_sales}) f
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY customer_id
