-- Every order line with the highest price of its product on the last earlier day that it was sold.
WITH lines AS (SELECT sls_ord_num AS order_number, upper(rtrim(sls_prd_key, ' ')) AS product_code, sls_order_dt AS order_date, sls_price AS price
               FROM ({silver_sales}) s),
     days AS (SELECT product_code AS p, order_date AS previous_date, max(price) AS previous_price
              FROM lines WHERE p IS NOT NULL AND order_date IS NOT NULL AND price IS NOT NULL GROUP BY ALL)
SELECT lines.*, previous_date, previous_price
FROM lines ASOF LEFT JOIN days ON product_code = p AND order_date > previous_date
