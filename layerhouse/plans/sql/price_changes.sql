-- Lines priced outside the product's price range on the last earlier day that it was sold.
WITH lines AS (SELECT sls_ord_num, upper(rtrim(sls_prd_key, ' ')) AS p, sls_order_dt AS d, sls_price AS price
               FROM ({silver_sales}) s WHERE sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL AND sls_price IS NOT NULL),
     days AS (SELECT p, d, lag(d) OVER w AS pd, lag(min(price)) OVER w AS lo, lag(max(price)) OVER w AS hi
              FROM lines GROUP BY p, d WINDOW w AS (PARTITION BY p ORDER BY d))
SELECT sls_ord_num AS order_number, p AS product_code, d AS order_date, price, pd AS previous_date, lo AS previous_low, hi AS previous_high
FROM lines JOIN days USING (p, d) WHERE price < lo OR price > hi
