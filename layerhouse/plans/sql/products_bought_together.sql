-- Product pairs by the number of orders that hold both.
WITH b AS (SELECT DISTINCT sls_ord_num AS o, upper(rtrim(sls_prd_key, ' ')) AS p FROM crm_sales_details
           WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL),
     n AS (SELECT p, count(*) AS c FROM b GROUP BY p)
SELECT x.p AS product_a, y.p AS product_b, count(*) AS orders_together, any_value(nx.c) AS orders_a, any_value(ny.c) AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT o) FROM b) / (any_value(nx.c)::DOUBLE * any_value(ny.c)) AS lift
FROM b x JOIN b y ON x.o = y.o AND x.p < y.p JOIN n nx ON nx.p = x.p JOIN n ny ON ny.p = y.p
GROUP BY x.p, y.p
