"""DuckDB reference queries for the warehouse jobs. Tests compare the Spark results to them."""

from tillhouse.loads.duckdb_sql import LOAD_PURCHASES, LOADED_PRODUCTS
from tillhouse.plans.duckdb_sql import (
    AVG_PURCHASE_PRICE,
    BANK_BALANCE,
    ON_HAND,
    PRODUCT_SALES,
    SALES_LINES,
)

REFRESH_WAREHOUSE = f"""
    SELECT 'fact_sales' AS table_name, count(*) AS row_count, sum(quantity)::BIGINT AS quantity_total,
           sum(amount)::BIGINT AS money_total
    FROM ({SALES_LINES})
    UNION ALL
    SELECT 'fact_product_sales', count(*), sum(on_hand)::BIGINT, sum(invoiced_amount)::BIGINT FROM ({PRODUCT_SALES})
    UNION ALL SELECT 'fact_bank_balance', count(*), NULL, sum(list_sum([debit, credit]))::BIGINT FROM ({BANK_BALANCE})
    UNION ALL SELECT 'customer_dim', count(*), NULL, NULL FROM shop_customer
    UNION ALL SELECT 'product_dim', count(*), NULL, NULL FROM product
    UNION ALL SELECT 'bank_accounts_dim', count(*), NULL, NULL FROM bank_accounts
    UNION ALL SELECT 'product_category_dim', count(DISTINCT category_name), NULL, NULL FROM product
    UNION ALL SELECT 'pet_type_dim', count(DISTINCT pet_type_name), NULL, NULL FROM product"""

REFRESH_PRODUCT_FACTS_INCREMENTAL = f"""
    WITH touched AS ({LOAD_PURCHASES}),
    stock AS (
        SELECT product_id, purch_num, quantity FROM touched WHERE ledger = 'stock'
        UNION ALL
        SELECT product_id, purch_num, quantity
        FROM inventory_transaction ANTI JOIN touched ON stored_id = id AND ledger = 'stock'),
    money AS (
        SELECT product_id, purch_num, amount FROM touched WHERE ledger = 'money'
        UNION ALL
        SELECT product_id, purch_num, amount
        FROM finance_transaction ANTI JOIN touched ON stored_id = id AND ledger = 'money')
    SELECT product_id, on_hand AS old_on_hand, new_on_hand, price AS old_purch_price, new_purch_price
    FROM (SELECT product_id, sum(quantity)::BIGINT AS new_on_hand FROM stock GROUP BY ALL)
    SEMI JOIN touched USING (product_id)
    LEFT JOIN ({ON_HAND}) USING (product_id)
    LEFT JOIN ({AVG_PURCHASE_PRICE}) USING (product_id)
    LEFT JOIN (SELECT product_id, avg(amount // quantity) AS new_purch_price
               FROM stock JOIN money USING (purch_num, product_id) WHERE quantity != 0 GROUP BY ALL)
         USING (product_id)"""

PRODUCT_PRICE_HISTORY = f"""
    WITH entries AS (
        SELECT item_num, price, NULL AS seq, NULL AS valid_from FROM product
        UNION ALL SELECT item_num, price, seq, delivered_at FROM ({LOADED_PRODUCTS}) JOIN feed_lines USING (seq)),
    starts AS (
        SELECT * FROM entries
        QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY item_num ORDER BY seq NULLS FIRST))
    SELECT item_num, (row_number() OVER item)::INT AS version_no, price, valid_from,
           lead(valid_from) OVER item AS valid_to
    FROM starts WINDOW item AS (PARTITION BY item_num ORDER BY seq NULLS FIRST)"""
