"""Reference DuckDB SQL for the loads. The tests compare the Spark jobs' output against these queries."""

from tillhouse.sources.duckdb_sql import (
    PRODUCT_FIELDS,
    READ_CUSTOMER_CSV,
    READ_PRODUCT_CSV,
)

VALIDATED_SALES = """
    SELECT f.*, p.id AS product_id, c.id AS customer_id, status IN ('INVOICED', 'DELIVERED') AS billable,
           order_num IS NULL OR quantity IS NULL OR created_date IS NULL OR p.id IS NULL OR c.id IS NULL
           OR coalesce(status, '') NOT IN ('CREATED', 'CONFIRMED', 'INVOICED', 'DELIVERED')
           OR (billable AND (invoice_line_amount IS NULL OR invoice_date IS NULL
                             OR customer_bank_account IS NULL OR bank_account IS NULL)) AS bad
    FROM sales_feed f LEFT JOIN product p USING (item_num) LEFT JOIN shop_customer c USING (customer_num)"""

VALIDATED_PURCHASES = """
    SELECT f.*, p.id AS product_id,
           p.id IS NULL OR date IS NULL OR quantity IS NULL OR vend_price IS NULL
           OR bank_account IS NULL OR vend_bank_account IS NULL AS bad
    FROM purchase_feed f LEFT JOIN product p USING (item_num)"""

VALIDATED_CUSTOMERS = f"""
    SELECT *, (first_name || last_name || gender || birth_date || customer_num || phone_num) IS NULL
              OR gender NOT IN ('MALE', 'FEMALE') AS bad
    FROM ({READ_CUSTOMER_CSV})"""

VALIDATED_PRODUCTS = f"""
    SELECT *, (product_name || item_num || price || category_name || pet_type_name) IS NULL AS bad
    FROM ({READ_PRODUCT_CSV})"""

_LOADED = "SELECT * FROM ({}) QUALIFY NOT bool_or(bad) OVER (PARTITION BY file_name)"

LOADED_SALES = _LOADED.format(VALIDATED_SALES)
LOADED_PURCHASES = _LOADED.format(VALIDATED_PURCHASES)
LOADED_CUSTOMERS = _LOADED.format(VALIDATED_CUSTOMERS)
LOADED_PRODUCTS = _LOADED.format(VALIDATED_PRODUCTS)

_LAST_PER_KEY = """
    SELECT *, row_number() OVER (ORDER BY first_seq) AS arrival
    FROM (SELECT *, min(seq) OVER (PARTITION BY {key}) AS first_seq FROM ({rows})
          QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY seq DESC) = 1)"""

LOAD_CUSTOMERS = f"""
    WITH fed AS ({_LAST_PER_KEY.format(key="customer_num", rows=LOADED_CUSTOMERS)}),
    used AS (SELECT id FROM shop_customer UNION ALL SELECT customer_id FROM sales_order)
    SELECT customer_num, coalesce(c.id, (SELECT coalesce(max(id), 0) FROM used) + arrival) AS id, c.id AS stored_id,
           fed.first_name, fed.last_name, fed.gender, fed.birth_date, fed.phone_num
    FROM fed LEFT JOIN shop_customer c USING (customer_num)
    UNION ALL
    SELECT customer_num, id, id, first_name, last_name, gender, birth_date, phone_num
    FROM shop_customer ANTI JOIN fed USING (customer_num)"""

REGISTER_CATEGORIES_AND_PET_TYPES = f"""
    WITH offers AS (
        SELECT category_name, pet_type_name, false AS is_new, id AS seq FROM product
        UNION ALL
        SELECT text_category_name, text_pet_type_name, true, seq FROM ({PRODUCT_FIELDS})
        QUALIFY well_formed AND NOT bool_or(line_no = 1) OVER (PARTITION BY file_name)),
    named AS (
        SELECT 'category' AS kind, category_name AS name, is_new, seq FROM offers
        UNION ALL SELECT 'pet_type', pet_type_name, is_new, seq FROM offers)
    SELECT kind, name, is_new, row_number() OVER (PARTITION BY kind ORDER BY is_new, seq) AS id
    FROM (SELECT * FROM named WHERE name IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY kind, name ORDER BY is_new, seq) = 1)"""

LOAD_PRODUCTS = f"""
    WITH fed AS ({_LAST_PER_KEY.format(key="item_num", rows=LOADED_PRODUCTS)}),
    used AS (
        SELECT id FROM product UNION SELECT product_id FROM sales_line UNION SELECT product_id FROM invoice_line
        UNION SELECT product_id FROM inventory_transaction UNION SELECT product_id FROM finance_transaction),
    loaded AS (
        SELECT item_num, coalesce(p.id, (SELECT coalesce(max(id), 0) FROM used) + arrival) AS id, p.id AS stored_id,
               product_name AS name, fed.price, fed.category_name, fed.pet_type_name
        FROM fed LEFT JOIN product p USING (item_num)
        UNION ALL
        SELECT item_num, id, id, name, price, category_name, pet_type_name FROM product ANTI JOIN fed USING (item_num)),
    lists AS ({REGISTER_CATEGORIES_AND_PET_TYPES})
    SELECT item_num, p.id, stored_id, p.name, price,
           c.id AS category_id, category_name, t.id AS pet_type_id, pet_type_name
    FROM loaded p
    JOIN lists c ON c.kind = 'category' AND c.name = category_name
    JOIN lists t ON t.kind = 'pet_type' AND t.name = pet_type_name"""

LOAD_PURCHASES = f"""
    WITH fed AS (
        SELECT *, last(seq) OVER line AS last_seq, last(quantity) OVER line AS last_quantity,
               last(quantity * vend_price) OVER line AS last_amount
        FROM ({LOADED_PURCHASES})
        WINDOW line AS (PARTITION BY purch_num, product_id, IF(purch_num IS NULL, seq, 0) ORDER BY seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
        QUALIFY seq = first(seq) OVER line)
    SELECT 'stock' AS ledger, last_seq, s.id AS stored_id, purch_num, product_id, coalesce(s.type, 'RECEIPT') AS type,
           coalesce(s.created_date, date) AS created_date, last_quantity AS quantity, NULL::BIGINT AS amount,
           NULL::TEXT AS from_bank_account, NULL::TEXT AS to_bank_account
    FROM fed LEFT JOIN inventory_transaction s USING (purch_num, product_id)
    UNION ALL
    SELECT 'money', last_seq, m.id, purch_num, product_id, coalesce(m.type, 'ISSUED'), coalesce(m.created_date, date),
           NULL, last_amount, coalesce(from_bank_account, bank_account), coalesce(to_bank_account, vend_bank_account)
    FROM fed LEFT JOIN finance_transaction m USING (purch_num, product_id)"""

_FEED_ORDERS = f"""
    SELECT *, count(*) OVER (PARTITION BY order_num) AS rows_applied FROM ({LOADED_SALES})
    QUALIFY row_number() OVER (PARTITION BY order_num ORDER BY seq DESC) = 1"""

RESUME_SALES_LOAD = f"""
    WITH fed AS ({_FEED_ORDERS})
    SELECT order_num, o.id AS stored_id, fed.created_date, fed.customer_id, fed.customer_num, fed.status, rows_applied
    FROM fed LEFT JOIN sales_order o USING (order_num)
    UNION ALL
    SELECT order_num, id, created_date, customer_id, customer_num, status, 0
    FROM sales_order ANTI JOIN fed USING (order_num)"""

LOAD_SALES = f"""
    WITH fed AS (
        SELECT order_num, product_id, arg_max(quantity, seq) AS quantity,
               arg_max(invoice_line_amount, seq) FILTER (billable) AS amount
        FROM ({LOADED_SALES}) GROUP BY ALL),
    stored AS (
        SELECT o.order_num, l.product_id, l.quantity FROM sales_line l JOIN sales_order o ON o.id = l.sales_id),
    billed AS (SELECT order_num, product_id, amount FROM invoice_line JOIN sales_order USING (invoice_id))
    SELECT order_num, product_id, coalesce(fed.quantity, stored.quantity) AS quantity,
           coalesce(fed.amount, billed.amount) AS amount, status, customer_id, created_date
    FROM fed
    FULL JOIN stored USING (order_num, product_id)
    LEFT JOIN billed USING (order_num, product_id)
    JOIN ({RESUME_SALES_LOAD}) USING (order_num)"""

LOAD_SALES_INVOICES = f"""
    WITH fed AS (
        SELECT order_num, arg_min(invoice_date, seq) AS first_date, arg_max(customer_bank_account, seq) AS payer,
               arg_max(bank_account, seq) AS payee
        FROM ({LOADED_SALES}) WHERE billable GROUP BY ALL)
    SELECT order_num, invoice_id AS stored_invoice_id, IF(invoice_id IS NULL, first_date, invoice_date) AS invoice_date,
           coalesce(payer, customer_bank_account) AS customer_bank_account,
           coalesce(payee, bank_account) AS bank_account
    FROM fed FULL JOIN (SELECT * FROM sales_order WHERE invoice_id IS NOT NULL) USING (order_num)"""

LOAD_SALES_LEDGERS = f"""
    WITH loaded AS ({LOADED_SALES}),
    issued AS (
        SELECT order_num AS sales_num, product_id, arg_min(created_date, seq) AS dated, -arg_max(quantity, seq) AS units
        FROM loaded GROUP BY ALL),
    paid AS (
        SELECT order_num AS sales_num, product_id, arg_min(invoice_date, seq) AS dated,
               arg_max(invoice_line_amount, seq) AS total, arg_min(customer_bank_account, seq) AS payer,
               arg_min(bank_account, seq) AS payee
        FROM loaded WHERE billable GROUP BY ALL)
    SELECT 'stock' AS ledger, sales_num, product_id, id AS stored_id, coalesce(type, 'ISSUED') AS type,
           coalesce(created_date, dated) AS created_date, units AS quantity, NULL::BIGINT AS amount,
           NULL::TEXT AS from_bank_account, NULL::TEXT AS to_bank_account
    FROM issued LEFT JOIN inventory_transaction USING (sales_num, product_id)
    UNION ALL
    SELECT 'money', sales_num, product_id, id, coalesce(type, 'RECEIPT'), coalesce(created_date, dated), NULL, total,
           coalesce(from_bank_account, payer), coalesce(to_bank_account, payee)
    FROM paid LEFT JOIN finance_transaction USING (sales_num, product_id)"""

PREVIEW_SALES_LOAD = f"""
    SELECT f.order_num, item_num, count(*) AS feed_rows, min(l.quantity) AS old_quantity,
           arg_max(f.quantity, seq) AS new_quantity,
           CASE WHEN old_quantity IS NULL THEN 'insert' WHEN old_quantity != new_quantity THEN 'update' ELSE 'unchanged'
           END AS effect
    FROM ({LOADED_SALES}) f
    LEFT JOIN sales_order o USING (order_num)
    LEFT JOIN sales_line l ON l.sales_id = o.id AND l.product_id = f.product_id
    GROUP BY f.order_num, item_num"""

VALIDATE_SALES_FEED = f"""
    WITH judged AS ({VALIDATED_SALES})
    SELECT seq, 'missing_' || name AS rule, file_name, NULL::TEXT AS bad_value
    FROM (SELECT seq, file_name, billable, COLUMNS(* EXCLUDE (seq, file_name, billable)) IS NULL FROM judged)
    UNPIVOT (missing FOR name IN (order_num, item_num, quantity, created_date, customer_num, status,
                                  invoice_line_amount, invoice_date, customer_bank_account, bank_account))
    WHERE missing
      AND (billable OR name IN ('order_num', 'item_num', 'quantity', 'created_date', 'customer_num', 'status'))
    UNION ALL
    SELECT seq, 'bad_status', file_name, status FROM judged
    WHERE status NOT IN ('CREATED', 'CONFIRMED', 'INVOICED', 'DELIVERED')
    UNION ALL
    SELECT seq, 'unknown_item', file_name, item_num FROM judged WHERE item_num IS NOT NULL AND product_id IS NULL
    UNION ALL
    SELECT seq, 'unknown_customer', file_name, customer_num FROM judged
    WHERE customer_num IS NOT NULL AND customer_id IS NULL"""

VALIDATE_PURCHASE_FEED = """
    SELECT seq, 'missing_' || name AS rule, file_name, IF(name = 'purch_num', 'warning', 'error') AS severity
    FROM (SELECT seq, file_name, COLUMNS(* EXCLUDE (seq, file_name)) IS NULL FROM purchase_feed)
    UNPIVOT (missing FOR name IN (item_num, date, quantity, vend_price, bank_account, vend_bank_account, purch_num))
    WHERE missing
    UNION ALL
    SELECT seq, 'unknown_item', file_name, 'error' FROM purchase_feed ANTI JOIN product USING (item_num)
    WHERE item_num IS NOT NULL"""

FEED_FILE_VERDICTS = f"""
    SELECT feed, file_name, count(*) AS total_rows, count(*) FILTER (bad) AS bad_rows,
           min(seq) FILTER (bad) AS first_bad_seq, NOT bool_or(bad) AS accepted
    FROM (SELECT 'sales' AS feed, file_name, seq, bad FROM ({VALIDATED_SALES})
          UNION ALL SELECT 'purchases', file_name, seq, bad FROM ({VALIDATED_PURCHASES}))
    GROUP BY ALL"""

REGISTER_BANK_ACCOUNTS = """
    WITH fed AS (
        SELECT 1 AS feed, min(seq) OVER (PARTITION BY file_name) AS file_seq, seq, bank_account, bank_name,
               vend_bank_account AS partner_account, vend_bank_name AS partner_name
        FROM purchase_feed
        UNION ALL
        SELECT 2, min(seq) OVER (PARTITION BY file_name), seq, bank_account, bank_name,
               customer_bank_account, customer_bank_name
        FROM sales_feed),
    offers AS (
        SELECT [feed, file_seq, 0, seq] AS turn, partner_account AS account_num, partner_name AS name FROM fed
        UNION ALL SELECT [feed, file_seq, 1, seq], bank_account, bank_name FROM fed),
    added AS (
        SELECT * FROM offers ANTI JOIN bank_accounts USING (account_num)
        WHERE account_num IS NOT NULL AND name IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY account_num ORDER BY turn) = 1)
    SELECT account_num, name, id AS stored_id, id FROM bank_accounts
    UNION ALL
    SELECT account_num, name, NULL, (SELECT coalesce(max(id), 0) FROM bank_accounts) + row_number() OVER (ORDER BY turn)
    FROM added"""

ASSIGN_ORDER_IDS = """
    SELECT order_num, id, false AS is_new FROM sales_order
    UNION ALL
    SELECT order_num, (SELECT coalesce(max(id), 0) FROM sales_order) + row_number() OVER (ORDER BY min(seq)), true
    FROM sales_feed ANTI JOIN sales_order USING (order_num) WHERE order_num IS NOT NULL GROUP BY order_num"""
