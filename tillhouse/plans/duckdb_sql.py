"""Reference DuckDB SQL for the views and lookups. Tests compare the Spark results against these queries."""

PURCHASE_PAIRS = """
    SELECT s.product_id, s.purch_num, s.id AS inventory_id, m.id AS finance_id, s.created_date,
           m.to_bank_account, s.quantity, m.amount, m.amount // s.quantity AS unit_cost
    FROM inventory_transaction s JOIN finance_transaction m USING (purch_num, product_id)
    WHERE s.quantity != 0"""

ON_HAND = "SELECT product_id, sum(quantity)::BIGINT AS on_hand FROM inventory_transaction GROUP BY ALL"

ACCOUNT_DEBIT = """
    SELECT to_bank_account AS bank_account, sum(amount)::BIGINT AS amount FROM finance_transaction GROUP BY ALL"""

ACCOUNT_CREDIT = """
    SELECT from_bank_account AS bank_account, sum(amount)::BIGINT AS amount FROM finance_transaction GROUP BY ALL"""

BANK_BALANCE = """
    SELECT a.*,
           (SELECT sum(amount) FROM finance_transaction WHERE to_bank_account = a.account_num)::BIGINT AS debit,
           (SELECT -sum(amount) FROM finance_transaction WHERE from_bank_account = a.account_num)::BIGINT AS credit
    FROM bank_accounts a"""

AVG_PURCHASE_PRICE = (
    f"SELECT product_id, avg(unit_cost) AS price FROM ({PURCHASE_PAIRS}) GROUP BY ALL"
)

AVG_SALES_PRICE = """
    SELECT product_id, avg(m.amount // -s.quantity) AS price
    FROM inventory_transaction s JOIN finance_transaction m USING (sales_num, product_id)
    WHERE s.quantity != 0
      AND sales_num IN (SELECT order_num FROM sales_order WHERE status IN ('INVOICED', 'DELIVERED'))
    GROUP BY ALL"""

PRODUCT_PRICES = f"""
    SELECT p.id, p.price AS current_price, sold.price AS avg_sales_price, bought.price AS avg_purch_price,
           sold.price - bought.price AS avg_margin, p.price - bought.price AS current_margin
    FROM product p
    LEFT JOIN ({AVG_SALES_PRICE}) sold ON sold.product_id = p.id
    LEFT JOIN ({AVG_PURCHASE_PRICE}) bought ON bought.product_id = p.id"""

PRODUCT_SALES = f"""
    SELECT p.*, (SELECT sum(amount) FROM invoice_line b WHERE b.product_id = p.id)::BIGINT AS invoiced_amount, on_hand
    FROM ({PRODUCT_PRICES}) p JOIN ({ON_HAND}) stock ON stock.product_id = p.id"""

CHARGES = "SELECT invoice_id, product_id, arg_max(amount, id) AS amount FROM invoice_line GROUP BY ALL"

INVOICES = """
    SELECT invoice_id AS id,
           (SELECT sum(amount) FROM invoice_line b WHERE b.invoice_id = o.invoice_id)::BIGINT AS amount,
           o.id AS sales_id, invoice_date AS created_date, customer_bank_account, bank_account, order_num
    FROM sales_order o WHERE invoice_id IS NOT NULL"""

SALES_LINES = f"""
    SELECT l.product_id, l.quantity, o.customer_id, o.order_num, b.amount, o.created_date
    FROM sales_line l
    JOIN sales_order o ON o.id = l.sales_id
    LEFT JOIN ({CHARGES}) b ON b.invoice_id = o.invoice_id AND b.product_id = l.product_id"""

_TERMS = """
    SELECT DISTINCT call_type, search_term, '%' || coalesce(search_term, '') || '%' AS pattern FROM shop_calls"""

FIND_PRODUCT_BY_NAME = rf"""
    SELECT search_term, p.* FROM ({_TERMS}) JOIN product p ON p.name LIKE pattern ESCAPE '\'
    WHERE call_type = 'find_product_by_name'"""

FIND_CUSTOMER_BY_NAME = rf"""
    SELECT search_term, c.*
    FROM ({_TERMS}) JOIN shop_customer c ON first_name LIKE pattern ESCAPE '\' OR last_name LIKE pattern ESCAPE '\'
    WHERE call_type = 'find_customer_by_name'"""

FIND_PRODUCTS_BY_CATEGORY = f"""
    SELECT search_term, p.* FROM ({_TERMS}) JOIN product p ON category_name = search_term
    WHERE call_type = 'find_products_by_category'"""

FIND_PRODUCTS_BY_PET_TYPE = f"""
    SELECT search_term, p.* FROM ({_TERMS}) JOIN product p ON pet_type_name = search_term
    WHERE call_type = 'find_products_by_pet_type'"""

FIND_PRODUCT_ON_HAND = f"""
    SELECT DISTINCT call_id, product_id, p.name AS product_name, on_hand AS quantity_on_hand
    FROM shop_calls JOIN ({ON_HAND}) USING (product_id) JOIN product p ON p.id = product_id
    WHERE call_type = 'find_product_on_hand'"""
