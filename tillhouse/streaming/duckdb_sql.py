"""DuckDB reference queries for the live tables once all rows have arrived. Tests compare the streaming jobs to them."""

from tillhouse.loads.duckdb_sql import VALIDATED_CUSTOMERS, VALIDATED_SALES
from tillhouse.orders.duckdb_sql import REPLAYED_CALLS
from tillhouse.plans.duckdb_sql import BANK_BALANCE

STREAM_ON_HAND = """
    SELECT product_id, sum(quantity)::BIGINT AS on_hand, count(*) AS movements, max(created_date) AS last_movement
    FROM inventory_transaction GROUP BY ALL"""

STREAM_BANK_BALANCE = f"""
    SELECT id, account_num, debit, credit, coalesce(debit, 0) + coalesce(credit, 0) AS balance FROM ({BANK_BALANCE})"""

STREAM_DAILY_TAKINGS = """
    SELECT created_date::DATE AS takings_day, to_bank_account AS bank_account, category_name, count(*) AS payments,
           sum(amount)::BIGINT AS amount
    FROM finance_transaction LEFT JOIN product p ON p.id = product_id WHERE type = 'RECEIPT' GROUP BY ALL"""

STREAM_MATCH_PURCHASES = """
    SELECT s.id AS inventory_id, m.id AS finance_id, purch_num, product_id, quantity, amount,
           amount // nullif(quantity, 0) AS unit_cost
    FROM inventory_transaction s JOIN finance_transaction m USING (purch_num, product_id)
    WHERE abs(epoch(s.created_date) - epoch(m.created_date)) <= 45 * 24 * 3600"""

STREAM_LOAD_CUSTOMERS = f"""
    SELECT customer_num, first_name, last_name, gender, birth_date, phone_num, seq AS last_seq
    FROM (FROM shop_customer UNION ALL BY NAME FROM ({VALIDATED_CUSTOMERS}) WHERE NOT bad)
    QUALIFY row_number() OVER (PARTITION BY customer_num ORDER BY seq DESC NULLS LAST) = 1"""

STREAM_LOAD_SALES = f"""
    WITH good AS (
        SELECT *, first(status) OVER (PARTITION BY order_num ORDER BY seq DESC) AS order_status
        FROM ({VALIDATED_SALES}) WHERE NOT bad)
    SELECT order_num, product_id, arg_max(quantity, seq) AS quantity,
           arg_max(invoice_line_amount, seq) FILTER (billable) AS amount, arg_min(created_date, seq) AS issued_date,
           order_status AS status, max(seq) AS last_seq
    FROM good GROUP BY order_num, product_id, order_status"""

STREAM_ORDER_STATUS = f"""
    SELECT order_num, last(status_after ORDER BY call_id) AS status, count(*) FILTER (moved) AS accepted,
           count(*) FILTER (NOT moved) AS refused, arg_max(called_at, call_id) FILTER (moved) AS changed_at
    FROM ({REPLAYED_CALLS}) WHERE call_type != 'add_line' AND order_num IS NOT NULL GROUP BY ALL"""
