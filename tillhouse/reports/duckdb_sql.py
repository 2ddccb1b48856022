"""Reference DuckDB SQL for the exact reports, used by the tests to validate the Spark results."""

from tillhouse.plans.duckdb_sql import (
    AVG_PURCHASE_PRICE,
    CHARGES,
    ON_HAND,
    PURCHASE_PAIRS,
    SALES_LINES,
)

PRODUCT_LINES = f"""
    SELECT l.id AS line_id, l.sales_id, l.product_id, l.quantity, o.order_num, o.customer_id, o.created_date, b.amount,
           date_trunc('month', o.created_date)::DATE AS order_month, p.price, p.category_name, p.pet_type_name
    FROM sales_line l
    JOIN sales_order o ON o.id = l.sales_id
    JOIN product p ON p.id = l.product_id
    LEFT JOIN ({CHARGES}) b ON b.invoice_id = o.invoice_id AND b.product_id = l.product_id"""

BILLED_LINES = f"{PRODUCT_LINES} WHERE b.amount IS NOT NULL"

_AS_OF_DATE = "(SELECT max(created_date)::DATE FROM sales_order)"

_REVENUE = """
    SELECT product_id, name, category_name, sum(amount)::BIGINT AS revenue
    FROM invoice_line JOIN product p ON p.id = product_id WHERE amount IS NOT NULL GROUP BY ALL"""

_VALUED_STOCK = """
    SELECT s.*, IF(quantity > 0, paid, NULL) AS value
    FROM inventory_transaction s
    LEFT JOIN (SELECT purch_num, product_id, sum(amount)::BIGINT AS paid FROM finance_transaction GROUP BY ALL)
         USING (purch_num, product_id)"""

_ENTRIES = """
    SELECT id, created_date, to_bank_account AS bank_account, amount AS debit, NULL AS credit FROM finance_transaction
    UNION ALL SELECT id, created_date, from_bank_account, NULL, -amount FROM finance_transaction"""

_BASKETS = "SELECT DISTINCT sales_id, product_id FROM sales_line WHERE quantity > 0"

SALES_CUBE = f"""
    SELECT order_month, category_name, pet_type_name, count(*) AS line_count, count(DISTINCT sales_id) AS order_count,
           count(DISTINCT customer_id) AS customer_count, sum(quantity)::BIGINT AS quantity,
           sum(amount)::BIGINT AS amount
    FROM ({PRODUCT_LINES}) GROUP BY CUBE (order_month, category_name, pet_type_name) HAVING count(*) > 0"""

SALES_BY_AGE_AND_GENDER = f"""
    SELECT gender,
           IF(birth_date::DATE > created_date::DATE, NULL,
              (strftime(created_date, '%Y%m%d')::INT - strftime(birth_date, '%Y%m%d')::INT) // 100000 * 10) AS age_band,
           pet_type_name, count(DISTINCT customer_id) AS customer_count, sum(quantity)::BIGINT AS quantity,
           sum(amount)::BIGINT AS amount
    FROM ({BILLED_LINES}) JOIN shop_customer ON id = customer_id GROUP BY ALL"""

OPEN_ORDER_AGING = f"""
    WITH aged AS (SELECT *, {_AS_OF_DATE} - created_date::DATE AS days FROM sales_order)
    SELECT status,
           CASE WHEN days > 90 THEN '91+' WHEN days > 30 THEN '31-90' WHEN days > 7 THEN '8-30' ELSE '0-7'
           END AS age_band,
           count(DISTINCT o.id) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS quantity,
           coalesce(sum(quantity * price), 0)::BIGINT AS list_value, min(created_date) AS oldest_date
    FROM aged o LEFT JOIN (sales_line l JOIN product p ON p.id = l.product_id) ON l.sales_id = o.id
    WHERE status IN ('CREATED', 'CONFIRMED', 'INVOICED') GROUP BY ALL"""

TOP_PRODUCTS_BY_CATEGORY = f"""
    SELECT category_name,
           (row_number() OVER (PARTITION BY category_name ORDER BY revenue DESC, product_id))::INT AS place,
           product_id, name, revenue AS invoiced_amount,
           revenue / nullif(sum(revenue) OVER (PARTITION BY category_name), 0) AS share, on_hand
    FROM ({_REVENUE}) LEFT JOIN ({ON_HAND}) USING (product_id) QUALIFY place <= 10"""

PRODUCT_ABC_CLASSES = f"""
    SELECT product_id, revenue, place, cumulative_revenue,
           CASE WHEN 100 * (cumulative_revenue - revenue) < 80 * total THEN 'A'
                WHEN 100 * (cumulative_revenue - revenue) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
    FROM (SELECT *, row_number() OVER best AS place, (sum(revenue) OVER best)::BIGINT AS cumulative_revenue,
                 sum(revenue) OVER () AS total
          FROM ({_REVENUE}) WHERE revenue > 0 WINDOW best AS (ORDER BY revenue DESC, product_id))"""

INVOICE_PRICE_DEVIATIONS = f"""
    SELECT product_id, count(*) AS billed_lines, count(*) FILTER (gap < 0) AS lines_below,
           count(*) FILTER (gap > 0) AS lines_above, coalesce(sum(gap) FILTER (gap < 0), 0)::BIGINT AS amount_below,
           coalesce(sum(gap) FILTER (gap > 0), 0)::BIGINT AS amount_above,
           first(order_num ORDER BY abs(gap) DESC, line_id) AS worst_order_num
    FROM (SELECT *, amount - quantity * price AS gap FROM ({BILLED_LINES})) GROUP BY ALL HAVING bool_or(gap != 0)"""

RFM_METRICS = f"""
    SELECT customer_id, count(DISTINCT o.id) AS order_count, ({_AS_OF_DATE} - max(created_date)::DATE)::INT AS recency_days,
           coalesce(sum(amount), 0)::BIGINT AS spend
    FROM sales_order o LEFT JOIN invoice_line USING (invoice_id) GROUP BY customer_id"""

CUSTOMER_VALUE_SCORES = f"""
    SELECT *,
           (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
           (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
           (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_score
    FROM ({RFM_METRICS}) WHERE customer_id IN (SELECT id FROM shop_customer)"""

COHORT_RETENTION = """
    WITH members AS (
        SELECT customer_id, date_trunc('month', min(created_date))::DATE AS cohort_month FROM sales_order GROUP BY ALL),
    sized AS (SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM members)
    SELECT cohort_month, date_diff('month', cohort_month, date_trunc('month', created_date))::INT AS months_since,
           count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention
    FROM sales_order JOIN sized USING (customer_id) GROUP BY cohort_month, months_since, cohort_size"""

CUSTOMER_HOUSEHOLDS = """
    WITH RECURSIVE tokens AS (
        SELECT customer_id AS id, 'account ' || customer_bank_account AS token FROM sales_order
        WHERE customer_id IN (SELECT id FROM shop_customer)
        UNION
        SELECT id, regexp_replace(phone_num, '[^0-9]', '', 'g') AS digits FROM shop_customer WHERE length(digits) >= 7),
    links AS MATERIALIZED (SELECT DISTINCT a.id AS a, b.id AS b FROM tokens a JOIN tokens b USING (token)),
    reach AS (
        SELECT id AS customer_id, id AS other FROM shop_customer
        UNION SELECT customer_id, b FROM reach JOIN links ON a = other)
    SELECT customer_id, min(other) AS household_id, count(*) AS household_size FROM reach GROUP BY ALL"""

DAILY_STOCK_BALANCE = """
    SELECT product_id, created_date::DATE AS stock_day,
           coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS quantity_in,
           coalesce(sum(-quantity) FILTER (quantity < 0), 0)::BIGINT AS quantity_out,
           (sum(sum(quantity)) OVER (PARTITION BY product_id ORDER BY stock_day))::BIGINT AS closing
    FROM inventory_transaction GROUP BY product_id, stock_day"""

STOCKOUT_PERIODS = f"""
    SELECT product_id, min(stock_day) AS start_day, end_day, (end_day - min(stock_day))::INT AS days_out,
           min(closing) AS lowest_stock
    FROM (SELECT *, min(stock_day) FILTER (closing > 0) OVER (PARTITION BY product_id ORDER BY stock_day DESC)
                    AS end_day
          FROM ({DAILY_STOCK_BALANCE}))
    WHERE closing <= 0 GROUP BY product_id, end_day"""

STOCK_VALUATION = f"""
    SELECT category_name, pet_type_name, count(*) AS product_count, sum(on_hand)::BIGINT AS units,
           sum(on_hand * p.price)::BIGINT AS list_value, sum(on_hand * c.price) AS cost_value,
           coalesce(sum(on_hand) FILTER (c.price IS NULL), 0)::BIGINT AS uncosted_units
    FROM ({ON_HAND}) LEFT JOIN ({AVG_PURCHASE_PRICE}) c USING (product_id) JOIN product p ON p.id = product_id
    WHERE on_hand > 0 GROUP BY ALL"""

REORDER_REPORT = f"""
    WITH recent AS (
        SELECT product_id, -sum(quantity)::BIGINT AS demand FROM inventory_transaction
        WHERE type = 'ISSUED' AND created_date::DATE > (SELECT max(created_date)::DATE - 90 FROM inventory_transaction)
        GROUP BY ALL)
    SELECT product_id, item_num, on_hand, demand, 90 * on_hand / demand AS cover_days,
           ceil(demand / 3)::BIGINT - on_hand AS order_quantity
    FROM recent JOIN ({ON_HAND}) USING (product_id) JOIN product ON id = product_id
    WHERE demand > 0 AND 3 * on_hand < demand"""

MONTHLY_GROSS_PROFIT = f"""
    SELECT order_month, category_name, sum(amount)::BIGINT AS revenue, count(*) - count(c.price) AS uncosted_lines,
           sum(quantity * c.price) AS cost, sum(amount) FILTER (c.price IS NOT NULL) - cost AS gross_profit
    FROM ({BILLED_LINES}) LEFT JOIN ({AVG_PURCHASE_PRICE}) c USING (product_id) GROUP BY order_month, category_name"""

VENDOR_PRICE_COMPARISON = f"""
    SELECT product_id, to_bank_account AS vendor_account, count(*) AS purchases, sum(quantity)::BIGINT AS quantity,
           sum(amount)::BIGINT AS spend, avg(unit_cost) AS mean_cost,
           min(avg(unit_cost)) OVER (PARTITION BY product_id) AS best_mean_cost
    FROM ({PURCHASE_PAIRS}) GROUP BY product_id, to_bank_account QUALIFY count(*) OVER (PARTITION BY product_id) > 1"""

MARGIN_AT_TIME_OF_SALE = f"""
    WITH latest AS (
        SELECT * FROM ({PURCHASE_PAIRS})
        QUALIFY row_number() OVER (PARTITION BY product_id, created_date
                                   ORDER BY inventory_id DESC, finance_id DESC) = 1)
    SELECT line_id, l.product_id, l.quantity, l.amount, purch_num, unit_cost,
           l.amount - l.quantity * unit_cost AS margin
    FROM ({BILLED_LINES}) l
    ASOF LEFT JOIN latest p ON p.product_id = l.product_id AND p.created_date <= l.created_date"""

FIFO_COST_OF_ISSUES = f"""
    WITH receipts AS (
        SELECT product_id, quantity, value // quantity AS unit_cost,
               sum(quantity) OVER (PARTITION BY product_id ORDER BY created_date, id) AS upto
        FROM ({_VALUED_STOCK}) WHERE value IS NOT NULL),
    issues AS (
        SELECT id, product_id, -quantity AS units,
               sum(-quantity) OVER (PARTITION BY product_id ORDER BY created_date, id) AS upto
        FROM inventory_transaction WHERE quantity < 0 AND sales_num IS NOT NULL),
    taken AS (
        SELECT id, unit_cost, least(i.upto, r.upto) - greatest(i.upto - units, r.upto - quantity) AS shared
        FROM issues i JOIN receipts r USING (product_id) WHERE shared > 0)
    SELECT id, product_id, units, coalesce(sum(shared), 0)::BIGINT AS covered_units,
           coalesce(sum(shared * unit_cost), 0)::BIGINT AS cost
    FROM issues LEFT JOIN taken USING (id) GROUP BY ALL"""

MOVING_AVERAGE_COST = f"""
    WITH RECURSIVE receipts AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY created_date, id) AS turn
        FROM (SELECT *, sum(quantity) OVER (PARTITION BY product_id ORDER BY created_date, id) - quantity AS stock
              FROM ({_VALUED_STOCK}))
        WHERE value IS NOT NULL),
    costs AS (
        SELECT product_id, turn, value / quantity AS cost FROM receipts WHERE turn = 1
        UNION ALL
        SELECT r.product_id, r.turn, IF(stock <= 0, value / quantity, (stock * cost + value) / (stock + quantity))
        FROM costs c JOIN receipts r ON r.product_id = c.product_id AND r.turn = c.turn + 1)
    SELECT product_id, on_hand, count(turn) AS receipts, arg_max(cost, turn) AS average_cost
    FROM ({ON_HAND}) LEFT JOIN costs USING (product_id) GROUP BY ALL"""

ACCOUNT_STATEMENTS = f"""
    WITH months AS (
        SELECT bank_account, date_trunc('month', created_date)::DATE AS statement_month,
               coalesce(sum(debit), 0)::BIGINT AS debit, coalesce(sum(credit), 0)::BIGINT AS credit
        FROM ({_ENTRIES}) GROUP BY ALL)
    SELECT bank_account, statement_month, coalesce(sum(debit + credit) OVER earlier, 0)::BIGINT AS opening,
           debit, credit, opening + debit + credit AS closing
    FROM months
    WINDOW earlier AS (PARTITION BY bank_account ORDER BY statement_month
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

UNREGISTERED_ACCOUNTS = f"""
    SELECT bank_account, sum(debit)::BIGINT AS debit, sum(credit)::BIGINT AS credit, count(DISTINCT id) AS postings,
           max(created_date) AS last_date
    FROM ({_ENTRIES}) WHERE bank_account NOT IN (SELECT account_num FROM bank_accounts) GROUP BY ALL"""

PRODUCTS_BOUGHT_TOGETHER = f"""
    WITH items AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM ({_BASKETS}))
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together, a.baskets AS baskets_a,
           b.baskets AS baskets_b, count(*) / a.baskets AS confidence,
           count(*) * (SELECT count(DISTINCT sales_id) FROM items) / (a.baskets * b.baskets) AS lift
    FROM items a JOIN items b ON a.sales_id = b.sales_id AND a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id, a.baskets, b.baskets HAVING count(*) >= 3"""

FREQUENT_PRODUCT_SETS = f"""
    WITH RECURSIVE items AS MATERIALIZED ({_BASKETS}),
    found AS (
        SELECT sales_id, [product_id] AS product_ids FROM items
        UNION ALL
        SELECT sales_id, list_append(product_ids, product_id) FROM found JOIN items USING (sales_id)
        WHERE product_id > product_ids[-1] QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= 5)
    SELECT product_ids, len(product_ids)::INT AS set_size, count(*) AS baskets FROM found
    WHERE len(product_ids) >= 3 GROUP BY ALL"""

STOCK_AGING = f"""
    WITH units AS (
        SELECT product_id, (SELECT max(created_date)::DATE FROM inventory_transaction) - created_date::DATE AS days
        FROM inventory_transaction JOIN ({ON_HAND}) USING (product_id), range(quantity)
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY created_date DESC) <= on_hand)
    SELECT category_name,
           CASE WHEN days > 365 THEN '366+' WHEN days > 90 THEN '91-365' WHEN days > 30 THEN '31-90' ELSE '0-30'
           END AS age_band,
           count(*) AS units, sum(price)::BIGINT AS list_value
    FROM units JOIN product ON id = product_id GROUP BY ALL"""

STOCK_TURNOVER = """
    WITH days AS (
        SELECT (SELECT max(created_date)::DATE FROM inventory_transaction) - n::INT AS day FROM range(365) t(n)),
    daily AS (
        SELECT category_name, day, sum(IF(created_date::DATE <= day, quantity, 0)) AS closing,
               sum(IF(created_date::DATE = day AND type = 'ISSUED', -quantity, 0)) AS sold
        FROM inventory_transaction JOIN product p ON p.id = product_id, days GROUP BY ALL)
    SELECT category_name, sum(sold)::BIGINT AS issued, avg(closing) AS mean_stock,
           IF(mean_stock > 0, issued / mean_stock, NULL) AS turns
    FROM daily GROUP BY category_name"""

RECEIVABLES_AGING = f"""
    SELECT customer_id,
           CASE WHEN days > 90 THEN '91+' WHEN days > 60 THEN '61-90' WHEN days > 30 THEN '31-60' ELSE '0-30'
           END AS age_band,
           count(*) AS order_count, sum(due)::BIGINT AS owed
    FROM (SELECT customer_id, {_AS_OF_DATE} - coalesce(invoice_date, created_date)::DATE AS days,
                 (SELECT sum(amount) FROM invoice_line b WHERE b.invoice_id = o.invoice_id)
                 - (SELECT coalesce(sum(amount), 0) FROM finance_transaction WHERE sales_num = order_num) AS due
          FROM sales_order o)
    WHERE due > 0 GROUP BY ALL"""

PRICE_ELASTICITY = f"""
    WITH centred AS (
        SELECT product_id, quantity, amount / quantity AS price,
               ln(price) - avg(ln(price)) OVER own AS x, ln(quantity) - avg(ln(quantity)) OVER own AS y
        FROM ({SALES_LINES}) WHERE quantity > 0 AND amount > 0 WINDOW own AS (PARTITION BY product_id)),
    fitted AS (SELECT *, regr_slope(y, x) OVER (PARTITION BY product_id) AS slope FROM centred)
    SELECT product_id, count(*) AS sale_count, avg(price) AS mean_price,
           IF(sale_count < 30 OR max(price) < 1.001 * min(price), NULL, any_value(slope)) AS elasticity,
           IF(elasticity IS NULL, NULL, sqrt(sum((y - slope * x) ** 2) / (sale_count - 2) / sum(x * x))) AS std_error
    FROM fitted GROUP BY product_id"""
