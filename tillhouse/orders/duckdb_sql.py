"""DuckDB reference queries for the order operations. Tests compare the Spark results against them."""

_CALLS = "SELECT DISTINCT * FROM shop_calls"

CREATE_ORDERS = f"""
    WITH used AS (SELECT id FROM sales_order UNION ALL SELECT sales_id FROM sales_line),
    judged AS (
        SELECT k.*, c.id, row_number() OVER (ORDER BY call_id) AS pos,
               CASE WHEN c.id IS NULL THEN 'unknown_customer'
                    WHEN order_num IS NULL THEN 'missing_order_num'
                    WHEN order_num IN (SELECT order_num FROM sales_order)
                      OR count(c.id) OVER (PARTITION BY order_num ORDER BY call_id) > 1 THEN 'duplicate_order'
               END AS reason
        FROM ({_CALLS}) k LEFT JOIN shop_customer c USING (customer_num) WHERE call_type = 'create')
    SELECT call_id, order_num, customer_num, reason,
           IF(reason IS NULL, (SELECT coalesce(max(id), 0) FROM used) + pos, NULL) AS order_id,
           IF(reason IS NULL, id, NULL) AS customer_id, IF(reason IS NULL, called_at, NULL) AS created_date,
           IF(reason IS NULL, 'CREATED', NULL) AS status
    FROM judged"""

ADD_ORDER_LINES = f"""
    WITH judged AS (
        SELECT k.*, o.id,
               CASE WHEN o.id IS NULL THEN 'unknown_order'
                    WHEN p.id IS NULL THEN 'unknown_product'
                    WHEN k.quantity IS NULL THEN 'missing_quantity'
                    WHEN l.id IS NOT NULL
                      OR count(k.quantity) OVER (PARTITION BY o.id, p.id ORDER BY call_id) > 1 THEN 'duplicate_line'
               END AS reason
        FROM ({_CALLS}) k
        LEFT JOIN sales_order o USING (order_num)
        LEFT JOIN product p ON p.id = k.product_id
        LEFT JOIN sales_line l ON l.sales_id = o.id AND l.product_id = p.id
        WHERE call_type = 'add_line')
    SELECT call_id, order_num, product_id, quantity, reason, IF(reason IS NULL, id, NULL) AS sales_id,
           IF(reason IS NULL, -quantity, NULL) AS stock_quantity, IF(reason IS NULL, called_at, NULL) AS stock_date
    FROM judged"""

_STATUS_CHANGE = f"""
    SELECT call_id, order_num,
           IF(status = '{{source}}' AND row_number() OVER (PARTITION BY order_num ORDER BY call_id) = 1, 'ok', 'notice')
               AS outcome,
           o.id AS order_id, created_date, customer_id, o.customer_num,
           IF(status = '{{source}}', '{{target}}', status) AS status
    FROM ({_CALLS}) LEFT JOIN sales_order o USING (order_num) WHERE call_type = '{{call_type}}'"""

CONFIRM_ORDERS = _STATUS_CHANGE.format(
    call_type="confirm", source="CREATED", target="CONFIRMED"
)
DELIVER_ORDERS = _STATUS_CHANGE.format(
    call_type="deliver", source="INVOICED", target="DELIVERED"
)

INVOICE_ORDERS = f"""
    WITH tried AS (
        SELECT k.*, o.id, o.status, o.invoice_id,
               k.bank_account IS NOT NULL AND k.customer_bank_account IS NOT NULL AS has_accounts,
               min(call_id) FILTER (status = 'CONFIRMED' AND invoice_id IS NULL AND has_accounts)
                   OVER (PARTITION BY order_num) AS winner
        FROM ({_CALLS}) k LEFT JOIN sales_order o USING (order_num) WHERE call_type = 'invoice'),
    priced AS (
        SELECT sales_id, product_id, price * quantity AS amount FROM sales_line JOIN product p ON p.id = product_id)
    SELECT call_id, priced.product_id, order_num,
           CASE WHEN status IS DISTINCT FROM 'CONFIRMED' OR call_id > winner THEN 'not_confirmed'
                WHEN NOT has_accounts THEN 'missing_account'
                WHEN invoice_id IS NOT NULL THEN 'already_invoiced'
           END AS reason,
           amount, IF(call_id = winner, customer_bank_account, NULL) AS from_bank_account,
           IF(call_id = winner, bank_account, NULL) AS to_bank_account,
           IF(call_id = winner, called_at, NULL) AS invoice_date
    FROM tried LEFT JOIN priced ON sales_id = IF(call_id = winner, id, NULL)"""

REPLAYED_CALLS = f"""
    WITH RECURSIVE turns AS MATERIALIZED (
        SELECT k.*, o.status AS stored_status, row_number() OVER (PARTITION BY order_num ORDER BY call_id) AS turn,
               k.customer_num IN (SELECT customer_num FROM shop_customer) AND order_num IS NOT NULL AS may_create,
               invoice_id IS NULL AND k.bank_account IS NOT NULL AND k.customer_bank_account IS NOT NULL AS may_invoice
        FROM ({_CALLS}) k LEFT JOIN sales_order o USING (order_num)
        WHERE call_type IN ('create', 'add_line', 'confirm', 'invoice', 'deliver')),
    replay AS (
        SELECT order_num, 0 AS turn, NULL::TEXT AS status_before, stored_status AS status FROM turns WHERE turn = 1
        UNION ALL
        SELECT t.order_num, t.turn, status,
               CASE WHEN call_type = 'create' AND status IS NULL AND may_create THEN 'CREATED'
                    WHEN call_type = 'confirm' AND status = 'CREATED' THEN 'CONFIRMED'
                    WHEN call_type = 'invoice' AND status = 'CONFIRMED' AND may_invoice THEN 'INVOICED'
                    WHEN call_type = 'deliver' AND status = 'INVOICED' THEN 'DELIVERED'
                    ELSE status END
        FROM replay r JOIN turns t ON t.order_num IS NOT DISTINCT FROM r.order_num AND t.turn = r.turn + 1)
    SELECT t.*, status AS status_after, status IS DISTINCT FROM status_before AS moved
    FROM turns t JOIN replay r ON t.order_num IS NOT DISTINCT FROM r.order_num AND t.turn = r.turn"""

PROCESS_ORDER_CALLS = f"""
    WITH calls AS MATERIALIZED ({REPLAYED_CALLS}),
    stored AS (SELECT o.order_num, product_id, quantity FROM sales_line JOIN sales_order o ON o.id = sales_id),
    added AS (
        SELECT order_num, product_id, arg_min(quantity, call_id) AS quantity, min(call_id) AS call_id
        FROM calls ANTI JOIN stored USING (order_num, product_id)
        WHERE call_type = 'add_line' AND status_after IS NOT NULL AND quantity IS NOT NULL
          AND product_id IN (SELECT id FROM product)
        GROUP BY ALL),
    priced AS (
        SELECT order_num, call_id, price * quantity AS amount
        FROM (FROM stored UNION ALL BY NAME FROM added) JOIN product ON id = product_id)
    SELECT call_id, call_type, order_num,
           CASE WHEN moved OR call_id IN (SELECT call_id FROM added) THEN 'ok'
                WHEN call_type IN ('confirm', 'deliver') THEN 'notice' ELSE 'error' END AS outcome,
           status_after,
           IF(moved AND call_type = 'invoice',
              (SELECT coalesce(sum(amount), 0) FROM priced l
               WHERE l.order_num = k.order_num AND (l.call_id IS NULL OR l.call_id < k.call_id)),
              NULL)::BIGINT AS billed
    FROM calls k"""
