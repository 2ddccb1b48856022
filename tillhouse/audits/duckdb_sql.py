"""DuckDB SQL reference implementations of the audits. Tests compare the Spark results against them."""

_ORPHAN_KEYS_TEMPLATE = """
    SELECT '{0}' AS table_name, '{2}' AS column_name, {1} AS row_id, {2}::TEXT AS missing_value FROM {0} child
    WHERE {2} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {3} parent WHERE parent.{4} = child.{2})"""

AUDIT_FOREIGN_KEYS = " UNION ALL ".join(
    [
        _ORPHAN_KEYS_TEMPLATE.format(
            "sales_order", "id", "customer_id", "shop_customer", "id"
        ),
        _ORPHAN_KEYS_TEMPLATE.format(
            "sales_line", "id", "sales_id", "sales_order", "id"
        ),
        _ORPHAN_KEYS_TEMPLATE.format("sales_line", "id", "product_id", "product", "id"),
        _ORPHAN_KEYS_TEMPLATE.format(
            "invoice_line", "id", "invoice_id", "sales_order", "invoice_id"
        ),
        _ORPHAN_KEYS_TEMPLATE.format(
            "invoice_line", "id", "product_id", "product", "id"
        ),
        _ORPHAN_KEYS_TEMPLATE.format(
            "inventory_transaction", "id", "product_id", "product", "id"
        ),
        _ORPHAN_KEYS_TEMPLATE.format(
            "inventory_transaction", "id", "sales_num", "sales_order", "order_num"
        ),
        _ORPHAN_KEYS_TEMPLATE.format(
            "finance_transaction", "id", "product_id", "product", "id"
        ),
        _ORPHAN_KEYS_TEMPLATE.format(
            "finance_transaction", "id", "sales_num", "sales_order", "order_num"
        ),
        _ORPHAN_KEYS_TEMPLATE.format(
            "purchase_feed", "seq", "item_num", "product", "item_num"
        ),
        _ORPHAN_KEYS_TEMPLATE.format(
            "sales_feed", "seq", "item_num", "product", "item_num"
        ),
        _ORPHAN_KEYS_TEMPLATE.format(
            "sales_feed", "seq", "customer_num", "shop_customer", "customer_num"
        ),
    ]
)

_DUPLICATE_KEYS_TEMPLATE = """
    SELECT '{0}' AS table_name, '{1}' AS key_name, coalesce(sum(n), 0)::BIGINT AS checked_rows,
           count(*) FILTER (n > 1) AS repeated_keys, checked_rows - count(*) AS surplus_rows
    FROM (SELECT count(*) AS n FROM (SELECT {1} FROM {0}) WHERE COLUMNS(*) IS NOT NULL GROUP BY {1})"""

AUDIT_UNIQUE_KEYS = " UNION ALL ".join(
    [
        _DUPLICATE_KEYS_TEMPLATE.format("shop_customer", "customer_num"),
        _DUPLICATE_KEYS_TEMPLATE.format("product", "item_num"),
        _DUPLICATE_KEYS_TEMPLATE.format("bank_accounts", "account_num"),
        _DUPLICATE_KEYS_TEMPLATE.format("sales_order", "order_num"),
        _DUPLICATE_KEYS_TEMPLATE.format("sales_order", "invoice_id"),
        _DUPLICATE_KEYS_TEMPLATE.format("sales_line", "sales_id,product_id"),
        _DUPLICATE_KEYS_TEMPLATE.format("invoice_line", "invoice_id,product_id"),
        _DUPLICATE_KEYS_TEMPLATE.format(
            "inventory_transaction", "sales_num,product_id"
        ),
        _DUPLICATE_KEYS_TEMPLATE.format(
            "inventory_transaction", "purch_num,product_id"
        ),
        _DUPLICATE_KEYS_TEMPLATE.format("finance_transaction", "sales_num,product_id"),
        _DUPLICATE_KEYS_TEMPLATE.format("finance_transaction", "purch_num,product_id"),
        _DUPLICATE_KEYS_TEMPLATE.format("sales_feed", "order_num,item_num"),
        _DUPLICATE_KEYS_TEMPLATE.format("purchase_feed", "purch_num,item_num"),
    ]
)

_ENUM_VALUES_TEMPLATE = """
    SELECT '{0}' AS table_name, '{2}' AS column_name, {2} AS found_value, count(*) AS row_count,
           min({1}) AS first_row_id, {2} IN ({3}) AS allowed
    FROM {0} WHERE {2} IS NOT NULL GROUP BY {2}"""
_STATUSES = "'CREATED', 'CONFIRMED', 'INVOICED', 'DELIVERED'"
_POSTING_TYPES = "'ADJUSTMENT', 'RECEIPT', 'ISSUED'"

AUDIT_ENUMERATIONS = " UNION ALL ".join(
    [
        _ENUM_VALUES_TEMPLATE.format(
            "shop_customer", "id", "gender", "'MALE', 'FEMALE'"
        ),
        _ENUM_VALUES_TEMPLATE.format("sales_order", "id", "status", _STATUSES),
        _ENUM_VALUES_TEMPLATE.format("sales_feed", "seq", "status", _STATUSES),
        _ENUM_VALUES_TEMPLATE.format(
            "inventory_transaction", "id", "type", _POSTING_TYPES
        ),
        _ENUM_VALUES_TEMPLATE.format(
            "finance_transaction", "id", "type", _POSTING_TYPES
        ),
    ]
)

_NULL_COUNTS_TEMPLATE = """
    SELECT '{0}' AS table_name, '{3}' AS column_name, count(*) AS checked_rows, count(*) - count({3}) AS null_rows,
           min({1}) FILTER ({3} IS NULL) AS first_row_id
    FROM {0} WHERE {2}"""

AUDIT_NOT_NULL = " UNION ALL ".join(
    _NULL_COUNTS_TEMPLATE.format(table, id_column, condition, column)
    for table, id_column, condition, columns in [
        (
            "purchase_feed",
            "seq",
            "true",
            "item_num date quantity vend_price bank_account vend_bank_account",
        ),
        (
            "sales_feed",
            "seq",
            "true",
            "order_num item_num quantity created_date customer_num status",
        ),
        (
            "sales_feed",
            "seq",
            "status IN ('INVOICED', 'DELIVERED')",
            "invoice_line_amount invoice_date",
        ),
        (
            "sales_feed",
            "seq",
            "status IN ('INVOICED', 'DELIVERED')",
            "customer_bank_account bank_account",
        ),
        ("invoice_line", "id", "true", "amount"),
        (
            "sales_order",
            "id",
            "invoice_id IS NOT NULL",
            "invoice_date customer_bank_account bank_account",
        ),
    ]
    for column in columns.split()
)

RECONCILE_SALES_POSTINGS = """
    SELECT order_num, product_id, ordered, issued, invoiced, paid,
           ordered IS DISTINCT FROM issued AS stock_differs, invoiced IS DISTINCT FROM paid AS money_differs
    FROM (SELECT order_num, product_id, sum(quantity)::BIGINT AS ordered FROM sales_line GROUP BY ALL)
    FULL JOIN (SELECT sales_num AS order_num, product_id, -sum(quantity)::BIGINT AS issued
               FROM inventory_transaction GROUP BY ALL) USING (order_num, product_id)
    FULL JOIN (SELECT order_num, product_id, sum(amount)::BIGINT AS invoiced
               FROM invoice_line JOIN sales_order USING (invoice_id) GROUP BY ALL) USING (order_num, product_id)
    FULL JOIN (SELECT sales_num AS order_num, product_id, sum(amount)::BIGINT AS paid
               FROM finance_transaction GROUP BY ALL) USING (order_num, product_id)
    WHERE order_num IS NOT NULL AND product_id IS NOT NULL AND (stock_differs OR money_differs)"""

RECONCILE_PURCHASE_POSTINGS = """
    SELECT purch_num, product_id, received, paid,
           CASE WHEN received IS NULL THEN 'no_receipt' WHEN paid IS NULL THEN 'no_payment'
                WHEN received = 0 THEN 'zero_quantity' WHEN paid // received * received != paid THEN 'uneven_amount'
           END AS finding
    FROM (SELECT purch_num, product_id, sum(quantity)::BIGINT AS received FROM inventory_transaction GROUP BY ALL)
    FULL JOIN (SELECT purch_num, product_id, sum(amount)::BIGINT AS paid FROM finance_transaction GROUP BY ALL)
         USING (purch_num, product_id)
    WHERE purch_num IS NOT NULL AND product_id IS NOT NULL AND finding IS NOT NULL"""

AUDIT_ORDER_INVOICES = """
    SELECT id AS order_id, finding, order_num, status
    FROM (SELECT id, order_num, status,
                 id NOT IN (SELECT sales_id FROM sales_line) AS no_lines,
                 status IN ('INVOICED', 'DELIVERED') AND invoice_id IS NULL AS missing_invoice,
                 status IN ('CREATED', 'CONFIRMED') AND invoice_id IS NOT NULL AS sent_back,
                 id IN (SELECT sales_id FROM sales_line JOIN sales_order o ON o.id = sales_id
                        ANTI JOIN invoice_line USING (invoice_id, product_id)
                        WHERE invoice_id IS NOT NULL) AS unbilled_lines,
                 invoice_id IS NOT NULL AND invoice_date < created_date AS invoice_before_order
          FROM sales_order)
    UNPIVOT (applies FOR finding IN (no_lines, missing_invoice, sent_back, unbilled_lines, invoice_before_order))
    WHERE applies"""

FEED_STATUS_JUMPS = f"""
    WITH moves AS (
        SELECT seq, order_num, f.status,
               coalesce(lag(f.status) OVER (PARTITION BY order_num ORDER BY seq), o.status) AS previous_status
        FROM sales_feed f LEFT JOIN sales_order o USING (order_num)
        WHERE order_num IS NOT NULL AND f.status IN ({_STATUSES}))
    SELECT seq, order_num, previous_status, status, IF(steps < 0, 'back', 'skip') AS jump
    FROM (SELECT *, list_position([{_STATUSES}], status) - list_position([{_STATUSES}], previous_status) AS steps
          FROM moves)
    WHERE steps < 0 OR steps > 1"""

_NOT_NULL_COLUMNS = {
    "shop_customer": "id first_name last_name gender birth_date customer_num phone_num",
    "product": "id name item_num price category_name pet_type_name",
    "bank_accounts": "id name account_num",
    "sales_order": "id created_date customer_id status order_num",
    "sales_line": "id sales_id product_id quantity order_num",
    "invoice_line": "id product_id invoice_id",
    "inventory_transaction": "id quantity product_id created_date type",
    "finance_transaction": "id from_bank_account to_bank_account amount created_date type",
}

AUDIT_PRIMARY_KEYS = " UNION ALL ".join(
    _DUPLICATE_KEYS_TEMPLATE.format(table, "id") for table in _NOT_NULL_COLUMNS
)

AUDIT_REQUIRED_COLUMNS = " UNION ALL ".join(
    _NULL_COUNTS_TEMPLATE.format(table, "id", "true", column)
    for table, columns in _NOT_NULL_COLUMNS.items()
    for column in columns.split()
)

_FILE_CONTENTS_TEMPLATE = """
    SELECT '{0}' AS feed, file_name, min(seq) AS first_seq, count(*) AS row_count,
           list_sort(list(row(*COLUMNS(* EXCLUDE (seq, file_name, delivered_at)))::TEXT)) AS content
    FROM {1} GROUP BY file_name"""

REDELIVERED_FILES = f"""
    SELECT feed, file_name, first(file_name) OVER (PARTITION BY feed, content ORDER BY first_seq) AS original, row_count
    FROM ({_FILE_CONTENTS_TEMPLATE.format("purchases", "purchase_feed")}
          UNION ALL {_FILE_CONTENTS_TEMPLATE.format("sales", "sales_feed")})
    QUALIFY file_name != original"""

LATE_POSTINGS = """
    WITH postings AS (
        SELECT ledger, created_date::DATE AS day,
               greatest(day, quantile_disc(day, 0.5) OVER (PARTITION BY ledger ORDER BY id ROWS 8 PRECEDING)) AS newest
        FROM (SELECT 'stock' AS ledger, id, created_date FROM inventory_transaction
              UNION ALL SELECT 'money', id, created_date FROM finance_transaction))
    SELECT ledger, date_trunc('month', day)::DATE AS posting_month, count(*) AS postings,
           count(*) FILTER (newest > day) AS late, count(*) FILTER (newest > last_day(day)) AS after_month_end,
           max(newest - day)::INT AS most_days_late
    FROM postings GROUP BY ALL"""


def _build_validation_cte(
    table: str,
    *unique_keys: str,
    allowed: str = "true",
    parents: tuple[tuple[str, str, str], ...] = (),
) -> str:
    fk_checks = [
        f"{column} IN (SELECT {parent_column} FROM judged_{parent} WHERE reason IS NULL)"
        for column, parent, parent_column in parents
    ]
    duplicate_checks = [
        f"({key.replace(',', ' IS NOT NULL AND')} IS NOT NULL AND id > min(id) OVER (PARTITION BY fault, {key}))"
        for key in unique_keys
    ]
    return f"""judged_{table} AS (
        SELECT *, '{table}' AS table_name, coalesce(fault, IF({" OR ".join(duplicate_checks)}, 'repeated_key', NULL)) AS reason
        FROM (SELECT *, CASE WHEN NOT {allowed} THEN 'bad_value'
                             WHEN ({" AND ".join(fk_checks) or "true"}) IS NOT TRUE THEN 'missing_parent' END AS fault
              FROM {table}))"""


_CUSTOMER_FK = ("customer_id", "shop_customer", "id")
_PRODUCT_FK = ("product_id", "product", "id")
_POSTING_KEYS = ("sales_num, product_id", "purch_num, product_id")
_POSTING_TYPE_CHECK = "type IN ('ADJUSTMENT', 'RECEIPT', 'ISSUED')"
_STATUS_CHECK = "status IN ('CREATED', 'CONFIRMED', 'INVOICED', 'DELIVERED')"
_VALIDATION_CTES = [
    _build_validation_cte(
        "shop_customer", "customer_num", allowed="gender IN ('MALE', 'FEMALE')"
    ),
    _build_validation_cte("product", "item_num"),
    _build_validation_cte("bank_accounts", "account_num"),
    _build_validation_cte(
        "sales_order",
        "order_num",
        "invoice_id",
        allowed=_STATUS_CHECK,
        parents=(_CUSTOMER_FK,),
    ),
    _build_validation_cte(
        "sales_line",
        "sales_id, product_id",
        parents=(("sales_id", "sales_order", "id"), _PRODUCT_FK),
    ),
    _build_validation_cte(
        "invoice_line",
        "invoice_id, product_id",
        parents=(("invoice_id", "sales_order", "invoice_id"), _PRODUCT_FK),
    ),
    _build_validation_cte(
        "inventory_transaction",
        *_POSTING_KEYS,
        allowed=_POSTING_TYPE_CHECK,
        parents=(_PRODUCT_FK,),
    ),
    _build_validation_cte(
        "finance_transaction", *_POSTING_KEYS, allowed=_POSTING_TYPE_CHECK
    ),
]

PUBLISH_CHECKED_TABLES = f"WITH {', '.join(_VALIDATION_CTES)} " + " UNION ALL ".join(
    f"SELECT table_name, id AS row_id, reason FROM {cte.split()[0]} WHERE reason IS NOT NULL"
    for cte in _VALIDATION_CTES
)
