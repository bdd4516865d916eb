"""Independent SQL (DuckDB) for the loading queries, over the raw tables by name.

Tests run these next to the Spark operators and compare the results.  The
typed-table fragments are reused by the mart queries.
"""

# Unicode White_Space code points as a regex class (RE2 and Java syntax).
WS = r"[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
DECIMAL_RE = r"[+-]?(\d+(\.\d*)?|\.\d+)"
INTEGER_RE = r"[+-]?\d+"
TIME_RE = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"


def strip_sql(col: str) -> str:
    return f"regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g')"


def time_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '{TIME_RE}') "
            f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END")


def amount_sql(col: str) -> str:
    s = strip_sql(col)
    return f"CASE WHEN regexp_full_match({s}, '{DECIMAL_RE}') THEN try_cast({s} AS DECIMAL(10,2)) END"


def int_sql(col: str) -> str:
    s = strip_sql(col)
    return f"CASE WHEN regexp_full_match({s}, '{INTEGER_RE}') THEN try_cast({s} AS INTEGER) END"


def number_status_sql(col: str, integer: bool = False) -> str:
    s = strip_sql(col)
    pattern, target = (INTEGER_RE, "INTEGER") if integer else (DECIMAL_RE, "DECIMAL(10,2)")
    return (f"CASE WHEN coalesce({s}, '') = '' THEN 'null' "
            f"WHEN NOT regexp_full_match({s}, '{pattern}') THEN 'bad_number' "
            f"WHEN try_cast({s} AS {target}) IS NULL THEN 'out_of_range' END")


TYPED_ORDERS_CTE = f"""typed_orders AS (
  SELECT order_id, customer_id, order_status,
    {time_sql('order_purchase_timestamp')} AS order_purchase_timestamp,
    {time_sql('order_approved_at')} AS order_approved_at,
    {time_sql('order_delivered_carrier_date')} AS order_delivered_timestamp,
    {time_sql('order_estimated_delivery_date')} AS order_estimated_delivery
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY line_no) AS rn FROM shop_orders)
  WHERE rn = 1)"""

TYPED_ITEMS_CTE = f"""typed_items AS (
  SELECT row_number() OVER (ORDER BY line_no) AS id, order_id, product_id, seller_id,
    {amount_sql('price')} AS price, {amount_sql('freight_value')} AS freight_value
  FROM order_lines)"""

TYPED_PAYMENTS_CTE = f"""typed_payments AS (
  SELECT row_number() OVER (ORDER BY line_no) AS id, order_id, payment_type,
    {int_sql('payment_installments')} AS payment_installments,
    {amount_sql('payment_value')} AS payment_value
  FROM order_payments)"""

LOAD_ORDERS_SQL = f"WITH {TYPED_ORDERS_CTE} SELECT * FROM typed_orders"

LOAD_ORDER_ITEMS_SQL = f"WITH {TYPED_ITEMS_CTE} SELECT * FROM typed_items"

LOAD_ORDER_PAYMENTS_SQL = f"WITH {TYPED_PAYMENTS_CTE} SELECT * FROM typed_payments"


def _number_rule(table: str, col: str, integer: bool = False) -> str:
    status = number_status_sql(col, integer)
    keep = f"{status} IS NOT NULL" + (f" AND {status} <> 'null'" if integer else "")
    return (f"SELECT '{table}' AS source_table, line_no, ({status}) || ':{col}' AS rule, {col} AS value "
            f"FROM {table} WHERE {keep}")


def _orphans(table: str) -> str:
    return (f"SELECT '{table}', line_no, 'orphan_order', order_id FROM {table} t "
            f"WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = t.order_id)")


ORDER_CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL\n".join([
    "SELECT 'shop_orders' AS source_table, line_no, 'duplicate_key' AS rule, order_id AS value "
    "FROM (SELECT *, min(line_no) OVER (PARTITION BY order_id) AS first_line FROM shop_orders) "
    "WHERE line_no > first_line",
    *[f"SELECT 'shop_orders', line_no, 'null:{c}', {c} FROM shop_orders "
      f"WHERE coalesce({strip_sql(c)}, '') = ''" for c in ("order_id", "customer_id", "order_status")],
    _number_rule("order_lines", "price"),
    _number_rule("order_lines", "freight_value"),
    _orphans("order_lines"),
    _number_rule("order_payments", "payment_installments", integer=True),
    _number_rule("order_payments", "payment_value"),
    _orphans("order_payments"),
])

ORDER_PAYMENT_RECONCILIATION_SQL = f"""
WITH {TYPED_ORDERS_CTE}, {TYPED_ITEMS_CTE}, {TYPED_PAYMENTS_CTE},
items AS (SELECT order_id, count(*) AS n,
                 sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS v
          FROM typed_items GROUP BY order_id),
pays AS (SELECT order_id, count(*) AS n, sum(coalesce(payment_value, 0)) AS v
         FROM typed_payments GROUP BY order_id)
SELECT o.order_id,
  coalesce(i.n, 0)::BIGINT AS item_count,
  coalesce(i.v, 0)::DECIMAL(20,2) AS items_value,
  coalesce(p.n, 0)::BIGINT AS payment_count,
  coalesce(p.v, 0)::DECIMAL(20,2) AS paid_value,
  (coalesce(p.v, 0) - coalesce(i.v, 0))::DECIMAL(21,2) AS difference
FROM typed_orders o LEFT JOIN items i USING (order_id) LEFT JOIN pays p USING (order_id)
"""
