"""DuckDB SQL that states what several jobs compute, over the tables
registered as views under their own names. Tests run each statement in DuckDB and compare
its rows with the Spark job's rows.
"""

from __future__ import annotations

# --- shared fragments ----------------------------------------------------------------

_ISO = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$"


def _key(c: str) -> str:
    return (f"CASE WHEN regexp_matches(trim({c}), '^[+-]?[0-9]+$') "
            f"THEN TRY_CAST(trim({c}) AS BIGINT) END")


def _title(c: str) -> str:
    return (f"array_to_string(list_transform(string_split(trim({c}), ' '), "
            f"lambda w: (CASE WHEN w[1] = 'ß' THEN 'SS' ELSE upper(w[1]) END) || lower(w[2:])), ' ')")


def _ts(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '{_ISO}') "
            f"THEN TRY_CAST(replace({c}, 'T', ' ') AS TIMESTAMP) END")


def _country(c: str) -> str:
    x = f"lower(trim({c}))"
    return (f"CASE {x} WHEN 'usa' THEN 'USA' WHEN 'uk' THEN 'UK' WHEN 'uae' THEN 'UAE' "
            f"WHEN 'mexico' THEN 'Mexico' WHEN 'india' THEN 'India' ELSE {x} END")


def _status(c: str) -> str:
    return (f"CASE {c} WHEN 'DONE' THEN 'completed' WHEN 'PENDING_APPROVAL' THEN 'pending' "
            f"WHEN 'FAILED' THEN 'cancelled' END")


def _money(c: str) -> str:
    return f"CAST(coalesce(round(sum(CAST({c} AS DECIMAL(38,6))), 2), 0) AS DECIMAL(38,2))"


_MIGRATED_CUSTOMERS = f"""
cleaned_customers AS (
  SELECT {_key('customer_id')} AS customer_id, {_title('full_name')} AS full_name,
         lower(trim(email)) AS email, {_country('country')} AS country,
         {_ts('signup_ts')} AS signup_ts
  FROM crm_customers),
migrated_customers AS (
  SELECT customer_id, full_name, email, country, signup_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY signup_ts DESC NULLS LAST,
           full_name ASC NULLS LAST, email ASC NULLS LAST, country ASC NULLS LAST) AS rn
    FROM cleaned_customers) WHERE rn = 1)"""

_MIGRATED_ORDERS = f"""
migrated_orders AS (
  SELECT order_id, customer_ref AS customer_id, {_title('product_name')} AS product_name,
         order_amount, order_status, {_ts('created_at')} AS created_at,
         {_status('order_status')} AS normalized_status
  FROM shop_orders)"""

_WIDE = f"""
WITH {_MIGRATED_CUSTOMERS}, {_MIGRATED_ORDERS},
wide AS (
  SELECT o.customer_id, c.full_name, c.email, c.country, c.signup_ts, o.order_id,
         o.product_name, o.order_amount, o.order_status, o.normalized_status, o.created_at
  FROM migrated_orders o LEFT JOIN migrated_customers c
    ON o.customer_id = c.customer_id)"""

_REPEATED_CUSTOMERS = f"""
repeated AS (
  SELECT {_key('customer_id')} AS id FROM crm_customers GROUP BY 1 HAVING id IS NOT NULL AND count(*) > 1)"""

# --- migration -----------------------------------------------------------------------

CUSTOMER_ORDER_360_SQL = _WIDE + "\nSELECT * FROM wide"

MIGRATED_CUSTOMERS_SQL = f"WITH {_MIGRATED_CUSTOMERS}\nSELECT * FROM migrated_customers"

MIGRATED_ORDERS_SQL = f"""WITH {_MIGRATED_ORDERS}
SELECT order_id, customer_id, product_name, order_amount, order_status, created_at,
       normalized_status FROM migrated_orders"""

WIDE_TABLE_PREVIEW_SQL = _WIDE + "\nSELECT * FROM wide ORDER BY customer_id, order_id LIMIT 5"

DATASET_PROFILE_SQL = _WIDE + f"""
SELECT count(*) AS total_rows, count(DISTINCT customer_id) AS distinct_customers,
       {_money('order_amount')} AS total_revenue,
       count(*) FILTER (WHERE normalized_status = 'completed') AS completed_orders,
       count(*) FILTER (WHERE normalized_status = 'pending') AS pending_orders,
       count(*) FILTER (WHERE normalized_status = 'cancelled') AS cancelled_orders,
       count(*) FILTER (WHERE normalized_status IS NULL) AS unmapped_orders
FROM wide"""

GATED_MIGRATION_SQL = _WIDE + f""",{_REPEATED_CUSTOMERS}
SELECT *, CASE WHEN customer_id IN (FROM repeated) THEN 'duplicate_customer_id'
               WHEN email IS NULL OR regexp_matches(email, '^[\\s\\x{{0B}}\\x{{85}}\\x{{1C}}-\\x{{1F}}\\p{{Z}}]*$')
               THEN 'missing_email' END AS reason
FROM wide"""

_STATUS_COUNTS = ", ".join(f"count(*) FILTER (WHERE normalized_status = '{s}') AS {s}_orders"
                           for s in ("completed", "pending", "cancelled"))

CUSTOMER_PROFILES_SQL = f"""WITH {_MIGRATED_CUSTOMERS}, {_MIGRATED_ORDERS},
totals AS (
  SELECT customer_id AS ref, count(*) AS orders, {_STATUS_COUNTS}, {_money('order_amount')} AS revenue,
         min(created_at) AS first_order_at,
         first(created_at ORDER BY created_at DESC NULLS LAST, order_id DESC) AS last_order_at,
         first(order_id ORDER BY created_at DESC NULLS LAST, order_id DESC) AS last_order_id
  FROM migrated_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT coalesce(customer_id, ref) AS customer_id, full_name, email, country, signup_ts, coalesce(orders, 0) AS orders,
       coalesce(completed_orders, 0) AS completed_orders, coalesce(pending_orders, 0) AS pending_orders,
       coalesce(cancelled_orders, 0) AS cancelled_orders, CAST(coalesce(revenue, 0) AS DECIMAL(38,2)) AS revenue,
       first_order_at, last_order_at, last_order_id
FROM (FROM migrated_customers WHERE customer_id IS NOT NULL) FULL JOIN totals ON customer_id = ref"""

REVENUE_BY_COUNTRY_SQL = _WIDE + f"""
SELECT country, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       {_money('order_amount')} AS revenue
FROM wide GROUP BY country"""

STATUS_VALUE_COUNTS_SQL = f"""
SELECT {_status('order_status')} AS normalized_status, count(*) AS rows
FROM shop_orders WHERE {_status('order_status')} IS NOT NULL
GROUP BY 1 ORDER BY rows DESC, normalized_status"""

MIGRATION_ROW_COUNTS_SQL = f"""
SELECT 'migrated_customers' AS table_name,
       (SELECT count(DISTINCT {_key('customer_id')})
               + max(CASE WHEN {_key('customer_id')} IS NULL THEN 1 ELSE 0 END)
        FROM crm_customers) AS rows
UNION ALL SELECT 'migrated_orders', (SELECT count(*) FROM shop_orders)
UNION ALL SELECT 'customer_order_360', (SELECT count(*) FROM shop_orders)"""

ORPHAN_ORDERS_SQL = f"""
SELECT order_id, customer_ref FROM shop_orders
WHERE customer_ref NOT IN (SELECT {_key('customer_id')} FROM crm_customers
                           WHERE {_key('customer_id')} IS NOT NULL)"""

CUSTOMERS_WITHOUT_ORDERS_SQL = f"""
SELECT {_key('customer_id')} AS customer_id, count(*) AS rows FROM crm_customers
WHERE {_key('customer_id')} IS NOT NULL
  AND {_key('customer_id')} NOT IN (SELECT customer_ref FROM shop_orders)
GROUP BY 1"""

CUSTOMER_KEY_QUARANTINE_SQL = f"""
SELECT customer_id, full_name, email, country, signup_ts,
       CASE WHEN customer_id IS NULL OR trim(customer_id) = '' THEN 'missing'
            ELSE 'not_integer' END AS reason
FROM crm_customers WHERE {_key('customer_id')} IS NULL"""

BAD_TIMESTAMP_QUARANTINE_SQL = f"""
SELECT 'crm_customers' AS source_table, customer_id AS record_key,
       'signup_ts' AS column_name, signup_ts AS raw_value
FROM crm_customers
WHERE signup_ts IS NOT NULL AND NOT regexp_matches(signup_ts, '^\\s*$')
  AND {_ts('signup_ts')} IS NULL
UNION ALL
SELECT 'shop_orders', CAST(order_id AS VARCHAR), 'created_at', created_at
FROM shop_orders
WHERE created_at IS NOT NULL AND NOT regexp_matches(created_at, '^\\s*$')
  AND {_ts('created_at')} IS NULL"""

# --- reconciliation ------------------------------------------------------------------

KEY_RECONCILIATION_SQL = """
WITH s AS (SELECT order_id, count(*) AS n FROM shop_orders GROUP BY 1),
     t AS (SELECT order_id, count(*) AS n FROM target_customer_orders GROUP BY 1)
SELECT coalesce(s.order_id, t.order_id) AS order_id,
       CASE WHEN s.order_id IS NOT NULL AND t.order_id IS NOT NULL THEN 'both'
            WHEN s.order_id IS NOT NULL THEN 'source_only' ELSE 'target_only' END AS presence,
       coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows
FROM s FULL OUTER JOIN t ON s.order_id = t.order_id"""

PRESENCE_COUNTS_SQL = f"""
WITH so AS (SELECT DISTINCT order_id AS k FROM shop_orders),
     tor AS (SELECT DISTINCT order_id AS k FROM target_customer_orders),
     sc AS (SELECT DISTINCT {_key('customer_id')} AS k FROM crm_customers
            WHERE {_key('customer_id')} IS NOT NULL),
     tc AS (SELECT DISTINCT customer_id AS k FROM target_customer_orders
            WHERE customer_id IS NOT NULL),
     o AS (SELECT so.k AS s, tor.k AS t FROM so FULL OUTER JOIN tor ON so.k = tor.k),
     c AS (SELECT sc.k AS s, tc.k AS t FROM sc FULL OUTER JOIN tc ON sc.k = tc.k)
SELECT 'order' AS entity, 'both' AS presence,
       (SELECT count(*) FROM o WHERE s IS NOT NULL AND t IS NOT NULL) AS keys
UNION ALL SELECT 'order', 'source_only', (SELECT count(*) FROM o WHERE t IS NULL)
UNION ALL SELECT 'order', 'target_only', (SELECT count(*) FROM o WHERE s IS NULL)
UNION ALL SELECT 'customer', 'both', (SELECT count(*) FROM c WHERE s IS NOT NULL AND t IS NOT NULL)
UNION ALL SELECT 'customer', 'source_only', (SELECT count(*) FROM c WHERE t IS NULL)
UNION ALL SELECT 'customer', 'target_only', (SELECT count(*) FROM c WHERE s IS NULL)"""

DUPLICATE_TARGET_ORDERS_SQL = """
SELECT order_id, count(*) AS copies,
       count(DISTINCT (customer_id, full_name, email, country, signup_ts, order_id,
                       product_name, order_amount, order_status, normalized_status,
                       created_at)) AS versions
FROM target_customer_orders GROUP BY order_id HAVING count(*) > 1"""

DUPLICATE_SOURCE_CUSTOMERS_SQL = f"""
SELECT {_key('customer_id')} AS customer_id, count(*) AS copies,
       count(DISTINCT (full_name, email, country, signup_ts)) AS versions
FROM crm_customers WHERE {_key('customer_id')} IS NOT NULL
GROUP BY 1 HAVING count(*) > 1"""

CUSTOMER_RECONCILIATION_SQL = f"""
WITH s AS (SELECT customer_ref AS k, count(*) AS n, {_money('order_amount')} AS rev
           FROM shop_orders GROUP BY 1),
     t AS (SELECT customer_id AS k, count(*) AS n, {_money('order_amount')} AS rev
           FROM target_customer_orders WHERE customer_id IS NOT NULL GROUP BY 1),
     j AS (SELECT coalesce(s.k, t.k) AS customer_id, coalesce(s.n, 0) AS source_orders,
                  coalesce(s.rev, CAST(0 AS DECIMAL(38,2))) AS source_revenue,
                  coalesce(t.n, 0) AS target_rows,
                  coalesce(t.rev, CAST(0 AS DECIMAL(38,2))) AS target_revenue
           FROM s FULL OUTER JOIN t ON s.k = t.k)
SELECT * FROM j WHERE source_orders <> target_rows OR source_revenue <> target_revenue"""

REVENUE_RECONCILIATION_SQL = f"""
WITH s AS (SELECT {_status('order_status')} AS st, count(*) AS n,
                  {_money('order_amount')} AS rev FROM shop_orders GROUP BY 1),
     t AS (SELECT normalized_status AS st, count(*) AS n, {_money('order_amount')} AS rev
           FROM target_customer_orders GROUP BY 1),
     j AS (SELECT CASE WHEN s.n IS NOT NULL THEN s.st ELSE t.st END AS normalized_status,
                  coalesce(s.n, 0) AS source_orders,
                  coalesce(s.rev, CAST(0 AS DECIMAL(38,2))) AS source_revenue,
                  coalesce(t.n, 0) AS target_rows,
                  coalesce(t.rev, CAST(0 AS DECIMAL(38,2))) AS target_revenue
           FROM s FULL OUTER JOIN t ON s.st IS NOT DISTINCT FROM t.st)
SELECT *, CAST(target_revenue - source_revenue AS DECIMAL(38,2)) AS difference FROM j"""

STATUS_MAPPING_AUDIT_SQL = f"""
SELECT s.order_status, t.normalized_status, {_status('s.order_status')} AS expected,
       t.normalized_status IS NOT DISTINCT FROM {_status('s.order_status')} AS agrees,
       count(*) AS rows
FROM target_customer_orders t JOIN shop_orders s ON t.order_id = s.order_id
GROUP BY s.order_status, t.normalized_status"""

CHECK_ROW_COUNT_SQL = """
SELECT 'order_count_match' AS name,
       (SELECT count(*) FROM shop_orders) = (SELECT count(*) FROM target_customer_orders) AS passed,
       (SELECT count(*) FROM shop_orders) AS source_count,
       (SELECT count(*) FROM target_customer_orders) AS target_count"""

CHECK_ENTITY_COUNT_SQL = """
SELECT 'customer_count_match' AS name,
       (SELECT count(*) FROM crm_customers)
         = (SELECT count(DISTINCT customer_id) FROM target_customer_orders) AS passed,
       (SELECT count(*) FROM crm_customers) AS source_count,
       (SELECT count(DISTINCT customer_id) FROM target_customer_orders) AS target_count"""

CHECK_NO_DUPLICATES_SQL = """
WITH d AS (SELECT DISTINCT customer_id, full_name, email, country, signup_ts
           FROM target_customer_orders),
     n AS (SELECT (SELECT count(*) FROM d)
                  - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM d)) AS dup)
SELECT 'no_duplicate_customer_ids' AS name, dup = 0 AS passed, dup AS duplicate_count,
       ['customer_id'] AS columns FROM n"""


def _canonical(c: str) -> str:
    x = f"trim(regexp_replace(lower({c}), '[\\s_]+', ' ', 'g'))"
    return (f"CASE {x} WHEN 'done' THEN 'completed' WHEN 'pending approval' THEN 'pending' "
            f"WHEN 'failed' THEN 'cancelled' WHEN 'canceled' THEN 'cancelled' ELSE {x} END")


STATUS_VOCABULARY_SQL = f"""
SELECT order_status, {_canonical('order_status')} AS canonical,
       {_status('order_status')} AS normalized_status, count(*) AS rows
FROM shop_orders GROUP BY order_status"""

_SOURCE_SURVIVORS = f"""
keyed AS (
  SELECT {_key('customer_id')} AS ck, customer_id, full_name, email, country, signup_ts,
         {_ts('signup_ts')} AS st
  FROM crm_customers WHERE {_key('customer_id')} IS NOT NULL),
survivors AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ck ORDER BY st DESC NULLS LAST,
           full_name ASC NULLS LAST, email ASC NULLS LAST, country ASC NULLS LAST,
           signup_ts ASC NULLS LAST, customer_id ASC NULLS LAST) AS rn
    FROM keyed) WHERE rn = 1)"""

COUNTRY_MAPPING_AUDIT_SQL = f"""
WITH {_SOURCE_SURVIVORS.replace("full_name ASC NULLS LAST, email ASC NULLS LAST, country ASC NULLS LAST,", "country ASC NULLS LAST,")},
     tgt AS (SELECT DISTINCT customer_id, country FROM target_customer_orders),
     j AS (SELECT s.country AS source_country, t.country AS target_country
           FROM survivors s JOIN tgt t ON s.ck = t.customer_id)
SELECT source_country, target_country, {_country('source_country')} AS expected,
       target_country IS NOT DISTINCT FROM {_country('source_country')} AS agrees,
       count(*) AS customers
FROM j GROUP BY source_country, target_country"""

_WS_ONLY = r"^[\s\x{0B}\x{85}\x{1C}-\x{1F}\p{Z}]*$"


def _null_profile_rows(table: str, columns: list[tuple[str, str]]) -> str:
    parts = []
    for name, kind in columns:
        nulls = f"count(*) FILTER (WHERE {name} IS NULL"
        nulls += f" OR isnan({name}))" if kind == "double" else ")"
        blanks = (f"count(*) FILTER (WHERE {name} IS NOT NULL AND regexp_matches({name}, "
                  f"'{_WS_ONLY}'))" if kind == "string" else "CAST(NULL AS BIGINT)")
        parts.append(f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS rows, "
                     f"{nulls} AS null_count, {blanks} AS blank_count FROM {table}")
    return "\nUNION ALL ".join(parts)


NULL_PROFILE_SQL = "\nUNION ALL ".join([
    _null_profile_rows("crm_customers", [(c, "string") for c in
                                         ("customer_id", "full_name", "email", "country",
                                          "signup_ts")]),
    _null_profile_rows("shop_orders", [("order_id", "bigint"), ("customer_ref", "bigint"),
                                       ("product_name", "string"), ("order_amount", "double"),
                                       ("order_status", "string"), ("created_at", "string")]),
    _null_profile_rows("target_customer_orders", [
        ("customer_id", "bigint"), ("full_name", "string"), ("email", "string"),
        ("country", "string"), ("signup_ts", "timestamp"), ("order_id", "bigint"),
        ("product_name", "string"), ("order_amount", "double"), ("order_status", "string"),
        ("normalized_status", "string"), ("created_at", "timestamp")]),
])

_TERMS = ("completed", "pending", "cancelled", "customer", "order", "email", "amount", "status")


def _overlap(order_filter: str) -> str:
    shared = " + ".join(f"(CASE WHEN contains(s.stext, '{w}') AND contains(t.ttext, '{w}') "
                        f"THEN 1 ELSE 0 END)" for w in _TERMS)
    return f"""
WITH {_SOURCE_SURVIVORS},
src AS (
  SELECT o.order_id, lower(to_json({{'customer': CASE WHEN s.ck IS NULL THEN NULL ELSE
         {{'customer_id': s.customer_id, 'full_name': s.full_name, 'email': s.email,
           'country': s.country, 'signup_ts': s.signup_ts}} END,
         'order': {{'order_id': o.order_id, 'customer_ref': o.customer_ref,
           'product_name': o.product_name, 'order_amount': o.order_amount,
           'order_status': o.order_status, 'created_at': o.created_at}}}})) AS stext
  FROM shop_orders o LEFT JOIN survivors s ON o.customer_ref = s.ck {order_filter}),
tgt AS (
  SELECT order_id, lower(to_json({{'customer_id': customer_id, 'full_name': full_name,
         'email': email, 'country': country, 'signup_ts': signup_ts, 'order_id': order_id,
         'product_name': product_name, 'order_amount': order_amount,
         'order_status': order_status, 'normalized_status': normalized_status,
         'created_at': created_at}})) AS ttext
  FROM target_customer_orders WHERE 1 = 1 {order_filter.replace('WHERE', 'AND')}),
per_row AS (
  SELECT t.order_id, CASE WHEN s.order_id IS NULL THEN -1 ELSE {shared} END AS k
  FROM tgt t LEFT JOIN src s ON t.order_id = s.order_id),
per_order AS (
  SELECT order_id, min(k) AS k,
         CAST(CASE WHEN min(k) < 0 THEN 0.0
              ELSE round(least(0.95, 0.55 + 0.06 * min(k)), 4) END AS DOUBLE) AS conf
  FROM per_row GROUP BY order_id)"""


OVERLAP_VERDICTS_SQL = _overlap("") + """
SELECT order_id, CAST(greatest(k, 0) AS INTEGER) AS terms_shared, conf >= 0.70 AS equivalent,
       conf AS confidence, 'offline-fallback' AS model, 'offline-fallback' AS mode,
       'local' AS provider
FROM per_order"""

JUDGE_SAMPLE_SQL = _overlap(
    "WHERE o.order_id IN (SELECT DISTINCT order_id FROM target_customer_orders "
    "ORDER BY order_id LIMIT 3)").replace(
    "AND o.order_id IN", "AND order_id IN") + """
SELECT p.order_id AS source_order_id, o.customer_ref AS source_customer_id,
       p.conf >= 0.70 AS equivalent, p.conf AS confidence, 'offline-fallback' AS model,
       'offline-fallback' AS mode, 'local' AS provider
FROM per_order p LEFT JOIN shop_orders o ON p.order_id = o.order_id"""

# Cells of target orders (in the source, once in the target) that differ from a correct
# migration; compared as (order_id, column_name) pairs.
MISMATCH_CELLS_SQL = _WIDE + """,
single AS (SELECT order_id FROM target_customer_orders GROUP BY 1 HAVING count(*) = 1),
t AS (SELECT * FROM target_customer_orders WHERE order_id IN (SELECT order_id FROM single)),
j AS (SELECT w.order_id, w.customer_id AS e1, t.customer_id AS t1, w.full_name AS e2,
             t.full_name AS t2, w.email AS e3, t.email AS t3, w.country AS e4, t.country AS t4,
             w.signup_ts AS e5, CAST(t.signup_ts AS TIMESTAMP) AS t5, w.product_name AS e6,
             t.product_name AS t6, w.order_amount AS e7, t.order_amount AS t7,
             w.order_status AS e8, t.order_status AS t8, w.normalized_status AS e9,
             t.normalized_status AS t9, w.created_at AS e10, CAST(t.created_at AS TIMESTAMP) AS t10
      FROM wide w JOIN t ON w.order_id = t.order_id)
SELECT order_id, 'customer_id' AS column_name FROM j WHERE e1 IS DISTINCT FROM t1
UNION ALL SELECT order_id, 'full_name' FROM j WHERE e2 IS DISTINCT FROM t2
UNION ALL SELECT order_id, 'email' FROM j WHERE e3 IS DISTINCT FROM t3
UNION ALL SELECT order_id, 'country' FROM j WHERE e4 IS DISTINCT FROM t4
UNION ALL SELECT order_id, 'signup_ts' FROM j WHERE e5 IS DISTINCT FROM t5
UNION ALL SELECT order_id, 'product_name' FROM j WHERE e6 IS DISTINCT FROM t6
UNION ALL SELECT order_id, 'order_amount' FROM j WHERE e7 IS DISTINCT FROM t7
UNION ALL SELECT order_id, 'order_status' FROM j WHERE e8 IS DISTINCT FROM t8
UNION ALL SELECT order_id, 'normalized_status' FROM j WHERE e9 IS DISTINCT FROM t9
UNION ALL SELECT order_id, 'created_at' FROM j WHERE e10 IS DISTINCT FROM t10"""


_VALUES = ["customer_id", "full_name", "email", "country", "signup_ts", "product_name", "order_amount",
           "order_status", "normalized_status", "created_at"]

REPAIR_TARGET_ORDERS_SQL = _WIDE + f""",
found AS (
  SELECT t.order_id AS tid, count(*) AS n,
         bool_and(w.order_id IS NOT NULL AND {' AND '.join(f't.{c} IS NOT DISTINCT FROM w.{c}' for c in _VALUES)}) AS exact
  FROM target_customer_orders t LEFT JOIN wide w ON t.order_id = w.order_id GROUP BY t.order_id)
SELECT coalesce(order_id, tid) AS order_id,
       CASE WHEN tid IS NULL THEN 'insert' WHEN order_id IS NULL THEN 'delete' ELSE 'update' END AS action,
       coalesce(n, 0) AS target_rows, {', '.join(_VALUES)}
FROM wide FULL JOIN found ON order_id = tid
WHERE tid IS NULL OR order_id IS NULL OR n > 1 OR NOT exact"""

_NULL_MAP = """MAP {'customer_id': (SELECT count(*) FILTER (WHERE customer_id IS NULL)
                                 FROM target_customer_orders),
                'order_id': (SELECT count(*) FILTER (WHERE order_id IS NULL)
                              FROM target_customer_orders),
                'email': (SELECT count(*) FILTER (WHERE email IS NULL)
                           FROM target_customer_orders)}"""

CHECK_NOT_NULL_SQL = f"""
SELECT 'critical_fields_not_null' AS name,
       list_max(map_values({_NULL_MAP})) = 0 AS passed,
       {_NULL_MAP} AS null_counts"""

RULE_SUITE_SQL = f"""
WITH e AS ({CHECK_ENTITY_COUNT_SQL}), r AS ({CHECK_ROW_COUNT_SQL}),
     d AS ({CHECK_NO_DUPLICATES_SQL}), n AS ({CHECK_NOT_NULL_SQL})
SELECT name, passed, source_count, target_count, CAST(NULL AS BIGINT) AS duplicate_count,
       CAST(NULL AS VARCHAR[]) AS columns, CAST(NULL AS MAP(VARCHAR, BIGINT)) AS null_counts
FROM e
UNION ALL SELECT name, passed, source_count, target_count, NULL, NULL, NULL FROM r
UNION ALL SELECT name, passed, NULL, NULL, duplicate_count, columns, NULL FROM d
UNION ALL SELECT name, passed, NULL, NULL, NULL, NULL, null_counts FROM n"""


EXPECTED_SQL: dict[str, str] = {
    "customer_order_360": CUSTOMER_ORDER_360_SQL,
    "migrate_customers": MIGRATED_CUSTOMERS_SQL,
    "migrate_orders": MIGRATED_ORDERS_SQL,
    "wide_table_preview": WIDE_TABLE_PREVIEW_SQL,
    "gated_migration": GATED_MIGRATION_SQL,
    "customer_profiles": CUSTOMER_PROFILES_SQL,
    "dataset_profile": DATASET_PROFILE_SQL,
    "revenue_by_country": REVENUE_BY_COUNTRY_SQL,
    "status_value_counts": STATUS_VALUE_COUNTS_SQL,
    "migration_row_counts": MIGRATION_ROW_COUNTS_SQL,
    "orphan_orders": ORPHAN_ORDERS_SQL,
    "customers_without_orders": CUSTOMERS_WITHOUT_ORDERS_SQL,
    "customer_key_quarantine": CUSTOMER_KEY_QUARANTINE_SQL,
    "bad_timestamp_quarantine": BAD_TIMESTAMP_QUARANTINE_SQL,
    "key_reconciliation": KEY_RECONCILIATION_SQL,
    "presence_counts": PRESENCE_COUNTS_SQL,
    "duplicate_target_orders": DUPLICATE_TARGET_ORDERS_SQL,
    "duplicate_source_customers": DUPLICATE_SOURCE_CUSTOMERS_SQL,
    "customer_reconciliation": CUSTOMER_RECONCILIATION_SQL,
    "revenue_reconciliation": REVENUE_RECONCILIATION_SQL,
    "status_mapping_audit": STATUS_MAPPING_AUDIT_SQL,
    "check_row_count": CHECK_ROW_COUNT_SQL,
    "check_entity_count": CHECK_ENTITY_COUNT_SQL,
    "check_no_duplicates": CHECK_NO_DUPLICATES_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "rule_suite": RULE_SUITE_SQL,
    "status_vocabulary": STATUS_VOCABULARY_SQL,
    "country_mapping_audit": COUNTRY_MAPPING_AUDIT_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "repair_target_orders": REPAIR_TARGET_ORDERS_SQL,
    "overlap_verdicts": OVERLAP_VERDICTS_SQL,
    "judge_sample": JUDGE_SAMPLE_SQL,
}
