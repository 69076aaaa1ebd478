"""Reference SQL (DuckDB dialect) for the prepared, de-duplicated shop tables.

The raw exports are registered as views under their own names. These common
table expressions restate the typing steps independently of Spark, so every
report can be checked against a second engine. Report modules append their
own SELECT to :data:`PREPARED_TABLES_SQL`.
"""

PREPARED_TABLES_SQL = """
WITH
p_country_rows AS (
  SELECT code, name, population, row_number() OVER () AS country_code FROM shop_countries
),
p_code_map AS (SELECT code, max(country_code) AS country_code FROM p_country_rows GROUP BY code),
p_countries AS (SELECT country_code, name, CAST(population AS INTEGER) AS population FROM p_country_rows),
p_entries AS (
  SELECT payload_id, unnest(generate_series(1, len(l))) AS pos, unnest(l) AS e
  FROM (SELECT payload_id,
               from_json(body, '[{"slug":"VARCHAR","name":"VARCHAR"}]') AS l
        FROM category_payload)
),
p_names AS (
  SELECT slug, name FROM (
    SELECT e.slug AS slug, e.name AS name,
           row_number() OVER (PARTITION BY e.slug ORDER BY payload_id DESC, pos DESC) AS rn
    FROM p_entries WHERE e.slug IS NOT NULL)
  WHERE rn = 1
),
p_categories AS (
  SELECT c.id AS category_id, c.slug,
         CASE WHEN (c.name IS NULL OR c.name = '') AND n.slug IS NOT NULL THEN n.name ELSE c.name END AS name,
         c.name AS name_before, n.slug IS NOT NULL AS has_entry
  FROM shop_categories c LEFT JOIN p_names n ON c.slug = n.slug
),
p_region_rows AS (
  SELECT *, row_number() OVER () AS shipping_regions_id FROM shop_shipping_regions
),
p_shipping_regions AS (
  SELECT r.shipping_regions_id, r.region, r.shipping_zone, r.estimated_days, m.country_code
  FROM p_region_rows r LEFT JOIN p_code_map m ON r.country_code = m.code
),
p_users_all AS (
  SELECT u.id AS user_id, u.name, u.email,
         CAST(replace(u.created_at, 'T', ' ') AS TIMESTAMP) AS created_at, m.country_code
  FROM shop_users u LEFT JOIN p_code_map m ON u.country_code = m.code
),
p_users AS (SELECT DISTINCT * FROM p_users_all),
p_products AS (SELECT id AS product_id, name, price, category_id FROM shop_products),
p_detail_rows AS (
  SELECT row_number() OVER () AS product_details_id, product_id, stock,
         CAST(trunc(rating) AS INTEGER) AS rating, CAST(trunc(weight) AS INTEGER) AS weight
  FROM shop_product_details
),
p_latest_details AS (
  SELECT product_id, stock, rating, weight, detail_rows FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY product_details_id DESC) AS rn,
           count(*) OVER (PARTITION BY product_id) AS detail_rows
    FROM p_detail_rows)
  WHERE rn = 1
),
p_orders_all AS (
  SELECT id AS order_id, CAST(replace(order_date, 'T', ' ') AS TIMESTAMP) AS created_at,
         total_amount, user_id
  FROM shop_orders
),
p_orders AS (SELECT DISTINCT * FROM p_orders_all),
p_items AS (
  SELECT DISTINCT id AS order_items_id, quantity, unit_price, order_id, product_id FROM shop_order_items
),
p_product_categories AS (
  SELECT p.product_id, c.name AS categoria
  FROM p_products p JOIN p_categories c ON p.category_id = c.category_id
),
p_categorized_order_lines AS (
  SELECT i.*, o.created_at, o.user_id, o.total_amount, pc.categoria,
         CAST(year(o.created_at) AS INTEGER) AS anio, i.quantity * i.unit_price AS revenue
  FROM p_items i JOIN p_orders o ON i.order_id = o.order_id
  JOIN p_product_categories pc ON i.product_id = pc.product_id
)
"""


def sql_avg6(column: str) -> str:
    """Exact mean of a non-negative DECIMAL(10,2) column, rounded half up to 6 places."""
    cents = f"CAST(sum({column}) * 100 AS HUGEINT)"
    n = f"count({column})"
    return (f"CAST(CAST((2 * {cents} * 10000 + {n}) // (2 * {n}) AS DECIMAL(38,0)) * 0.000001 "
            f"AS DECIMAL(14,6))")
