-- The three feeds conformed and stacked, written independently in DuckDB SQL over
-- the raw feed tables: renamed, missing-value tokens and NaN to NULL, dates read by
-- the feed pattern, retail regions title-cased; online, then retail, then wholesale.
WITH tokens AS (
    SELECT ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
            '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'] AS t
),
online AS (
    SELECT
        CASE WHEN list_contains(t, order_id) THEN NULL ELSE order_id END AS transaction_id,
        CASE WHEN regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
        CASE WHEN list_contains(t, product) THEN NULL ELSE product END AS product_name,
        CASE WHEN list_contains(t, category) THEN NULL ELSE category END AS category,
        CASE WHEN list_contains(t, region) THEN NULL ELSE region END AS region,
        CASE WHEN list_contains(t, channel) THEN NULL ELSE channel END AS channel,
        quantity,
        CASE WHEN lower(CAST(unit_price AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE unit_price END AS unit_price,
        CASE WHEN lower(CAST(revenue AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE revenue END AS revenue,
        CASE WHEN list_contains(t, payment_method) THEN NULL ELSE payment_method END AS payment_method,
        CASE WHEN list_contains(t, customer_id) THEN NULL ELSE customer_id END AS customer_id,
        CASE WHEN lower(CAST(discount_pct AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE discount_pct END AS discount_pct,
        return_flag AS is_returned,
        0 AS source_rank, batch_id, line_no, loaded_at
    FROM online_orders, tokens
),
retail AS (
    SELECT
        CASE WHEN list_contains(t, transaction_id) THEN NULL ELSE transaction_id END AS transaction_id,
        CASE WHEN regexp_full_match(sale_date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(sale_date, '%d/%m/%Y') AS DATE) END AS date,
        CASE WHEN list_contains(t, item_name) THEN NULL ELSE item_name END AS product_name,
        CASE WHEN list_contains(t, product_cat) THEN NULL ELSE product_cat END AS category,
        CASE WHEN store_region IS NULL OR list_contains(t, store_region) THEN NULL
             ELSE array_to_string(list_transform(regexp_extract_all(store_region, '(\p{L}+|\P{L}+)'),
                  lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END AS region,
        CASE WHEN list_contains(t, sales_channel) THEN NULL ELSE sales_channel END AS channel,
        qty_sold AS quantity,
        CASE WHEN lower(CAST(price_each AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE price_each END AS unit_price,
        CASE WHEN lower(CAST(total_revenue AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE total_revenue END AS revenue,
        CASE WHEN list_contains(t, payment) THEN NULL ELSE payment END AS payment_method,
        CASE WHEN list_contains(t, cust_id) THEN NULL ELSE cust_id END AS customer_id,
        CASE WHEN lower(CAST(discount AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE discount END AS discount_pct,
        returned AS is_returned,
        1 AS source_rank, batch_id, line_no, loaded_at
    FROM retail_sales, tokens
),
wholesale AS (
    SELECT
        CASE WHEN list_contains(t, ref_number) THEN NULL ELSE ref_number END AS transaction_id,
        CASE WHEN regexp_full_match(invoice_date, '\d{4}/\d{1,2}/\d{1,2}') THEN CAST(try_strptime(invoice_date, '%Y/%m/%d') AS DATE) END AS date,
        CASE WHEN list_contains(t, product_name) THEN NULL ELSE product_name END AS product_name,
        CASE WHEN list_contains(t, category) THEN NULL ELSE category END AS category,
        CASE WHEN list_contains(t, territory) THEN NULL ELSE territory END AS region,
        CASE WHEN list_contains(t, channel) THEN NULL ELSE channel END AS channel,
        units AS quantity,
        CASE WHEN lower(CAST(unit_cost AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE unit_cost END AS unit_price,
        CASE WHEN lower(CAST(gross_revenue AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE gross_revenue END AS revenue,
        CASE WHEN list_contains(t, payment_type) THEN NULL ELSE payment_type END AS payment_method,
        CASE WHEN list_contains(t, account_id) THEN NULL ELSE account_id END AS customer_id,
        CASE WHEN lower(CAST(promo_rate AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE promo_rate END AS discount_pct,
        is_returned,
        2 AS source_rank, batch_id, line_no, loaded_at
    FROM wholesale_invoices, tokens
)
SELECT * FROM online UNION ALL SELECT * FROM retail UNION ALL SELECT * FROM wholesale
