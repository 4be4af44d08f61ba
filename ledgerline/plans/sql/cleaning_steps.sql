-- Cleaning steps over the conformed union (``stacked``), written independently in
-- DuckDB SQL: drop undated rows, impute category medians, trim above the 0.999
-- quantile, keep the first row per id. The final SELECT is supplied by the caller.
dated AS (SELECT * FROM stacked WHERE date IS NOT NULL),
medians AS (
    SELECT category, median(revenue) AS m FROM dated WHERE category IS NOT NULL AND revenue IS NOT NULL GROUP BY category
),
imputed AS (
    SELECT d.* REPLACE (coalesce(d.revenue, m.m) AS revenue) FROM dated d LEFT JOIN medians m ON d.category = m.category
),
cap AS (SELECT quantile_cont(revenue, 0.999) AS c FROM imputed),
trimmed AS (SELECT i.*, cap.c AS revenue_cap FROM imputed i, cap WHERE i.revenue <= cap.c),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY source_rank, loaded_at, batch_id, line_no) AS rn
    FROM trimmed
),
deduped AS (SELECT * EXCLUDE (rn, revenue_cap) FROM ranked WHERE rn = 1),
calendar AS (
    SELECT transaction_id, date, product_name, category, region, channel, quantity, unit_price, revenue,
           payment_method, customer_id, discount_pct, is_returned,
           CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
           CAST(quarter(date) AS INTEGER) AS quarter, strftime(date, '%b') AS month_name,
           CAST(weekofyear(date) AS INTEGER) AS week
    FROM deduped
)
