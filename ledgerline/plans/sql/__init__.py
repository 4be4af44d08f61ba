"""Reference SQL (DuckDB dialect) stating what jobs return, used to test them.

Every statement reads the raw landing tables under their own names
(``online_orders``, ``retail_sales``, ``wholesale_invoices``, ...). The master
is written once (``master.sql``) and the KPIs are plain aggregations over it.
Money is summed as DECIMAL like the Spark jobs, and rounding is half to even
on the scaled value.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def union_sql() -> str:
    """The three feeds conformed and stacked (``union.sql``)."""
    return (_HERE / "union.sql").read_text()


def _steps(final_select: str) -> str:
    """The cleaning-step CTEs (``cleaning_steps.sql``) over the union, then ``final_select``."""
    return f"WITH stacked AS ({union_sql()}),\n{(_HERE / 'cleaning_steps.sql').read_text()}\n{final_select}"


def deduped_sql() -> str:
    """Rows after deduplication, returns still present, with calendar columns."""
    return _steps("SELECT * FROM calendar")


def master_sql() -> str:
    """The master table over the raw feed tables."""
    return _steps("SELECT * FROM calendar WHERE is_returned = 0")


STEP_COLUMNS = "transaction_id, date, category, revenue, is_returned, source_rank, batch_id, line_no, loaded_at"


def load_feed_sql(rank: int) -> str:
    return f"SELECT * FROM ({union_sql()}) u WHERE source_rank = {rank}"


def drop_null_dates_sql() -> str:
    return _steps(f"SELECT {STEP_COLUMNS} FROM dated")


def impute_group_median_sql() -> str:
    return _steps(f"SELECT {STEP_COLUMNS} FROM imputed")


def trim_upper_quantile_sql() -> str:
    return _steps(f"SELECT {STEP_COLUMNS}, revenue_cap FROM trimmed")


def dedup_keep_first_sql() -> str:
    return _steps(f"SELECT {STEP_COLUMNS} FROM deduped")


def exclude_returns_sql() -> str:
    return _steps(f"SELECT {STEP_COLUMNS} FROM deduped WHERE is_returned = 0")


def calendar_columns_sql() -> str:
    return _steps("SELECT transaction_id, date, year, month, quarter, month_name, week FROM calendar WHERE is_returned = 0")


def _over_deduped(select: str) -> str:
    return f"WITH deduped AS ({deduped_sql()})\n{select}"


def _over_master(select: str) -> str:
    return f"WITH master AS ({master_sql()})\n{select}"


def _r(expr: str, digits: int) -> str:
    """Half to even on the decimal that a double prints as, so 1.005 is a tie."""
    return f"CAST(round_even(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,12)), {digits}) AS DOUBLE)"


MONEY = "CAST(sum(CAST(revenue AS DECIMAL(18,4))) AS DOUBLE)"


def revenue_summary_sql() -> str:
    return _over_master(
        f"SELECT {_r(f'coalesce({MONEY}, 0)', 2)} AS total_revenue, count(*) AS total_orders, "
        f"{_r(f'{MONEY} / nullif(count(*), 0)', 2)} AS avg_order_value FROM master"
    )


def quarterly_revenue_sql() -> str:
    return _over_master(f"SELECT quarter, {MONEY} AS revenue FROM master GROUP BY quarter ORDER BY quarter")


def quarter_monthly_revenue_sql() -> str:
    return _over_master(f"SELECT month, {MONEY} AS revenue FROM master WHERE quarter = 4 GROUP BY month ORDER BY month")


def quarter_growth_sql() -> str:
    q3 = "CAST(sum(CAST(revenue AS DECIMAL(18,4))) FILTER (WHERE quarter = 3) AS DOUBLE)"
    q4 = "CAST(sum(CAST(revenue AS DECIMAL(18,4))) FILTER (WHERE quarter = 4) AS DOUBLE)"
    return _over_master(
        f"SELECT {_r(q3, 2)} AS q3_revenue, {_r(q4, 2)} AS q4_revenue, "
        f"{_r(f'({q4} - {q3}) / nullif({q3}, 0) * 100', 1)} AS q4_vs_q3_growth_pct FROM master"
    )


def _grouped(key: str, extra: str = "") -> str:
    return (
        f"SELECT {key}, {MONEY} AS _rev, count(transaction_id) AS total_orders, count(revenue) AS _n, "
        f"avg(quantity) AS _qty FROM master WHERE {key} IS NOT NULL GROUP BY {key}"
    )


def category_performance_sql() -> str:
    return _over_master(
        f"SELECT category, {_r('_rev', 2)} AS total_revenue, total_orders, {_r('_rev / nullif(_n, 0)', 2)} AS avg_order_value, "
        f"{_r('_qty', 2)} AS avg_quantity, {_r('_rev / nullif(sum(_rev) OVER (), 0) * 100', 1)} AS revenue_share_pct, "
        f"CAST(row_number() OVER (ORDER BY _rev DESC, category) AS INTEGER) AS position "
        f"FROM ({_grouped('category')}) g ORDER BY position"
    )


def top_categories_sql() -> str:
    return (
        "SELECT position, category, total_revenue, total_orders, avg_order_value, avg_quantity, revenue_share_pct "
        f"FROM ({category_performance_sql()}) p WHERE position <= 3 ORDER BY position"
    )


def region_revenue_sql() -> str:
    return _over_master(
        f"SELECT region, {_r('_rev', 2)} AS total_revenue, total_orders, "
        f"CAST(row_number() OVER (ORDER BY _rev DESC, region) AS INTEGER) AS position "
        f"FROM ({_grouped('region')}) g ORDER BY position"
    )


def channel_revenue_sql() -> str:
    return _over_master(
        f"SELECT channel, {_r('_rev', 2)} AS total_revenue, total_orders, "
        f"{_r('_rev / nullif(sum(_rev) OVER (), 0) * 100', 1)} AS share_pct, "
        f"CAST(row_number() OVER (ORDER BY _rev DESC, channel) AS INTEGER) AS position "
        f"FROM ({_grouped('channel')}) g ORDER BY position"
    )


def category_quarter_pivot_sql() -> str:
    cells = ", ".join(
        f"CAST(sum(CAST(revenue AS DECIMAL(18,4))) FILTER (WHERE quarter = {q}) AS DOUBLE) AS q{q}" for q in (1, 2, 3, 4)
    )
    return _over_master(f"SELECT category, {cells} FROM master WHERE category IS NOT NULL GROUP BY category ORDER BY category")


def share_of_total_sql() -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, {MONEY} AS revenue FROM master "
        f"WHERE {d} IS NOT NULL GROUP BY {d}"
        for d in ("category", "region", "channel", "payment_method")
    )
    return _over_master(
        f"SELECT dimension, value, revenue, {_r('revenue / nullif(sum(revenue) OVER (PARTITION BY dimension), 0) * 100', 1)} "
        f"AS share_pct FROM ({parts}) s ORDER BY dimension, value"
    )


def monthly_trend_sql() -> str:
    return _over_master(
        f"SELECT month, month_name, {_r('_rev', 2)} AS revenue, orders, "
        f"{_r('(_rev / nullif(lag(_rev) OVER (ORDER BY month), 0) - 1) * 100', 2)} AS mom_growth_pct "
        f"FROM (SELECT month, month_name, {MONEY} AS _rev, count(transaction_id) AS orders FROM master "
        f"GROUP BY month, month_name) g ORDER BY month"
    )


def weekly_revenue_sql() -> str:
    return _over_master(
        f"SELECT week, revenue, orders, {_r('revenue / nullif(_rows, 0)', 2)} AS avg_order_value FROM ("
        f"SELECT week, {MONEY} AS revenue, count(transaction_id) AS orders, count(*) AS _rows FROM master GROUP BY week) g "
        f"ORDER BY week"
    )


def sales_cube_sql() -> str:
    return _over_master(
        f"SELECT year, quarter, month, category, region, channel, {MONEY} AS revenue, count(*) AS rows, "
        f"count(transaction_id) AS orders, CAST(sum(quantity) AS BIGINT) AS quantity FROM master "
        f"GROUP BY year, quarter, month, category, region, channel"
    )


def check_min_rows_sql(min_rows: int = 10_000) -> str:
    return _over_master(
        f"SELECT 'min_rows' AS \"check\", 'rows' AS subject, CAST(count(*) AS DOUBLE) AS observed, "
        f"count(*) >= {min_rows} AS passed FROM master"
    )


def check_positive_sql() -> str:
    return _over_master(
        "SELECT 'positive' AS \"check\", 'revenue' AS subject, "
        "CAST(count(*) FILTER (WHERE revenue IS NULL OR revenue <= 0) AS DOUBLE) AS observed, "
        "count(*) FILTER (WHERE revenue IS NULL OR revenue <= 0) = 0 AS passed FROM master"
    )


def return_rate_overall_sql() -> str:
    return _over_deduped(
        "SELECT CAST(coalesce(sum(is_returned), 0) AS BIGINT) AS returns, count(*) AS total_rows, "
        f"{_r('coalesce(sum(is_returned), 0) / nullif(count(*), 0) * 100', 2)} AS overall_return_rate_pct FROM deduped"
    )


def return_rate_by_sql(key: str) -> str:
    return _over_deduped(
        f"SELECT {key}, CAST(coalesce(sum(is_returned), 0) AS BIGINT) AS returns, count(is_returned) AS total, "
        f"{_r('coalesce(sum(is_returned), 0) / nullif(count(is_returned), 0) * 100', 2)} AS return_rate_pct "
        f"FROM deduped WHERE {key} IS NOT NULL GROUP BY {key} ORDER BY {key}"
    )


def quarterly_revenue_by_year_sql() -> str:
    return _over_master(
        f"SELECT year, quarter, revenue, orders, "
        f"{_r('(revenue / nullif(lag(revenue) OVER (PARTITION BY year ORDER BY quarter), 0) - 1) * 100', 1)} AS qoq_growth_pct "
        f"FROM (SELECT year, quarter, {MONEY} AS revenue, count(transaction_id) AS orders FROM master "
        f"GROUP BY year, quarter) g ORDER BY year, quarter"
    )


def monthly_trend_by_year_sql() -> str:
    return _over_master(
        f"SELECT year, month, month_name, {_r('_rev', 2)} AS revenue, orders, "
        f"{_r('(_rev / nullif(lag(_rev) OVER (PARTITION BY year ORDER BY month), 0) - 1) * 100', 2)} AS mom_growth_pct "
        f"FROM (SELECT year, month, month_name, {MONEY} AS _rev, count(transaction_id) AS orders FROM master "
        f"GROUP BY year, month, month_name) g ORDER BY year, month"
    )


def category_quarter_growth_sql() -> str:
    q3 = "CAST(sum(CAST(revenue AS DECIMAL(18,4))) FILTER (WHERE quarter = 3) AS DOUBLE)"
    q4 = "CAST(sum(CAST(revenue AS DECIMAL(18,4))) FILTER (WHERE quarter = 4) AS DOUBLE)"
    return _over_master(
        f"SELECT category, {_r(q3, 2)} AS q3_revenue, {_r(q4, 2)} AS q4_revenue, "
        f"{_r(f'({q4} - {q3}) / nullif({q3}, 0) * 100', 1)} AS growth_pct FROM master "
        f"WHERE category IS NOT NULL GROUP BY category ORDER BY category"
    )


def top_customers_sql(k: int = 10) -> str:
    return _over_master(
        f"SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS position, customer_id, revenue, orders, "
        f"{_r('revenue / nullif(total, 0) * 100', 2)} AS share_pct FROM ("
        f"SELECT customer_id, {MONEY} AS revenue, count(*) AS orders, "
        f"sum(CAST(sum(CAST(revenue AS DECIMAL(18,4))) AS DOUBLE)) OVER () AS total "
        f"FROM master WHERE customer_id IS NOT NULL GROUP BY customer_id) g "
        f"ORDER BY revenue DESC, customer_id LIMIT {k}"
    )


def check_not_null_sql() -> str:
    parts = " UNION ALL ".join(
        f"SELECT 'not_null' AS \"check\", '{c}' AS subject, CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) AS observed, "
        f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM master"
        for c in ("date", "revenue", "category", "region")
    )
    return _over_master(parts)


def check_allowed_values_sql() -> str:
    bad = "count(*) FILTER (WHERE quarter IS NULL OR quarter NOT IN (1, 2, 3, 4))"
    return _over_master(
        f"SELECT 'allowed_values' AS \"check\", 'quarter' AS subject, CAST({bad} AS DOUBLE) AS observed, {bad} = 0 AS passed FROM master"
    )


def check_unique_key_sql() -> str:
    dup = "(count(*) - count(DISTINCT transaction_id) - CASE WHEN count(*) > count(transaction_id) THEN 1 ELSE 0 END)"
    return _over_master(
        f"SELECT 'unique_key' AS \"check\", 'transaction_id' AS subject, CAST({dup} AS DOUBLE) AS observed, "
        f"{dup} = 0 AS passed FROM master"
    )


def dash_monthly_sql() -> str:
    return _over_master(
        f"SELECT month, month_name, revenue, revenue / 1000000.0 AS revenue_millions, month >= 10 AS is_q4 FROM ("
        f"SELECT month, month_name, {MONEY} AS revenue FROM master GROUP BY month, month_name) g ORDER BY month"
    )


def dash_region_share_sql() -> str:
    share = _r("revenue / nullif(sum(revenue) OVER (), 0) * 100", 1)
    return _over_master(
        f"SELECT region, revenue, share_pct, printf('%.1f%%', share_pct) AS share_label FROM ("
        f"SELECT region, revenue, {share} AS share_pct FROM ("
        f"SELECT region, {MONEY} AS revenue FROM master WHERE region IS NOT NULL GROUP BY region) g) s ORDER BY region"
    )


def daily_revenue_sql() -> str:
    return _over_master(f"SELECT date, {MONEY} AS revenue, count(transaction_id) AS orders FROM master GROUP BY date ORDER BY date")


def customer_repeat_rate_sql() -> str:
    return _over_master(
        "SELECT channel, count(*) AS customers, count(*) FILTER (WHERE _rows > 1) AS repeat_customers, "
        f"{_r('count(*) FILTER (WHERE _rows > 1) / nullif(count(*), 0) * 100', 2)} AS repeat_customer_pct, "
        f"{_r('coalesce(sum(_rev) FILTER (WHERE _rows > 1), 0) / nullif(sum(_rev), 0) * 100', 1)} AS repeat_revenue_pct "
        f"FROM (SELECT channel, customer_id, count(*) AS _rows, {MONEY} AS _rev FROM master "
        "WHERE channel IS NOT NULL AND customer_id IS NOT NULL GROUP BY channel, customer_id) c GROUP BY channel ORDER BY channel"
    )


def category_region_matrix_sql() -> str:
    return _over_master(
        f"SELECT category, region, revenue, orders, "
        f"{_r('revenue / nullif(sum(revenue) OVER (PARTITION BY category), 0) * 100', 1)} AS category_share_pct FROM ("
        f"SELECT category, region, {MONEY} AS revenue, count(transaction_id) AS orders FROM master "
        "WHERE category IS NOT NULL AND region IS NOT NULL GROUP BY category, region) g ORDER BY category, region"
    )
