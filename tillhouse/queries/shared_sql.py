"""SQL fragments shared by multiple queries."""

from tillhouse.schemas import LINE_COLUMNS

LINE_SQL = ", ".join(LINE_COLUMNS)
MONTH_SQL = "year(invoice_date)::INT AS year, month(invoice_date)::INT AS month"
VALID_SQL = """customer_id IS NOT NULL AND invoice NOT LIKE 'C%' AND price > 0
    AND quantity BETWEEN -10000 AND 10000 AND description IS NOT NULL"""
LINES_WITH_FEED_SQL = f"(SELECT {LINE_SQL} FROM invoice_lines UNION ALL SELECT {LINE_SQL} FROM invoice_feed)"


def build_clean_lines_sql(select_sql: str, source: str = "invoice_lines") -> str:
    """Wrap `select_sql` in a query that defines the clean, sales, invoices, customers and products CTEs."""
    return f"""
WITH clean AS (
    SELECT *, {MONTH_SQL}, quantity < 0 AS is_return, (quantity * price::DECIMAL(28,2))::DECIMAL(18,2) AS revenue
    FROM (SELECT DISTINCT {LINE_SQL} FROM {source} WHERE {VALID_SQL})
), sales AS (
    SELECT * FROM clean WHERE quantity >= 0
), invoices AS (
    SELECT invoice AS invoice_id, customer_id, country, invoice_date, year, month,
        hour(invoice_date)::INT AS hour, dayname(invoice_date) AS day_name, count(*) OVER own AS total_items,
        (sum(revenue) OVER own)::DECIMAL(28,2) AS total_revenue, bool_or(is_return) OVER own AS has_returns
    FROM clean WINDOW own AS (PARTITION BY invoice)
    QUALIFY row_number() OVER (PARTITION BY invoice ORDER BY invoice_date, customer_id, country) = 1
), customer_totals AS (
    SELECT customer_id, first(country ORDER BY invoice_date, country) AS country,
        count(DISTINCT invoice) AS frequency, sum(quantity)::BIGINT AS total_items_purchased,
        sum(revenue)::DECIMAL(28,2) AS total_revenue, avg(revenue) AS average_basket_value,
        avg(quantity) AS average_basket_size, min(invoice_date) AS first_purchase_date,
        max(invoice_date) AS last_purchase_date,
        ((SELECT max(invoice_date) FROM sales)::DATE - max(invoice_date)::DATE)::INT AS recency_days,
        sum(revenue)::DECIMAL(28,2) AS monetary
    FROM sales GROUP BY customer_id
), customer_buckets AS (
    SELECT *, ntile(5) OVER (ORDER BY recency_days NULLS FIRST, customer_id) AS r,
        ntile(5) OVER (ORDER BY frequency DESC, customer_id) AS f,
        ntile(5) OVER (ORDER BY monetary DESC, customer_id) AS m
    FROM customer_totals
), customers AS (
    SELECT * EXCLUDE (r, f, m), ((r + f + m) // 3)::INT AS rfm_score,
        CASE WHEN r + f + m >= 12 THEN 'High Value' WHEN r + f + m >= 9 THEN 'Medium Value'
            ELSE 'Low Value' END AS customer_segment
    FROM customer_buckets
), products AS (
    SELECT stock_code, description, sum(quantity)::BIGINT AS total_quantity_sold,
        sum(revenue)::DECIMAL(28,2) AS total_revenue, count(DISTINCT invoice) AS total_orders,
        avg(price) AS average_price, list_sort(list_distinct(list(country))) AS countries_sold,
        count(DISTINCT country)::INT AS country_count,
        row_number() OVER (ORDER BY sum(quantity) DESC, stock_code NULLS FIRST, description) AS popularity_rank
    FROM sales GROUP BY stock_code, description
)
SELECT * FROM ({select_sql})"""
