"""DuckDB reference queries that tests compare against the PySpark business reports."""

from proofbox.functions.sql import (
    mean_rating_sql,
    month,
    status,
    reputation_tier_sql,
    trim_spaces,
    rounded_quotient,
)
from proofbox.models.sql import SILVER_TRANSACTIONS_SQL, WITH_MODELS, WITH_SILVER

_WITH_DATED_SALES = f"""{WITH_SILVER}, sales AS (
    SELECT *, {month("transaction_date")} AS sales_month, coalesce(total_price, 0) AS amount
    FROM silver_transactions WHERE transaction_date IS NOT NULL
)"""

SALES_CUBE_SQL = f"""{WITH_MODELS}
SELECT grouping(franchise_country, sales_month, product)::INT AS rolled_up,
       franchise_country, sales_month, product, coalesce(sum(total_price), 0)::BIGINT AS revenue,
       sum(quantity)::BIGINT AS units, count(DISTINCT transaction_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers
FROM (SELECT *, {month("transaction_date")} AS sales_month FROM gold_fact_sales)
GROUP BY CUBE (franchise_country, sales_month, product) HAVING count(*) > 0
"""

SUPPLIER_EXPOSURE_SQL = f"""{_WITH_DATED_SALES},
months AS (SELECT sales_month, sum(amount) AS whole FROM sales GROUP BY ALL),
approvals AS (SELECT supplier_id, max(is_approved) AS approved FROM silver_suppliers GROUP BY ALL)
SELECT supplier_id, sales_month,
       if(approved IS NULL, 'unknown', if(approved, 'approved', 'unapproved')) AS supplier_status,
       count(DISTINCT franchise_id) AS franchise_count, sum(amount)::BIGINT AS revenue,
       100 * revenue / nullif(whole, 0) AS pct_of_month
FROM sales JOIN months USING (sales_month)
LEFT JOIN (SELECT DISTINCT franchise_id, supplier_id FROM silver_franchises) USING (franchise_id)
LEFT JOIN approvals USING (supplier_id)
GROUP BY supplier_id, sales_month, approved, whole
"""

FRANCHISE_MONTH_MOVEMENT_SQL = f"""{_WITH_DATED_SALES},
calendar AS (
    SELECT franchise_id,
           unnest(generate_series(min(sales_month), max(sales_month), INTERVAL 1 MONTH))::DATE
               AS sales_month
    FROM sales GROUP BY franchise_id
),
ranked AS (
    SELECT franchise_id, sales_month, coalesce(sum(amount), 0)::BIGINT AS revenue,
           (rank() OVER (PARTITION BY sales_month ORDER BY revenue DESC))::INT AS revenue_rank
    FROM calendar LEFT JOIN sales USING (franchise_id, sales_month)
    GROUP BY franchise_id, sales_month
)
SELECT franchise_id, sales_month, revenue,
       if(lag(revenue) OVER shop > 0,
          100 * (revenue - lag(revenue) OVER shop) / lag(revenue) OVER shop, NULL) AS growth_pct,
       revenue + lag(revenue, 1, 0) OVER shop + lag(revenue, 2, 0) OVER shop AS revenue_3_months,
       revenue_rank, lag(revenue_rank) OVER shop - revenue_rank AS rank_gain
FROM ranked WINDOW shop AS (PARTITION BY franchise_id ORDER BY sales_month)
"""

REPUTATION_AND_REVENUE_SQL = f"""{_WITH_DATED_SALES},
monthly AS (
    SELECT franchise_id, sales_month, sum(amount)::BIGINT AS revenue,
           count(DISTINCT customer_id) AS unique_customers
    FROM sales GROUP BY ALL
)
SELECT monthly.*, count(star_rating) AS prior_ratings,
       {mean_rating_sql("star_rating")} AS prior_avg_rating,
       {reputation_tier_sql("prior_avg_rating")} AS reputation_tier
FROM monthly LEFT JOIN silver_customer_reviews review
    ON review.franchise_id = monthly.franchise_id AND review_date < sales_month
GROUP BY monthly.franchise_id, sales_month, revenue, unique_customers
"""

CUSTOMER_TOP_PRODUCT_SQL = f"""{WITH_SILVER}
SELECT customer_id,
       first(product ORDER BY spend DESC NULLS LAST, product NULLS LAST) AS top_product,
       max(spend)::BIGINT AS product_revenue, sum(spend)::BIGINT AS customer_revenue,
       {rounded_quotient("100 * product_revenue", "customer_revenue")} AS pct_of_customer_revenue
FROM (SELECT customer_id, product, sum(total_price) AS spend FROM silver_transactions GROUP BY ALL)
GROUP BY customer_id
"""

CUSTOMER_STATUS_MIGRATION_SQL = f"""{_WITH_DATED_SALES},
month_ends AS (
    SELECT last_day(generate_series) AS month_end
    FROM generate_series(DATE '2022-12-01', DATE '2024-06-01', INTERVAL 1 MONTH)
),
standings AS (
    SELECT customer_id, month_end, {status("month_end - max(transaction_date)")} AS to_status
    FROM sales JOIN month_ends ON transaction_date <= month_end GROUP BY customer_id, month_end
),
moves AS (
    SELECT *, lag(to_status, 1, 'New') OVER (PARTITION BY customer_id ORDER BY month_end)
        AS from_status
    FROM standings
)
SELECT month_end, from_status, to_status, count(*) AS customer_count
FROM moves WHERE month_end >= DATE '2023-01-31' GROUP BY ALL
"""

PURCHASE_CADENCE_SQL = f"""{_WITH_DATED_SALES},
gaps AS (
    SELECT customer_id, transaction_date - lag(transaction_date) OVER (
        PARTITION BY customer_id ORDER BY transaction_date) AS gap
    FROM (SELECT DISTINCT customer_id, transaction_date FROM sales)
)
SELECT customer_id, count(*) AS purchase_days, avg(gap) AS mean_gap, median(gap) AS median_gap,
       max(gap)::INT AS longest_gap, count(*) FILTER (gap BETWEEN 31 AND 90) AS returns_from_risk,
       count(*) FILTER (gap > 90) AS returns_from_churn
FROM gaps GROUP BY customer_id HAVING purchase_days > 1
"""

COHORT_RETENTION_SQL = f"""{_WITH_DATED_SALES},
members AS (
    SELECT customer_id, min(sales_month) AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM sales GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, sales_month)::INT AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention, sum(amount)::BIGINT AS revenue,
       sum(revenue) OVER (PARTITION BY cohort_month ORDER BY sales_month) / cohort_size
           AS value_per_customer
FROM sales JOIN members USING (customer_id) GROUP BY cohort_month, sales_month, cohort_size
"""

CUSTOMER_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE contacts AS (
    SELECT DISTINCT customerid AS customer_id, unnest([
        'email ' || nullif(lower({trim_spaces("email_address")}), ''),
        'phone ' || nullif(regexp_replace(phone_number, '[^0-9]', '', 'g'), '')]) AS contact
    FROM sales_customers WHERE customerid IS NOT NULL
),
links AS (
    SELECT DISTINCT near.customer_id, far.customer_id AS neighbour
    FROM contacts near JOIN contacts far USING (contact)
),
reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM contacts
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (customer_id) WHERE origin < neighbour
),
spend AS (
    SELECT customer_id, sum(total_price) AS amount FROM ({SILVER_TRANSACTIONS_SQL}) GROUP BY ALL
)
SELECT customer_id, group_id, count(*) OVER person AS group_size,
       coalesce(sum(amount) OVER person, 0)::BIGINT AS group_value
FROM (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY ALL)
LEFT JOIN spend USING (customer_id)
WINDOW person AS (PARTITION BY group_id)
"""

APPROX_HEAVY_KEYS_SQL = f"""{WITH_SILVER}
SELECT column_name, heavy_value, count(*) AS approx_rows
FROM (SELECT COLUMNS(['franchise_id', 'customer_id', 'product'])::VARCHAR FROM silver_transactions)
UNPIVOT (heavy_value FOR column_name IN (franchise_id, customer_id, product))
GROUP BY ALL HAVING 100 * approx_rows >= (SELECT count(*) FROM silver_transactions)
"""
