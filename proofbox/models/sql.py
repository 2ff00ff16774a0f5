"""What each model returns, stated in DuckDB SQL over the raw tables. Tests compare the two."""

from proofbox.functions.sql import (
    is_approved_sql,
    gender,
    mean_rating_sql,
    month,
    segment,
    status,
    reputation_tier_sql,
    initcap,
    trim_spaces,
    rounded_quotient,
    utc,
)

CUSTOMER_RECORDS_SQL = f"""
SELECT customerid AS customer_id,
       {initcap("c.first_name")} AS first_name, {initcap("c.last_name")} AS last_name,
       {initcap("c.first_name")} || ' ' || {initcap("c.last_name")} AS full_name,
       lower({trim_spaces("email_address")}) AS email_address,
       {trim_spaces("phone_number")} AS phone_number, {trim_spaces("address")} AS address,
       {initcap("city")} AS city, {initcap("state")} AS state,
       {initcap("country")} AS country, {initcap("continent")} AS continent,
       postal_zip_code, {gender("gender")} AS gender, customer_loyalty_score
FROM sales_customers c WHERE customerid IS NOT NULL
"""

SILVER_CUSTOMERS_SQL = f"""
SELECT DISTINCT ON (customer_id) * FROM ({CUSTOMER_RECORDS_SQL}) ORDER BY ALL ASC NULLS LAST
"""

SILVER_FRANCHISES_SQL = f"""
SELECT franchiseid AS franchise_id, {trim_spaces("name")} AS franchise_name,
       {initcap("city")} AS city, {initcap("district")} AS district, {trim_spaces("zipcode")} AS zipcode,
       {initcap("country")} AS country, upper({trim_spaces("size")}) AS franchise_size,
       longitude, latitude, supplierid AS supplier_id
FROM sales_franchises WHERE franchiseid IS NOT NULL
"""

SILVER_SUPPLIERS_SQL = f"""
SELECT supplierid AS supplier_id, {trim_spaces("name")} AS supplier_name,
       lower({trim_spaces("ingredient")}) AS ingredient, {initcap("continent")} AS continent,
       {initcap("city")} AS city, {initcap("district")} AS district,
       upper({trim_spaces("size")}) AS supplier_size, longitude, latitude,
       {is_approved_sql("approved")} AS is_approved
FROM sales_suppliers WHERE supplierid IS NOT NULL
"""

SILVER_TRANSACTIONS_SQL = f"""
SELECT transactionid AS transaction_id, customerid AS customer_id, franchiseid AS franchise_id,
       {utc("datetime")} AS transaction_ts, transaction_ts::DATE AS transaction_date,
       {trim_spaces("product")} AS product, quantity, unitprice AS unit_price,
       totalprice AS total_price, lower({trim_spaces("paymentmethod")}) AS payment_method,
       '**** **** **** ' || right(cardnumber::VARCHAR, 4) AS card_number_masked,
       (totalprice != quantity::HUGEINT * unitprice) IS TRUE AS has_price_mismatch
FROM sales_transactions
WHERE COLUMNS('id$') IS NOT NULL AND quantity > 0 AND unitprice >= 0
"""

SILVER_CUSTOMER_REVIEWS_SQL = rf"""
SELECT new_id AS review_id, franchiseid AS franchise_id, {utc("review_date")} AS review_date,
       {trim_spaces("review")} AS review_text, length(review_text)::INT AS review_char_length,
       try_cast(regexp_extract(review, '([0-5](\.[0-9])?) */ *5', 1) AS DOUBLE) AS star_rating,
       CASE WHEN star_rating IS NULL THEN 'Unrated' WHEN star_rating < 2.5 THEN 'Negative'
            WHEN star_rating < 4 THEN 'Neutral' ELSE 'Positive' END AS sentiment_bucket
FROM media_customer_reviews WHERE new_id IS NOT NULL
"""

SILVER_MODELS_CTES = f"""
silver_customers AS ({SILVER_CUSTOMERS_SQL}),
silver_franchises AS ({SILVER_FRANCHISES_SQL}),
silver_suppliers AS ({SILVER_SUPPLIERS_SQL}),
silver_transactions AS ({SILVER_TRANSACTIONS_SQL}),
silver_customer_reviews AS ({SILVER_CUSTOMER_REVIEWS_SQL})
"""

# The gold models, over whatever the statement has named silver_customers and so on.
GOLD_MODELS_CTES = f"""
gold_dim_customers AS (
    SELECT customer_id, full_name,
           * EXCLUDE (customer_id, full_name, address, customer_loyalty_score)
    FROM silver_customers
),
gold_dim_suppliers AS (
    SELECT * EXCLUDE (latitude, longitude), latitude, longitude FROM silver_suppliers
),
gold_dim_franchises AS (
    SELECT shop.* EXCLUDE (latitude, longitude, supplier_id), shop.latitude, shop.longitude,
           main.supplier_id, supplier_name, ingredient AS primary_ingredient,
           is_approved AS supplier_is_approved
    FROM silver_franchises shop LEFT JOIN silver_suppliers main USING (supplier_id)
),
gold_fact_sales AS (
    SELECT transaction_id, transaction_date, transaction_ts, customer_id,
           full_name AS customer_name, buyer.country AS customer_country, franchise_id,
           franchise_name, shop.city AS franchise_city, shop.country AS franchise_country,
           product, quantity, unit_price, total_price, payment_method, has_price_mismatch
    FROM silver_transactions
    LEFT JOIN silver_customers buyer USING (customer_id)
    LEFT JOIN silver_franchises shop USING (franchise_id)
),
gold_franchise_performance AS (
    SELECT franchise_id, franchise_name, franchise_city, franchise_country, sales_month,
           sum(total_price)::BIGINT AS total_revenue, sum(quantity)::BIGINT AS total_units_sold,
           count(DISTINCT transaction_id) AS total_orders,
           count(DISTINCT customer_id) AS unique_customers,
           {rounded_quotient("total_revenue", "total_orders")} AS avg_order_value,
           first(product ORDER BY takings DESC NULLS LAST, product NULLS LAST)
               FILTER (sales_month IS NOT NULL) AS top_product,
           (rank() OVER by_revenue)::INT AS revenue_rank_in_month
    FROM (
        SELECT *, {month("transaction_date")}::TIMESTAMP AS sales_month,
               sum(total_price) OVER (PARTITION BY franchise_id, sales_month, product) AS takings
        FROM gold_fact_sales
    )
    GROUP BY franchise_id, franchise_name, franchise_city, franchise_country, sales_month
    WINDOW by_revenue AS (PARTITION BY sales_month ORDER BY sum(total_price) DESC NULLS LAST)
),
gold_customer_ltv AS (
    SELECT *, {rounded_quotient("lifetime_value", "total_orders")} AS avg_order_value,
           (DATE '2024-06-30' - last_purchase_date)::INT AS days_since_last_purchase,
           {status("days_since_last_purchase")} AS customer_status,
           {segment("lifetime_value")} AS value_segment
    FROM (
        SELECT customer_id, any_value(customer_name) AS customer_name,
               any_value(customer_country) AS customer_country,
               min(transaction_date) AS first_purchase_date,
               max(transaction_date) AS last_purchase_date,
               count(DISTINCT transaction_id) AS total_orders,
               sum(total_price)::BIGINT AS lifetime_value
        FROM gold_fact_sales GROUP BY customer_id
    )
),
gold_product_performance AS (
    SELECT *,
           {rounded_quotient("100 * total_revenue", "sum(total_revenue) OVER ()")}
               AS pct_of_total_revenue,
           (rank() OVER (ORDER BY total_revenue DESC NULLS LAST))::INT AS revenue_rank
    FROM (
        SELECT product, count(DISTINCT transaction_id) AS total_orders,
               sum(quantity)::BIGINT AS total_units_sold, sum(total_price)::BIGINT AS total_revenue,
               {rounded_quotient("sum(unit_price)", "count(*)")} AS avg_unit_price,
               count(DISTINCT franchise_id) AS franchises_selling,
               count(DISTINCT customer_id) AS unique_customers
        FROM gold_fact_sales GROUP BY product
    )
),
gold_review_sentiment AS (
    SELECT shop.franchise_id, franchise_name, city, country, heard.*,
           {reputation_tier_sql("avg_star_rating")} AS reputation_tier
    FROM silver_franchises shop, LATERAL (
        SELECT count(*) AS total_reviews, {mean_rating_sql("star_rating")} AS avg_star_rating,
               count(*) FILTER (sentiment_bucket = 'Positive') AS positive_reviews,
               count(*) FILTER (sentiment_bucket = 'Neutral') AS neutral_reviews,
               count(*) FILTER (sentiment_bucket = 'Negative') AS negative_reviews,
               count(*) FILTER (sentiment_bucket = 'Unrated') AS unrated_reviews
        FROM silver_customer_reviews review WHERE review.franchise_id = shop.franchise_id
    ) heard
)
"""

WITH_SILVER = f"WITH {SILVER_MODELS_CTES}"
WITH_MODELS = f"WITH {SILVER_MODELS_CTES}, {GOLD_MODELS_CTES}"

GOLD_DIM_CUSTOMERS_SQL = f"{WITH_MODELS} SELECT * FROM gold_dim_customers"
GOLD_DIM_SUPPLIERS_SQL = f"{WITH_MODELS} SELECT * FROM gold_dim_suppliers"
GOLD_DIM_FRANCHISES_SQL = f"{WITH_MODELS} SELECT * FROM gold_dim_franchises"
GOLD_FACT_SALES_SQL = f"{WITH_MODELS} SELECT * FROM gold_fact_sales"
GOLD_FRANCHISE_PERFORMANCE_SQL = (
    f"{WITH_MODELS} SELECT * FROM gold_franchise_performance"
)
GOLD_CUSTOMER_LTV_SQL = f"{WITH_MODELS} SELECT * FROM gold_customer_ltv"
GOLD_PRODUCT_PERFORMANCE_SQL = f"{WITH_MODELS} SELECT * FROM gold_product_performance"
GOLD_REVIEW_SENTIMENT_SQL = f"{WITH_MODELS} SELECT * FROM gold_review_sentiment"
