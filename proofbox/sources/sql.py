"""What the looks at the raw tables return, stated in DuckDB SQL. Tests compare the two."""

from proofbox.functions.sql import utc
from proofbox.sources.schemas import SALES_SOURCES

RAW_CUSTOMERS_SQL = "SELECT * FROM sales_customers"

PROFILE_TABLES_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, lower(name) AS column_name, (cid + 1)::INT AS column_position,
           replace(split_part(lower(type), ' ', 1), 'varchar', 'string') AS data_type,
           (SELECT count(*) FROM {table}) AS row_count
    FROM pragma_table_info('{table}')""" for table in SALES_SOURCES)

SAMPLE_ROWS_SQL = f"""
SELECT * REPLACE ({utc("datetime")} AS datetime) FROM sales_transactions
ORDER BY datetime DESC NULLS LAST, transactionid, customerid, franchiseid, product, quantity,
         unitprice, totalprice, paymentmethod, cardnumber
LIMIT 5
"""
