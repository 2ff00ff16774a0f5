"""Handwritten raw test data with manually calculated expected results.

All names and card numbers are fictitious.
"""

import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tests.support import at, raw_table

AS_OF = date(2024, 6, 30)
CARD_NUMBER = 1000200030000042


def sale(
    transaction_id,
    customer_id,
    franchise_id,
    ts,
    product,
    quantity,
    unit_price,
    total_price,
    card=CARD_NUMBER,
) -> dict:
    """Build a raw sales line item."""
    return {
        "transactionid": transaction_id,
        "customerid": customer_id,
        "franchiseid": franchise_id,
        "datetime": ts and at(ts),
        "product": product,
        "quantity": quantity,
        "unitprice": unit_price,
        "totalprice": total_price,
        "paymentmethod": " Card ",
        "cardnumber": card,
    }


def envelope(event_id: int, ts: str, **payload) -> dict:
    """Build a failure event for DAG "d", task "t" and run "r", unless overridden by ``payload``."""
    return {
        "event_id": event_id,
        "ts": at(ts),
        "source": "airflow.dbt",
        "detail_type": "DbtTaskFailed",
        "detail": json.dumps({"dag_id": "d", "task_id": "t", "run_id": "r"} | payload),
    }


CUSTOMERS = [
    {
        "customerid": customer_id,
        "first_name": first_name,
        "last_name": last_name,
        "gender": gender,
    }
    for customer_id, first_name, last_name, gender in [
        (1, "zoe", "o'neil", "female"),
        (1, " aNN ", "o'NEIL", " F "),
        (2, "jean-luc", None, "MALE"),
        (3, "lee", "park", None),
        (4, "sam", "roy", "x"),
        (None, "no", "key", "m"),
    ]
]
SUPPLIERS = [
    {"supplierid": supplier_id, "approved": flag}
    for supplier_id, flag in [(1, " y "), (2, "yes"), (3, None)]
]
FRANCHISES = [
    {"franchiseid": franchise_id, "supplierid": supplier_id}
    for franchise_id, supplier_id in [(10, 1), (11, 2), (12, 77), (13, None), (14, 3)]
]
SALES = [
    sale(1, 1, 10, "2024-05-31", " Bun ", 10, 10, 100),
    sale(2, 1, 10, "2024-05-31", "Tart", 20, 5, 100, card=12),
    sale(3, 2, 10, "2024-04-01", "Bun", 7, 10, 75, card=None),
    sale(4, 3, 11, "2024-03-31", "Bun", 1, 0, 0),
    sale(5, 3, 11, "2024-03-31", "Tart", 1, 5, None),
    sale(6, 99, 11, "2024-05-30", "Pie", 40, 5, 200),
    sale(7, 99, 12, "2024-05-01", "Pie", 5, 5, 25),
    sale(8, 1, 10, "2024-05-02", "Bun", 0, 10, 0),
    sale(9, 1, 10, "2024-05-02", "Bun", 1, -1, -1),
    sale(10, None, 10, "2024-05-02", "Bun", 1, 10, 10),
]
REVIEWS = [
    {"new_id": review_id, "franchiseid": franchise_id, "review": text}
    for review_id, (franchise_id, text) in enumerate(
        [
            (10, "4 / 5"),
            (10, "4.25/5"),
            (10, "5.9/5"),
            (11, "2.5/5"),
            (11, "3/50"),
            (11, "2/5 then 5/5"),
            (12, "10/5"),
            (12, "on 1/5/2024"),
            (12, "7/5"),
            (13, "4 out of 5"),
            (13, None),
            (88, "4.5/5"),
        ]
    )
]

# Customer 99 has sales but is missing from CUSTOMERS, which blocks the build.
BLOCKED_TABLES = {
    "sales_customers": CUSTOMERS,
    "sales_franchises": FRANCHISES,
    "sales_suppliers": SUPPLIERS,
    "sales_transactions": SALES,
    "media_customer_reviews": REVIEWS,
}
CLEAN_TABLES = BLOCKED_TABLES | {"sales_customers": [*CUSTOMERS, {"customerid": 99}]}


def create_source_dataframes(
    spark: SparkSession, tables: dict[str, list[dict]]
) -> dict[str, DataFrame]:
    """Create a DataFrame for each raw table, keyed by table name."""
    return {name: raw_table(spark, name, rows) for name, rows in tables.items()}
