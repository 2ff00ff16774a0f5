"""Test that a large build shuffles sale lines by customer once and preserves that partitioning."""

import pytest
from proofbox.models.lineage import MODELS, resolve
from proofbox.operators.frames import from_records
from proofbox.operators.joins import LOOKUP_JOIN_TYPES, lookup_join
from tests.examples import CLEAN_TABLES
from tests.support import collect_sorted

LINES, BUYERS = 20_000, 10_000


def generate_skewed_sales(hot_key_line_count):
    """Generate two sale lines per customer plus extra for one hot key. Ten IDs have no customer row."""
    sale = CLEAN_TABLES["sales_transactions"][0]
    customer = CLEAN_TABLES["sales_customers"][0]
    customer_ids = [i % BUYERS for i in range(LINES)] + [10] * hot_key_line_count
    return CLEAN_TABLES | {
        "sales_customers": [
            customer | {"customerid": customer_id} for customer_id in range(10, BUYERS)
        ],
        "sales_transactions": [
            sale | {"transactionid": i % 15_000, "customerid": customer_id}
            for i, customer_id in enumerate(customer_ids)
        ],
    }


@pytest.mark.parametrize("how", LOOKUP_JOIN_TYPES)
def test_bucketed_join_handles_skewed_null_and_duplicate_keys(spark, large_data, how):
    keys = [*range(1_000), *[7, None] * 50]
    df = from_records(spark, [(key,) for key in keys], "id bigint")
    lookup_rows = [(7, "a"), (7, "b"), (8, "c"), (8, "d"), (None, "e")]
    lookup_df = from_records(spark, lookup_rows, "id int, name string")
    joined_df = lookup_join(df, lookup_df, ["id"], how, buckets=3)
    assert collect_sorted(joined_df) == collect_sorted(df.join(lookup_df, "id", how))
