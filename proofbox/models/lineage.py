"""Registry of the thirteen models, their dependencies and their build order."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from proofbox.functions.dates import month_start
from proofbox.models import marts, silver, star
from proofbox.sinks.warehouse import Buckets, Warehouse
from proofbox.sources.readers import read_sources

LAYERS = SILVER, GOLD = ("silver", "gold")

# The fact table and the partition column added to it on write.
FACT = "gold_fact_sales"
MONTH_COLUMN = "sales_month"

CUSTOMER_DIMENSION = "gold_dim_customers"


@dataclass(frozen=True)
class Model:
    """A DataFrame transformation and the names of its input raw tables or models.

    If ``is_dated`` is set, the function also takes ``as_of``.
    """

    layer: str
    function: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    is_dated: bool = False

    @property
    def name(self) -> str:
        """The name of the published table or view."""
        return self.function.__name__

    def build(
        self, tables: Mapping[str, DataFrame], as_of: date | None = None
    ) -> DataFrame:
        """Build the model, recursively building any upstream models missing from ``tables``."""
        inputs = [resolve(name, tables, as_of) for name in self.inputs]
        return (
            self.function(*inputs, as_of=as_of)
            if self.is_dated
            else self.function(*inputs)
        )

    def publish(
        self, df: DataFrame, warehouse: Warehouse, buckets: Buckets | None = None
    ) -> DataFrame:
        """Publish a silver model as a view or a gold model as a table, and return the result.

        The fact table is partitioned by UTC month, with null dates in one partition. It is not
        repartitioned by month before the write, so a large month is written by many tasks.
        """
        if self.layer == SILVER:
            return warehouse.publish_view(df, self.name, SILVER)
        if self.name != FACT:
            return warehouse.publish_table(df, self.name, GOLD)
        with_month_df = df.withColumn(MONTH_COLUMN, month_start("transaction_date"))
        published_df = warehouse.publish_table(
            with_month_df, FACT, GOLD, MONTH_COLUMN, buckets
        )
        return published_df.drop(MONTH_COLUMN)

    def rebuild(
        self,
        tables: Mapping[str, DataFrame],
        warehouse: Warehouse,
        as_of: date | None = None,
    ) -> DataFrame:
        """Build and publish the model, and return the published DataFrame.

        If the fact table's customer join needs a shuffle, the table is bucketed to match that
        shuffle, so later aggregations by customer avoid another one.
        """
        if self.name != FACT:
            return self.publish(self.build(tables, as_of), warehouse)
        sales, customers, franchises = (resolve(name, tables) for name in self.inputs)
        count = star.customer_bucket_count(sales, customers)
        buckets = Buckets(count, "customer_id") if count else None
        return self.publish(
            self.function(sales, customers, franchises, count), warehouse, buckets
        )


SILVER_MODELS = (
    Model(SILVER, silver.silver_customers, ("sales_customers",)),
    Model(SILVER, silver.silver_franchises, ("sales_franchises",)),
    Model(SILVER, silver.silver_suppliers, ("sales_suppliers",)),
    Model(SILVER, silver.silver_transactions, ("sales_transactions",)),
    Model(SILVER, silver.silver_customer_reviews, ("media_customer_reviews",)),
)
MODELS_ON_SILVER = (
    Model(GOLD, star.gold_dim_customers, ("silver_customers",)),
    Model(GOLD, star.gold_dim_suppliers, ("silver_suppliers",)),
    Model(GOLD, star.gold_dim_franchises, ("silver_franchises", "silver_suppliers")),
    Model(
        GOLD,
        star.gold_fact_sales,
        ("silver_transactions", "silver_customers", "silver_franchises"),
    ),
    Model(
        GOLD,
        marts.gold_review_sentiment,
        ("silver_customer_reviews", "silver_franchises"),
    ),
)
MODELS_ON_FACT = (
    Model(GOLD, marts.gold_franchise_performance, (FACT,)),
    Model(GOLD, marts.gold_customer_ltv, (FACT,), is_dated=True),
    Model(GOLD, marts.gold_product_performance, (FACT,)),
)

# Models depend only on earlier stages, so the models within a stage can be built in parallel.
GOLD_STAGES = (MODELS_ON_SILVER, MODELS_ON_FACT)
STAGES = (SILVER_MODELS, *GOLD_STAGES)
MODELS = {model.name: model for stage in STAGES for model in stage}


def resolve(
    name: str, tables: Mapping[str, DataFrame], as_of: date | None = None
) -> DataFrame:
    """Return ``tables[name]`` if present; otherwise build that model from ``tables``."""
    return tables[name] if name in tables else MODELS[name].build(tables, as_of)


def with_downstream(name: str) -> list[str]:
    """Return the names of a model and all its downstream models, in build order."""
    if name not in MODELS:
        raise ValueError(f"Unknown model {name!r}; choose from {', '.join(MODELS)}")
    names = [name]
    for model in MODELS.values():
        if any(upstream in names for upstream in model.inputs):
            names.append(model.name)
    return names


def get_upstream_sources(names: Iterable[str]) -> list[str]:
    """Return the sorted names of the raw tables that the given models depend on."""
    sources: set[str] = set()
    for name in names:
        sources.update(
            get_upstream_sources(MODELS[name].inputs) if name in MODELS else [name]
        )
    return sorted(sources)


def read_models(
    spark: SparkSession, location: str, *names: str, as_of: date | None = None
) -> list[DataFrame]:
    """Build models from the raw tables at ``location`` without publishing them."""
    sources = read_sources(spark, location, get_upstream_sources(names))
    return [resolve(name, sources, as_of) for name in names]


def read_model(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Build one model from the raw tables at ``location`` without publishing it."""
    return read_models(spark, location, name)[0]
