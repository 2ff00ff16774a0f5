"""Generate SQL from simple DataFrames, since the catalog stores views only as SQL text.

Deriving the SQL from the DataFrame lets batch builds, streams and views share a single definition
of each model.
"""

from pyspark.sql import DataFrame


def _seq_to_list(scala_seq) -> list:
    return [scala_seq.apply(i) for i in range(scala_seq.size())]


def _stored_source(plan) -> str:
    if (
        plan.nodeName() == "SubqueryAlias"
        and not plan.identifier().qualifier().isEmpty()
    ):
        return plan.identifier().toString()
    if plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet":
        paths = _seq_to_list(plan.relation().location().rootPaths())
        if len(paths) == 1:
            return f"parquet.`{paths[0].toString().replace('`', '``')}`"
    raise ValueError(
        f"A view must rest on one stored table, not on a {plan.nodeName()}"
    )


def build_view_sql(df: DataFrame) -> str:
    """Build the SQL for ``df``, which may only project, filter and aggregate one stored table."""
    plan = df._jdf.queryExecution().analyzed()
    nodes = []
    while plan.nodeName() in ("Project", "Filter", "Aggregate"):
        nodes.append(plan)
        plan = plan.child()
    source = _stored_source(plan)

    def to_sql(expressions) -> str:
        return ", ".join(expr.sql().replace(f"{source}.", "") for expr in expressions)

    query = f"SELECT * FROM {source}"
    for node in reversed(nodes):
        if node.nodeName() == "Filter":
            query = f"SELECT * FROM ({query}) WHERE {to_sql([node.condition()])}"
        elif node.nodeName() == "Project":
            query = f"SELECT {to_sql(_seq_to_list(node.projectList()))} FROM ({query})"
        else:
            group_keys = to_sql(_seq_to_list(node.groupingExpressions()))
            query = f"SELECT {to_sql(_seq_to_list(node.aggregateExpressions()))} FROM ({query})"
            query += f" GROUP BY {group_keys}" if group_keys else ""
    return query
