"""Incident chains in which a repair's rerun fails and triggers another repair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofbox.operators.frames import reusable
from proofbox.operators.graphs import find_roots
from proofbox.operators.joins import lookup_join
from proofbox.operators.running import min_before


def incident_parents(incidents_df: DataFrame) -> DataFrame:
    """Map each ``incident_id`` to the earlier incident whose rerun triggered it, if any.

    If several match, the lowest id is the parent. Uses a running minimum over the union of each
    run's failures and reruns to avoid a many-to-many join.
    """

    def select_run_events(run_id_column: str, is_rerun: bool) -> DataFrame:
        return incidents_df.select(
            "dag_id",
            F.col(run_id_column).alias("run_id"),
            "started_at",
            F.lit(is_rerun).alias("is_rerun"),
            "incident_id",
        )

    reruns_df = select_run_events("retrigger_run_id", True).filter(
        F.isnotnull("run_id")
    )
    # Failures sort first on timestamp ties, so only strictly earlier incidents can be parents.
    linked_df = min_before(
        select_run_events("run_id", False).unionByName(reruns_df),
        ["dag_id", "run_id"],
        ["started_at", "is_rerun", "incident_id"],
        F.when(F.col("is_rerun"), F.col("incident_id")),
        "parent_incident_id",
    )
    return linked_df.filter(~F.col("is_rerun")).select(
        "incident_id", "parent_incident_id"
    )


def refix_chains(incidents_df: DataFrame) -> DataFrame:
    """Return each incident's parent, root incident, depth and chain size."""
    parents_df = reusable(incident_parents(incidents_df))
    roots_df = find_roots(parents_df.toDF("node", "parent")).toDF(
        "incident_id", "root_incident_id", "depth"
    )
    sizes_df = roots_df.groupBy("root_incident_id").agg(
        F.count("*").alias("chain_size")
    )
    return parents_df.join(
        lookup_join(roots_df, sizes_df, ["root_incident_id"]), "incident_id"
    )
