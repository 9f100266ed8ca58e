"""Entity resolution of crime reporters: records that denote one person.

Two reporter ids are linked when some row of each carries the same normalised
name and address; groups are the connected components of these links.  Linking
every pair of ids within a (name, address) group would be quadratic in a group
held by many ids, so each id is linked to the group's smallest id only, which
connects the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.text import match_key
from caseflow.operators.components import connected_components


def reporter_memberships(src_crime_reporter: DataFrame) -> DataFrame:
    """Distinct (reporter_id, name key, address key) with all three present."""
    return (
        src_crime_reporter.select(
            "reporter_id", match_key("reporter_name").alias("name_key"), match_key("address").alias("address_key")
        )
        .where(F.col("reporter_id").isNotNull() & F.col("name_key").isNotNull() & F.col("address_key").isNotNull())
        .distinct()
    )


def reporter_entity_resolution(src_crime_reporter: DataFrame) -> DataFrame:
    """One row per reporter id: the smallest id of its group and the group's size."""
    nodes = src_crime_reporter.where(F.col("reporter_id").isNotNull()).select("reporter_id").distinct()
    members = reporter_memberships(src_crime_reporter)
    group = ["name_key", "address_key"]
    smallest = members.groupBy(*group).agg(F.min("reporter_id").alias("first_id"))
    people = connected_components(members.join(smallest, group).select("reporter_id", "first_id"))
    labels = nodes.join(people, nodes["reporter_id"] == people["node"], "left").select(
        "reporter_id", F.coalesce("component", "reporter_id").alias("person_id"))
    sizes = labels.groupBy("person_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "person_id").select("reporter_id", "person_id", F.col("group_size").cast("long"))
