"""Detect vacancies that are reposted under new ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.operators.graph import connected_components
from jobmart.runtime import materialize, splittable


def repost_groups(lake: DataFrame) -> DataFrame:
    """Return each posting with its repost group's smallest id, size and first-seen date.

    Two postings from the same company are linked if they share a match key: the title, or the job names
    and locations. Groups are the connected components of this graph. Each posting is linked only to the
    smallest id per match key, rather than pairwise, so there is at most one edge per match key row.
    """
    versions = materialize(
        lake.groupBy("id", "company_name", "title", "job_name", "location_name").agg(
            F.min("snapshot_date").alias("first_date")
        )
    )
    match_keys = versions.selectExpr(
        "id",
        """explode(array(array(company_name, title),
                             array(company_name, job_name, location_name))) AS description""",
    ).where("forall(description, part -> coalesce(part, '') <> '')")
    min_ids = match_keys.groupBy("description").agg(F.min("id").alias("a"))
    edges = match_keys.join(splittable(min_ids), "description").selectExpr(
        "a", "id AS b"
    )

    members = (
        versions.groupBy("id")
        .agg(F.min("first_date").alias("first_date"))
        .join(connected_components(edges).withColumnRenamed("node", "id"), "id", "left")
        .withColumn("group_id", F.coalesce("component", "id"))
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.min("first_date").alias("first_date")
    )
    return (
        members.select("id", "group_id")
        .join(splittable(groups), "group_id")
        .select("id", "group_id", "group_size", "first_date")
    )
