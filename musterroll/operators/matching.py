"""Detection of duplicate person records by fuzzy name matching or shared identifiers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    size,
)

from musterroll.functions.dates import EARLIEST_DATE
from musterroll.functions.text import trim_to_null
from musterroll.operators.emails import filter_valid_emails
from musterroll.operators.ninos import filter_valid_ninos
from musterroll.operators.point_in_time import filter_by_persons, get_latest_versions
from musterroll.scale.edit_distance import find_similar_pairs
from musterroll.scale.graphs import connected_components
from musterroll.scale.skew import join_on_key, lookup
from musterroll.scale.staging import staged

# A NINO or email address shared by more people than this is treated as a placeholder and creates no links.
MAX_HOLDERS = 10


def find_similar_people(people: DataFrame) -> DataFrame:
    """Return all pairs of people whose latest versions have the same birth date and names within edit distance 2."""
    name = lower(
        concat(
            trim_to_null(col("first_name")), lit(" "), trim_to_null(col("last_name"))
        )
    ).alias("name")
    persons = (
        get_latest_versions(people, "date_of_birth", name)
        .dropna()
        .filter(col("date_of_birth") > EARLIEST_DATE)
    )
    persons = staged(persons, "named-persons")
    name_counts = persons.groupBy(
        col("date_of_birth").alias("block"), col("name").alias("text")
    ).count()
    name_counts = staged(name_counts, "spellings")

    # Match distinct names first, then join the matched pairs back to person IDs.
    exact_matches = name_counts.filter(col("count") > 1).select(
        "block", "text", "text", lit(0)
    )
    pairs = (
        find_similar_pairs(name_counts)
        .union(exact_matches)
        .toDF("date_of_birth", "name_a", "name_b", "name_distance")
    )
    pairs = staged(pairs, "close-names")
    for side in "ab":
        person_keys = persons.select(col("person_id").alias(side), _match_key("name"))
        pairs = join_on_key(
            pairs.select("*", _match_key(f"name_{side}")), [person_keys], "spelling"
        ).drop("spelling")
    return pairs.filter((col("name_distance") > 0) | (col("a") < col("b"))).select(
        least("a", "b").alias("person_id_a"),
        greatest("a", "b").alias("person_id_b"),
        "date_of_birth",
        "name_distance",
    )


def _match_key(name_col: str) -> Column:
    return concat_ws(" ", "date_of_birth", name_col).alias("spelling")


def build_identity_links(
    people: DataFrame, emails: DataFrame, max_holders: int = MAX_HOLDERS
) -> DataFrame:
    """Build edges (``a``, ``b``) between people who share a valid NINO or well-formed email address.

    Each person is linked to the lowest ID sharing the value, which gives the same components as linking all pairs.
    """
    ninos = filter_valid_ninos(people).select(
        "person_id", col("national_identifier").alias("value")
    )
    addresses = filter_valid_emails(emails).select(
        "person_id", col("email_address").alias("value")
    )
    identifiers = ninos.unionByName(filter_by_persons(addresses, people)).distinct()
    # max_holders + 1 rows are enough to detect a placeholder, so each task emits at most that many per value.
    row_number = F.row_number().over(Window.partitionBy("value").orderBy("person_id"))
    return (
        identifiers.withColumn("place", row_number)
        .filter(col("place") <= max_holders + 1)
        .groupBy("value")
        .agg(F.min("person_id").alias("a"), collect_list("person_id").alias("holders"))
        .filter(size("holders").between(2, max_holders))
        .select("a", explode("holders").alias("b"))
        .filter(col("a") != col("b"))
    )


def cluster_people(
    people: DataFrame, emails: DataFrame, max_holders: int = MAX_HOLDERS
) -> DataFrame:
    """Return each linked person with the ID (lowest person ID) and size of their connected component."""
    components = connected_components(build_identity_links(people, emails, max_holders))
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    clustered = lookup(components, clusters, "component", "inner")
    return clustered.select(
        col("node").alias("person_id"), "cluster_id", "cluster_size"
    )
