"""Persons stored several times under different ids and slightly different names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.groups import connected_groups
from cartwheel.operators.ranking import materialize


def duplicate_persons(persons: DataFrame, addresses: DataFrame) -> DataFrame:
    """Entries of ``persons`` that chains of near-equal names at one place connect.

    ``persons`` has businessentity_id, copy_number, firstname and lastname.
    Two entries match if ``addresses`` names one country and postal code for
    both and their full names differ by one letter at most, case aside. Names
    that close are equal after dropping at most one letter from each, so they
    meet by what is left; few different names can meet there, however many
    people live at a place. People of one name at one place are linked to the
    first of them. Without a name or an address an entry matches nobody.
    """
    entry = F.struct("businessentity_id", "copy_number").alias("entry")
    named = persons.select("businessentity_id", entry, F.lower(F.concat("firstname", F.lit(" "), "lastname")).alias("name"))
    places = addresses.select("businessentity_id", "countryregioncode", "postalcode").distinct()
    place = ["countryregioncode", "postalcode"]
    living = materialize(named.join(places, "businessentity_id").dropna(subset=["name", *place]).drop("businessentity_id"))
    firsts = living.groupBy(*place, "name").agg(F.min("entry").alias("first"))
    same = living.join(firsts, [*place, "name"]).select(F.col("entry").alias("a"), F.col("first").alias("b"))

    shorter = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name"))))
    rests = materialize(firsts.select(*place, "name", "first", F.explode(F.array_distinct(F.array_append(shorter, F.col("name")))).alias("rest")))
    other = rests.withColumnsRenamed({"name": "other", "first": "b"})
    near = rests.join(other, [*place, "rest"]).where((F.col("name") < F.col("other")) & (F.levenshtein("name", "other") <= 1))
    groups = connected_groups(same.unionByName(near.select(F.col("first").alias("a"), "b")))

    members = groups.unionByName(groups.select(F.col("first").alias("member"), "first").distinct())
    sizes = members.groupBy("first").agg(F.count(F.lit(1)).alias("group_size"))
    return members.join(sizes, "first").select("member.*", F.col("first.businessentity_id").alias("group_id"), "group_size")
