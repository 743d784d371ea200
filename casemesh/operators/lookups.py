"""Joins to the small lookup tables: committees, dispute tags, the code
dictionary and organisations.

Lookups are broadcast only after their size is checked with
:func:`bounded_broadcast`; a lookup that has grown past the bound is joined
with a shuffle instead, so a wrong assumption costs speed, never memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemesh import settings as S
from casemesh.functions.places import place_path

# Rows a lookup may have and still be broadcast; lookups here are narrow
# (two to five short text columns), so this stays far below executor memory.
BROADCAST_MAX_ROWS = 500_000


_checked: dict = {}


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The check runs ``limit(max_rows + 1).count()``, which stops reading as
    soon as the bound is passed.  Its outcome is remembered per plan and
    input files for the session, so a lookup used by many jobs is counted once.
    """
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), tuple(sorted(df.inputFiles())), max_rows)
    small = _checked.get(key)
    if small is None:
        small = df.limit(max_rows + 1).count() <= max_rows
        _checked[key] = small
    return F.broadcast(df) if small else df


def distinct_lookup(tags: DataFrame) -> DataFrame:
    """Distinct ``(name, code, tag_code)`` rows; a code with two tags keeps both."""
    return tags.select("name", "code", "tag_code").distinct()


def join_committee(cases: DataFrame, committees: DataFrame, on: str = "SLDW") -> DataFrame:
    """Add ``place_code`` of each case's committee; unknown committees drop.

    A committee listed twice doubles its cases, as an inner join does."""
    lookup = bounded_broadcast(committees.select(F.col("twh").alias("_twh"), "place_code"))
    return cases.join(lookup, F.col(on) == F.col("_twh"), "inner").drop("_twh")


def join_dispute_tag(cases: DataFrame, tags: DataFrame, on: str = "AJXL") -> DataFrame:
    """Left-join the distinct dispute lookup on the raw dispute code; misses keep NULL tags."""
    lookup = bounded_broadcast(
        distinct_lookup(tags).select(F.col("name").alias("tag_name"), F.col("code").alias("_code"), "tag_code")
    )
    return cases.join(lookup, F.col(on) == F.col("_code"), "left").drop("_code")


def ethnicity_entries(dictionary: DataFrame) -> DataFrame:
    return dictionary.where(F.col("LXJP") == S.DICT_ETHNICITY).select(
        F.col("DM").alias("DM"), F.col("MC").alias("MC")
    )


def join_dictionary(parties: DataFrame, dictionary: DataFrame, on: str = "MZ", how: str = "inner") -> DataFrame:
    """Pair parties with ethnicity entries whose code equals ``on`` exactly.

    The validity flag is not applied, so a code listed twice doubles the
    party; ``how="inner"`` drops NULL and unknown codes."""
    lookup = bounded_broadcast(ethnicity_entries(dictionary).withColumnRenamed("DM", "_dm"))
    joined = parties.join(lookup, F.col(on) == F.col("_dm"), how)
    return joined.withColumn("DM", F.col("_dm")).drop("_dm")


def org_places(orgs: DataFrame) -> DataFrame:
    """``(id, place_key)`` of every organisation."""
    return orgs.select("id", place_path().alias("place_key"))


def join_org_by_place(orgs: DataFrame, committees: DataFrame) -> DataFrame:
    """``(id, twh)``: each committee with every organisation at its region path.

    Both inputs are lookups of bounded size; NULL keys never match."""
    places = bounded_broadcast(org_places(orgs))
    return committees.join(places, F.col("place_code") == F.col("place_key"), "inner").select("id", "twh")
