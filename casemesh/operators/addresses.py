"""Resolution of free-text addresses to five-slot region code paths.

Regions come from the code dictionary (type ``XZQH``): a 12-digit code and a
name.  The level follows from the code's trailing zeros (2 province, 2 city,
2 county, 3 town, 3 village digits) and the parent zeroes the digits of the
region's own level.

An address's candidates are the regions whose name occurs in it.  Instead
of scanning every region for every address, each place in a distinct address
is looked up among the beginnings of region names.  Only where one matches,
substrings of the lengths of such names are cut out and equi-joined to the
names: both joins are hash lookups, and the work grows with the total address
length, not with addresses x regions.  The chosen
candidate has the most ancestors that are candidates too, then the longest
name, then the deepest level, then the lowest code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemesh import settings as S
from casemesh.operators.lookups import bounded_broadcast

# (level, digits that belong to that level, 1-based) of a 12-digit region code
_LEVEL_DIGITS = ((1, 1, 2), (2, 3, 4), (3, 5, 6), (4, 7, 9), (5, 10, 12))


def _zero(code: Column, first: int) -> Column:
    """Keep digits before ``first`` and zero the rest (a 12-digit prefix code)."""
    return F.rpad(F.substring(code, 1, first - 1), 12, "0")


def region_level(code: Column) -> Column:
    """1 when digits 3-12 are zeros, 2 when 5-12, 3 when 7-12, 4 when 10-12, else 5."""
    def zeros(first: int) -> Column:
        return F.substring(code, first, 13 - first).rlike("^0+$")

    return (
        F.when(zeros(3), F.lit(1)).when(zeros(5), F.lit(2)).when(zeros(7), F.lit(3)).when(zeros(10), F.lit(4)).otherwise(F.lit(5))
    )


def ancestor_code(code: Column, level: int) -> Column:
    """Code of the ancestor at ``level`` (1..4): digits after that level zeroed."""
    last = _LEVEL_DIGITS[level - 1][2]
    return _zero(code, last + 1)


def gazetteer(dictionary: DataFrame) -> DataFrame:
    """``(code, name, level)`` of every region entry, duplicates removed."""
    regions = dictionary.where(F.col("LXJP") == S.DICT_REGION).select(
        F.col("DM").alias("code"), F.col("MC").alias("name")
    )
    regions = regions.where(F.col("code").rlike("^[0-9]{12}$") & F.col("name").isNotNull() & (F.length("name") > 0))
    return regions.distinct().withColumn("level", region_level(F.col("code")))


def place_code_of(code: Column, level: Column) -> Column:
    """Five slots: the region's ancestors from level 1, itself, then empty slots."""
    slots = []
    for lv in range(1, 6):
        value = code if lv == 5 else ancestor_code(code, lv)
        slots.append(F.when(level > lv, value).when(level == lv, code).otherwise(F.lit("")))
    return F.concat_ws(",", *slots)


def resolve_addresses(addresses: DataFrame, dictionary: DataFrame, column: str = "address") -> DataFrame:
    """``(address, place_code)`` for each distinct non-NULL address; no match gives ''."""
    regions = gazetteer(dictionary)
    bounds = regions.agg(F.min(F.length("name"))).first()
    names = bounded_broadcast(regions.select(F.col("name").alias("_name"), "code", "level"))
    addr = addresses.select(F.col(column).alias("address")).where(F.col("address").isNotNull()).distinct()
    if bounds[0] is None:
        return addr.select("address", F.lit("").alias("place_code"))

    # where a name may begin, and the lengths of the names that begin so
    shortest = F.lit(bounds[0])
    heads = regions.groupBy(F.substr("name", F.lit(1), shortest).alias("_head")).agg(F.collect_set(F.length("name")).alias("_lengths"))
    starts = F.sequence(F.lit(1), F.length("address") - shortest + 1)
    begun = addr.where(F.length("address") >= shortest).select("address", F.explode(starts).alias("_at"))
    begun = begun.join(bounded_broadcast(heads), F.substr("address", F.col("_at"), shortest) == F.col("_head"))
    subs = begun.select("address", "_at", F.explode("_lengths").alias("_n")).select("address", F.substr("address", F.col("_at"), F.col("_n")).alias("_piece"))

    # an address has few candidates, which are scored side by side in one row
    region = F.struct(F.length("_name").alias("name_len"), "level", "code")
    candidates = subs.join(names, F.col("_piece") == F.col("_name")).groupBy("address").agg(F.collect_set(region).alias("found"))

    def scored(r: Column) -> Column:
        above = F.array(*[F.when(r["level"] > lv, ancestor_code(r["code"], lv)) for lv in range(1, 5)])
        known = F.size(F.array_intersect(above, F.col("found.code")))
        return F.struct(known.alias("ancestors"), r["name_len"], r["level"].alias("level"), (-r["code"].cast("bigint")).alias("neg_code"), r["code"].alias("code"))

    best = candidates.select("address", F.array_max(F.transform("found", scored)).alias("_b"))
    chosen = best.select("address", place_code_of(F.col("_b.code"), F.col("_b.level")).alias("place_code"))
    return addr.join(chosen, "address", "left").select("address", F.coalesce("place_code", F.lit("")).alias("place_code"))
