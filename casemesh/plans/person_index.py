"""The same person recognised across both feeds, by ID number or by name and phone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemesh import settings as S
from casemesh.functions import protect
from casemesh.operators.components import linked_groups
from casemesh.plans.reports import person_key
from casemesh.session import work_root
from casemesh.sources.tables import Feeds


def _contact_key(name: str, phone: str) -> Column:
    return F.when((F.col(name) != "") & (F.col(phone) != ""), F.concat_ws("|", name, phone))


def person_index(ajdsr: DataFrame, sjgxr: DataFrame, id_seed: str) -> DataFrame:
    """Each person's cases in both feeds: person, case_source, case_key.

    A record is known by its normalised ID number and by its name with its
    phone; records that share either, directly or through others, are one
    person.  Both keys are encrypted before anything is shuffled or stored, and ``person``
    is the least encrypted key.  Records without a key are left out; those
    without a case link others but give no row.
    """
    records = ajdsr.select(
        F.lit(S.SOURCE_CF).alias("case_source"), F.col("AJBH").alias("case_key"),
        person_key("DSRZJHM").alias("number"), _contact_key("XMMC", "DSRLXDH").alias("contact"),
    ).unionByName(sjgxr.select(
        F.lit(S.SOURCE_JMLT).alias("case_source"), F.col("AJID").alias("case_key"),
        person_key("GXRZJH").alias("number"), _contact_key("GXRXM", "GXRLXFS").alias("contact"),
    ))
    work_root(ajdsr.sparkSession)
    keyed = records.where("number is not null or contact is not null")
    keyed = protect.encrypt_columns(keyed, {"number": id_seed, "contact": id_seed}).distinct().checkpoint()
    people = linked_groups(keyed.select(F.col("number").alias("a"), F.col("contact").alias("b")))
    cases = keyed.where("case_key is not null").select("case_source", "case_key", F.least("number", "contact").alias("node")).distinct()
    found = cases.join(people, "node", "left")
    return found.select(F.coalesce("first", "node").alias("person"), "case_source", "case_key").distinct()


def person_index_job(spark: SparkSession, folder: str, id_seed: str = "person-seed") -> DataFrame:
    f = Feeds(spark, folder)
    return person_index(f.t_sjkj_rmtj_ajdsr, f.v_sjgxr, id_seed)
