"""Stored people under new encryption seeds equal a load under those seeds."""

import pytest

from casemesh import settings as S
from casemesh.plans import loads
from casemesh.plans.cases import cf_case_rows
from casemesh.plans.people import cf_people_rows
from casemesh.session import fresh_folder
from casemesh.sinks.store import TableStore
from casemesh.sources.tables import Feeds

from conftest import data_dir

# made-up seeds
OLD = {"identity_num": "old-id", "phone": "old-phone"}
NEW = {"identity_num": "new-id", "phone": "new-phone"}


def people(spark, seeds):
    f = Feeds(spark, data_dir("odd"))
    ctx = S.RunContext.for_run_date(S.STANDARD_RUN_DATE, id_seed=seeds["identity_num"], phone_seed=seeds["phone"])
    cases = cf_case_rows(f.t_sjkj_rmtj_ajbl, f.t_twh_code, S.WHOLE_SPAN, ctx)
    return cf_people_rows(f.t_sjkj_rmtj_ajdsr, cases, f.v_zd, ctx)


def test_rotation_equals_a_load_under_the_new_seeds(spark):
    store = TableStore(spark, fresh_folder(spark, "rotation"))
    store.append(loads.PEOPLE, people(spark, OLD))
    before = store.read(loads.PEOPLE)
    with pytest.raises(Exception, match="does not decrypt"):
        loads.rotate_people_seeds(store, NEW, OLD)
    assert sorted(store.read(loads.PEOPLE).collect(), key=str) == sorted(before.collect(), key=str)
    got = loads.rotate_people_seeds(store, OLD, NEW).collect()
    want = people(spark, NEW).select(*loads.PEOPLE_SCHEMA.names).collect()
    assert got and sorted(got, key=str) == sorted(want, key=str)
