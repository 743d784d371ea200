"""Code rules that turn the feeds' text codes into unified integer codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemesh import settings as S

_INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(c) -> Column:
    """Text to a 32-bit integer: optional ASCII spaces around an optional sign and
    decimal digits; anything else, or a value out of range, gives NULL."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER_TEXT), F.trim(c).try_cast("int"))


def match_code(c, match: str, on_null) -> Column:
    """1 when the text equals ``match`` exactly, ``on_null`` when NULL, else 2."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(on_null).cast("int")).when(c == match, F.lit(1)).otherwise(F.lit(2))


def party_role(c, on_null=0) -> Column:
    return match_code(c, S.ROLE_APPLICANT, on_null)


def identity_type(c) -> Column:
    return match_code(c, S.ID_TYPE_RESIDENT, 0)


def gender(c) -> Column:
    return match_code(c, S.GENDER_MALE_CODE, 0)


def cf_status(outcome) -> Column:
    """4 when the outcome is exactly "unsuccessful", else 3 (NULL included)."""
    return F.when(_col(outcome) == S.OUTCOME_FAILED, F.lit(4)).otherwise(F.lit(3))


def jmlt_status(handling, state) -> Column:
    """Status from the handling state ``BLZT`` and case state ``SJZT``, compared as integers."""
    b = to_int(handling)
    s = to_int(state)
    by_state = (
        F.when(s.between(1, 3), F.lit(2))
        .when(s == 4, F.lit(7))
        .when(s.between(5, 8), F.lit(3))
    )
    return (
        F.when(b.isNull(), F.lit(None).cast("int"))
        .when(b == 0, F.lit(1))
        .when(b == 2, F.lit(3))
        .otherwise(by_state)
    )


def jmlt_result(mediation_state) -> Column:
    """1 when a mediation state is present at all, else NULL."""
    return F.when(_col(mediation_state).isNotNull(), F.lit(1))


def case_type_fallback(tag, raw_code) -> Column:
    return F.coalesce(_col(tag), _col(raw_code))


def route_user(org_id, site: S.SiteConfig = S.DEFAULT_SITE) -> Column:
    """Handling user of a committee-feed organisation, from the site's routing table."""
    org = _col(org_id)
    expr = None
    for org_value, user in site.cf_special_org_users.items():
        expr = (F.when if expr is None else expr.when)(org == F.lit(org_value), F.lit(user).cast("bigint"))
    default = F.lit(site.cf_default_user).cast("bigint")
    return default if expr is None else expr.otherwise(default)
