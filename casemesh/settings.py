"""Site settings, code values and run parameters shared by the jobs.

The numeric ids and region codes below are the defaults the unified schema
was populated with; a deployment overrides them through :class:`SiteConfig`.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass, field

# Feed codes of the unified ``case_source`` column.
SOURCE_JMLT = 1  # police-community mediation feed
SOURCE_CF = 2  # mediation-committee feed
SOURCE_XF = 7  # petition sheets

# Text values the code rules compare against, exactly as the feeds deliver them.
ROLE_APPLICANT = "申请人"  # party role "applicant"
ID_TYPE_RESIDENT = "居民身份证"  # identity document "resident identity card"
GENDER_MALE_CODE = "1"  # gender code for male
OUTCOME_FAILED = "不成功"  # committee mediation outcome "unsuccessful"
OUTCOME_SUCCEEDED = "成功"  # committee mediation outcome "successful"

# Dictionary code types (column LXJP of the code dictionary).
DICT_ETHNICITY = "MZ"
DICT_REGION = "XZQH"


@dataclass(frozen=True)
class SiteConfig:
    """Constants that each site sets; the defaults are the original site's."""

    create_user_id: int = 10101
    jmlt_place_code: str = "340000000000,340100000000,340122000000"
    jmlt_evidence_description: str = "-"
    # committee-feed participants: organisation -> handling user, else the default user
    cf_special_org_users: dict = field(default_factory=lambda: {221: 19200})
    cf_default_user: int = 10296
    # police-community participants always go to this organisation and user
    jmlt_org_id: int = 203
    jmlt_user_id: int = 12310


DEFAULT_SITE = SiteConfig()


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# Bounds that leave a window open towards the past or the future.
FIRST, LAST = dt.datetime.min, dt.datetime.max


@dataclass(frozen=True)
class LoadWindow:
    """A half-open load window ``[begin, end)`` in wall-clock time.

    ``bounds="closed"`` makes both ends inclusive and ``"open"`` both
    exclusive; the default is half-open so that adjacent windows never
    overlap and never leave a gap.
    """

    begin: dt.datetime
    end: dt.datetime
    bounds: str = "half_open"

    @staticmethod
    def of(begin, end, bounds: str = "half_open") -> "LoadWindow":
        """Bounds as datetimes, dates, or ISO text (``2023-07-17`` or ``2023-07-17 00:00:00``)."""
        b = _ts(begin) if isinstance(begin, str) else begin
        e = _ts(end) if isinstance(end, str) else end
        if isinstance(b, dt.date) and not isinstance(b, dt.datetime):
            b = dt.datetime.combine(b, dt.time())
        if isinstance(e, dt.date) and not isinstance(e, dt.datetime):
            e = dt.datetime.combine(e, dt.time())
        if bounds not in ("half_open", "closed", "open"):
            raise ValueError(f"unknown bounds {bounds!r}")
        if e < b:
            raise ValueError("window end precedes its begin")
        return LoadWindow(b, e, bounds)

    @staticmethod
    def day_before(run_date: dt.date) -> "LoadWindow":
        """The nightly window: the previous day from 00:00 to ``run_date`` 00:00."""
        end = dt.datetime.combine(run_date, dt.time())
        return LoadWindow(end - dt.timedelta(days=1), end)

    def to_days(self) -> "LoadWindow":
        """Cut both bounds to whole days (for date-only columns)."""
        b = dt.datetime.combine(self.begin.date(), dt.time())
        e = dt.datetime.combine(self.end.date(), dt.time())
        if self.end == LAST:
            e = LAST
        elif e < self.end:
            e += dt.timedelta(days=1)
        return LoadWindow(b, e, self.bounds)


@dataclass(frozen=True)
class RunContext:
    """Per-run values: the load timestamp, the date ages are taken on, seeds."""

    run_ts: dt.datetime
    as_of: dt.date
    id_seed: str | None = None
    phone_seed: str | None = None
    site: SiteConfig = DEFAULT_SITE

    @staticmethod
    def for_run_date(run_date: dt.date, **kw) -> "RunContext":
        return RunContext(run_ts=dt.datetime.combine(run_date, dt.time(1, 0)), as_of=run_date, **kw)


# All time: every row whose time can be read.
WHOLE_SPAN = LoadWindow(FIRST, LAST)
# Run values of the standard jobs: the load runs the morning after the span ends.
STANDARD_RUN_DATE = dt.date(2023, 8, 1)


def conf_seed(spark, name: str) -> str | None:
    """A protection seed from the session setting ``spark.casemesh.secret.<name>`` or the
    environment variable ``CASEMESH_<NAME>``; None when neither is set.

    Spark redacts settings with "secret" in their names.  Protecting a column
    without a seed is an error.
    """
    return spark.conf.get(f"spark.casemesh.secret.{name}", None) or os.environ.get(f"CASEMESH_{name.upper()}")


def standard_context(spark) -> RunContext:
    return RunContext.for_run_date(
        STANDARD_RUN_DATE,
        id_seed=conf_seed(spark, "id_seed"),
        phone_seed=conf_seed(spark, "phone_seed"),
    )
