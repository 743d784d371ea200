"""Stable case ids derived from the feed and the natural key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def case_id(source, natural_key) -> Column:
    """First 15 hex digits of MD5(``"<source>|<key>"``) as a 60-bit integer.

    The id depends only on the feed and key, so it survives reloads; a NULL
    key gives a NULL id.
    """
    src = F.col(source) if isinstance(source, str) else source
    key = F.col(natural_key) if isinstance(natural_key, str) else natural_key
    digest = F.md5(F.concat(src.cast("string"), F.lit("|"), key))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def natural_key(source="case_source", resource_id="resource_id", case_num="case_num") -> Column:
    """``resource_id`` for the police-community feed, ``case_num`` for the others."""
    return F.when(F.col(source) == 1, F.col(resource_id)).otherwise(F.col(case_num))
