"""Generate the archive periods and index URLs for each site's crawl date range."""

from __future__ import annotations

from collections.abc import Sequence
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    date_add,
    datediff,
    dayofmonth,
    element_at,
    explode,
    lit,
    lower,
    lpad,
    sequence,
    transform,
    trunc,
    year,
)

from newsloom.profiles import PROFILES, Profile, get_profile_value, matches_profiles

# Archive URLs use English month names regardless of locale.
_MONTHS = "January February March April May June July August September October November December".split()


def _build_period_starts(profile: Profile) -> Column:
    """Build an array of a site's period start dates. Date arithmetic keeps it independent of the session time zone."""
    first_day = col("first_day")
    last_day = col("last_day")
    if profile.period == "day":
        return transform(
            sequence(lit(0), datediff(last_day, first_day)),
            lambda n: date_add(first_day, n),
        )
    n_months = (
        (year(last_day) - year(first_day)) * 12 + F.month(last_day) - F.month(first_day)
    )
    return transform(
        sequence(lit(0), n_months), lambda n: add_months(trunc(first_day, "month"), n)
    )


def _build_index_url(profile: Profile) -> Column:
    month = element_at(lit(_MONTHS), F.month("period"))
    placeholders = {
        "host": col("host"),
        "year": lpad(year("period").cast("string"), 4, "0"),
        "month": lower(month),
        "Month": month,
        "day": dayofmonth("period").cast("string"),
    }
    url_parts = []
    for literal, name, _, _ in Formatter().parse(profile.index_url):
        url_parts += [lit(literal), placeholders[name]] if name else [lit(literal)]
    return concat(*url_parts)


def build_archive_periods(
    sites: DataFrame, profiles: Sequence[Profile] = PROFILES
) -> DataFrame:
    """Return ``(host, profile, period, index_url)`` for every month or day that overlaps ``first_day..last_day``."""
    valid_sites = sites.where(
        matches_profiles(profiles) & (col("first_day") <= col("last_day"))
    )
    periods = valid_sites.select(
        "host",
        "profile",
        explode(get_profile_value(profiles, _build_period_starts)).alias("period"),
    )
    return periods.withColumn(
        "index_url", get_profile_value(profiles, _build_index_url)
    )
