"""Location rules: blank locations, data-transfer regions and kinds, CDN locations.

Two different notions of "empty" are in use and both are kept on purpose:
routing treats '' and white space as blank and NULL as located, while the
CDN rule treats NULL and '' as empty and white space as a location.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .keys import col_

BLANK_PATTERN = r"(?U)^\s*$"


def is_blank_location(location: str | Column = "product_location") -> Column:
    """'' or only white space (Unicode spaces and tabs included); NULL is not blank."""
    return F.coalesce(col_(location).rlike(BLANK_PATTERN), F.lit(False))


def is_empty(c: str | Column) -> Column:
    c = col_(c)
    return c.isNull() | (c == "")


def transfer_region(
    from_location: str | Column = "product_from_location", to_location: str | Column = "product_to_location"
) -> Column:
    """The destination for inbound traffic ('External' source), else the source."""
    src = col_(from_location)
    return F.when(src == "External", col_(to_location)).otherwise(src)


def transfer_kind(usage_type: str | Column = "line_item_usage_type") -> Column:
    return F.when(col_(usage_type).contains("DataTransfer"), F.lit("bandwidth")).otherwise(F.lit("Data Transfer"))


def cdn_location(
    from_location: str | Column = "product_from_location",
    to_location: str | Column = "product_to_location",
    location: str | Column = "product_location",
) -> Column:
    """'global' with nothing set, the source for from/to pairs, else the plain location."""
    f, t, loc = is_empty(from_location), is_empty(to_location), is_empty(location)
    return (
        F.when(f & t & loc, F.lit("global"))
        .when(~f & ~t & loc, col_(from_location))
        .when(f & t & ~loc, col_(location))
        .otherwise(F.lit(None).cast("string"))
    )


def blank_location_sql(location: str = "product_location") -> str:
    """Spark SQL text of ``is_blank_location``."""
    return f"coalesce({location} RLIKE '(?U)^\\\\s*$', false)"


def transfer_region_sql(from_location: str = "product_from_location", to_location: str = "product_to_location") -> str:
    """Spark SQL text of ``transfer_region``."""
    return f"CASE WHEN {from_location} = 'External' THEN {to_location} ELSE {from_location} END"


def transfer_kind_sql(usage_type: str = "line_item_usage_type") -> str:
    """Spark SQL text of ``transfer_kind``."""
    return f"CASE WHEN contains({usage_type}, 'DataTransfer') THEN 'bandwidth' ELSE 'Data Transfer' END"


def cdn_location_sql(
    from_location: str = "product_from_location",
    to_location: str = "product_to_location",
    location: str = "product_location",
) -> str:
    """Spark SQL text of ``cdn_location``."""
    f, t, loc = (f"({c} IS NULL OR {c} = '')" for c in (from_location, to_location, location))
    return (
        f"CASE WHEN {f} AND {t} AND {loc} THEN 'global' "
        f"WHEN NOT {f} AND NOT {t} AND {loc} THEN {from_location} "
        f"WHEN {f} AND {t} AND NOT {loc} THEN {location} END"
    )


TRANSFER_REGION_KIND_SQL = """
SELECT DISTINCT product_from_location, product_to_location, line_item_usage_type,
       CASE WHEN product_from_location = 'External' THEN product_to_location ELSE product_from_location END AS transfer_region,
       CASE WHEN contains(line_item_usage_type, 'DataTransfer') THEN 'bandwidth' ELSE 'Data Transfer' END AS transfer_kind
FROM cost_ledger WHERE product_servicename = 'AWS Data Transfer'
"""

CDN_LOCATION_SQL = """
WITH k AS (SELECT DISTINCT product_from_location AS f, product_to_location AS t, product_location AS l
           FROM cost_ledger WHERE product_servicename = 'Amazon CloudFront')
SELECT f AS product_from_location, t AS product_to_location, l AS product_location,
       CASE WHEN coalesce(f, '') = '' AND coalesce(t, '') = '' AND coalesce(l, '') = '' THEN 'global'
            WHEN coalesce(f, '') <> '' AND coalesce(t, '') <> '' AND coalesce(l, '') = '' THEN f
            WHEN coalesce(f, '') = '' AND coalesce(t, '') = '' AND coalesce(l, '') <> '' THEN l
       END AS cdn_location
FROM k
"""
