"""Text rules for profile columns: canonical names, UUIDs and nationalities.

The rules are native string functions.  Only Unicode normalisation (NFC) has
no Spark SQL function, so that one step runs in an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python workers may not have this package installed: ship the UDF code
# with each task instead of importing it there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Canonical UUID text: 8-4-4-4-12 lower-case hex digits.
UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
# A version-4 UUID as generators write it: version digit 4, variant 8, 9, a or b.
UUID_V4_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\z"

# Largest category list inlined into a plan as a lookup map.
MAX_CATEGORIES = 100_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


@F.pandas_udf(T.StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.str.normalize("NFC")


def _collapse(col: Column) -> Column:
    """Outer white space removed, inner runs made one space; empty is null."""
    return F.nullif(F.trim(F.regexp_replace(col, r"(?U)[\s\x1c-\x1f]+", " ")), F.lit(""))


def clean_name(col: Column | str) -> Column:
    """NFC, outer white space removed, inner runs made one space; empty is null."""
    return _collapse(_nfc(_c(col)))


def name_key(col: Column | str) -> Column:
    """``clean_name`` in lower case: names equal up to case, spacing and form."""
    return _collapse(F.lower(_nfc(_c(col))))


def strip_space(col: Column | str) -> Column:
    """Remove white space (any Unicode space) at both ends."""
    return F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")


def clean_uuid(col: Column | str) -> Column:
    """Canonical UUID text, or null when the value is not a UUID.

    Trimmed and lower-cased; 32 bare hex digits get their dashes back.
    """
    u = F.lower(strip_space(col))
    dashed = F.when(
        u.rlike(r"^[0-9a-f]{32}$"),
        F.concat_ws(
            "-",
            F.substring(u, 1, 8), F.substring(u, 9, 4), F.substring(u, 13, 4),
            F.substring(u, 17, 4), F.substring(u, 21, 12),
        ),
    ).otherwise(u)
    return F.when(dashed.rlike(UUID_PATTERN), dashed)


def uuid_key(col: Column | str) -> Column:
    """UUID text without case, dashes or surrounding space, for comparisons."""
    return F.regexp_replace(F.lower(strip_space(col)), "-", "")


def is_strict_uuid_v4(col: Column | str) -> Column:
    """True when the text is exactly a lower-case version-4 UUID."""
    return _c(col).rlike(UUID_V4_PATTERN)


def category_lookup(categories: DataFrame, column: str, order_by: str | None = None) -> dict[str, str]:
    """Map from lower-cased category to its canonical spelling.

    The category list is a small dimension; its size is checked before it
    is brought to the driver.  When two entries differ only in case, the
    one with the smallest ``order_by`` (by default, the
    value itself) wins.
    """
    rows = categories.orderBy(order_by or column).select(column).limit(MAX_CATEGORIES + 1).collect()
    if len(rows) > MAX_CATEGORIES:
        raise ValueError(f"more than {MAX_CATEGORIES} categories")
    lookup: dict[str, str] = {}
    for r in rows:
        value = r[0]
        if value is not None:
            lookup.setdefault(value.lower(), value)
    return lookup


def canonical_category(col: Column | str, lookup: dict[str, str]) -> Column:
    """The list spelling of a value equal to an entry ignoring case and outer
    white space; null for unknown or null values."""
    if not lookup:
        return F.lit(None).cast("string")
    mapping = F.create_map(*[F.lit(x) for kv in sorted(lookup.items()) for x in kv])
    return F.try_element_at(mapping, F.lower(strip_space(col)))
