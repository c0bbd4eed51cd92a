"""Seeded stand-in values for user profiles, as native column expressions.

Every value is a pure function of (seed, field, key):
``h = md5("<seed>:<field>:<key>")`` as lower-case hex, and ``n`` is its first
8 hex digits read as an unsigned integer.  So the same keys and seed give
the same rows at any partition count, on any engine that has MD5, and no row
ever passes through Python.

* uuid: ``h`` cut 8-4-4-4-12, with the version digit 4 and variant digit 8.
* name: a given word and a family word, chosen by ``n mod list size``.
* nationality: a category chosen by ``n mod list size``, or by weight.

Word lists and categories come from small dimension tables.  They are
collected once (after a size check) and inlined as literal arrays, which
keeps generation a single map-only projection.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dimension list inlined into a plan.
MAX_LIST_SIZE = 100_000


def _key(key: Column | str) -> Column:
    return F.col(key) if isinstance(key, str) else key


def seeded_hash(key: Column | str, field: str, seed: int) -> Column:
    """Lower-case hex MD5 of ``"<seed>:<field>:<key>"``."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(field), _key(key).cast("string")))


def seeded_int(key: Column | str, field: str, seed: int) -> Column:
    """First 8 hex digits of ``seeded_hash`` as an unsigned 32-bit integer."""
    return F.conv(F.substring(seeded_hash(key, field, seed), 1, 8), 16, 10).cast("bigint")


def uuid_col(key: Column | str, seed: int = 42) -> Column:
    """Version-4 style UUID text for each key."""
    h = seeded_hash(key, "uuid", seed)
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-4"),
        F.substring(h, 14, 3), F.lit("-8"),
        F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )


def _pick(values: list[str], index: Column) -> Column:
    """``values[index]`` with a 1-based index, from an inlined literal array."""
    if not values:
        raise ValueError("cannot pick from an empty list")
    return F.element_at(F.array(*[F.lit(v) for v in values]), index.cast("int"))


def name_col(key: Column | str, given: list[str], family: list[str], seed: int = 42) -> Column:
    """A given word, one space and a family word for each key."""
    g = F.pmod(seeded_int(key, "given", seed), F.lit(len(given))) + 1
    f = F.pmod(seeded_int(key, "family", seed), F.lit(len(family))) + 1
    return F.concat(_pick(given, g), F.lit(" "), _pick(family, f))


def nationality_col(key: Column | str, nationalities: list[str], seed: int = 42) -> Column:
    """A category drawn uniformly by position for each key."""
    i = F.pmod(seeded_int(key, "nationality", seed), F.lit(len(nationalities))) + 1
    return _pick(nationalities, i)


def weighted_nationality_col(
    key: Column | str, nationalities: list[str], weights: list[float], seed: int = 42
) -> Column:
    """A category drawn in proportion to ``weights`` for each key.

    With ``u = n / 2^32`` and ``W`` the weight total, the value is the first
    category whose running weight sum exceeds ``u * W``, or the last one.
    """
    if len(weights) != len(nationalities):
        raise ValueError("one weight per category is needed")
    running = list(itertools.accumulate(weights))
    total = running[-1]
    target = seeded_int(key, "nationality", seed) / F.lit(2.0**32) * F.lit(total)
    cum = F.array(*[F.lit(float(w)) for w in running])
    first_above = F.size(F.filter(cum, lambda c: c <= target)) + 1
    index = F.least(first_above, F.lit(len(running)))
    return _pick(nationalities, index)


def _bounded_collect(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_LIST_SIZE + 1).collect()
    if len(rows) > MAX_LIST_SIZE:
        raise ValueError(f"{what} has more than {MAX_LIST_SIZE} entries")
    return rows


def load_name_lists(name_words: DataFrame) -> tuple[list[str], list[str]]:
    """Given and family words, each kind in ``word_id`` order."""
    rows = _bounded_collect(
        name_words.select("kind", "word", "word_id").orderBy("kind", "word_id"), "name_words"
    )
    given = [r.word for r in rows if r.kind == "given"]
    family = [r.word for r in rows if r.kind == "family"]
    return given, family


def load_nationality_list(nationality_list: DataFrame) -> tuple[list[str], list[float]]:
    """Categories and their weights in ``nationality_id`` order."""
    rows = _bounded_collect(
        nationality_list.select("nationality", "weight", "nationality_id").orderBy("nationality_id"),
        "nationality_list",
    )
    return [r.nationality for r in rows], [float(r.weight) for r in rows]


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_array(values: list[str]) -> str:
    return "array(" + ", ".join(_sql_string(v) for v in values) + ")"


def register_generators(
    spark: SparkSession,
    given: list[str],
    family: list[str],
    nationalities: list[str],
    seed: int = 42,
) -> list[str]:
    """Register ``randomUUID(k)``, ``randomName(k)`` and ``randomNationality(k)``.

    They are SQL functions of the session (``CREATE TEMPORARY FUNCTION``
    with a SQL body), so plain SQL can call them and Catalyst inlines their
    bodies: no Python runs per row.  They return the same values as
    ``uuid_col``, ``name_col`` and ``nationality_col``.
    """

    def h(field: str) -> str:
        return f"md5(concat_ws(':', '{int(seed)}', '{field}', cast(k AS string)))"

    def n(field: str) -> str:
        return f"cast(conv(substring({h(field)}, 1, 8), 16, 10) AS bigint)"

    uuid_body = (
        f"concat(substring({h('uuid')}, 1, 8), '-', substring({h('uuid')}, 9, 4), '-4', "
        f"substring({h('uuid')}, 14, 3), '-8', substring({h('uuid')}, 18, 3), '-', "
        f"substring({h('uuid')}, 21, 12))"
    )
    name_body = (
        f"concat(element_at({_sql_array(given)}, cast(pmod({n('given')}, {len(given)}) + 1 AS int)), "
        f"' ', element_at({_sql_array(family)}, cast(pmod({n('family')}, {len(family)}) + 1 AS int)))"
    )
    nat_body = (
        f"element_at({_sql_array(nationalities)}, "
        f"cast(pmod({n('nationality')}, {len(nationalities)}) + 1 AS int))"
    )
    bodies = {"randomUUID": uuid_body, "randomName": name_body, "randomNationality": nat_body}
    for fname, body in bodies.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {fname}(k BIGINT) RETURNS STRING RETURN {body}"
        )
    return list(bodies)
