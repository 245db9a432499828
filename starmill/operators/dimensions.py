"""Dimension member extraction, surrogate key assignment and fact-to-dimension joins.

Members of several dimensions are combined in one DataFrame with the columns ``dimension``,
``business_key`` (as a string) and any attributes. All dimensions of a star schema can then be
extracted, matched and keyed in a few shuffles in total, rather than a few per dimension.

Business keys match when they are equal after trimming and lower-casing. If several stored members
match, the one with the lowest surrogate key is used.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.cleaning import normalize_codes
from starmill.operators.dedup import dedup_first
from starmill.operators.joins import (
    fits_broadcast,
    lookup_join,
    prefilter_by_keys,
    split_possible_matches,
    union_by_name,
)
from starmill.operators.keys import assign_keys, next_key, assign_series_numbers
from starmill.schema import DimensionRole, Star, Table
from starmill.scratch import materialize
from starmill.session import run_concurrently

_MEMBER_KEY_COLUMNS = ["dimension", "match"]
_QUALIFIED_MATCH_EXPR = "dimension || ':' || match"


class KeyedMembers(NamedTuple):
    """Materialized members, one per ``match``, with a surrogate ``key`` and an ``is_new`` flag."""

    rows: DataFrame
    new_per_dimension: Counter[str]


def extract_members(
    df: DataFrame, roles: Sequence[DimensionRole], order_by: str
) -> DataFrame:
    """Extract one member per dimension and non-null business key referenced by any of ``roles``."""
    member_dfs = [
        build_entity_dimension(df, role, order_by) for role in roles if role.attributes
    ]
    if key_only_roles := [role for role in roles if not role.attributes]:
        member_dfs.append(union_roles(df, key_only_roles))
    return union_by_name(member_dfs)


def union_roles(df: DataFrame, roles: Sequence[DimensionRole]) -> DataFrame:
    """Extract the members of roles without attributes in one scan. Roles may share a dimension."""
    stack_args = ", ".join(
        f"'{role.dimension.name}', string(`{role.source}`)" for role in roles
    )
    members_df = df.selectExpr(
        f"stack({len(roles)}, {stack_args}) AS (dimension, business_key)"
    )
    return members_df.dropna().distinct()


def build_entity_dimension(
    df: DataFrame, role: DimensionRole, order_by: str
) -> DataFrame:
    """Extract a role's members, taking all attributes, including nulls, from each key's first row."""
    deduped_df = dedup_first(
        df.filter(F.isnotnull(role.source)), [role.source], [order_by]
    )
    return deduped_df.selectExpr(
        f"'{role.dimension.name}' AS dimension",
        f"string(`{role.source}`) AS business_key",
        *(f"`{source}` AS `{name}`" for name, source in role.attributes.items()),
    )


def read_stored_members(star: Star, dimensions: Iterable[Table]) -> DataFrame:
    """Read the stored members with their surrogate ``key`` and normalized ``match`` key."""
    members_df = union_by_name(
        star.read(table).selectExpr(
            f"'{table.name}' AS dimension",
            f"string(`{table.business_key}`) AS business_key",
            f"`{table.key}` AS key",
        )
        for table in dimensions
    )
    return _with_match_key(members_df)


def get_min_keys(
    stored_df: DataFrame, group_cols: Sequence[str] = _MEMBER_KEY_COLUMNS
) -> DataFrame:
    """Return the minimum ``key`` per group of rows from ``read_stored_members``.

    Groups by ``dimension`` and ``match`` by default.
    """
    return stored_df.groupBy(*group_cols).agg(F.min("key").alias("key"))


def find_new_members(members_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the members with no match in ``stored_df``, the output of ``read_stored_members``."""
    return (
        _with_match_key(members_df)
        .join(get_min_keys(stored_df), _MEMBER_KEY_COLUMNS, "left_anti")
        .drop("match")
    )


def assign_member_keys(
    members_df: DataFrame, star: Star, dimensions: Sequence[Table]
) -> KeyedMembers:
    """Assign each member its stored key, or a new positive key above its dimension's maximum."""
    stored_df = read_stored_members(star, dimensions)
    incoming_df = _with_match_key(members_df)

    def get_max_keys() -> dict[str, int]:
        return dict(stored_df.groupBy("dimension").max("key").collect())

    def number_new_members() -> tuple[DataFrame, Counter[str]]:
        # A constant dimension would be optimized out of the join key but not the grouping key,
        # causing an extra shuffle of both sides. Concatenating both into one column prevents this.
        qualified_key = F.expr(_QUALIFIED_MATCH_EXPR)
        candidates_df = prefilter_by_keys(
            stored_df, incoming_df, _MEMBER_KEY_COLUMNS
        ).withColumn("match", qualified_key)
        deduped_df = dedup_first(
            incoming_df.withColumn("match", qualified_key), ["match"], ["business_key"]
        )
        joined_df = deduped_df.join(
            get_min_keys(candidates_df, ["match"]), "match", "left"
        ).drop("match")
        series = F.expr("if(key IS NULL, dimension, NULL)")
        return assign_series_numbers(
            joined_df, "ordinal", series, [table.name for table in dimensions]
        )

    jobs = [get_max_keys, number_new_members]
    max_keys, (numbered_df, new_counts) = run_concurrently(
        members_df.sparkSession, jobs
    )
    offset_cases = " ".join(
        f"WHEN '{dim.name}' THEN {max(max_keys.get(dim.name, 0), 0)}"
        for dim in dimensions
    )
    key = F.expr(f"coalesce(key, ordinal + CASE dimension {offset_cases} END)")
    keyed_df = numbered_df.withColumns({"key": key, "is_new": F.isnull("key")})
    return KeyedMembers(
        materialize(_with_match_key(keyed_df.drop("ordinal")), "members"), new_counts
    )


def get_or_create(
    incoming_df: DataFrame, stored_df: DataFrame, business_key: Sequence[str], key: str
) -> DataFrame:
    """Add a surrogate ``key`` to ``incoming_df`` by its non-null, possibly composite business key.

    Both inputs must have one row per business key, and rows match on all of its columns. Existing
    rows get their stored key and other stored columns. New rows are numbered above the maximum
    stored key in business key order, so reruns are deterministic.
    """
    join_keys = list(business_key)
    joined_df = materialize(
        incoming_df.join(
            prefilter_by_keys(stored_df, incoming_df, join_keys), join_keys, "left"
        ),
        "matched",
    )
    start_key = max(next_key(stored_df, key), 1)
    new_df, _ = assign_keys(joined_df.filter(F.isnull(key)), key, start_key, join_keys)
    return joined_df.filter(F.isnotnull(key)).unionByName(new_df)


def resolve_keys(
    facts_df: DataFrame, keys_by_role: Mapping[DimensionRole, DataFrame], row_id: str
) -> DataFrame:
    """Replace each role's business key with its surrogate key, or null if no member matches.

    ``keys_by_role`` maps each role to rows from ``get_min_keys`` or ``assign_member_keys``. Roles
    that use the same table share one broadcast. Tables too large to broadcast are joined last, so
    that the other roles are shuffled as numeric keys rather than as strings.
    """
    passthrough_cols = facts_df.drop(*(role.source for role in keys_by_role)).columns
    facts_df = normalize_codes(
        facts_df, [role.source for role in keys_by_role], lower=True
    )
    qualified_keys = {
        role.source: F.expr(f"'{role.dimension.name}:' || `{role.source}`")
        for role in keys_by_role
    }
    facts_df = facts_df.withColumns(qualified_keys)
    lookup_dfs = {
        role: members_df.selectExpr(_QUALIFIED_MATCH_EXPR, "key")
        for role, members_df in keys_by_role.items()
    }
    for role in sorted(
        keys_by_role, key=lambda role: not fits_broadcast(lookup_dfs[role])
    ):
        lookup_df = lookup_dfs[role].toDF(role.source, role.foreign_key)
        facts_df = lookup_join(facts_df, lookup_df, [role.source], row_id=row_id)
    return facts_df.select(
        *(f"`{name}`" for name in passthrough_cols),
        *(role.foreign_key for role in keys_by_role),
    )


def reject_unresolved(
    facts_df: DataFrame, foreign_keys: Iterable[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into fully resolved facts and rejects, written as separate partitions in one pass.

    Both get an ``unresolved`` column: the sorted, comma-separated names of the null foreign keys.
    """
    missing_keys = F.concat_ws(
        ",", *(F.when(F.isnull(name), name) for name in sorted(foreign_keys))
    )
    flagged_df = facts_df.withColumns(
        {"unresolved": missing_keys, "loadable": missing_keys == ""}
    )
    materialized_df = materialize(flagged_df, "resolved", partition_by="loadable")
    loadable_df = materialized_df.filter("loadable")
    rejected_df = materialized_df.filter("NOT loadable")
    return loadable_df.drop("loadable"), rejected_df.drop("loadable")


def find_new_facts(facts_df: DataFrame, stored_df: DataFrame, key: str) -> DataFrame:
    """Return the facts whose ``key`` is not in ``stored_df``, reading only its key column."""
    existing_keys_df = stored_df.select(key)
    # Uniqueness of stored keys is not enforced, and a heavily duplicated key would skew the join.
    return facts_df.join(
        (
            existing_keys_df
            if fits_broadcast(existing_keys_df)
            else existing_keys_df.distinct()
        ),
        key,
        "left_anti",
    )


def find_new_wide_facts(
    facts_df: DataFrame, stored_df: DataFrame, key: str
) -> DataFrame:
    """Like ``find_new_facts``, for facts that are cheaper to scan three times than to shuffle once.

    If both tables are large, their key columns are intersected first, and only the facts that may
    have one of the shared keys go through the anti join.
    """
    existing_keys_df = stored_df.select(key)
    if fits_broadcast(facts_df):
        return find_new_facts(facts_df, existing_keys_df, key)
    if not fits_broadcast(existing_keys_df):
        shared_keys_df = (
            facts_df.select(key)
            .distinct()
            .join(existing_keys_df.distinct(), key, "left_semi")
        )
        existing_keys_df = materialize(shared_keys_df, "shared")
    if fits_broadcast(existing_keys_df):
        return find_new_facts(facts_df, F.broadcast(existing_keys_df), key)
    candidates_df, unmatched_df = split_possible_matches(
        facts_df, existing_keys_df, key
    )
    return find_new_facts(candidates_df, existing_keys_df, key).unionByName(
        unmatched_df
    )


def star_join(
    facts_df: DataFrame,
    star: Star,
    role: DimensionRole,
    how: str = "inner",
    row_id: str | None = None,
    **attributes: str,
) -> DataFrame:
    """Join a role's dimension attributes to the facts, given as ``new_name="dimension_column"``.

    By default, facts with no matching member are dropped. See ``lookup_join`` for ``row_id``.
    """
    columns = {role.foreign_key: role.dimension.key, **attributes}
    select_exprs = (f"`{column}` AS `{name}`" for name, column in columns.items())
    dimension_df = star.read(role.dimension).selectExpr(*select_exprs)
    return lookup_join(facts_df, dimension_df, [role.foreign_key], how, row_id)


def _with_match_key(members_df: DataFrame) -> DataFrame:
    return normalize_codes(
        members_df.selectExpr("*", "business_key AS match"), ["match"], lower=True
    )
