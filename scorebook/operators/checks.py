"""Generic data quality checks. Each returns its violations, and :func:`enforce` fails the job if there are any."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from scorebook.errors import CheckFailed
from scorebook.functions.sql import quote_identifier, to_named_columns, quote
from scorebook.functions.text import non_empty
from scorebook.operators.joins import union_by_name


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicate values of ``key`` with their ``row_count``. Nulls compare as equal."""
    return (
        df.groupBy(*key)
        .agg(*to_named_columns(row_count="count(*)"))
        .filter("row_count > 1")
    )


def count_duplicate_key_variants(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count the distinct rows (``variants``) of each duplicate key, ignoring keys that contain a null."""
    variants_df = df.dropna(subset=list(key)).groupBy(*df.columns).count()
    return (
        variants_df.groupBy(*key)
        .agg(*to_named_columns(row_count="sum(count)", variants="count(*)"))
        .filter("row_count > 1")
    )


def find_orphan_keys(
    df: DataFrame, foreign_key: str, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return the non-null ``foreign_key`` values with no matching ``key`` in ``parent_df``, with their ``row_count``."""
    key_counts_df = (
        df.dropna(subset=[foreign_key])
        .groupBy(foreign_key)
        .agg(*to_named_columns(row_count="count(*)"))
    )
    return key_counts_df.join(
        parent_df.selectExpr(f"{key} AS {foreign_key}").distinct(),
        foreign_key,
        "left_anti",
    )


def changes(
    before: DataFrame,
    after: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    entity: str,
    *,
    exact: bool = False,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Diff two snapshots of a table on ``columns``, compared as strings. Empty equals null unless ``exact``.

    ``change`` is ``filled``, ``erased`` or ``altered``. A key present in only one snapshot yields a
    single ``<entity>_lost`` or ``<entity>_added`` row, with the last key column as ``column_name``.
    The ``carried`` columns of ``before`` are passed through after the key.
    """

    def pack_values(df: DataFrame, alias: str, *passthrough_cols: str) -> DataFrame:
        string_exprs = [f"string({quote_identifier(col_name)})" for col_name in columns]
        return df.selectExpr(
            *key,
            *passthrough_cols,
            f"array({', '.join(string_exprs if exact else map(non_empty, string_exprs))}) AS {alias}",
        )

    def build_change_struct(name: str, old: str, new: str, change_type: str) -> str:
        return f"struct({quote(name)} AS column_name, {old} AS old_value, {new} AS new_value, {change_type} AS change)"

    def build_column_diff(name: str, old: str, new: str) -> str:
        change_type = f"CASE WHEN {old} IS NULL THEN 'filled' WHEN {new} IS NULL THEN 'erased' ELSE 'altered' END"
        return f"if({old} <=> {new}, NULL, {build_change_struct(name, old, new, change_type)})"

    lost_or_added = f"nvl2(old, {quote(f'{entity}_lost')}, {quote(f'{entity}_added')})"
    row_change = build_change_struct(
        key[-1], "string(NULL)", "string(NULL)", lost_or_added
    )
    column_changes = ", ".join(
        build_column_diff(name, f"old[{i}]", f"new[{i}]")
        for i, name in enumerate(columns)
    )
    changes_expr = f"if(old IS NULL OR new IS NULL, array({row_change}), array_compact(array({column_changes})))"
    joined_df = pack_values(before, "old", *carried).join(
        pack_values(after, "new"), list(key), "full"
    )
    return joined_df.filter("old IS DISTINCT FROM new").selectExpr(
        *key, *carried, f"inline({changes_expr})"
    )


def check_row_count(df: DataFrame, expected: int) -> DataFrame:
    """Return one row with the actual and expected row counts if they differ."""
    return df.selectExpr("count(*) AS found", f"{expected:d} AS expected").filter(
        "found != expected"
    )


def check_equal_row_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row with the row counts of both tables if they differ."""
    counts_df = union_by_name(
        [before.selectExpr("count(*) AS before"), after.selectExpr("count(*) AS after")]
    )
    return counts_df.selectExpr("max(before) AS before", "max(after) AS after").filter(
        "before != after"
    )


def collect_failures(checks: Mapping[str, DataFrame]) -> list[str]:
    """Run all named checks in a single action and return a message for each one that has violations."""
    labelled_dfs = (
        violations.selectExpr(
            f"{quote(name)} AS name", "to_json(struct(*)) AS violation"
        )
        for name, violations in checks.items()
    )
    failures_df = (
        union_by_name(labelled_dfs)
        .groupBy("name")
        .agg(*to_named_columns(found="count(*)", example="min(violation)"))
    )
    return sorted(
        f"{name}: {violation_count} found, such as {example}"
        for name, violation_count, example in failures_df.collect()
    )


def enforce(checks: Mapping[str, DataFrame]) -> None:
    """Raise :class:`CheckFailed` if any check has violations."""
    if failures := collect_failures(checks):
        raise CheckFailed("; ".join(failures))


def enforce_unique(key: Sequence[str], **tables: DataFrame) -> None:
    """Raise :class:`CheckFailed` if any of the named tables has duplicate values of ``key``."""
    enforce(
        {
            f"repeated keys in {name}": repeated_keys(df, key)
            for name, df in tables.items()
        }
    )


def join_one_to_one(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``key``, raising if either side has duplicate keys so that the join cannot fan out."""
    enforce_unique(key, left=left, right=right)
    return left.join(right, list(key), how)
