"""Enrich and clean the player dimension. Each step returns an audit trail and the changes it may make."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.parsing import padded_date
from scorebook.functions.sql import to_named_columns, quote
from scorebook.functions.text import PROFILE_NULL_MARKERS, outside_id, trimmed
from scorebook.operators.checks import changes
from scorebook.operators.joins import look_up, union_by_name
from scorebook.operators.ordering import Series, accumulate_in_slices
from scorebook.sources.schemas import PROFILE_ATTRIBUTES

PROFILE_FIELDS = ("full_name", "role", "batting_style", "bowling_style")

# Status values of the birth date enrichment step.
DATE_FILLED = "Filled from exact profile-ID metadata"
DATES_AGREE = "Exact agreement"
DATES_CONFLICT = "Conflict - existing preserved"
NO_NEW_DOB_MARKER = "No new DOB"

# Mappings from dimension columns to their source columns in the preview.
CAREER_COLUMNS = {"career_start": "career_start", "career_end": "career_end"}
REVIEWED_COLUMNS = {"country": "country_final", **CAREER_COLUMNS}
PROTECTED_COLUMNS = {**REVIEWED_COLUMNS, "date_of_birth": "date_of_birth_new"}

_PLAYER_IDENTITY_COLUMNS = ("player_id", "display_name", "short_name", "key_profile")
_HAS_METADATA_SOURCE = "metadata_source != ''"


@dataclass(frozen=True)
class EnrichmentResult:
    """The result of one enrichment step: the full updated dimension and its audit trail.

    ``may_change`` maps each column the step may modify to a SQL condition on the strings
    ``old_value`` and ``new_value`` under which the change is allowed.
    """

    players: DataFrame
    audit: DataFrame
    may_change: Mapping[str, str]


def diff_players(
    before: DataFrame,
    after: DataFrame,
    columns: Iterable[str] = (),
    *,
    exact: bool = False,
) -> DataFrame:
    """Compare two snapshots of the dimension on ``columns`` (all by default); see ``checks.changes``."""
    compare_columns = [
        name for name in columns or before.columns if name != "player_id"
    ]
    return changes(before, after, ["player_id"], compare_columns, "player", exact=exact)


def find_forbidden_changes(
    before: DataFrame, after: DataFrame, may_change: Mapping[str, str]
) -> DataFrame:
    """Return removed players, added players and value changes that ``may_change`` does not allow."""
    is_allowed = " OR ".join(
        f"(column_name = {quote(name)} AND ({condition}))"
        for name, condition in may_change.items()
    )
    return diff_players(before, after).filter(f"({is_allowed or 'false'}) IS NOT TRUE")


def fill_profile(players: DataFrame, preview: DataFrame) -> EnrichmentResult:
    """Clean full name, role, batting style and bowling style, and fill missing values from the preview."""
    clean = PROFILE_NULL_MARKERS.to_null
    preview_columns = [f"{name}_new" for name in PROFILE_FIELDS]
    fill_flags = [
        f"int({clean(name)} IS NULL AND {clean(f'{name}_new')} IS NOT NULL)"
        for name in PROFILE_FIELDS
    ]
    enriched = (
        players.join(
            preview.selectExpr("player_id", *preview_columns, "metadata_source"),
            "player_id",
            "left",
        )
        .selectExpr(
            "*",
            f"{' + '.join(fill_flags)} AS fields_filled",
            f"if({_HAS_METADATA_SOURCE}, 'Exact profile ID', NULL) AS match_method",
        )
        .withColumns(
            {
                name: F.expr(f"coalesce({clean(name)}, {clean(f'{name}_new')})")
                for name in PROFILE_FIELDS
            }
        )
    )
    is_filled_or_trimmed = f"{PROFILE_NULL_MARKERS.matches('old_value')} OR {trimmed('old_value')} = new_value"
    return EnrichmentResult(
        players=enriched.select(players.columns),
        audit=_audit(
            enriched,
            *PROFILE_FIELDS,
            *preview_columns,
            "metadata_source",
            "fields_filled",
            "match_method",
        ),
        may_change=dict.fromkeys(PROFILE_FIELDS, is_filled_or_trimmed),
    )


def fill_birth_dates(players: DataFrame, preview: DataFrame) -> EnrichmentResult:
    """Replace missing or unparseable birth dates with valid ones that have a source. Conflicts keep the existing date."""
    old_date = padded_date("date_of_birth")
    new_date = padded_date("date_of_birth_new")
    status_expr = f"""CASE WHEN {old_date} IS NULL AND {new_date} IS NOT NULL AND {_HAS_METADATA_SOURCE} THEN {quote(DATE_FILLED)}
                      WHEN {old_date} = {new_date} THEN {quote(DATES_AGREE)}
                      WHEN {old_date} != {new_date} THEN {quote(DATES_CONFLICT)}
                      ELSE {quote(NO_NEW_DOB_MARKER)} END"""
    birth_date_expr = f"if(dob_status = {quote(DATE_FILLED)}, {trimmed('date_of_birth_new')}, date_of_birth)"
    preview_columns = ("date_of_birth_new", "metadata_source")
    enriched = (
        players.join(
            preview.selectExpr("player_id", *preview_columns), "player_id", "left"
        )
        .selectExpr("*", f"{status_expr} AS dob_status")
        .withColumn("date_of_birth", F.expr(birth_date_expr))
    )
    return EnrichmentResult(
        players=enriched.select(players.columns),
        audit=_audit(
            enriched, "career_start", "date_of_birth", *preview_columns, "dob_status"
        ),
        may_change={
            "date_of_birth": f"{padded_date('old_value')} IS NULL AND {padded_date('new_value')} IS NOT NULL"
        },
    )


def _audit(rows: DataFrame, *columns: str) -> DataFrame:
    """Select the player identity columns followed by ``columns``, skipping any that are absent."""
    return rows.select(
        [name for name in (*_PLAYER_IDENTITY_COLUMNS, *columns) if name in rows.columns]
    )


def overwrite_attributes(
    players: DataFrame,
    preview: DataFrame,
    columns: Mapping[str, str] = REVIEWED_COLUMNS,
) -> EnrichmentResult:
    """Overwrite ``columns`` (default: country and career dates) from the preview, even where it has a null or no row."""
    updated = (
        players.drop(*columns)
        .join(_select_preview_values(preview, columns), "player_id", "left")
        .select(players.columns)
    )
    return EnrichmentResult(
        players=updated,
        audit=diff_players(players, updated, columns),
        may_change=dict.fromkeys(columns, "true"),
    )


def compute_preview_impact(players: DataFrame, preview: DataFrame) -> DataFrame:
    """Return the changes that overwriting the dimension with the preview would make to the protected columns."""
    return diff_players(
        players, _select_preview_values(preview, PROTECTED_COLUMNS), PROTECTED_COLUMNS
    )


def _select_preview_values(preview: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    return preview.selectExpr(
        "player_id", *(f"{source} AS {target}" for target, source in columns.items())
    )


def metadata_preview(players: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one proposed row per player, from the latest fetched profile that exactly matches their external id."""
    join_key_expr = f"{outside_id('key_profile')} AS profile_id"
    latest_expr = f"max_by(struct(provider, {', '.join(PROFILE_ATTRIBUTES)}), struct(fetched_at, source_order))"
    latest_profiles = profiles.groupBy(F.expr(join_key_expr)).agg(
        *to_named_columns(latest=latest_expr, candidates="count(*)")
    )
    return look_up(
        players.selectExpr("player_id", join_key_expr), latest_profiles, "profile_id"
    ).selectExpr(
        "player_id",
        *(f"latest.{name} AS {name}_new" for name in PROFILE_ATTRIBUTES),
        "latest.provider AS metadata_source",
        "coalesce(candidates, 0) AS candidates",
    )


def new_players(balls: DataFrame, players: DataFrame, first_id: int) -> DataFrame:
    """Return the names in the deliveries that match no player, with ids assigned in name order from ``first_id``."""
    name_columns = ("batter", "non_striker", "bowler", "player_out")
    raw_names = union_by_name(
        balls.selectExpr(f"{column} AS name") for column in name_columns
    ).distinct()
    clean_names = (
        raw_names.selectExpr(f"{trimmed('name')} AS short_name")
        .distinct()
        .filter("short_name != ''")
    )
    unmatched = clean_names.join(
        players.selectExpr(f"{trimmed('short_name')} AS short_name").distinct(),
        "short_name",
        "anti",
    )
    numbered = accumulate_in_slices(
        unmatched, Series([], ["short_name"], position="number")
    )
    return numbered.selectExpr(
        f"{first_id:d} + (number - 1) AS player_id", "short_name"
    )
