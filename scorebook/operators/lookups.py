"""Lookup dimensions for country flags and team logos, with images embedded as data URIs.

Images are read from staged files; nothing is downloaded.
"""

from pyspark.sql import DataFrame

from scorebook.functions.images import (
    IMAGE_EXTENSIONS,
    data_uri,
    get_extension,
    media_type,
    stem,
)
from scorebook.functions.sql import to_named_columns, is_in, quote
from scorebook.functions.text import NOT_AVAILABLE, team_key
from scorebook.operators.profiling import distinct_values

FLAG_URL_TEMPLATE = "https://flags.example/w160/%s.png"


def dictionary(
    lookups: DataFrame, kind: str, key_col: str, value_col: str
) -> DataFrame:
    """Select one ``kind`` of lookup under the given column names. ``has_<value_col>`` marks matches after an outer join."""
    entries = lookups.filter(f"kind = {quote(kind)}")
    return entries.selectExpr(
        f"term AS {key_col}", f"target AS {value_col}", f"true AS has_{value_col}"
    )


def country_flags(
    players: DataFrame,
    lookups: DataFrame,
    images: DataFrame,
    flag_url: str = FLAG_URL_TEMPLATE,
) -> DataFrame:
    """Return each distinct player country with its flag, or a ``status`` explaining why the flag is missing."""
    rule_expr = f"""CASE WHEN has_custom_file THEN 'custom'
                    WHEN country = {quote(NOT_AVAILABLE)} THEN 'NO_FLAG'
                    WHEN has_country_code IS NULL THEN 'UNMAPPED'
                    WHEN country_code != '' THEN 'national' ELSE 'NO_FLAG' END"""
    file_name_expr = "CASE rule WHEN 'custom' THEN custom_file WHEN 'national' THEN country_code || '.png' END"
    status_expr = """CASE WHEN content IS NOT NULL THEN 'OK' WHEN rule = 'custom' THEN 'CUSTOM_FILE_MISSING'
                     WHEN rule = 'national' THEN 'ASSET_MISSING' ELSE rule END"""
    return (
        distinct_values(players, ["country"], "country")
        .filter("country != ''")
        .join(
            dictionary(lookups, "country_code", "country", "country_code"),
            "country",
            "left",
        )
        .join(
            dictionary(lookups, "custom_image", "country", "custom_file"),
            "country",
            "left",
        )
        .selectExpr("*", f"{rule_expr} AS rule", f"{file_name_expr} AS file_name")
        .join(images.filter("folder = 'flags'"), "file_name", "left")
        .selectExpr(
            "country",
            "country_code",
            f"if(rule = 'national', format_string({quote(flag_url)}, country_code), NULL) AS flag_url",
            f"{data_uri(quote('image/png'), 'content')} AS flag_data",
            f"{status_expr} AS status",
        )
    )


def build_logo_index(images: DataFrame) -> DataFrame:
    """Deduplicate logos by normalised file name, keeping the name that sorts first. ``files`` counts the files per key."""
    return (
        images.filter(
            f"folder = 'team_logos' AND {is_in(get_extension('file_name'), IMAGE_EXTENSIONS)}"
        )
        .groupBy(*to_named_columns(logo_key=team_key(stem("file_name"))))
        .agg(
            *to_named_columns(
                file_name="min(file_name)",
                files="count(*)",
                content="min_by(content, file_name)",
            )
        )
        .selectExpr(
            "*",
            f"{media_type('file_name')} AS mime",
            f"{data_uri('mime', 'content')} AS data_uri",
        )
        .drop("content")
    )


def team_names(matches: DataFrame) -> DataFrame:
    """Return the distinct ``team`` names in ``matches``."""
    return distinct_values(matches, ["team1", "team2"], "team")


def flag_orphans(logos: DataFrame, teams: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add an ``orphan`` flag to the output of :func:`build_logo_index`, true if no team or alias references the logo."""
    names = teams.union(
        dictionary(lookups, "team_alias", "old_name", "team").selectExpr("team")
    )
    referenced_keys = names.selectExpr(
        f"{team_key('team')} AS logo_key", "false AS orphan"
    ).distinct()
    return logos.join(referenced_keys, "logo_key", "left").fillna({"orphan": True})


def team_logos(
    teams: DataFrame,
    lookups: DataFrame,
    images: DataFrame,
    flag_url: str = FLAG_URL_TEMPLATE,
) -> DataFrame:
    """Resolve each team's logo in priority order: own logo, alias logo, custom image, national flag.

    The first configured source is used: an alias without a file leaves the logo pending
    rather than falling back to a flag.
    """
    logos = build_logo_index(images)
    own_logos = logos.selectExpr("logo_key AS own_key", "file_name AS own_file")
    alias_logos = logos.selectExpr("logo_key AS alias_key", "file_name AS alias_file")

    def source_expr(
        logo_type: str, folder: str, file_name_expr: str, missing_status: str
    ) -> str:
        fields = f"'{logo_type}' AS logo_type, '{folder}' AS folder, {file_name_expr} AS file_name"
        return f"struct({fields}, '{missing_status}' AS if_absent)"

    selected_source_expr = f"""CASE
        WHEN own_file IS NOT NULL THEN {source_expr("LOCAL_TEAM_LOGO", "team_logos", "own_file", "LOGO_PENDING")}
        WHEN has_present_name THEN {source_expr("LOCAL_ALIAS_LOGO", "team_logos", "alias_file", "LOGO_PENDING")}
        WHEN has_custom_file THEN {source_expr("CUSTOM", "flags", "custom_file", "ASSET_MISSING")}
        WHEN has_flag_code THEN {source_expr("INTERNATIONAL_FLAG", "flags", "flag_code || '.png'", "ASSET_MISSING")}
        END"""
    logo_url_expr = f"if(logo_type = 'INTERNATIONAL_FLAG', format_string({quote(flag_url)}, {stem('file_name')}), NULL)"
    return (
        teams.join(
            dictionary(lookups, "team_alias", "team", "present_name"), "team", "left"
        )
        .join(
            dictionary(lookups, "custom_image", "team", "custom_file"), "team", "left"
        )
        .join(dictionary(lookups, "national_team", "team", "flag_code"), "team", "left")
        .selectExpr(
            "*",
            f"{team_key('team')} AS own_key",
            f"{team_key('present_name')} AS alias_key",
        )
        .join(own_logos, "own_key", "left")
        .join(alias_logos, "alias_key", "left")
        .selectExpr("team", f"{selected_source_expr} AS chosen")
        .selectExpr("team", "chosen.*")
        .join(images, ["folder", "file_name"], "left")
        .selectExpr(
            "team",
            "if(logo_type IS NULL, 'DOMESTIC_OR_FRANCHISE', nvl2(content, logo_type, NULL)) AS logo_type",
            "nvl2(content, file_name, NULL) AS source_name",
            f"{data_uri(media_type('file_name'), 'content')} AS logo_data",
            f"{logo_url_expr} AS logo_url",
            "nvl2(content, 'OK', coalesce(if_absent, 'LOGO_PENDING')) AS status",
        )
    )
