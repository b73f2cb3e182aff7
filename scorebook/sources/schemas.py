"""Schema definitions for the input tables."""

Schema = dict[str, str]


def _string_columns(*names: str) -> Schema:
    return dict.fromkeys(names, "string")


PROFILE_ATTRIBUTES = (
    "full_name",
    "role",
    "batting_style",
    "bowling_style",
    "date_of_birth",
)

TABLE_SCHEMAS: dict[str, Schema] = {
    "ball_by_ball": {
        "delivery_seq": "bigint",
        "match_id": "bigint",
        "innings_no": "int",
        "over_no": "int",
        "ball": "int",
        **_string_columns("batting_team", "batter", "non_striker", "bowler"),
        "runs_batter": "int",
        "runs_extras": "int",
        "runs_total": "int",
        "extras_type": "string",
        "wicket": "int",
        **_string_columns("wicket_type", "player_out"),
    },
    "dim_match": {
        "match_id": "bigint",
        "match_date": "date",
        **_string_columns(
            "format",
            "gender",
            "season",
            "venue",
            "city",
            "team1",
            "team2",
            "event_name",
        ),
    },
    "match_people": {
        "match_id": "bigint",
        **_string_columns("short_name", "person_uuid"),
        "final_player_id": "bigint",
    },
    "landing_files": {
        "file_no": "bigint",
        "file_name": "string",
        "modified_at": "timestamp",
        "body": "string",
    },
    "match_reports": {
        "source_order": "bigint",
        "match_id": "bigint",
        **_string_columns("status", "awarded_to"),
    },
    "dim_player": {
        "player_id": "bigint",
        **_string_columns("display_name", "full_name", "short_name", "country", "role"),
        **_string_columns("batting_style", "bowling_style", "date_of_birth"),
        "career_start": "date",
        "career_end": "date",
        **_string_columns("photo_url", "key_profile", "photo_source", "key_alt"),
    },
    "people_registry": {
        "source_order": "bigint",
        **_string_columns("identifier", "name", "unique_name", "key_profile"),
    },
    "identity_decisions": {
        "source_order": "bigint",
        **_string_columns("person_uuid", "action"),
        "new_player_id": "bigint",
    },
    "namesake_rulings": {
        "source_order": "bigint",
        "match_id": "bigint",
        **_string_columns("team", "name"),
        "player_id": "bigint",
    },
    "enrichment_preview": {
        "player_id": "bigint",
        **_string_columns(*(f"{attribute}_new" for attribute in PROFILE_ATTRIBUTES)),
        **_string_columns("metadata_source", "country_final"),
        "career_start": "date",
        "career_end": "date",
    },
    "metadata_preview": {
        "player_id": "bigint",
        **_string_columns(
            *(f"{attribute}_new" for attribute in PROFILE_ATTRIBUTES), "metadata_source"
        ),
    },
    "provider_profiles": {
        "source_order": "bigint",
        **_string_columns("provider", "key_profile"),
        "fetched_at": "timestamp",
        **_string_columns(*PROFILE_ATTRIBUTES),
    },
    "style_feeds": {
        "source_order": "bigint",
        "feed": "string",
        "player_id": "bigint",
        **_string_columns("http_status", "styles", "returned_id", "bowling_style"),
    },
    "name_lookups": _string_columns("kind", "term", "target"),
    "image_files": {**_string_columns("file_name", "folder"), "content": "binary"},
    "player_match_bowling": {"player_id": "bigint", "match_id": "bigint"},
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
