"""Select the latest valid version of each JSON match document and flatten it into tables.

``files`` holds the raw inbox files. ``documents`` has one row per match: ``match_id``, ``file_no``, ``info``, ``innings``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.parsing import exact_date
from scorebook.functions.sql import to_named_columns, quote
from scorebook.functions.text import is_blank, trim_to_null
from scorebook.operators.joins import MAX_BROADCAST_MATCHES
from scorebook.operators.ordering import first_per_key
from scorebook.session import materialize

INFO_SCHEMA = """struct<
    dates: array<string>, match_type: string, gender: string, season: string, venue: string, city: string,
    teams: array<string>, event: struct<name: string>, registry: struct<people: map<string, string>>>"""
INNINGS = """array<struct<team: string, overs: array<struct<`over`: int, deliveries: array<struct<
    batter: string, non_striker: string, bowler: string,
    runs: struct<batter: int, extras: int, total: int>,
    extras: map<string, string>,
    wickets: array<struct<player_out: string, kind: string>>>>>>>>"""
SECTION_SCHEMAS = {"info": INFO_SCHEMA, "innings": INNINGS}
BODY_HASH_EXPR = "xxhash64(body)"

# Spark's JSON parser accepts some non-standard syntax and ignores anything after the first value. To
# validate strictly, disable the lenient options and parse the body as the first of two array elements.
# The second is a sentinel holding the body's hash, which the body itself cannot contain, so reading
# the sentinel back proves that the parser consumed the entire body.
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_SENTINEL_EXPR = f"string({BODY_HASH_EXPR})"
_BODY_WITH_SENTINEL = f"""concat('[', body, ',{{"_seal":"', {_SENTINEL_EXPR}, '"}}]')"""
_PARSED_ELEMENTS = f"from_json({_BODY_WITH_SENTINEL}, 'array<struct<_seal: string>>', {_STRICT_JSON_OPTIONS})"
_IS_EXPECTED_ELEMENT = f"(element, place) -> if(place = 0, element IS NOT NULL, element._seal = {_SENTINEL_EXPR})"
IS_JSON_OBJECT = (
    f"(transform({_PARSED_ELEMENTS}, {_IS_EXPECTED_ELEMENT}) <=> array(true, true))"
)


def match_files(files: DataFrame) -> DataFrame:
    """Filter to files named ``<match_id>.json`` and extract ``match_id`` from the file name."""
    match_id_expr = r"regexp_extract(file_name, r'^([0-9]{1,18})\.json\z', 1)"
    return files.selectExpr(
        f"try_cast({match_id_expr} AS BIGINT) AS match_id", "*"
    ).filter("match_id IS NOT NULL")


def judge(files: DataFrame) -> DataFrame:
    """Validate each match file, adding a ``digest`` of its body and a ``reason`` if it is not a JSON object.

    The body is retained only for invalid files, which keeps the result small enough to store.
    """
    reason_expr = rf"""CASE WHEN {IS_JSON_OBJECT} THEN NULL WHEN {is_blank("body")} THEN 'empty'
                       WHEN body NOT RLIKE r'^\s*\{{' THEN 'not_an_object' ELSE 'malformed_json' END"""
    validated_files = match_files(files).selectExpr(
        "*", f"{BODY_HASH_EXPR} AS digest", f"{reason_expr} AS reason"
    )
    return validated_files.withColumn("body", F.expr("nvl2(reason, body, NULL)"))


def get_malformed_files(validated_files: DataFrame) -> DataFrame:
    """Return the files that failed validation in :func:`judge`, with their full body and ``reason``."""
    return validated_files.filter("reason IS NOT NULL").drop("digest")


def get_latest_versions(validated_files: DataFrame) -> DataFrame:
    """Return the latest valid file per match, so a malformed correction never replaces a valid version."""
    return first_per_key(
        validated_files.filter("reason IS NULL"),
        ["match_id"],
        ["modified_at DESC", "file_no DESC"],
    )


def parse_selected_versions(
    files: DataFrame, versions: DataFrame, *parts: str
) -> DataFrame:
    """Parse only the files listed in ``versions``. ``parts`` selects from :data:`SECTION_SCHEMAS` (default: all)."""
    return _parse_bodies(
        match_files(files).join(versions.selectExpr("file_no"), "file_no", "left_semi"),
        parts,
    )


def parse_latest(
    files: DataFrame, validated_files: DataFrame, *parts: str
) -> DataFrame:
    """Parse the files selected by :func:`get_latest_versions`. ``validated_files`` must cover all of ``files``.

    To avoid shuffling file bodies, the list of latest versions is broadcast when the file count is small enough.
    Otherwise the much shorter list of excluded files is materialized for an anti join, which Spark can
    broadcast if its size allows.
    """
    latest_versions = get_latest_versions(validated_files).select("file_no")
    if validated_files.count() <= MAX_BROADCAST_MATCHES:
        return parse_selected_versions(files, F.broadcast(latest_versions), *parts)
    excluded_versions = materialize(
        validated_files.select("file_no").join(latest_versions, "file_no", "left_anti")
    )
    return _parse_bodies(
        match_files(files).join(excluded_versions, "file_no", "left_anti"), parts
    )


def parse_all_versions(files: DataFrame, *parts: str) -> DataFrame:
    """Parse every valid version of every match. ``parts`` selects from :data:`SECTION_SCHEMAS` (default: all).

    Each body is wrapped between two sentinels so that a well-formed document is validated and parsed in a
    single pass. Only bodies that fail this fast path are validated and parsed in separate steps.
    """
    document_schema = f"struct<{_build_document_schema(parts)}, _seal string>"
    sentinel_json = f"""concat('{{"_seal":"', {_SENTINEL_EXPR}, '"}}')"""
    wrapped_body = f"""concat('{{"three":[', {sentinel_json}, ',', body, ',', {sentinel_json}, ']}}')"""
    fast_path_expr = f"from_json({wrapped_body}, {quote(f'three array<{document_schema}>, _corrupt_record string')}, {_STRICT_JSON_OPTIONS})"
    is_well_formed = f"_corrupt_record IS NULL AND three._seal = array({_SENTINEL_EXPR}, NULL, {_SENTINEL_EXPR})"
    fallback_expr = f"from_json(body, {quote(document_schema)})"
    document_expr = f"CASE WHEN {is_well_formed} THEN get(three, 1) WHEN {IS_JSON_OBJECT} THEN {fallback_expr} END"
    fast_path_df = match_files(files).selectExpr(
        "*", f"inline(array({fast_path_expr}))"
    )
    parsed_df = fast_path_df.selectExpr(
        "match_id",
        "file_no",
        "modified_at",
        f"inline(array_compact(array({document_expr})))",
    )
    return parsed_df.drop("_seal")


def get_latest_documents(files: DataFrame, *parts: str) -> DataFrame:
    """Validate ``files`` and parse the latest valid version of each match."""
    return parse_latest(files, materialize(judge(files)), *parts)


def _parse_bodies(chosen: DataFrame, parts: Sequence[str]) -> DataFrame:
    return chosen.selectExpr(
        "match_id",
        "file_no",
        f"inline(array(from_json(body, {quote(_build_document_schema(parts))})))",
    )


def _build_document_schema(parts: Sequence[str]) -> str:
    """Build the DDL schema for ``parts``. Undeclared fields are ignored and type mismatches parse as null."""
    return ", ".join(
        f"{part} {SECTION_SCHEMAS[part]}" for part in parts or SECTION_SCHEMAS
    )


def matches(documents: DataFrame) -> DataFrame:
    """Build the match table. Values are not normalized, and unparseable dates become null."""
    return documents.selectExpr(
        "match_id",
        "file_no",
        f"{exact_date('get(info.dates, 0)')} AS match_date",
        "info.match_type AS format",
        "info.gender",
        "info.season",
        "info.venue",
        "info.city",
        "get(info.teams, 0) AS team1",
        "get(info.teams, 1) AS team2",
        "info.event.name AS event_name",
    )


def deliveries(documents: DataFrame) -> DataFrame:
    """Build the delivery table, numbered by ``seq`` within each match. Only a delivery's first wicket is kept."""
    delivery_struct = "struct(i + 1 AS innings_no, one.team, o.`over` AS over_no, b + 1 AS ball, delivery)"
    over_deliveries = f"transform(o.deliveries, (delivery, b) -> {delivery_struct})"
    innings_deliveries = (
        f"flatten(array_compact(transform(one.overs, o -> {over_deliveries})))"
    )
    match_deliveries = (
        f"flatten(array_compact(transform(innings, (one, i) -> {innings_deliveries})))"
    )
    return documents.selectExpr(
        "match_id", f"posexplode({match_deliveries}) AS (place, played)"
    ).selectExpr(
        "match_id",
        "place + 1 AS seq",
        "played.innings_no",
        "played.over_no",
        "played.ball",
        "played.team AS batting_team",
        *(f"played.delivery.{name}" for name in ("batter", "non_striker", "bowler")),
        *(
            f"played.delivery.runs.{name} AS runs_{name}"
            for name in ("batter", "extras", "total")
        ),
        "if(size(played.delivery.extras) > 0, array_join(sort_array(map_keys(played.delivery.extras)), ','), NULL)"
        " AS extras_type",
        "if(size(played.delivery.wickets) > 0, 1, 0) AS wicket",
        "get(played.delivery.wickets, 0).kind AS wicket_type",
        "get(played.delivery.wickets, 0).player_out AS player_out",
    )


def scores(documents: DataFrame) -> DataFrame:
    """Replace each document's ``innings`` column with ``deliveries``, ``runs`` and ``wickets`` totals."""
    deliveries_expr = (
        "flatten(array_compact(flatten(array_compact(innings.overs)).deliveries))"
    )
    total_columns = to_named_columns(
        deliveries="bigint(coalesce(array_size(balls), 0))",
        runs="coalesce(aggregate(balls.runs.total, 0L, (sum, total) -> sum + coalesce(total, 0)), 0)",
        wickets="bigint(coalesce(array_size(filter(balls.wickets, fallen -> size(fallen) > 0)), 0))",
    )
    return (
        documents.selectExpr("*", f"{deliveries_expr} AS balls")
        .select("*", *total_columns)
        .drop("innings", "balls")
    )


def _extract_registry(documents: DataFrame) -> DataFrame:
    entries = documents.selectExpr(
        "match_id", "posexplode(info.registry.people) AS (place, name, uuid)"
    )
    return entries.selectExpr(
        "match_id", "place", "name", f"{trim_to_null('uuid')} AS person_uuid"
    )


def extract_registry_people(documents: DataFrame) -> DataFrame:
    """Return the distinct trimmed name and UUID pairs in each match's registry, dropping pairs with a blank value."""
    trimmed = _extract_registry(documents).selectExpr(
        "match_id", f"{trim_to_null('name')} AS short_name", "person_uuid"
    )
    return trimmed.dropna().distinct()


def uuids_by_exact_name(documents: DataFrame) -> DataFrame:
    """Return one ``person_uuid`` per match and untrimmed ``name``, keeping the last value for duplicate JSON keys."""
    deduplicated = (
        _extract_registry(documents)
        .groupBy("match_id", "name")
        .agg(*to_named_columns(person_uuid="max_by(person_uuid, place)"))
    )
    return deduplicated.filter("person_uuid IS NOT NULL")
