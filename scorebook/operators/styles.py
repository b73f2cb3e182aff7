"""Normalise bowling styles, fill missing values from two feeds, and log every rule applied."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions import text
from scorebook.functions.sql import to_named_columns, quote
from scorebook.functions.text import STYLE_NULL_MARKERS, NOT_AVAILABLE
from scorebook.operators.enrichment import EnrichmentResult
from scorebook.operators.lookups import dictionary

WICKETKEEPER_ROLE = "Wicketkeeper Batter"

AUDIT_REASONS = {
    "rule": "A wicketkeeper without a style is taken not to bowl",
    "verified": "Named by the verified feed under the player's own outside id",
    "fallback": "Named by the fallback feed",
    "final_sentinel": "No source names a style",
}

_NOT_AVAILABLE_SQL = quote(NOT_AVAILABLE)


def with_normalised_style(
    df: DataFrame, lookups: DataFrame, style_expr: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the canonical label for ``style_expr``, or its whitespace-normalised value if unmapped."""
    labels = dictionary(lookups, "bowling_style", "spelling", "style_label")
    cleaned = df.withColumn(output_col, F.expr(text.squeezed(style_expr)))
    labelled = cleaned.join(labels, F.expr(f"lower({output_col}) = spelling"), "left")
    return labelled.withColumn(output_col, F.coalesce("style_label", output_col)).drop(
        *labels.columns
    )


def get_latest_feed_styles(
    players: DataFrame, feeds: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Return each player's normalised style from the latest valid ``verified`` and ``fallback`` feed responses.

    If the dimension has external ids, a verified response is valid only when its returned id matches
    the player's. Fallback responses count as successful when the status column is absent, and any
    other missing column defaults to null.
    """
    defaults = dict.fromkeys(("styles", "returned_id", "bowling_style"), "string(NULL)")
    defaults["http_status"] = "if(feed = 'fallback', '200', NULL)"
    feeds = feeds.select(
        "*",
        *to_named_columns(
            **{
                name: default
                for name, default in defaults.items()
                if name not in feeds.columns
            }
        ),
    )
    style_expr = "if(feed = 'verified', regexp_extract(styles, '(?i)bowling:([^|]*)', 1), bowling_style)"
    latest_responses = (
        with_normalised_style(
            feeds.filter(f"http_status = '200' AND NOT {text.is_blank(style_expr)}"),
            lookups,
            style_expr,
            "offer",
        )
        .groupBy(
            "player_id",
            "feed",
            *to_named_columns(served_id=text.outside_id("returned_id")),
        )
        .agg(*to_named_columns(reply="max(struct(source_order, offer))"))
    )
    id_matches = (
        f"served_id <=> {text.outside_id('key_profile')}"
        if "key_profile" in players.columns
        else "true"
    )
    style_aggs = {
        "verified": f"max(if(feed = 'verified' AND {id_matches}, reply, NULL)).offer",
        "fallback": "max(if(feed = 'fallback', reply, NULL)).offer",
    }
    player_keys = players.select(
        [name for name in ("player_id", "key_profile") if name in players.columns]
    )
    return (
        latest_responses.join(player_keys, "player_id")
        .groupBy("player_id")
        .agg(*to_named_columns(**style_aggs))
    )


def resolve_styles(
    players: DataFrame, feeds: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Return the player dimension with the final ``bowling_style``, its ``source`` and a ``log`` of applied rules."""
    is_missing = STYLE_NULL_MARKERS.matches
    resolution_exprs = {
        "is_keeper": f"{text.trimmed('role')} <=> {quote(WICKETKEEPER_ROLE)}",
        "stored": "coalesce(bowling_style, '')",
        "takes_verified": f"NOT is_keeper AND {is_missing('stored')} AND verified IS NOT NULL",
        "after_verified": "if(takes_verified, verified, stored)",
        "takes_fallback": f"NOT is_keeper AND {is_missing('after_verified')} AND fallback IS NOT NULL",
        "keeper_rule": f"is_keeper AND {is_missing('stored')}",
        "chosen": f"CASE WHEN keeper_rule THEN {_NOT_AVAILABLE_SQL} WHEN takes_fallback THEN fallback ELSE after_verified END",
    }
    with_feed_styles = players.join(
        get_latest_feed_styles(players, feeds, lookups), "player_id", "left"
    )
    resolved = with_normalised_style(
        with_feed_styles.select("*", *to_named_columns(**resolution_exprs)),
        lookups,
        "chosen",
        "tidy",
    )

    is_unresolved = is_missing("tidy")
    audit_entries = [
        _audit_entry_expr("rule", "keeper_rule", "stored", _NOT_AVAILABLE_SQL),
        _audit_entry_expr("verified", "takes_verified", "stored", "verified"),
        _audit_entry_expr("fallback", "takes_fallback", "after_verified", "fallback"),
        _audit_entry_expr(
            "final_sentinel",
            is_unresolved,
            f"if(lower(tidy) = lower({_NOT_AVAILABLE_SQL}), {_NOT_AVAILABLE_SQL}, tidy)",
            _NOT_AVAILABLE_SQL,
        ),
    ]
    source_expr = f"""CASE WHEN {is_unresolved} THEN 'none' WHEN takes_fallback THEN 'fallback'
                      WHEN takes_verified THEN 'verified' ELSE 'existing' END"""
    return resolved.withColumn(
        "bowling_style", F.expr(f"if({is_unresolved}, {_NOT_AVAILABLE_SQL}, tidy)")
    ).select(
        *players.columns,
        *to_named_columns(
            source=source_expr, log=f"array_compact(array({', '.join(audit_entries)}))"
        ),
    )


def _audit_entry_expr(
    source: str, condition: str, old_style: str, new_style: str
) -> str:
    fields = f"{quote(source)} AS source, {old_style} AS old_style, {new_style} AS new_style, {quote(AUDIT_REASONS[source])} AS reason"
    return f"if({condition}, struct({fields}), NULL)"


def finalize_styles(resolved: DataFrame) -> EnrichmentResult:
    """Convert the output of :func:`resolve_styles` to an enrichment result with one audit row per applied rule."""
    return EnrichmentResult(
        players=resolved.drop("source", "log"),
        audit=resolved.selectExpr("player_id", "full_name", "inline(log)"),
        may_change={"bowling_style": "new_value IS NOT NULL"},
    )
