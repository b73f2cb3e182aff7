"""Find players from the same country whose names are within edit distance 1, without an all-pairs comparison."""

from pyspark.sql import DataFrame

from scorebook.functions.sql import to_named_columns
from scorebook.functions.text import normalize_text, outside_id, person_key
from scorebook.operators.joins import look_up, union_by_name
from scorebook.operators.tiles import repartition_join
from scorebook.session import materialize

# Shorter names produce too many false positives at edit distance 1.
MIN_NAME_LENGTH = 5
# Approximate number of players on each side of a tile in the self-join.
PLAYERS_PER_TILE = 500


def find_similar_names(
    players: DataFrame, players_per_tile: int = PLAYERS_PER_TILE
) -> DataFrame:
    """Return each pair of similarly named players once, with the edit ``distance`` and whether their external ids match.

    Distinct names are matched first and then joined to players, so a common name is compared only
    once and the join outputs only pairs that belong in the result.
    """
    normalized_players = players.selectExpr(
        "player_id",
        f"{normalize_text('country')} AS country",
        f"{person_key('short_name')} AS name",
        f"{outside_id('key_profile')} AS profile",
    ).filter(
        f"length(name) >= {MIN_NAME_LENGTH} AND country NOT IN ('', 'not available')"
    )
    count_aggs = to_named_columns(
        players="count(*)", tiles=f"ceil(count(*) / {players_per_tile:d})"
    )
    name_counts = materialize(
        normalized_players.groupBy("country", "name").agg(*count_aggs)
    )
    tiled_players = look_up(
        normalized_players, name_counts, ["country", "name"], "inner"
    ).selectExpr(
        "country",
        "name",
        "pmod(xxhash64(player_id), tiles) AS tile",
        "player_id",
        "profile",
    )

    exact_pairs = name_counts.filter("players > 1").selectExpr(
        "country",
        "name AS name_a",
        "tiles AS tiles_a",
        "name AS name_b",
        "tiles AS tiles_b",
    )
    name_pairs = materialize(
        union_by_name([exact_pairs, _find_single_edit_pairs(name_counts)])
    )

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        """Replicate each player across one row or column of the tile grid for each name pair."""
        renamed = tiled_players.toDF(
            "country", *(f"{name}_{suffix}" for name in tiled_players.columns[1:])
        )
        paired = renamed.join(name_pairs, ["country", f"name_{suffix}"])
        return paired.selectExpr(
            "*",
            f"explode(sequence(0, tiles_{other_suffix} - 1)) AS tile_{other_suffix}",
        )

    return (
        repartition_join(
            build_join_side("a", "b"),
            build_join_side("b", "a"),
            ["country", "name_a", "name_b", "tile_a", "tile_b"],
        )
        .filter("name_a != name_b OR player_id_a < player_id_b")
        .selectExpr(
            "least(player_id_a, player_id_b) AS player_id_a",
            "greatest(player_id_a, player_id_b) AS player_id_b",
            "int(name_a != name_b) AS distance",
            "profile_a = profile_b AS same_profile",
        )
    )


def _find_single_edit_pairs(names: DataFrame) -> DataFrame:
    """Return pairs of names from the same country that differ by one substitution or insertion.

    The blocking keys for a name are all patterns formed by substituting or inserting one wildcard.
    Names contain only a-z and 0-9, so a pattern matches at most 36 names plus the one without that
    character, which bounds the block size for any input. Patterns are shuffled as hashes, and the
    edit distance is verified after the join to rule out hash collisions.
    """
    pattern_hash_expr = (
        "xxhash64(country, substr(name, 1, cut), substr(name, cut + 1 + replaced))"
    )
    patterns = (
        names.selectExpr("*", "explode(sequence(0, length(name))) AS cut")
        .selectExpr("*", "explode(array(0, 1)) AS replaced")
        .filter("cut + replaced <= length(name)")
        .selectExpr(
            "country", f"{pattern_hash_expr} AS pattern", "name", "tiles", "replaced"
        )
    )
    substitution_patterns = patterns.filter("replaced = 1").selectExpr(
        "country", "pattern", "name AS name_a", "tiles AS tiles_a"
    )
    all_patterns = patterns.selectExpr(
        "country", "pattern", "name AS name_b", "tiles AS tiles_b"
    )
    # Spark's size estimate ignores the rows added by explode, so hint a sort-merge join to prevent a broadcast.
    return (
        substitution_patterns.join(all_patterns.hint("merge"), ["country", "pattern"])
        .filter(
            "(length(name_a) > length(name_b) OR name_a < name_b) AND levenshtein(name_a, name_b, 1) = 1"
        )
        .drop("pattern")
        .distinct()
    )
