"""Evaluate a batch of dashboard filter selections against pre-aggregated cells.

Runs and wickets are additive across cells, but match counts are not: one match can appear in the
cells of several selected teams or players. Each cell therefore keeps its match id, unless its team
or player is a regular (a high-frequency key). A regular's matches are grouped by line-up, the set of
all regulars in a match. Every regular in a line-up appears in all of its matches, so selecting any
of them gives the same match count. This keeps the distinct count exact while a selection joins to
few cells, even for a team with very many matches.
"""

import math

from pyspark.sql import DataFrame

from scorebook.functions import rates
from scorebook.functions.sql import to_named_columns, totals
from scorebook.operators.joins import look_up, union_by_name
from scorebook.operators.measures import WICKET_HAUL_AGGS
from scorebook.operators.players import MILESTONE_AGGS, CAREER_AGGS, CAREER_RATES
from scorebook.operators.tiles import repartition_by_key
from scorebook.session import materialize

# Filter name -> (filtered column, data type), ordered from most to least selective.
FILTERS = {
    "match_ids": ("match_id", "bigint"),
    "player_ids": ("player_id", "bigint"),
    "tournaments": ("event_name", "string"),
    "teams": ("team", "string"),
    "seasons": ("season", "string"),
    "formats": ("format", "string"),
}

_CONTEXT_COLUMNS = ("format", "event_name", "season")
_TEAM_PLAYER_KEY = ("team", "player_id")
_MATCH_COUNT_COLUMNS = ("line_up", "match_id", "matches")
_OUTPUT_AGGS = {
    **totals("runs", "fours", "sixes"),
    **MILESTONE_AGGS,
    **totals("wickets"),
    **WICKET_HAUL_AGGS,
}
_CELL_AGGS = _OUTPUT_AGGS | {
    name: agg_expr for name, agg_expr in CAREER_AGGS.items() if name != "matches"
}
_ROLLUP_AGGS = totals(*_CELL_AGGS)
# A selection's ``shape`` is a bitmask with one bit for each active filter.
_FILTER_BITS = {name: 1 << index for index, name in enumerate(FILTERS)}
# Match counting uses one hash bucket (``lot``) per this many values of a selection's most selective filter.
PROBES_PER_LOT = 200
MAX_BUCKETS = 64


def selection_cells(
    batting: DataFrame, bowling: DataFrame, regular_threshold: int | None = None
) -> DataFrame:
    """Pre-aggregate the batting and bowling facts at each ``level``: match, player, team and all.

    A regular has more than ``regular_threshold`` matches, by default the square root of the total match count.
    """
    fact_rows = union_by_name(
        [
            batting.selectExpr("*", "batting_team AS team"),
            bowling.selectExpr("*", "bowling_team AS team"),
        ]
    )
    base_cells = materialize(
        fact_rows.groupBy("match_id", *_CONTEXT_COLUMNS, *_TEAM_PLAYER_KEY).agg(
            *to_named_columns(**_CELL_AGGS)
        )
    )
    if regular_threshold is None:
        regular_threshold = math.isqrt(base_cells.select("match_id").distinct().count())

    def roll_up(level: str, *member_columns: str) -> DataFrame:
        return base_cells.groupBy("match_id", *_CONTEXT_COLUMNS, *member_columns).agg(
            *to_named_columns(level=f"'{level}'", **_ROLLUP_AGGS)
        )

    player_cells = base_cells.filter("player_id IS NOT NULL").selectExpr(
        "*", "'player' AS level"
    )
    member_cells = union_by_name(
        [player_cells, roll_up("team", "team"), roll_up("all")]
    )
    member_cells = materialize(
        member_cells.selectExpr(
            "*", f"struct(level, {', '.join(_TEAM_PLAYER_KEY)}) AS member"
        )
    )
    regulars = materialize(
        member_cells.groupBy("member").count().filter(f"count > {regular_threshold:d}")
    )
    flagged_cells = look_up(member_cells, regulars, "member").selectExpr(
        "*", "count IS NOT NULL AS is_regular"
    )
    digest_expr = "unhex(sha2(to_json(sort_array(collect_list(member))), 256))"
    lineups = materialize(
        flagged_cells.filter("is_regular")
        .groupBy("level", "match_id")
        .agg(*to_named_columns(digest=digest_expr))
    )
    # Identify each line-up by its lowest match id, which is much more compact than its digest.
    lineup_ids = lineups.groupBy("level", "digest").agg(
        *to_named_columns(line_up="min(match_id)")
    )
    lineups = look_up(lineups, lineup_ids, ["level", "digest"]).drop("digest")
    lineup_cells = (
        look_up(flagged_cells, lineups, ["level", "match_id"])
        .groupBy(
            "level",
            *_CONTEXT_COLUMNS,
            *_TEAM_PLAYER_KEY,
            "line_up",
            *to_named_columns(match_id="if(is_regular, NULL, match_id)"),
        )
        .agg(*to_named_columns(matches="count(*)", **_ROLLUP_AGGS))
    )
    return union_by_name(
        [lineup_cells, base_cells.selectExpr("*", "'match' AS level", "1L AS matches")]
    )


def evaluate_selections(cells: DataFrame, selections: DataFrame) -> DataFrame:
    """Replace each selection's filter columns with the measures of the fact rows that pass all its filters.

    Each of the :data:`FILTERS` is an array. A null or absent filter matches everything; otherwise it
    matches only the listed values, never null. Selections with identical filters are evaluated once.
    """
    filter_sources = {
        name: name if name in selections.columns else "NULL" for name in FILTERS
    }
    normalized_filters = (
        f"sort_array(array_distinct(array_compact(CAST({filter_sources[name]} AS array<{data_type}>)))) AS {name}"
        for name, (_, data_type) in FILTERS.items()
    )
    keyed_selections = selections.selectExpr(
        "*", f"struct({', '.join(normalized_filters)}) AS _filters"
    ).drop(*FILTERS)
    keyed_selections = materialize(
        keyed_selections.selectExpr(
            "*", "unhex(sha2(to_json(_filters), 256)) AS _question"
        )
    )
    mask_expr = " + ".join(
        f"nvl2(_filters.{name}, {bit}, 0)" for name, bit in _FILTER_BITS.items()
    )
    queries = keyed_selections.selectExpr(
        "_question", "_filters.*", f"{mask_expr} AS shape"
    )
    filter_masks = queries.selectExpr("collect_set(shape)").first()[0]

    # The match filter is the most selective, so when set it is always the join key and needs no further check.
    residual_filters = {
        name: column for name, (column, _) in FILTERS.items() if column != "match_id"
    }
    residual_predicate = " AND ".join(
        f"({name} IS NULL OR array_contains({name}, {column}))"
        for name, column in residual_filters.items()
    )
    selected_cells = (
        _explode_join_keys(queries.distinct())
        .join(_roll_up_cells_by_filter_mask(cells, filter_masks), ["shape", "probe"])
        .filter(residual_predicate)
    )
    sums = selected_cells.groupBy("_question").agg(*to_named_columns(**_ROLLUP_AGGS))
    query_totals = sums.join(_count_distinct_matches(selected_cells), "_question")

    rate_exprs = *CAREER_RATES, f"{rates.BOWLING_STRIKE_RATE} AS bowling_strike_rate"
    measures = query_totals.selectExpr(
        "_question", "matches", *_OUTPUT_AGGS, *rate_exprs
    )
    results = look_up(
        keyed_selections.drop("_filters", *measures.columns[1:]), measures, "_question"
    )
    return results.drop("_question").fillna(0, ["matches", *_OUTPUT_AGGS])


def build_match_page_selections(matches: DataFrame, people: DataFrame) -> DataFrame:
    """Build each match page's selections: the match, its tournament season, and its teams and players in its format."""
    match_players = people.groupBy("match_id").agg(
        *to_named_columns(listed="collect_set(final_player_id)")
    )
    selection_specs = {
        "match": (matches, {"match_ids": "array(match_id)"}),
        "tournament": (
            matches,
            {"tournaments": "array(event_name)", "seasons": "array(season)"},
        ),
        "teams": (
            matches,
            {"formats": "array(format)", "teams": "array(team1, team2)"},
        ),
        "players": (
            matches.join(match_players, "match_id", "left"),
            {"formats": "array(format)", "player_ids": "coalesce(listed, array())"},
        ),
    }
    return union_by_name(
        df.select("match_id", *to_named_columns(kind=f"'{kind}'", **filters))
        for kind, (df, filters) in selection_specs.items()
    )


def _explode_join_keys(queries: DataFrame) -> DataFrame:
    """Explode each query's most selective filter into join keys. The other filters are applied after the join."""
    join_keys_expr = f"coalesce({', '.join(f'CAST({name} AS array<string>)' for name in FILTERS)}, array(''))"
    residual_filters = (
        f"if(shape & {bit - 1} = 0, NULL, {name}) AS {name}"
        for name, bit in _FILTER_BITS.items()
    )
    bucket_count_expr = f"int(least(ceil(size({join_keys_expr}) / {PROBES_PER_LOT}), {MAX_BUCKETS})) AS lots"
    with_join_keys = queries.selectExpr(
        "_question",
        "shape",
        *residual_filters,
        bucket_count_expr,
        f"{join_keys_expr} AS probes",
    )
    return with_join_keys.selectExpr("*", "explode(probes) AS probe").drop("probes")


def _count_distinct_matches(selected_cells: DataFrame) -> DataFrame:
    """Count the distinct matches for each query, exploding the cells' arrays only after the shuffle.

    A line-up, or a match without one, always hashes to the same bucket, so buckets can be counted independently.
    """
    bucket_entries_expr = "filter(play, one -> pmod(xxhash64(one.line_up, nvl2(one.line_up, NULL, one.match_id)), lots) = lot)"
    bucketed = selected_cells.selectExpr("*", "explode(sequence(0, lots - 1)) AS lot")
    bucketed = bucketed.selectExpr(
        "_question",
        "lot",
        *_CONTEXT_COLUMNS,
        f"if(lots = 1, play, {bucket_entries_expr}) AS play",
    )
    # Three numeric arrays are more compact than one array of structs.
    packed = bucketed.selectExpr(
        "_question",
        "lot",
        *_CONTEXT_COLUMNS,
        *(f"play.{name} AS {name}" for name in _MATCH_COUNT_COLUMNS),
    )
    exploded = repartition_by_key(packed, ["_question", "lot"]).selectExpr(
        "_question",
        "lot",
        *_CONTEXT_COLUMNS,
        f"inline(arrays_zip({', '.join(_MATCH_COUNT_COLUMNS)}))",
    )
    match_count_expr = "coalesce(max(matches) FILTER (WHERE match_id IS NULL), count(DISTINCT match_id))"
    lineup_counts = exploded.groupBy(
        "_question", "lot", *_CONTEXT_COLUMNS, "line_up"
    ).agg(*to_named_columns(matches=match_count_expr))
    return lineup_counts.groupBy("_question").agg(
        *to_named_columns(**totals("matches"))
    )


def _roll_up_cells_by_filter_mask(
    cells: DataFrame, filter_masks: list[int]
) -> DataFrame:
    """For each filter mask, aggregate the cells at its level over any unfiltered format, tournament or season.

    Cells that no filter distinguishes are merged into one row, with their matches and line-ups in the ``play`` array.
    """
    masks_by_level: dict[str, list[int]] = {"all": []}
    for mask in filter_masks:
        level_filters = {"match": "match_ids", "player": "player_ids", "team": "teams"}
        masks_by_level.setdefault(
            next(
                (
                    level
                    for level in level_filters
                    if mask & _FILTER_BITS[level_filters[level]]
                ),
                "all",
            ),
            [],
        ).append(mask)
    level_cases = " ".join(
        f"WHEN '{level}' THEN array({', '.join(map(str, masks))})"
        for level, masks in masks_by_level.items()
    )
    replicated = cells.filter(cells["level"].isin(*masks_by_level))
    replicated = replicated.selectExpr(
        "*", f"explode(CAST(CASE level {level_cases} END AS array<int>)) AS shape"
    )

    is_filtered = {
        column: f"shape & {_FILTER_BITS[name]} != 0"
        for name, (column, _) in FILTERS.items()
    }
    join_key_expr = f"CASE {' '.join(f'WHEN {is_filtered[column]} THEN string({column})' for column in is_filtered)} ELSE '' END"
    context_exprs = {
        column: f"if({is_filtered[column]}, {column}, NULL)"
        for column in _CONTEXT_COLUMNS
    }
    # Match-level cells always have a match id, so their team and player are only needed when filtered on.
    member_exprs = {
        column: f"if({is_filtered[column]} OR level != 'match', {column}, NULL)"
        for column in _TEAM_PLAYER_KEY
    }
    group_key = "shape", "probe", *_TEAM_PLAYER_KEY, *_CONTEXT_COLUMNS
    projected = replicated.select(
        "shape",
        *to_named_columns(probe=join_key_expr, **member_exprs, **context_exprs),
        *_MATCH_COUNT_COLUMNS,
        *_ROLLUP_AGGS,
    )
    aggregated = projected.groupBy(*group_key, "line_up", "match_id").agg(
        *to_named_columns(**totals("matches"), **_ROLLUP_AGGS)
    )
    return (
        aggregated.repartition(*group_key)
        .groupBy(*group_key)
        .agg(
            *to_named_columns(
                play=f"collect_list(struct({', '.join(_MATCH_COUNT_COLUMNS)}))",
                **_ROLLUP_AGGS,
            )
        )
    )
