"""Jobs that build and update the fact tables."""

import uuid
from functools import partial

from pyspark.sql import DataFrame

from scorebook.functions.scoring import INNINGS
from scorebook.operators import facts, players, records
from scorebook.operators.checks import (
    enforce,
    enforce_unique,
    repeated_keys,
    check_equal_row_counts,
)
from scorebook.operators.facts import InningsAggregates
from scorebook.operators.links import (
    apply_all_decisions,
    build_match_links,
    find_relinked_players,
    build_safe_crosswalk,
)
from scorebook.operators.profiling import compute_metrics
from scorebook.plans.workspace import JobResult, Workspace
from scorebook.session import materialize
from scorebook.sources.inbox import fingerprint
from scorebook.sources.store import TableVersion

# Fact table -> (player name column, per-innings aggregation function, player linking function).
FACT_SPECS = {
    "fact_batting": ("batter", records.batter_innings, facts.fact_batting),
    "fact_bowling": ("bowler", records.bowler_innings, facts.fact_bowling),
}
BOWLING_TABLE = "player_match_bowling"
TOTALS_TABLE = "player_totals"
# Inputs of the stored totals: deliveries aggregated by match and name, and the name-to-player links.
TOTALS_DELIVERIES_TABLE = "player_totals_play"
TOTALS_LINKS_TABLE = "player_totals_links"


def sum_innings(
    workspace: Workspace, balls: DataFrame, matches: DataFrame
) -> InningsAggregates:
    """Materialize the per-innings batting and bowling aggregates and the innings context to shared storage."""
    aggregates = (
        facts.aggregate_batting_innings(balls),
        facts.aggregate_bowling_innings(balls),
        facts.build_innings_context(balls, matches),
    )
    return InningsAggregates(
        *workspace.side_by_side(*(partial(materialize, df) for df in aggregates))
    )


def build_fact_batting(workspace: Workspace) -> JobResult:
    """Write one row per batting innings with its dismissal, player ID, opponent and match context."""
    return _build_fact(workspace, "fact_batting")


def build_fact_bowling(workspace: Workspace) -> JobResult:
    """Write one row per bowling innings with its player ID, teams and match context."""
    return _build_fact(workspace, "fact_bowling")


def store_facts(
    workspace: Workspace, innings: InningsAggregates, links: DataFrame
) -> list[DataFrame]:
    """Publish both fact tables in :data:`FACT_SPECS` using the given player links."""
    return workspace.side_by_side(
        partial(
            _store_fact,
            workspace,
            "fact_batting",
            innings.batting,
            innings.context,
            links,
        ),
        partial(
            _store_fact,
            workspace,
            "fact_bowling",
            innings.bowling,
            innings.context,
            links,
        ),
    )


def _build_fact(workspace: Workspace, table: str) -> JobResult:
    balls, matches, people = workspace.inputs.read_all(
        "ball_by_ball", "dim_match", "match_people"
    )
    _, aggregate_innings, _ = FACT_SPECS[table]
    innings_stats = materialize(aggregate_innings(balls))
    return JobResult(
        _store_fact(
            workspace,
            table,
            innings_stats,
            facts.build_innings_context(balls, matches),
            build_match_links(people),
        )
    )


def _store_fact(
    workspace: Workspace,
    table: str,
    lines: DataFrame,
    context: DataFrame,
    links: DataFrame,
) -> DataFrame:
    """Publish a fact table from the materialized innings stats in ``lines``. Fail if linking adds or drops rows."""
    name_column, _, link_players = FACT_SPECS[table]
    staged = workspace.store.stage(table, link_players(lines, context, links))
    enforce(
        {
            "innings repeated by linking": repeated_keys(
                staged.rows, (*INNINGS, name_column)
            ),
            "innings added or lost by linking": check_equal_row_counts(
                lines, staged.rows
            ),
        }
    )
    return workspace.store.publish(staged).rows


def add_bowling_extras_breakdown(workspace: Workspace) -> JobResult:
    """Break down each bowler's extras by type and merge them into the per-match bowling table.

    If the table was supplied as an input, it is kept in the store and only its extras columns are
    updated. Otherwise it is rebuilt on every run from the same deliveries and crosswalk as the
    breakdown, so the two stay consistent. The result rows are the breakdown itself.
    """
    balls, people, decisions = workspace.inputs.read_all(
        "ball_by_ball", "match_people", "identity_decisions"
    )
    crosswalk = materialize(build_safe_crosswalk(people, decisions))
    stored = workspace.store.latest(BOWLING_TABLE)
    stored_input = stored if stored and not stored.labels.get("derived") else None
    is_derived = not (stored_input or workspace.received.find(BOWLING_TABLE))
    if is_derived:
        matches = workspace.inputs.read_optional("dim_match")
        bowling = materialize(
            facts.player_match_bowling(balls, matches, crosswalk, extras=True)
        )
        breakdown = bowling.select(*facts.PLAYER_MATCH_KEY, *facts.EXTRAS_COLUMNS)
    else:
        bowling = (
            stored_input.rows
            if stored_input
            else workspace.received.read_whole(BOWLING_TABLE)
        )
        breakdown = materialize(facts.compute_extras_breakdown(balls, crosswalk))
    enforce_unique(
        facts.PLAYER_MATCH_KEY, player_match_bowling=bowling, extras_breakdown=breakdown
    )
    merged = workspace.store.write(
        BOWLING_TABLE, facts.with_extras(bowling, breakdown), derived=is_derived
    )
    sum_exprs = {column: f"sum({column})" for column in facts.EXTRAS_COLUMNS}
    return JobResult(
        breakdown,
        reports={
            "extras": lambda: compute_metrics(merged, rows="count(*)", **sum_exprs)
        },
    )


def build_career_span(workspace: Workspace) -> JobResult:
    """Write each player's first match, last match and match count as a preview for the player dimension."""
    dim_player, balls, matches = workspace.inputs.read_all(
        "dim_player", "ball_by_ball", "dim_match"
    )
    appearances = players.get_dated_appearances(balls, matches)
    spans = workspace.store.write(
        "player_career_span_preview",
        players.compute_career_spans(dim_player, appearances),
    )
    return JobResult(
        spans,
        reports={
            "players_without_span": lambda: spans.filter("career_start IS NULL"),
            "appearances_without_date": lambda: appearances.filter(
                "match_date IS NULL"
            ).drop("match_date"),
        },
    )


def rebuild_after_identity_splits(workspace: Workspace) -> JobResult:
    """Apply the identity decisions to the stored player totals and return the careers that changed.

    Only players who gain or lose a link are recomputed, using stats pre-aggregated by match and
    name. The deliveries are read only if no totals are stored for them yet, and no update is
    published if the links are unchanged. The initial totals use the IDs from before any decision.
    """
    store = workspace.store
    people = workspace.identities.unresolved()
    decisions = workspace.inputs.read("identity_decisions")
    deliveries_fingerprint = fingerprint(
        workspace.spark, list(workspace.inputs.locate("ball_by_ball").paths)
    )
    current, new_links = workspace.side_by_side(
        partial(_get_or_build_totals, workspace, deliveries_fingerprint, people),
        lambda: materialize(build_match_links(apply_all_decisions(people, decisions))),
    )
    old_links = store.latest(
        TOTALS_LINKS_TABLE, revision=current.labels["revision"]
    ).rows
    affected_players = materialize(find_relinked_players(old_links, new_links))
    totals = current.rows
    if not affected_players.isEmpty():
        appearances = store.latest(
            TOTALS_DELIVERIES_TABLE, deliveries=deliveries_fingerprint
        ).rows
        recomputed = players.player_totals(
            appearances, new_links.join(affected_players, "player_id", "left_semi")
        )
        updated = totals.join(affected_players, "player_id", "left_anti").unionByName(
            recomputed
        )
        totals = _publish_totals(
            workspace, updated, new_links, deliveries_fingerprint
        ).rows

    changes = players.diff_player_totals(current.rows, totals)
    count_exprs = {
        "inserted": "count_if(matches_before = 0)",
        "changed": "count_if(matches_before > 0 AND matches_after > 0)",
        "removed": "count_if(matches_after = 0)",
    }
    return JobResult(
        changes, reports={"updates": lambda: compute_metrics(changes, **count_exprs)}
    )


def _get_or_build_totals(
    workspace: Workspace, deliveries: str, people: DataFrame
) -> TableVersion:
    """Return the stored totals if they match the ``deliveries`` fingerprint, else rebuild them with the IDs in ``people``."""
    current = workspace.store.latest(TOTALS_TABLE)
    if current and current.labels.get("deliveries") == deliveries:
        return current
    appearances = players.appearances(workspace.inputs.read("ball_by_ball"))
    stored_appearances = workspace.store.write(
        TOTALS_DELIVERIES_TABLE, appearances, deliveries=deliveries
    )
    links = build_match_links(people)
    return _publish_totals(
        workspace, players.player_totals(stored_appearances, links), links, deliveries
    )


def _publish_totals(
    workspace: Workspace, totals: DataFrame, links: DataFrame, deliveries: str
) -> TableVersion:
    """Publish the totals and their links under one revision, so a failure between the two cannot mismatch them."""
    labels = {"deliveries": deliveries, "revision": uuid.uuid4().hex}
    staged_links, staged_totals = workspace.side_by_side(
        partial(workspace.store.stage, TOTALS_LINKS_TABLE, links),
        partial(workspace.store.stage, TOTALS_TABLE, totals),
    )
    workspace.store.publish(staged_links, **labels)
    return workspace.store.publish(staged_totals, **labels)
