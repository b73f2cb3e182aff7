"""Job that disambiguates players with the same name and applies the result to facts and career summaries."""

from functools import partial

from scorebook.functions.scoring import INNINGS
from scorebook.operators import facts, links, namesakes, players, settlements
from scorebook.operators.checks import enforce, repeated_keys, check_equal_row_counts
from scorebook.operators.joins import union_by_name
from scorebook.operators.profiling import count_rows_by
from scorebook.plans.facts import sum_innings
from scorebook.plans.workspace import JobResult, Workspace
from scorebook.session import materialize

SETTLEMENTS_TABLE = "namesake_settlements"
SETTLED_CAREERS_TABLE = "settled_player_summary"
# The (team, player name) columns of each fact table.
SETTLED_FACTS = {
    "settled_fact_batting": ("batting_team", "batter"),
    "settled_fact_bowling": ("bowling_team", "bowler"),
}


def settle_namesakes(
    workspace: Workspace, *, min_support: int = settlements.MIN_SUPPORT
) -> JobResult:
    """Write facts and career summaries with namesakes in a match disambiguated, and return the changed careers.

    The optional ``namesake_rulings`` input takes precedence. Otherwise a proposal is accepted if its
    player has at least ``min_support`` known matches for that team. Output goes to separate tables,
    leaving the identity map and the standard facts, which use no inferred links, unchanged. Nothing
    is published if an innings is dropped or duplicated.
    """
    store = workspace.store
    input_tables = ("ball_by_ball", "dim_match", "match_people", "identity_decisions")
    balls, matches, people, decisions = workspace.inputs.read_all(*input_tables)
    innings, name_links, candidates = workspace.side_by_side(
        partial(sum_innings, workspace, balls, matches),
        partial(materialize, links.build_match_links(people)),
        partial(materialize, links.get_crosswalk_candidates(people, decisions)),
    )
    innings_by_table = dict(zip(SETTLED_FACTS, (innings.batting, innings.bowling)))
    builders = zip(SETTLED_FACTS, (facts.fact_batting, facts.fact_bowling))
    base_facts = {
        table: build(innings_by_table[table], innings.context, name_links)
        for table, build in builders
    }

    slots = union_by_name(
        base_facts[table].select("match_id", *slot_cols).toDF(*namesakes.SLOT_KEY)
        for table, slot_cols in SETTLED_FACTS.items()
    )
    proposals = materialize(
        namesakes.assign_namesakes(slots.dropna().distinct(), candidates)
    )
    overrides = workspace.inputs.read_optional("namesake_rulings")
    resolutions = store.stage(
        SETTLEMENTS_TABLE,
        settlements.resolve_slots(proposals, overrides, candidates, min_support),
    )

    relinked_facts = {
        table: settlements.relink_fact(base_facts[table], resolutions.rows, *slot_cols)
        for table, slot_cols in SETTLED_FACTS.items()
    }
    staged_facts = dict(
        zip(
            relinked_facts,
            workspace.side_by_side(
                *(partial(store.stage, *fact) for fact in relinked_facts.items())
            ),
        )
    )
    checks = {}
    for table, (_, name_col) in SETTLED_FACTS.items():
        checks[f"innings repeated in {table}"] = repeated_keys(
            staged_facts[table].rows, (*INNINGS, name_col)
        )
        checks[f"innings added to or lost from {table}"] = check_equal_row_counts(
            innings_by_table[table], staged_facts[table].rows
        )
    batting, bowling = (version.rows for version in staged_facts.values())
    careers, _ = workspace.side_by_side(
        partial(
            store.stage,
            SETTLED_CAREERS_TABLE,
            players.career_summary(facts.linked_lines(batting, bowling)),
        ),
        partial(enforce, checks),
    )
    for version in (*staged_facts.values(), careers, resolutions):
        store.publish(version)
    reports = {"outcomes": lambda: count_rows_by(resolutions.rows, "outcome")}
    return JobResult(settlements.diff_relinked_careers(batting, bowling), reports)
