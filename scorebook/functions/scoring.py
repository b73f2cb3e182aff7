"""Scoring rules as row-level SQL expressions over the delivery log.

Some metrics intentionally have more than one definition. Innings and per-over figures attribute extras
differently, and bowler wickets, ducks and not-outs each use their own list of dismissal types.
Published tables depend on these differences, so the definitions are kept separate.
"""

from scorebook.functions.sql import is_in, quote
from scorebook.functions.text import normalize_text

INNINGS = ("match_id", "innings_no")
OVER = (*INNINGS, "over_no")
BALL_KEY = (*OVER, "ball")
PLAYING_ORDER = ("over_no", "ball", "delivery_seq")

# Wicket types that, respectively, are not credited to the bowler, do not count as a duck, and count as not out.
NON_BOWLER_DISMISSALS = (
    "run out",
    "retired hurt",
    "retired out",
    "obstructing the field",
)
NON_DUCK_DISMISSALS = ("retired hurt", "retired not out", "obstructing the field")
NOT_OUT_WICKET_TYPES = ("", "retired hurt", "retired not out")
# Extras types that are not charged to the bowler in innings figures.
NON_BOWLER_EXTRAS = ("byes", "legbyes", "leg byes")


def _has_extra(extras_type: str) -> str:
    return f"coalesce(contains(lower(extras_type), {quote(extras_type)}), false)"


_IS_WIDE = _has_extra("wides")
_IS_NO_BALL = _has_extra("noballs")
_IS_BYE_OR_LEG_BYE = _has_extra("byes")
_IS_LEG_BYE = _has_extra("legbyes")
_WICKET_TYPE = normalize_text("wicket_type")

BAT_RUNS = "coalesce(runs_batter, 0L)"
EXTRA_RUNS = "coalesce(runs_extras, 0L)"
# Runs counted towards the match result. runs_total is sometimes wrong, so prefer the sum of its components.
RESULT_RUNS = "coalesce(bigint(runs_batter) + runs_extras, runs_total, 0L)"

IS_LEGAL = f"(NOT {_IS_WIDE} AND NOT {_IS_NO_BALL})"
IS_FACED = f"(NOT {_IS_WIDE})"
IS_DOT = f"({BAT_RUNS} = 0 AND {EXTRA_RUNS} = 0)"

IS_BOWLER_WICKET = (
    f"(wicket <=> 1 AND NOT {is_in(_WICKET_TYPE, NON_BOWLER_DISMISSALS)})"
)
IS_DUCK_ELIGIBLE = (
    f"(wicket_type IS NOT NULL AND NOT {is_in(_WICKET_TYPE, NON_DUCK_DISMISSALS)})"
)
IS_BATTER_OUT = f"(NOT {is_in(_WICKET_TYPE, NOT_OUT_WICKET_TYPES)})"

# The innings definition propagates nulls from the run columns it uses; the per-over definition treats them as 0.
INNINGS_RUNS_CONCEDED = f"(runs_batter + if({is_in(normalize_text('extras_type'), NON_BOWLER_EXTRAS)}, 0L, runs_extras))"
OVER_RUNS_CONCEDED = (
    f"({BAT_RUNS} + if({_IS_BYE_OR_LEG_BYE} AND NOT {_IS_NO_BALL}, 0, {EXTRA_RUNS}))"
)

# The log stores a single extras total per delivery. A no-ball is assumed to account for one run and a
# penalty for the full total, so the five categories may sum to more than runs_extras.
WIDES = f"if({_IS_WIDE}, {EXTRA_RUNS}, 0)"
NO_BALLS = f"if({_IS_NO_BALL}, 1, 0)"
_EXTRAS_EXCLUDING_NO_BALL = f"greatest({EXTRA_RUNS} - {NO_BALLS}, 0)"
BYES = f"if({_IS_BYE_OR_LEG_BYE} AND NOT {_IS_LEG_BYE}, {_EXTRAS_EXCLUDING_NO_BALL}, 0)"
LEG_BYES = f"if({_IS_LEG_BYE}, {_EXTRAS_EXCLUDING_NO_BALL}, 0)"
PENALTY = f"if({_has_extra('penalty')}, {EXTRA_RUNS}, 0)"
