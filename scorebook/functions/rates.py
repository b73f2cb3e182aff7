"""Cricket rate statistics. Each is a ratio of sums and is null when the denominator is 0."""

BALLS_PER_OVER = 6


def ratio(numerator: str, denominator: str, per: int = 1) -> str:
    """Return ``per * numerator / denominator``, or null if the denominator is 0."""
    return f"try_divide({per} * ({numerator}), {denominator})"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return the ratio with null replaced by 0, for features where no activity means 0 rather than unknown."""
    return f"coalesce({ratio(numerator, denominator)}, 0D)"


def round_two_decimals(number: str) -> str:
    """Round ``number`` to two decimal places using half-even rounding, so 3.125 becomes 3.12.

    ``bround`` rounds the decimal representation and gives a different result for about one rate in a thousand.
    """
    return f"(rint({number} * 100) / 100)"


STRIKE_RATE = ratio("runs", "balls_faced", per=100)
BATTING_AVERAGE = ratio("runs", "dismissals")
RUN_RATE = ratio("runs", "legal_balls", per=BALLS_PER_OVER)
ECONOMY = ratio("runs_conceded", "legal_balls", per=BALLS_PER_OVER)
BOWLING_AVERAGE = ratio("runs_conceded", "wickets")
BOWLING_STRIKE_RATE = ratio("legal_balls", "wickets")
