"""Parse dates and numbers from strings. Invalid input yields null instead of raising an error."""

from scorebook.functions.text import trimmed


def exact_date(text: str) -> str:
    """Parse ``text`` as a date in strict yyyy-MM-dd format; null if it is not a valid calendar date."""
    return rf"try_cast(regexp_extract({text}, r'^(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\z', 0) AS DATE)"


def padded_date(text: str) -> str:
    """Parse a date like :func:`exact_date`, but allow surrounding whitespace."""
    return exact_date(trimmed(text))


def whole_number(text: str, data_type: str = "BIGINT", *, signed: bool = False) -> str:
    """Parse an integer with an optional trailing ``.0`` as ``data_type``; null on overflow.

    The value is never cast to double, so ids above 2**53 do not lose precision.
    """
    sign = "-?" if signed else ""
    return rf"try_cast(regexp_extract({text}, r'(?U)^\s*({sign}[0-9]+)(?:\.0)?\s*\z', 1) AS {data_type})"


def real_number(text: str) -> str:
    """Parse ``text`` as a double; ``nan`` yields null like any other non-numeric string."""
    return f"nanvl(try_cast({trimmed(text)} AS DOUBLE), NULL)"
