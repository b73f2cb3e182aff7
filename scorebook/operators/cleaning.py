"""Column cleaning using the scalar rules in ``scorebook.functions``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions import text
from scorebook.functions.parsing import padded_date
from scorebook.functions.sql import quote_identifier
from scorebook.operators.styles import with_normalised_style


def clean_columns(df: DataFrame, /, **rules: Callable[[str], str]) -> DataFrame:
    """Replace each named column with the result of its cleaning rule."""
    return df.withColumns(
        {name: F.expr(rule(quote_identifier(name))) for name, rule in rules.items()}
    )


def clean_player_columns(players: DataFrame, lookups: DataFrame) -> DataFrame:
    """Clean the player dimension: derive join keys, normalise styles, parse dates and convert null markers."""
    cleaned_df = clean_columns(
        players,
        key_profile=text.outside_id,
        role=text.ROLE_NULL_MARKERS.to_null,
        date_of_birth=padded_date,
    )
    style_expr = text.STYLE_NULL_MARKERS.to_null(text.squeezed("bowling_style"))
    return with_normalised_style(
        cleaned_df, lookups, style_expr, "bowling_style"
    ).selectExpr(
        "player_id",
        "key_profile",
        f"{text.non_empty(text.person_key('short_name'))} AS name_key",
        f"{text.non_empty(text.without_namesake_suffix('short_name'))} AS fact_name",
        f"{text.non_empty(text.team_key('country'))} AS country_key",
        "role",
        "bowling_style",
        "date_of_birth",
    )
