"""String cleaning: whitespace normalization, null markers, and join keys for names."""

from dataclasses import dataclass

from scorebook.functions.sql import is_in, quote

NOT_AVAILABLE = "Not Available"

# All characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trimmed(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; Spark's built-in ``trim`` only removes U+0020."""
    return f"btrim({text}, {quote(WHITESPACE)})"


def squeezed(text: str) -> str:
    """Trim ``text`` and collapse consecutive whitespace into a single space."""
    return rf"trim(regexp_replace({text}, r'(?U)\s+', ' '))"


def normalize_text(text: str) -> str:
    """Trim and lowercase ``text`` for comparison, replacing null with an empty string."""
    return f"coalesce(lower({trimmed(text)}), '')"


def non_empty(text: str) -> str:
    """Convert an empty string to null."""
    return f"nullif({text}, '')"


def trim_to_null(text: str) -> str:
    """Trim ``text``, returning null if the result is empty."""
    return non_empty(trimmed(text))


def is_blank(text: str) -> str:
    """Check whether ``text`` is null, empty or only whitespace."""
    return rf"(({text} RLIKE r'(?U)\S') IS NOT TRUE)"


def concat_sorted_distinct(text: str) -> str:
    """Concatenate a group's distinct ``text`` values in code point order, separated by `` | ``."""
    return f"array_join(sort_array(collect_set({text})), ' | ')"


@dataclass(frozen=True)
class NullMarkers:
    """Placeholder strings that represent missing values in exports. Null and blank always count as missing."""

    words: tuple[str, ...]
    match_case: bool = False

    def matches(self, text: str) -> str:
        """Check whether ``text`` is a missing value. The result is never null."""
        normalized = (
            f"coalesce({trimmed(text)}, '')"
            if self.match_case
            else normalize_text(text)
        )
        return is_in(normalized, ("", *self.words))

    def to_null(self, text: str) -> str:
        """Trim ``text``, returning null if it is a missing value."""
        return f"if({self.matches(text)}, NULL, {trimmed(text)})"


# Each enrichment pass defines its own null markers. The profile pass preserves "Not Available" as an
# intentional value; the style and role passes treat it as missing and try to fill it.
PROFILE_NULL_MARKERS = NullMarkers(("nan", "NaN", "None", "<NA>"), match_case=True)
STYLE_NULL_MARKERS = NullMarkers(("not available", "nan"))
ROLE_NULL_MARKERS = NullMarkers(("not available", "nan", "none", "null"))
ALL_NULL_MARKERS = NullMarkers(("not available", "nan", "none", "null", "<na>"))


def outside_id(text: str) -> str:
    """Normalize an external id by stripping the trailing ``.0`` added by spreadsheets; null if blank."""
    return non_empty(rf"regexp_replace({trimmed(text)}, r'\.0\z', '')")


def person_key(name: str) -> str:
    """Build a join key from a person's name using only a-z and 0-9, ignoring case, punctuation and spaces."""
    return f"regexp_replace(lower({name}), '[^a-z0-9]+', '')"


def team_key(name: str) -> str:
    """Build a join key of lowercase words from a team, country or file name, replacing ``&`` with ``and``."""
    return (
        f"trim(regexp_replace(replace(lower({name}), '&', 'and'), '[^a-z0-9]+', ' '))"
    )


def without_namesake_suffix(name: str) -> str:
    """Strip the registry's disambiguation suffix to match scorecard names: ``A Khan (2)`` becomes ``A Khan``."""
    return trimmed(rf"regexp_replace({name}, r'(?U)\s\([0-9]+\)\z', '')")
