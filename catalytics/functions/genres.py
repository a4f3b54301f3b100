"""Expressions that standardise genre names and map them to regions."""

from catalytics.functions.sql import any_of, first_matching_key, literal

# Substrings that classify a genre as South Asian, and the two region labels.
SOUTH_ASIAN_KEYWORDS = ("indian", "punjabi", "desi", "bollywood", "bhangra")
SOUTH_ASIAN = "Indian/South Asian"
GLOBAL = "Global"

# Leading or trailing Unicode whitespace. The lookbehind keeps matching linear on long inner runs.
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"


def strip_whitespace(text: str) -> str:
    """Remove leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, {literal(_OUTER_WHITESPACE_PATTERN)}, '')"


def standard_genre(spelling: str) -> str:
    """Lowercase and trim a genre name."""
    return strip_whitespace(f"lower({spelling})")


def region_of(genre: str) -> str:
    """Map a standardised genre to its region. Substrings match, so 'design' is South Asian."""
    is_south_asian = any_of(
        f"contains({genre}, {literal(keyword)})" for keyword in SOUTH_ASIAN_KEYWORDS
    )
    return first_matching_key({SOUTH_ASIAN: is_south_asian}, otherwise=GLOBAL)
