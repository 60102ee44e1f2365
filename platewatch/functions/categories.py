"""Classification of cities, facilities, inspection types and venues."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, arrays_overlap, lit, lower, size, when

from platewatch import rules
from platewatch.functions import text
from platewatch.functions.choices import first_match, to_flag
from platewatch.functions.similarity import fuzzy_correct, lcs_similarity

VENUE_FLAGS = tuple(f"is_{venue}" for venue in rules.VENUE_TYPES)


def normalize_city(city: Column) -> Column:
    """Lowercase a city name and replace separators with spaces, trimming last so `chicago-` becomes `chicago`."""
    return text.trim(text.replace_separators(lower(city)))


def canonical_city(
    city: Column,
    vocabulary: Sequence[str] = rules.CITY_VOCABULARY,
    cutoff: float = rules.CITY_SIMILARITY_THRESHOLD,
) -> Column:
    """Fuzzy-match a raw city name against the vocabulary, falling back to the normalized name."""
    return fuzzy_correct(normalize_city(city), vocabulary, cutoff)


def normalize_city_strict(
    city: Column,
    target: str = rules.STRICT_CITY,
    cutoff: float = rules.STRICT_CITY_SIMILARITY_THRESHOLD,
    aliases: Sequence[str] = rules.STRICT_CITY_ALIASES,
) -> Column:
    """Map aliases and names with an LCS similarity of at least `cutoff` to `target`, leaving others unchanged."""
    is_target = city.isin(target, *aliases) | (lcs_similarity(city, target) >= cutoff)
    return when(is_target, target).otherwise(city)


def facility_category(
    facility_type: Column, keywords: text.KeywordRules = rules.FACILITY_KEYWORDS
) -> Column:
    """Return the category of a normalized facility type, or 'unknown'."""
    return text.classify_by_keywords(facility_type, keywords, "unknown")


def classify_inspection_type(
    type_key: Column, keywords: text.KeywordRules = rules.INSPECTION_FAMILY_KEYWORDS
) -> Column:
    """Map an inspection type's match key to its family, falling back to the key in snake case."""
    return text.classify_by_keywords(
        type_key, keywords, text.replace_all(type_key, {" ": "_"})
    )


def is_complaint_based(inspection_type: Column) -> Column:
    """Return true if the normalized inspection type is one triggered by a complaint."""
    return inspection_type.isin(*rules.COMPLAINT_TYPES)


def is_complaint(inspection_type: Column) -> Column:
    """Return true if the inspection type contains 'complaint', ignoring case."""
    return lower(inspection_type).contains("complaint")


def is_reinspection(inspection_type: Column) -> Column:
    """Return true if the type contains 'reinspection', 're-inspection' or 're inspection', ignoring case."""
    return lower(inspection_type).rlike("re[- ]?inspection")


def classify_venue(place_types: Column) -> Column:
    """Map an array of place types to a venue category, or 'unknown' for a null or empty array."""
    cases = [
        (arrays_overlap(place_types, lit(list(types))), category)
        for category, types in rules.VENUE_CATEGORIES
    ]
    return first_match([*cases, (size(place_types) > 0, "full_service")], "unknown")


def venue_flags(place_types: Column) -> dict[str, Column]:
    """Return a 0/1 flag for each modeled place type, keyed by column name."""
    return {
        name: to_flag(array_contains(place_types, venue))
        for name, venue in zip(VENUE_FLAGS, rules.VENUE_TYPES)
    }


def price_category(price_level: Column) -> Column:
    """Bucket a price level as 'low' (<= 1), 'medium' (2), 'high' (> 2) or 'unknown' (null)."""
    return first_match(
        [
            (price_level <= 1, "low"),
            (price_level == 2, "medium"),
            (price_level > 2, "high"),
        ],
        "unknown",
    )


def popularity_category(ratings: Column) -> Column:
    """Bucket a rating count as low (<= 50), medium (<= 200) or high (> 200) popularity, or 'unknown' for null."""
    return first_match(
        [
            (ratings <= 50, "low_popularity"),
            (ratings <= 200, "medium_popularity"),
            (ratings > 200, "high_popularity"),
        ],
        "unknown",
    )
