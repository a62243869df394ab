"""Column expressions for localized attributes, stored as ordered arrays of ``(language_tag, value)`` entries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfrank.functions.text import format_labelled_lines, null_to_empty, strip


def _locale_value_predicate(locale: Column | str) -> Callable[[Column], Column]:
    return lambda entry: (entry["language_tag"] == locale) & entry["value"].isNotNull()


def locale_values(attribute: str, locale: Column | str) -> Column:
    """Return the non-null values tagged exactly ``locale``, preserving order and duplicates; empty if there are none."""
    return F.coalesce(
        F.filter(attribute, _locale_value_predicate(locale))["value"], F.array()
    )


def has_locale_values(attribute: str, locale: Column | str) -> Column:
    """Check whether :func:`locale_values` is non-empty without building the array. May return null instead of false."""
    return F.exists(attribute, _locale_value_predicate(locale))


def concat_locale_values(
    attribute: str, locale: Column | str, separator: str
) -> Column:
    """Concatenate the locale's values with ``separator``, or return null if there are none."""
    return F.array_join(
        F.nullif(locale_values(attribute, locale), F.array()), separator
    )


def locale_text(attribute: str, locale: Column | str) -> Column:
    """Return the locale's values as one trimmed string; null if there are none, empty if they are blank."""
    return strip(concat_locale_values(attribute, locale, " "))


def product_name(locale: str) -> Column:
    """Return the listing's first ``item_name`` value in the locale, or an empty string."""
    return null_to_empty(F.get(locale_values("item_name", locale), 0))


def has_name_in_locale(locale: str) -> Column:
    """Check whether any ``item_name`` entry is tagged with ``locale``, regardless of its value."""
    return F.array_contains(F.col("item_name")["language_tag"], locale).eqNullSafe(True)


def product_card(locale: str) -> Column:
    """The listing as labelled lines: first name, then bullet points and descriptions joined by commas."""
    return format_labelled_lines(
        product_name(locale),
        concat_locale_values("bullet_point", locale, ","),
        concat_locale_values("product_description", locale, ","),
    )
