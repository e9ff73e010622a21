"""Formatting and pagination expressions for dashboards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    concat,
    format_string,
    isnan,
    lit,
    sequence,
    substring,
    when,
)

NOT_AVAILABLE = "N/A"
PREVIEW_LENGTH = 100
LINKED_PAGES_EACH_SIDE = 2


def fill_null_or_empty(text: Column, placeholder: str = NOT_AVAILABLE) -> Column:
    """Replace null or empty ``text`` with ``placeholder``."""
    return when(text != "", text).otherwise(placeholder)


def preview(text: Column, length: int = PREVIEW_LENGTH) -> Column:
    """Truncate ``text`` to ``length`` and always append an ellipsis. Null or empty text becomes ``N/A``."""
    return when(text != "", concat(substring(text, 1, length), lit("..."))).otherwise(
        NOT_AVAILABLE
    )


def polarity_band(polarity: Column) -> Column:
    """Map the sign of ``polarity`` to a sentiment label. Zero, null and NaN are neutral."""
    is_positive = (polarity > 0) & ~isnan(polarity)
    return (
        when(is_positive, "positive")
        .when(polarity < 0, "negative")
        .otherwise("neutral")
    )


def polarity_text(polarity: Column) -> Column:
    """Format ``polarity`` to two decimals, rounding half away from zero. Negative values always keep their sign."""
    magnitude = F.abs(polarity)
    formatted = concat(
        when(polarity < 0, "-").otherwise(""), format_string("%.2f", magnitude)
    )
    return when(magnitude < float("inf"), formatted).otherwise(NOT_AVAILABLE)


def page_count(row_count: Column, page_size: int) -> Column:
    """Return the number of pages needed for ``row_count`` rows, which is also the last row's page number."""
    return ceil(row_count / page_size)


def page_links(page: Column, total_pages: Column) -> Column:
    """Return the valid page numbers within two of ``page``, in ascending order."""
    nearby_pages = sequence(
        page - LINKED_PAGES_EACH_SIDE, page + LINKED_PAGES_EACH_SIDE
    ).cast("array<bigint>")
    return F.filter(
        nearby_pages, lambda page_number: page_number.between(1, total_pages)
    )
