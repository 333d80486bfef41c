"""Format arrays as delimited strings for published tables."""

from playframe.functions.sql import let

LIST_SEPARATOR = ";"
MISSING_ITEM = "NA"


def join_items(items: str) -> str:
    """Join an array of strings, rendering nulls as ``NA`` to keep parallel lists aligned."""
    return f"array_join({items}, '{LIST_SEPARATOR}', '{MISSING_ITEM}')"


def format_item_counts(items: str) -> str:
    """Format counts of non-null items sorted by item, as in ``1 QB, 2 WR``, or an empty string if there are none."""
    entry = "concat(string(size(items) - size(array_remove(items, kind))), ' ', kind)"
    return let(
        "items",
        items,
        f"array_join(transform(sort_array(array_distinct(items)), kind -> {entry}), ', ')",
    )
