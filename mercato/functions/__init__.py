"""Column expressions: captions, sizes, UTC text, window keys and slots."""

from mercato.functions.columns import (
    JSON_WITH_NULLS,
    action_key,
    floor_div,
    node_caption,
    node_size,
    slot_start,
    sorted_count_map,
    time_slot,
    utc_date,
    utc_text,
    window_key,
)

__all__ = [
    "JSON_WITH_NULLS",
    "action_key",
    "floor_div",
    "node_caption",
    "node_size",
    "slot_start",
    "sorted_count_map",
    "time_slot",
    "utc_date",
    "utc_text",
    "window_key",
]
