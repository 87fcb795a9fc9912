"""Column-level rules: typing, validation and ordering helpers."""

from eventmart.functions.rules import (
    LISTEN_EVENT_TYPES,
    REJECT_REASONS,
    VALID_EVENT_TYPES,
    is_listen,
    is_valid_type,
    latest_first,
    nulls_last,
    parse_date,
    parse_event_time,
    parse_int,
    ratio,
    reject_reasons,
)

__all__ = [
    "LISTEN_EVENT_TYPES",
    "REJECT_REASONS",
    "VALID_EVENT_TYPES",
    "is_listen",
    "is_valid_type",
    "latest_first",
    "nulls_last",
    "parse_date",
    "parse_event_time",
    "parse_int",
    "ratio",
    "reject_reasons",
]
