"""Column expressions for typing untrusted text and validating events.

Each function takes and returns a ``Column`` built only from Spark's built-in
functions, so they stay inside whole-stage code generation and can be reused in
batch, streaming and SQL-backed jobs alike. Bad values become NULL; nothing here
raises on malformed input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four event types a clean player event may carry; matched exactly (case and
# surrounding spaces count).
VALID_EVENT_TYPES = ("play", "pause", "seek", "complete")

# Listen events: the types that mean the user actually listened.
LISTEN_EVENT_TYPES = ("play", "complete")

# Event times are UTC wall-clock text in exactly this shape.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Calendar dates (signup, release) are text in exactly this shape.
DATE_FORMAT = "yyyy-MM-dd"
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# A whole number: optional sign and digits, surrounded by optional white space.
_WS = r"[ \t\n\r\f\x0B]*"
INT_SHAPE = rf"^{_WS}([+-]?[0-9]+){_WS}$"

# Reject reasons, in the order they are listed on a quarantined row.
REASON_USER_NULL = "user_id_null"
REASON_EPISODE_NULL = "episode_id_null"
REASON_TYPE_INVALID = "event_type_invalid"
REASON_TIME_INVALID = "timestamp_invalid"
REJECT_REASONS = (REASON_USER_NULL, REASON_EPISODE_NULL, REASON_TYPE_INVALID, REASON_TIME_INVALID)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """Event time text to TIMESTAMP, or NULL unless it names a real instant.

    Only ``yyyy-MM-ddTHH:mm:ss`` is accepted: a zone suffix, a fraction, a space
    for ``T``, epoch numbers or an impossible date such as 30 February give NULL.
    The session time zone must be UTC (see ``eventmart.session.use_utc``).
    """
    t = _col(text).cast("string")
    return F.when(t.rlike(EVENT_TIME_SHAPE), F.try_to_timestamp(t, F.lit(EVENT_TIME_FORMAT)))


def parse_date(text: Column | str) -> Column:
    """Date text to DATE when it is exactly ``yyyy-MM-dd`` naming a real day, else NULL."""
    t = _col(text).cast("string")
    return F.when(t.rlike(DATE_SHAPE), F.try_to_date(t, DATE_FORMAT))


def parse_int(text: Column | str) -> Column:
    """Text to INT when it is a signed whole number that fits, else NULL.

    Surrounding white space is ignored; ``12.5``, ``1234.0``, ``abc``, ``1:02:03``
    and out-of-range values give NULL. Numeric input is accepted as its text.
    """
    t = _col(text).cast("string")
    return F.regexp_extract(t, INT_SHAPE, 1).try_cast("int")


def is_valid_type(event_type: Column | str) -> Column:
    """True only for one of the four exact event types; never NULL."""
    return F.coalesce(_col(event_type).isin(*VALID_EVENT_TYPES), F.lit(False))


def is_listen(event_type: Column | str) -> Column:
    """True for play and complete events; never NULL."""
    return F.coalesce(_col(event_type).isin(*LISTEN_EVENT_TYPES), F.lit(False))


def reject_reasons(
    user_id: Column | str = "user_id",
    episode_id: Column | str = "episode_id",
    event_type: Column | str = "event_type",
    event_ts: Column | str = "event_ts",
) -> Column:
    """Every validity rule the event breaks, in a fixed order; empty when valid.

    A NULL or empty type is invalid, as is a timestamp that does not parse, so a
    row can never be neither valid nor rejected.
    """
    return F.array_compact(
        F.array(
            F.when(_col(user_id).isNull(), F.lit(REASON_USER_NULL)),
            F.when(_col(episode_id).isNull(), F.lit(REASON_EPISODE_NULL)),
            F.when(~is_valid_type(event_type), F.lit(REASON_TYPE_INVALID)),
            F.when(_col(event_ts).isNull(), F.lit(REASON_TIME_INVALID)),
        )
    )


def nulls_last(c: Column | str) -> list[Column]:
    """Sort terms putting NULL after every value, for use in the order of ``keep_survivors``."""
    c = _col(c)
    return [c.isNull(), c]


def latest_first(ts: Column | str) -> list[Column]:
    """Sort terms putting the latest timestamp first and NULL last."""
    ts = _col(ts)
    return [ts.isNull(), -F.unix_micros(ts)]


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Floating-point ratio; NULL instead of an error when the divisor is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
