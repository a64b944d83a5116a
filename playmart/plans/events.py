"""Transformations of the raw event log shared by loads and reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import is_filled
from playmart.functions.times import from_epoch_millis
from playmart.functions.values import is_finite, parse_user_id
from playmart.operators.rows import blanks_to_null, with_columns_evaluated_once
from playmart.schemas import LINEAGE_COLUMNS

PLAY_PAGE = "NextSong"
LEVELS = ("free", "paid")


def is_play() -> Column:
    return F.col("page") == PLAY_PAGE


def filter_plays(events: DataFrame) -> DataFrame:
    return events.filter(is_play())


def with_event_keys(events: DataFrame) -> DataFrame:
    """Add ``start_time`` and the numeric ``user_id``; each is null if its source is missing or invalid."""
    start_time = from_epoch_millis(F.col("ts"))
    user_id = parse_user_id(F.col("userid"))
    return with_columns_evaluated_once(
        events, {"start_time": start_time, "user_id": user_id}
    )


def filter_keyed_events(events: DataFrame) -> DataFrame:
    """Return events that have both a timestamp and a user id, including the placeholder id 0."""
    return with_event_keys(events).filter(
        "start_time IS NOT NULL AND user_id IS NOT NULL"
    )


def filter_registered_users(events: DataFrame) -> DataFrame:
    """Return events that have a timestamp and belong to a registered user."""
    return filter_keyed_events(events).filter(F.col("user_id") > 0)


def coerce_types(events: DataFrame, strict: bool = False) -> DataFrame:
    """Parse timestamps and numeric user ids and convert blanks to null, without dropping events.

    ``user_id_state`` classifies each id as ``missing``, ``malformed``, ``zero`` or ``valid``. A
    value that cannot be converted becomes null, or fails the job if ``strict`` is set.
    """
    ts = F.col("ts")
    registration = F.col("registration")
    raw_user_id = F.col("userid")
    events = with_event_keys(events)
    event_time = F.col("start_time")
    user_id = F.col("user_id")
    registered_at = from_epoch_millis(
        F.when(is_finite(registration), F.floor(registration))
    )
    if strict:
        invalid_field = (
            F.when(ts.isNotNull() & event_time.isNull(), "ts")
            .when(is_filled(raw_user_id) & user_id.isNull(), "userid")
            .when(
                registration.isNotNull()
                & ~F.isnan(registration)
                & registered_at.isNull(),
                "registration",
            )
        )
        message = F.format_string(
            "Cannot convert %s in file %s, line %d", invalid_field, *LINEAGE_COLUMNS
        )
        events = events.filter(F.assert_true(invalid_field.isNull(), message).isNull())
    user_id_state = (
        F.when(~is_filled(raw_user_id), "missing")
        .when(user_id.isNull(), "malformed")
        .when(user_id == 0, "zero")
        .otherwise("valid")
    )
    typed_events = events.select(
        *LINEAGE_COLUMNS,
        event_time.alias("event_time"),
        registered_at.alias("registered_at"),
        user_id.alias("user_id"),
        user_id_state.alias("user_id_state"),
        F.col("sessionid").alias("session_id"),
        F.col("iteminsession").alias("item_in_session"),
        "page",
        "level",
        "song",
        "artist",
        "length",
        F.col("useragent").alias("user_agent"),
    )
    return blanks_to_null(typed_events, skip=[*LINEAGE_COLUMNS, "user_id_state"])
