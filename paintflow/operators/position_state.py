"""The latest applied message per position, as an aggregate that any order of rows leads to.

A position's state is two maxima: of its body telegrams and of its carrier numbers. Both are
structs of (seq, update_time, text). By arrival, seq decides. By event time seq is left NULL, so the
time decides and, at equal times, the greater text. Maxima can be computed in one run, run by
run, or kept in the state store of a streaming query, with the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paintflow.operators import tracking as trk

CODE_KINDS = tuple(trk.UNDEFINED_CODE_PREFIX)
#: Times that a table tracked by event time carries along from run to run.
TIME_COLUMNS = ["body_time", "carrier_time"]


def _state(seq: Column | str, time: Column | str, text: Column | str) -> Column:
    seq, time, text = (F.col(c) if isinstance(c, str) else c for c in (seq, time, text))
    return F.struct(seq.cast("bigint").alias("seq"), time.alias("update_time"), text.alias("text"))


def _fields(telegram: Column) -> dict[str, Column]:
    return {name: F.substr(telegram, F.lit(start), F.lit(size)) for name, start, size in trk.TELEGRAM_FIELDS}


def applied_facts(routed: DataFrame, positions: DataFrame, by_event_time: bool = False) -> DataFrame:
    """What each applied message tells: (kind, key, body, carrier, received_at).

    Kind 'position' has a position's tag as its key, and the message as its body or carrier state. The other kinds are
    those of vehicle codes, one row for each code of a telegram. Messages that change no position tell nothing.
    """
    r = trk.with_update_time(routed, "event_time" if by_event_time else "current")
    known = positions.select(F.col("tag").alias("_pt")).distinct()
    r = r.where(trk.is_valid_telegram() | trk.is_applied_carrier()).join(known, F.col("body_tag") == F.col("_pt"), "left_semi")
    is_body = F.col("kind") == "body"
    state = _state(F.lit(None) if by_event_time else "seq", "update_time", "value")
    fields = _fields(F.col("value"))
    codes = [F.struct(F.lit(kind).alias("kind"), fields[kind].alias("key")) for kind in CODE_KINDS]
    place = F.struct(F.lit("position").alias("kind"), F.col("body_tag").alias("key"))
    told = r.select(
        "received_at",
        F.when(is_body, state).alias("body"),
        F.when(~is_body, state).alias("carrier"),
        F.explode(F.when(is_body, F.array(place, *codes)).otherwise(F.array(place))).alias("told"),
    )
    here = F.col("told.kind") == "position"
    return told.select("told.kind", "told.key", F.when(here, F.col("body")).alias("body"), F.when(here, F.col("carrier")).alias("carrier"), "received_at")


def latest_facts(facts: DataFrame) -> DataFrame:
    """(kind, key, body, carrier, first_seen, last_seen): the maxima of all that `applied_facts` told."""
    return facts.groupBy("kind", "key").agg(
        F.max("body").alias("body"), F.max("carrier").alias("carrier"), F.min("received_at").alias("first_seen"), F.max("received_at").alias("last_seen")
    )


def apply_latest(positions: DataFrame, latest: DataFrame, by_event_time: bool = False, only_told: bool = False) -> DataFrame:
    """`positions` after the messages in `latest`; with `only_told`, just those that some message told of.

    By event time, body_time and carrier_time say how new the vehicle fields and the carrier are. They start as
    vehicle_updated_at where `positions` lacks them, and older messages change nothing.
    """
    told = latest.where("kind = 'position'").select(F.col("key").alias("_key"), F.col("body").alias("_body"), F.col("carrier").alias("_carrier"))
    j = positions.join(told, F.col("tag") == F.col("_key"), "inner" if only_told else "left")
    body_time, carrier_time = (F.col(c if c in positions.columns else "vehicle_updated_at") for c in TIME_COLUMNS)
    never = F.lit(None).cast("bigint")
    old_body, old_carrier = _state(never, body_time, "raw_data"), _state(never, carrier_time, "carrier_id")
    new_body, new_carrier = (F.coalesce(F.col(new) > old, F.lit(False)) for new, old in (("_body", old_body), ("_carrier", old_carrier)))
    fields = _fields(F.col("_body.text")) | {"raw_data": F.col("_body.text")}
    changed = {name: F.when(new_body, text).otherwise(F.col(name)) for name, text in fields.items()}
    changed["carrier_id"] = F.when(new_carrier, F.col("_carrier.text")).otherwise(F.col("carrier_id"))
    if by_event_time:
        changed["body_time"] = F.when(new_body, F.col("_body.update_time")).otherwise(body_time)
        changed["carrier_time"] = F.when(new_carrier, F.col("_carrier.update_time")).otherwise(carrier_time)
        changed["vehicle_updated_at"] = F.greatest(changed["body_time"], changed["carrier_time"])
    else:
        changed["vehicle_updated_at"] = F.coalesce(F.greatest("_body", "_carrier")["update_time"], F.col("vehicle_updated_at"))
    columns = trk.POSITION_COLUMNS + (TIME_COLUMNS if by_event_time else [])
    return j.select(*(changed.get(c, F.col(c)).alias(c) for c in columns))


def track_by_event_time(positions: DataFrame, routed: DataFrame) -> DataFrame:
    """All routed messages applied in the order of their event times, however they arrived."""
    facts = applied_facts(routed, positions, by_event_time=True).where("kind = 'position'")
    return apply_latest(positions, latest_facts(facts), by_event_time=True)
