"""Build small DataFrames with the declared source schemas from a few dicts."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import types as T

from paintflow.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def make(spark, name: str, rows: list[dict]):
    schema = T._parse_datatype_string(SCHEMAS[name])
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def ts(s: str) -> dt.datetime:
    """An instant given as 'YYYY-mm-dd HH:MM:SS' UTC."""
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def ntz(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def message(tag=None, value=None, ts_text=None, type_="dataChange", omit=()) -> str:
    body = {"type": type_, "id": "", "tag": tag, "ts": ts_text, "value": value, "quality": 192}
    for k in omit:
        body.pop(k, None)
    return json.dumps(body)


def position(id_, tag, **kw) -> dict:
    base = {"id": id_, "plc": "P1", "tag": tag, "rb_index": f"RB{id_}", "remark": "", "process_area": "A"}
    base.update(kw)
    return base
