"""Order-insensitive comparison of Spark rows with DuckDB rows."""

import datetime as dt
import math

import pandas as pd


def _value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    try:
        if not hasattr(v, "__len__") and pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple, dict)):
        return repr(v)
    if isinstance(v, (int, str, bool)):
        return v
    return str(v)


def rows_of_spark(df):
    return sorted((tuple(_value(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, columns):
    frame = con.execute(sql).df()
    return sorted((tuple(_value(x) for x in r) for r in frame[columns].astype(object).values.tolist()), key=repr)
