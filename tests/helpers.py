"""Small helpers shared by the tests."""

import math

from pyspark.sql import types as T

from roadedits.schemas import HISTORY


def norm(v, digits=4):
    """Order-free, float-tolerant form of a collected value."""
    if isinstance(v, float):
        return round(v, digits) if math.isfinite(v) else v
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=False), digits)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), digits)
    return v


def rows_of(df):
    return sorted((norm(tuple(r)) for r in df.collect()), key=repr)


def history_df(spark, rows):
    """History rows from dicts; missing columns are NULL, tags default to an empty map."""
    full = []
    for r in rows:
        d = {f.name: None for f in HISTORY.fields}
        d["tags"] = {}
        d["file_seq"] = 1
        d["mode"] = "modify"
        d["changeset"] = 1
        d.update(r)
        full.append(tuple(d[f.name] for f in HISTORY.fields))
    return spark.createDataFrame(full, HISTORY)


POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
