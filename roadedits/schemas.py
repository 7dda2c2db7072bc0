"""Spark schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
POINTS = T.ArrayType(POINT)
# polygons -> rings (first outer, later holes) -> closed point lists
MULTIPOLYGON = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))
LONLAT = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])

MEMBER = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("ref", T.LongType()),
    T.StructField("role", T.StringType()),
])

# One row per element version as landed from a diff file.
HISTORY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("n_name", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("uid", T.LongType()),
    T.StructField("osm_user", T.StringType()),
    T.StructField("changeset", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
    T.StructField("nodes", T.ArrayType(T.LongType())),
    T.StructField("members", T.ArrayType(MEMBER)),
    T.StructField("file_seq", T.LongType()),
])
HISTORY_COLUMNS = [f.name for f in HISTORY.fields]
HISTORY_KEY = ["n_name", "id", "version"]

LEDGER = T.StructType([
    T.StructField("n1", T.ShortType()),
    T.StructField("n2", T.ShortType()),
    T.StructField("state", T.BooleanType()),
    T.StructField("t", T.TimestampNTZType()),
    T.StructField("work", T.DoubleType()),
])

OSC_FILES = T.StructType([
    T.StructField("file_seq", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType()),
])
