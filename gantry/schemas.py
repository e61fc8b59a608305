"""Schemas of the tables the operators read and write."""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

#: Column order of the fact table of camera passes.
PASS_COLUMNS = [
    "date",
    "monitor_id",
    "camera_id",
    "car",
    "action_time",
    "speed",
    "road_id",
    "area_id",
]

#: The stored detail layout: a pass without its area.
DETAIL_COLUMNS = [
    "date",
    "monitor_id",
    "camera_id",
    "car",
    "action_time",
    "speed",
    "road_id",
]

PASSES = StructType(
    [
        StructField("date", DateType()),
        StructField("monitor_id", StringType()),
        StructField("camera_id", StringType()),
        StructField("car", StringType()),
        StructField("action_time", TimestampNTZType()),
        StructField("speed", IntegerType()),
        StructField("road_id", StringType()),
        StructField("area_id", StringType()),
    ]
)

ROSTER = StructType(
    [StructField("monitor_id", StringType()), StructField("camera_id", StringType())]
)

AREAS = StructType(
    [StructField("area_id", StringType()), StructField("area_name", StringType())]
)

TASKS = StructType(
    [
        StructField("task_id", LongType()),
        StructField("task_name", StringType()),
        StructField("create_time", StringType()),
        StructField("start_time", StringType()),
        StructField("finish_time", StringType()),
        StructField("task_type", StringType()),
        StructField("task_status", StringType()),
        StructField("task_param", StringType()),
    ]
)

FEED = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("topic", StringType()),
        StructField("arrived", TimestampNTZType()),
        StructField("line", StringType()),
    ]
)

WATCHLIST = StructType(
    [StructField("plate", StringType()), StructField("listed_at", TimestampNTZType())]
)

SLOT_INDEX = StructType(
    [
        StructField("task_id", LongType()),
        StructField("monitor_id", StringType()),
        StructField("range_time", StringType()),
        StructField("cars", StringType()),
    ]
)

#: Element type of a slot's car list in the five-minute index.
SLOT_ENTRY = StructType(
    [StructField("car", StringType()), StructField("action_time", TimestampNTZType())]
)

SLOT_ENTRIES = ArrayType(SLOT_ENTRY)

TABLE_SCHEMAS = {
    "passes": PASSES,
    "roster": ROSTER,
    "areas": AREAS,
    "tasks": TASKS,
    "feed": FEED,
    "watchlist": WATCHLIST,
    "range_time_cars": SLOT_INDEX,
}
