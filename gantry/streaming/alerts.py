"""Watch-list alerts: accepted passes whose plate was listed before the message arrived."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gantry.operators.feed import accepted_messages
from gantry.schemas import PASS_COLUMNS, WATCHLIST
from gantry.session import broadcast_if_small

ALERT_COLUMNS = ["msg_id", "arrived", *PASS_COLUMNS]


def watchlist_alerts(messages: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Accepted messages whose plate equals a listed plate exactly, listed at or before arrival.

    A plate listed several times still alerts once per message.
    """
    accepted = accepted_messages(messages)
    listed = broadcast_if_small(watchlist.select("plate", "listed_at"))
    hit = (F.col("car") == F.col("plate")) & (F.col("listed_at") <= F.col("arrived"))
    return accepted.join(listed, hit, "left_semi").select(*ALERT_COLUMNS)


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    """The current watch list at ``path`` (Parquet); a missing list is an empty one."""
    try:
        return spark.read.schema(WATCHLIST).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], WATCHLIST)
