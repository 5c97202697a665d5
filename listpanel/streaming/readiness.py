"""Track completeness and late-arriving rows for each run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from listpanel.operators.feeds import Feeds
from listpanel.schemas import FILES, Feed
from listpanel.session import settings
from listpanel.sources.store import Draft, Store
from listpanel.streaming.runtime import start_release_stream

RUN_STATUS = "run_status"


def start_readiness(
    feeds: Feeds, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``run_status``. A file is marked closed once its placeholder row arrives.

    The streaming state is one row per file (eight per run), so it needs no watermark and only a few
    state store partitions regardless of cluster size.
    """
    file_stats = (
        feeds.map(_select_arrivals)
        .stacked()
        .groupBy("run_date", "feed", "program_cat")
        .agg(
            bool_or("is_placeholder").alias("closed"),
            count("*").alias("row_count"),
            count_if(col("delay_days") > 0).alias("late_rows"),
            F.max("delay_days").alias("max_delay_days"),
        )
    )
    with settings(store.spark, {"spark.sql.shuffle.partitions": str(len(FILES))}):
        return start_release_stream(
            file_stats, store, _update_run_status, interval, output_mode="complete"
        )


def _select_arrivals(rows: DataFrame, feed: Feed) -> DataFrame:
    return rows.selectExpr(
        "run_date",
        "program_cat",
        f"{' AND '.join(f'{name} IS NULL' for name in feed.columns)} AS is_placeholder",
        "datediff(CAST(landed_at AS DATE), run_date) AS delay_days",
    )


def _update_run_status(files: DataFrame, draft: Draft) -> None:
    status = files.groupBy("run_date").agg(
        count("*").cast("int").alias("files_seen"),
        count_if("closed").cast("int").alias("files_closed"),
        (count_if("closed") == len(FILES)).alias("complete"),
        F.sum("row_count").alias("row_count"),
        F.sum("late_rows").alias("late_rows"),
        F.max("max_delay_days").alias("max_delay_days"),
    )
    draft.write(RUN_STATUS, status)
