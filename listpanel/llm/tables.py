"""Reading the corpus tables, and saving the results of steps that take several Spark jobs."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from listpanel.session import settings
from listpanel.sources.scratch import new_scratch_path, scratch_scope

# Every job inside a step ends in a written table, so its shuffle files are not needed again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table of that name in a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a step run at once and leave only its result in the shared checkpoint folder."""

    @wraps(step)
    def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        path = new_scratch_path(spark, step.__name__.strip("_"))
        with scratch_scope(spark), settings(spark, _SHUFFLE_CLEANUP_CONF):
            result = step(rows, *args, **kwargs)
            result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return run
