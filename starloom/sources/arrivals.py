"""Track landing files so that incremental jobs read only the files they haven't processed yet."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from starloom.execution import create_local_dataframe, observe_metrics
from starloom.sources.landing import read_table, table_path
from starloom.sources.layouts import ID, STRING, Layout, columns
from starloom.sources.mart import Mart
from starloom.sources.scratch import ScratchDirectory
from starloom.sources.tables import Table

_ARRIVAL_LOG_LAYOUT = Layout(
    columns(feed=STRING, path=STRING, modified=ID, arrival_no=ID)
)
_LATEST_ARRIVAL_KEY = "latest arrival"
# Prevents loads in the same run that share a feed from racing to register the same files.
_ARRIVAL_LOG_LOCK = Lock()


class ArrivalLog:
    """The file log stored in ``ctrl_arrival``. Files discovered in the same scan share an ``arrival_no``.

    File names are never collected to the driver, regardless of backlog size.
    """

    def __init__(self, mart: Mart):
        self._mart = mart

    def look(self, feeds: Sequence[str]) -> int:
        """Register new feed files without reading them. Return the latest arrival number, or 0 if the log is empty."""
        reader = self._mart.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        metadata_exprs = (
            "_metadata.file_path AS path",
            "unix_micros(modificationTime) AS modified",
        )
        listing_dfs = (
            reader.load(table_path(self._mart.data_dir, feed))
            .selectExpr(*metadata_exprs)
            .withColumn("feed", lit(feed))
            for feed in filter(self._mart.is_whole_feed, feeds)
        )
        empty_df = create_local_dataframe(
            self._mart.spark, [], _ARRIVAL_LOG_LAYOUT.schema
        ).drop("arrival_no")
        files_df = reduce(DataFrame.unionByName, listing_dfs, empty_df)
        with _ARRIVAL_LOG_LOCK:
            log_table = self._ledger()
            arrival_no = log_table.marks.get(_LATEST_ARRIVAL_KEY, 0) + 1
            new_files_df = files_df.join(
                log_table.read(), files_df.columns, "left_anti"
            )
            if not new_files_df.isEmpty():
                log_table.append(
                    new_files_df.withColumn("arrival_no", lit(arrival_no)).hint(
                        "rebalance"
                    ),
                    {_LATEST_ARRIVAL_KEY: arrival_no},
                )
            return log_table.marks.get(_LATEST_ARRIVAL_KEY, 0)

    def rows(
        self, feed: str, after: int, through: int, scratch: ScratchDirectory
    ) -> DataFrame:
        """Read the feed's files with arrival numbers in ``(after, through]``. Valid only while ``scratch`` exists."""
        feed_df = read_table(self._mart.spark, self._mart.data_dir, feed)
        files_df = (
            self._ledger()
            .read()
            .filter(
                (col("feed") == feed) & col("arrival_no").between(after + 1, through)
            )
        )
        files_df, observation = observe_metrics(files_df, oldest=F.min("modified"))
        files_df = scratch.store(
            files_df.selectExpr("path AS _path", "modified AS _modified")
        )
        if observation.get["oldest"] is None:
            return create_local_dataframe(self._mart.spark, [], feed_df.schema)
        modified_at = col("_metadata.file_modification_time")
        # Spark pushes this filter down to the file listing, skipping files older than the oldest requested one.
        recent_df = feed_df.filter(
            modified_at >= timestamp_micros(lit(observation.get["oldest"]))
        )
        with_metadata_df = recent_df.withColumns(
            {"_path": col("_metadata.file_path"), "_modified": unix_micros(modified_at)}
        )
        return with_metadata_df.join(files_df, files_df.columns, "left_semi").drop(
            *files_df.columns
        )

    def _ledger(self) -> Table:
        return self._mart.own_table("ctrl_arrival", _ARRIVAL_LOG_LAYOUT)
