"""A live board: one current row per aircraft, kept by a stream and readable while it runs.

The stream's state is one row per aircraft with the latest value of each field. Every value is kept with its
time and queue id, and the greatest wins, so neither the order of arrival nor a redelivery matters. Each
micro-batch writes the whole board to the next of a few places and then points the board's view there in
one step. Earlier boards stay for a few batches, for readers that still use them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrail.operators import messages
from skytrail.runtime import fresh_dir, use_utc
from skytrail.sources.feed import stream_feed

#: A message dated further after its publish time than this comes from a wrong clock.
CLOCK_SECONDS = 60
PLACES = 4
FIELDS = ["CS", "Alt", "GS", "Trk", "Sq"]
BOARD_SCHEMA = (
    "Hex string, last_seen timestamp, CS string, Alt long, GS long, Trk long, Sq long, position_time timestamp, Lat double, Lng double"
)


def current_aircraft(feed: DataFrame, clock_seconds: float = CLOCK_SECONDS) -> DataFrame:
    """The latest known values of every aircraft in raw feed rows, batch or stream."""
    accepted = messages.accepted(messages.classify(feed))
    ahead = F.unix_micros("MG") - F.unix_micros("publish_time")
    order = [F.col("MG"), F.col("msg_id")]

    def latest(known: Column, *values: str) -> Column:
        return F.max(F.when(known, F.struct(*order, *(F.col(v) for v in values))))

    position = latest(F.col("Lat").isNotNull() & F.col("Lng").isNotNull(), "Lat", "Lng").alias("position")
    return (
        accepted.where(ahead <= int(round(clock_seconds * 1_000_000)))
        .groupBy("Hex")
        .agg(F.max("MG").alias("last_seen"), position, *(latest(F.col(f).isNotNull(), f).alias(f) for f in FIELDS))
        .select(
            "Hex", "last_seen", *(F.col(f"{f}.{f}").alias(f) for f in FIELDS), F.col("position.MG").alias("position_time"), "position.Lat", "position.Lng"
        )
    )


class LiveBoard:
    """A board named ``table`` in the catalog, kept at ``path``, which also holds the stream's checkpoint."""

    def __init__(self, spark: SparkSession, table: str, path: str) -> None:
        self.spark = spark
        self.table = table
        self.path = path
        self.stored = f"{table}_places"
        use_utc(spark)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.stored} ({BOARD_SCHEMA}, place int) USING parquet PARTITIONED BY (place) LOCATION '{path}/places'")
        spark.sql(f"CREATE VIEW IF NOT EXISTS {table} AS {self._at(0)}")

    def _at(self, place: int) -> str:
        columns = ", ".join(part.split()[0] for part in BOARD_SCHEMA.split(", "))
        return f"SELECT {columns} FROM {self.stored} WHERE place = {place}"

    def show(self, board: DataFrame, batch_id: int) -> None:
        """Write a whole board beside the one that readers see, then let them see it."""
        spark = board.sparkSession
        text = spark.sql(f"DESCRIBE TABLE EXTENDED {self.table}").where("col_name = 'View Text'").first().data_type
        place = (int(re.search(r"place = (\d+)", text)[1]) + 1) % PLACES
        spark.sql(f"INSERT OVERWRITE TABLE {self.stored} PARTITION (place = {place}) SELECT * FROM {{board}}", board=board)
        spark.sql(f"ALTER VIEW {self.table} AS {self._at(place)}")

    def start(self, feed: DataFrame, trigger: dict, clock_seconds: float = CLOCK_SECONDS):
        """Start keeping the board from a streaming feed."""
        rows = current_aircraft(feed, clock_seconds)
        return (
            rows.writeStream.outputMode("complete")
            .foreachBatch(self.show)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def read(self) -> DataFrame:
        """The board as it is now."""
        self.spark.catalog.refreshTable(self.stored)
        return self.spark.table(self.table)


def live_aircraft_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The board after streaming the whole feed of the input folder."""
    path = fresh_dir(spark, "board")
    board = LiveBoard(spark, f"board_{path.rsplit('-', 1)[-1]}", path)
    feed = stream_feed(spark, f"{data_dir}/sbs_feed.parquet*")  # one file or a folder of part files
    board.start(feed, {"availableNow": True}).awaitTermination()
    return board.read()
