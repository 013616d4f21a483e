"""The live recorder: stores and names each recording's clip once, while packets keep arriving.

The register of names is the record of what is stored. It is written before the
clips, so a batch that is repeated after a failure finds the names it gave and
gives them again, and a recording that another batch registered is left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vesta.operators import packets as pk
from vesta.streaming.clips import PACKET_SCHEMA, closed_packets, open_packets
from vesta.streaming.sinks import run_available, write_batch

NAMES_SCHEMA = "recording_id long, file_name string, batch_id long"


class Recorder:
    """Clips under ``out``: ``clips`` with names and audio format, ``progress`` and ``warnings``.

    ``files`` lists the names already taken in the clip folder (``file_name``).
    """

    def __init__(self, spark: SparkSession, files: DataFrame, out: str):
        self.spark, self.files, self.out = spark, files, out
        spark.createDataFrame([], NAMES_SCHEMA.rsplit(",", 1)[0]).write.mode("append").parquet(f"{out}/names/batch_id=-1")

    def names(self) -> DataFrame:
        """recording_id, file_name and the batch that gave the name."""
        return self.spark.read.schema(NAMES_SCHEMA).parquet(f"{self.out}/names")

    def register(self, recordings: DataFrame, batch_id: int) -> DataFrame:
        """Names of the batch's recordings that no other batch has stored: the lowest free ones, or those given before."""
        new = recordings.select("recording_id").distinct().join(self.names(), "recording_id", "left_anti")
        taken = self.files.select("file_name").unionByName(self.names().select("file_name"))
        given = pk.clip_names(new, taken).select("recording_id", "file_name")
        given.write.mode("append").parquet(f"{self.out}/names/batch_id={batch_id}")
        return self.names().where(F.col("batch_id") == batch_id).drop("batch_id")

    def store(self, packets: DataFrame, batch_id: int) -> None:
        """Write the clips, progress and size warnings of whole recordings."""
        # Written first, since every further use of a stateful batch would run its state functions again.
        write_batch(packets, f"{self.out}/packets", batch_id)
        packets = self.spark.read.schema(PACKET_SCHEMA).parquet(f"{self.out}/packets/batch_id={batch_id}")
        names = self.register(packets, batch_id)
        offsets = pk.with_offsets(pk.distinct_packets(packets.join(names, "recording_id", "left_semi")))
        clips = pk.clips(offsets).join(names, "recording_id").withColumns({
            "sample_rate": F.lit(pk.SAMPLE_RATE), "channels": F.lit(pk.CHANNELS), "sample_width": F.lit(pk.SAMPLE_WIDTH)})
        for name, rows in (("clips", clips), ("progress", pk.progress(offsets)), ("warnings", pk.size_warnings(offsets))):
            write_batch(rows, f"{self.out}/{name}", batch_id)

    def start(self, packets: DataFrame, checkpoint: str):
        """A writer that stores clips of the packet stream as they fill; give it a trigger and start it."""
        return closed_packets(packets).writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.store)

    def finish(self, checkpoint: str) -> None:
        """Store the recordings that never filled a clip, once the stream has stopped and its input has ended."""
        last = self.spark.read.format("state-metadata").load(checkpoint).agg(F.max("maxBatchId")).first()[0]
        self.store(open_packets(self.spark, checkpoint), -2 - last)  # its own number for each end of input

    def read(self, name: str) -> DataFrame:
        """All stored rows of ``clips``, ``progress`` or ``warnings``."""
        return self.spark.read.parquet(f"{self.out}/{name}").drop("batch_id")


def record_all(recorder: Recorder, packets: DataFrame, checkpoint: str, runs: int) -> None:
    """Record everything available, stopping and resuming ``runs`` - 1 times, then end the input."""
    for _ in range(runs):
        run_available(recorder.start(packets, checkpoint))
    recorder.finish(checkpoint)
