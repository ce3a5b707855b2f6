"""Streaming ingestion of job-search responses into job_offers and job_offer_skills.

Responses are read with Structured Streaming and each micro-batch is loaded
into warehouse tables with ``foreachBatch``.  Those tables are derived from the
first hit of every offer in every run, a minimum that does not depend on the
order of delivery: a response delivered twice or late, or a micro-batch
replayed after a restart, changes nothing.

The tables are kept in buckets of the offer id, so a micro-batch costs what
its own offers' buckets hold, not the whole history.  Progress (source
offsets) lives in the checkpoint folder, so a stopped stream resumes where it
left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skillscope.operators.spread import spread
from skillscope.plans.offers import OfferBuild
from skillscope.plans.warehouse import Warehouse
from skillscope.session import fresh_folder
from skillscope.sources import schemas
from skillscope.sources.raw import RawTables


class OfferStreamState:
    """The offer tables that a stream keeps current, under one shared folder."""

    def __init__(self, spark: SparkSession, root: str, departments: DataFrame, aliases: DataFrame):
        self.warehouse = Warehouse(spark, root)
        self.departments = departments
        self.aliases = aliases

    def job_offers(self) -> DataFrame:
        return self.warehouse.table("job_offers")

    def job_offer_skills(self) -> DataFrame:
        return self.warehouse.table("job_offer_skills")

    def merge_batch(self, responses: DataFrame) -> None:
        """Load one micro-batch."""
        self.warehouse.store_offers(OfferBuild(spread(responses), self.departments, self.aliases))


def start_offer_stream(spark: SparkSession, landing_folder: str, state: OfferStreamState,
                       checkpoint: str, file_pattern: str | None = None, files_per_trigger: int = 100,
                       available_now: bool = True) -> StreamingQuery:
    """Start the stream over a landing folder of Parquet responses (optionally a file-name glob)."""
    reader = spark.readStream.schema(schemas.OFFER_RESPONSE).option("maxFilesPerTrigger", files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    stream = reader.parquet(landing_folder)
    writer = (stream.writeStream.foreachBatch(lambda df, _epoch: state.merge_batch(df))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def offers_stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Stream the landed responses into fresh state; return job_offers once all are read."""
    raw = RawTables(spark, base)
    root = fresh_folder(spark, "offer-stream")
    state = OfferStreamState(spark, f"{root}/tables", raw.departments, raw.skill_aliases)
    # The table is one file or a folder of part files; a stream reads folders.
    table = f"{raw.base}/offer_responses.parquet"
    folder = state.warehouse.snap.is_folder(table)
    query = start_offer_stream(spark, table if folder else raw.base, state, f"{root}/checkpoint",
                               file_pattern=None if folder else "offer_responses.parquet")
    query.awaitTermination()
    return state.job_offers()
