"""Stream monthly CSV files into the bronze table as they arrive."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytally.bronze.loader import BronzeLoader, is_from_files
from skytally.bronze.table import get_bronze_table
from skytally.config import DEFAULT, Config
from skytally.schema import BRONZE_COLUMNS
from skytally.sources.archive import HISTORY, NEW_MONTHS, Archive
from skytally.sources.drop import LandingZone, read_records
from skytally.sources.month_table import MonthTable
from skytally.sources.storage import Storage, literal_path
from skytally.sources.workspace import ScratchFolder, new_work_path
from skytally.streaming.runner import REPLAY_ROUNDS, start

log = logging.getLogger(__name__)

# A renamed file keeps its modification time, and by default Spark skips files a week older than the newest one.
MAX_FILE_AGE = "36500d"

# The stream is only used for file discovery: no file is opened unless the content column is selected.
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def start_file_ingest(
    landing_dirs: Sequence[str],
    table: MonthTable,
    checkpoint_dir: str,
    config: Config = DEFAULT,
    every: str | None = None,
) -> StreamingQuery:
    """Watch ``landing_dirs`` and append each historical or new monthly file to ``table`` exactly once.

    Files must arrive atomically, via a rename. A path that any job has already loaded is skipped, even if the file has
    since changed; use ``BronzeLoader.reload`` to replace its rows. ``processing_timestamp`` is set to the batch
    timestamp. Spark reuses that timestamp when it retries a batch, so rows written by a failed attempt can be
    identified and replaced.
    """
    landing_zones = [
        LandingZone(table.spark, landing_dir, config) for landing_dir in landing_dirs
    ]
    months = config.all_months

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_millis_by_uri = dict(
            batch_df.select("uri", F.unix_millis("batch_time")).distinct().collect()
        )
        if not batch_millis_by_uri:
            return
        batch_time = datetime.fromtimestamp(
            min(batch_millis_by_uri.values()) / 1000, UTC
        )
        loader = BronzeLoader(table, config, batch_time)
        batch_files = [
            file
            for zone in landing_zones
            for file in zone.files_of(months)
            if file.uri in batch_millis_by_uri
        ]
        new_files = loader.ledger.unknown_paths(batch_files)
        for changed_file in loader.ledger.unknown_issues(
            file for file in batch_files if file not in new_files
        ):
            log.warning(
                "%s has changed since it was loaded; reload it to replace its rows",
                changed_file.path,
            )
        if new_files:
            replace_condition = (
                F.col("processing_timestamp") == batch_time
            ) | is_from_files(loader.ledger.unknown_names(new_files))
            records, _ = read_records(
                table.spark, [file.path for file in new_files], config
            )
            loader.write(records, new_files, replace_condition)
            loader.ledger.record(new_files)

    def read_listing_stream(zone: LandingZone) -> DataFrame:
        reader = (
            table.spark.readStream.format("binaryFile")
            .schema(_LISTING_SCHEMA)
            .option("maxFileAge", MAX_FILE_AGE)
        )
        listing_df = reader.load(literal_path(zone.folder), recursiveFileLookup=True)
        files_df = listing_df.select(
            zone.delivery_uri(), F.current_timestamp().alias("batch_time")
        )
        return files_df.where(
            F.substring_index("uri", "/", -1).isin(
                *[month.file_name for month in months]
            )
        )

    return start(
        reduce(DataFrame.union, map(read_listing_stream, landing_zones)),
        load_batch,
        checkpoint_dir,
        every,
    )


def stream_drop_ingest(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT
) -> DataFrame:
    """Replay the archived files in arrival order, stream them into the bronze table, and return its rows."""
    table = get_bronze_table(spark, new_work_path(spark, "bronze"))
    with ScratchFolder(spark, "landing") as scratch_dir:
        storage = Storage(spark, scratch_dir)
        landing_dirs = [
            f"{scratch_dir}/landing/{folder}" for folder in (HISTORY, NEW_MONTHS)
        ]
        for landing_dir in landing_dirs:
            storage.make_folder(landing_dir)
        files = (
            Archive.open(spark, data_dir)
            .in_folders(HISTORY, NEW_MONTHS)
            .restore(f"{scratch_dir}/waiting")
        )
        for round_index in range(REPLAY_ROUNDS):
            for file in files[
                round_index
                * len(files)
                // REPLAY_ROUNDS : (round_index + 1)
                * len(files)
                // REPLAY_ROUNDS
            ]:
                relative_path = f"{file.folder}/{file.file_name}"
                storage.rename(
                    f"{scratch_dir}/waiting/{relative_path}",
                    f"{scratch_dir}/landing/{relative_path}",
                )
            start_file_ingest(
                landing_dirs, table, f"{scratch_dir}/progress", config
            ).awaitTermination()
    BronzeLoader(table, config).create_table()
    return table.read().select(*BRONZE_COLUMNS)
