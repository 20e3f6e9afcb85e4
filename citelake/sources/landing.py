"""The landing zone: immutable storage for raw works.

It holds raw data in three formats:

* `files/`: loose files written by fetch clients, each containing one JSON array of works.
* `packs/`: the same kind of files packed into Parquet, one row per file. File listing doesn't scale beyond a
  few million files, so long histories are stored in this format.
* `batches/`: batches written by the library itself, each in a folder named after the batch. They are JSON
  Lines, one work per line, so that a batch of any size can be written and read in parallel.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, floor, lit, struct, to_json
from pyspark.sql.types import StructType

from citelake.functions.batch_names import folder_name
from citelake.functions.strict_json import UNLIMITED_JSON_OPTIONS
from citelake.schemas import (
    INT,
    LANDING_FILES_SCHEMA,
    LONG,
    TEXT,
    TIMESTAMP,
    WORK_SCHEMA,
    concat_schemas,
    struct_schema,
)
from citelake.session import get_fixed_partition_count
from citelake.sources import folders
from citelake.sources.commits import CommitLog, DataFolder
from citelake.sources.inputs import (
    UNLIMITED_FILE_AGE,
    create_empty_df,
    ensure_min_parallelism,
)
from citelake.sources.loose_files import (
    FileScan,
    is_writable_file,
    limit_listing_parallelism,
    read_hidden_files,
    stream_new_file_names,
    write_files,
)
from citelake.sources.scratch import stage
from citelake.sources.tables import AppendTable

# Provenance of a landed work. Harvests set the request and concept fields; paged fetches set the fetch and page fields.
ORIGIN_SCHEMA = struct_schema(
    batch_name=TEXT,
    work_pos=INT,
    concept_name=TEXT,
    harvested_at=TIMESTAMP,
    request_id=LONG,
    concept_id=TEXT,
    fetch_id=LONG,
    page_no=INT,
)

# Per-source limit on loose files, packs and deliveries in a micro-batch. The rest are deferred to later triggers.
ARRIVAL_BATCH_SIZE = 10_000

_LOOSE_FILES_FOLDER = "files"
_WORKS_PER_FILE = 50_000


@dataclass(frozen=True)
class Arrivals:
    """A set of landed data: JSON array `files`, including the `loose` ones, and batch `deliveries`."""

    files: DataFrame
    loose: FileScan
    deliveries: Sequence[DataFolder]


@dataclass(frozen=True)
class LandingZone:
    """The landing zone at `path`."""

    spark: SparkSession
    path: str

    @property
    def loose_folder(self) -> str:
        return posixpath.join(self.path, _LOOSE_FILES_FOLDER)

    @property
    def packs(self) -> AppendTable:
        return AppendTable(
            self.spark, posixpath.join(self.path, "packs"), LANDING_FILES_SCHEMA
        )

    @property
    def deliveries(self) -> CommitLog:
        return CommitLog(self.spark, posixpath.join(self.path, "batches"))

    def everything(self) -> Arrivals:
        """Return all data landed so far."""
        loose_scan = FileScan(self.spark, self.loose_folder)
        hidden_df = read_hidden_files(self.spark, self.loose_folder)
        file_dfs = (
            ensure_min_parallelism(self.packs.read()),
            loose_scan.files(),
            loose_scan.empty(),
            hidden_df,
        )
        return Arrivals(
            reduce(DataFrame.unionByName, file_dfs),
            loose_scan,
            self.deliveries.drafts(),
        )

    def watch(self) -> DataFrame:
        """Stream one event per new loose file, pack or delivery: its payload (`notice`) and source (`form`). See `announced`."""
        streams = {
            _LOOSE_FILES_FOLDER: stream_new_file_names(
                self.spark, self.loose_folder, ARRIVAL_BATCH_SIZE
            )
        }
        for table in (self.packs, self.deliveries):
            folders.make_folder(self.spark, table.notes_folder)
            reader = self.spark.readStream.options(
                maxFileAge=UNLIMITED_FILE_AGE, maxFilesPerTrigger=ARRIVAL_BATCH_SIZE
            )
            streams[table.name] = reader.text(table.notes_folder)
        tagged_streams = (
            stream.toDF("notice").withColumn("form", lit(source))
            for source, stream in streams.items()
        )
        return reduce(DataFrame.union, tagged_streams)

    def announced(self, events_df: DataFrame) -> Arrivals:
        """Return the landed data referenced by a micro-batch of `watch` events."""
        coalesced_df = events_df.coalesce(self.spark.sparkContext.defaultParallelism)
        # Deduplicate, because a file stream repeats its other files for each file whose name looks like a glob.
        events = sorted(set(coalesced_df.collect()))

        def get_data_folders(table: CommitLog) -> list[DataFolder]:
            return [
                data_folder
                for event in events
                if event.form == table.name
                for data_folder in table.parse(event.notice).drafts
            ]

        loose_scan = FileScan(
            self.spark,
            self.loose_folder,
            [event.notice for event in events if event.form == _LOOSE_FILES_FOLDER],
        )
        files_df = ensure_min_parallelism(
            self.packs.scan(get_data_folders(self.packs))
        ).unionByName(loose_scan.files())
        return Arrivals(files_df, loose_scan, get_data_folders(self.deliveries))

    def unannounced(self) -> DataFrame | None:
        """Return the empty and hidden loose files, which `watch` skips, or None if there are none."""
        empty_files_df = FileScan(self.spark, self.loose_folder).empty()
        staged_files = stage(
            empty_files_df.unionByName(read_hidden_files(self.spark, self.loose_folder))
        )
        return staged_files.rows if staged_files.count else None

    def unpack(self, files_df: DataFrame, label: str) -> None:
        """Write each row as a loose file. Rows with null content or an invalid file name go into a pack instead."""
        write_files(files_df.filter(is_writable_file()), self.loose_folder)
        self.packs.append(files_df.filter(~is_writable_file()), label)

    def land(self, works_df: DataFrame, label: str) -> None:
        """Write a set of batches and commit them atomically as one delivery.

        `works_df` has each work's JSON in `document`, plus the applicable `ORIGIN_SCHEMA` columns. A row
        with a null `work_pos` is a placeholder for an empty batch.
        """
        origin_json = to_json(
            struct(*(name for name in ORIGIN_SCHEMA.names if name in works_df.columns))
        )
        work_json = coalesce("document", lit("null"))
        line = concat(
            lit('{"origin":'), origin_json, lit(',"work":'), work_json, lit("}")
        ).alias("line")
        folder = self.deliveries.new_folder()
        # Use a fixed partition count, because data size doesn't reflect the overhead of creating many small files.
        chunk_id = floor(col("work_pos") / _WORKS_PER_FILE)
        repartitioned_df = works_df.repartition(
            get_fixed_partition_count(self.spark), "batch_name", chunk_id
        )
        repartitioned_df.select(
            line, folder_name(col("batch_name")).alias("batch")
        ).write.partitionBy("batch").text(folder)
        self.deliveries.commit([DataFolder(folder)], label)

    def lines(
        self, deliveries: Sequence[DataFolder], work: StructType = WORK_SCHEMA
    ) -> DataFrame:
        """Read the origin and work fields from `deliveries`, including a placeholder row for each empty batch."""
        if not deliveries:
            return create_empty_df(self.spark, concat_schemas(ORIGIN_SCHEMA, work))
        reader = self.spark.read.schema(
            struct_schema(origin=ORIGIN_SCHEMA, work=work)
        ).options(**UNLIMITED_JSON_OPTIONS)
        paths = [delivery.folder for delivery in deliveries]
        with limit_listing_parallelism(self.spark):
            return reader.json(paths, recursiveFileLookup=True, lineSep="\n").select(
                "origin.*", "work.*"
            )

    def batches(self, *labels: str, work: StructType = WORK_SCHEMA) -> DataFrame:
        """Read one row per work, with its origin, from the landed batches, optionally filtered by commit label."""
        return self.lines(self.deliveries.drafts(*labels), work).filter(
            col("work_pos").isNotNull()
        )

    def batch(self, name: str, *labels: str) -> DataFrame:
        """Read the works of one batch, scanning only its partition. Raise `FileNotFoundError` if it doesn't exist."""
        (safe_name,) = self.spark.range(1).select(folder_name(lit(name))).first()
        candidate_paths = (
            posixpath.join(delivery.folder, f"batch={safe_name}")
            for delivery in self.deliveries.drafts(*labels)
        )
        batch_folders = [
            DataFolder(path)
            for path in candidate_paths
            if folders.exists(self.spark, path)
        ]
        if not batch_folders:
            raise FileNotFoundError(f"no batch is named {name}")
        return self.lines(batch_folders).filter(
            (col("batch_name") == name) & col("work_pos").isNotNull()
        )
