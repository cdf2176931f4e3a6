"""Input datasets for the built-in jobs: a warehouse or a directory of plain Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart import schemas
from playmart.operators.sizes import repartition_small_input
from playmart.plans.star import StagingData
from playmart.schemas import TableSpec
from playmart.sources import records
from playmart.sources.json_paths import read_paths_from_table
from playmart.sources.parsing import SONG_FORMAT, Source, log_format
from playmart.storage.tables import read_parquet
from playmart.storage.warehouse import Warehouse


class Dataset:
    """Reads tables from `folder` using their declared schemas.

    If the folder is a warehouse containing the table, its current version is read. Otherwise the table is read
    from `<name>.parquet`, or `dw_<name>.parquet` for star schema tables. Staging tables include `load_date`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @staticmethod
    def input_name(spec: TableSpec) -> str:
        return f"dw_{spec.name}" if spec in schemas.STAR_TABLES else spec.name

    def paths(self, spec: TableSpec) -> list[str]:
        table = Warehouse(self.spark, self.folder).table(spec)
        return (
            table.paths
            if table.exists
            else [f"{self.folder}/{self.input_name(spec)}.parquet"]
        )

    def read(self, spec: TableSpec) -> DataFrame:
        return read_parquet(
            self.spark,
            schemas.dated(spec) if spec in schemas.STAGING_TABLES else spec,
            self.paths(spec),
        )

    def warehouse(self, location: str | None, *specs: TableSpec) -> Warehouse:
        """Return a warehouse, initializing the given tables from this dataset if they do not already exist."""
        warehouse = Warehouse(self.spark, location)
        for spec in specs:
            warehouse.table(spec).create(start_from=self.paths(spec))
        return warehouse

    @property
    def log_lines(self) -> DataFrame:
        return repartition_small_input(self.read(schemas.LOG_LINES), "line_id")

    @property
    def log_paths(self) -> list[str]:
        return read_paths_from_table(self.read(schemas.LOG_PATHS))

    @property
    def raw_logs(self) -> Source:
        return Source(
            records.from_log_lines(self.log_lines), log_format(self.log_paths)
        )

    @property
    def raw_songs(self) -> Source:
        return Source(
            records.from_song_files(
                repartition_small_input(self.read(schemas.SONG_FILES), "file_id")
            ),
            SONG_FORMAT,
        )

    @property
    def sources(self) -> list[Source]:
        """Both raw sources, in load order."""
        return [self.raw_logs, self.raw_songs]

    @property
    def events(self) -> DataFrame:
        return self.read(schemas.STAGING_EVENTS)

    @property
    def catalog(self) -> DataFrame:
        return self.read(schemas.STAGING_SONGS)

    @property
    def staged(self) -> StagingData:
        return StagingData(self.events, self.catalog)

    @property
    def songplays(self) -> DataFrame:
        return self.read(schemas.SONGPLAYS)

    @property
    def users(self) -> DataFrame:
        return self.read(schemas.USERS)

    @property
    def songs(self) -> DataFrame:
        return self.read(schemas.SONGS)

    @property
    def artists(self) -> DataFrame:
        return self.read(schemas.ARTISTS)

    @property
    def time(self) -> DataFrame:
        return self.read(schemas.TIME)
