"""Read raw tables by name, always applying their declared schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from closebook.operators.joins import is_small
from closebook.sources.bundles import read_bundle_files
from closebook.sources.folders import Folder
from closebook.sources.schemas import BUNDLES, LOOKUP_TABLES, Field, Table
from closebook.sources.scratch import materialize
from closebook.sources.warehouse import Warehouse

CATALOG_PREFIX = "catalog:"
JSON_PREFIX = "json:"

# Supported file formats and their read options, in order of preference.
# CSV follows database export conventions: an empty field is null, and "" is an empty string.
FILE_FORMATS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": True,
        "enforceSchema": False,
        "multiLine": True,
        "escape": '"',
        "nullValue": r"\N",
    },
}


def conform_schema(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Select and cast the declared columns in order, null-filling missing ones and dropping extras."""
    columns = []
    for field in fields:
        value_sql = field.name if field.name in df.columns else "NULL"
        columns.append(f"cast({value_sql} AS {field.type}) AS {field.name}")
    return df.selectExpr(*columns)


class Source:
    """A job's input source. The location is one of:

    * a folder with a file or folder per table, named ``<table>.parquet`` or with another extension
      from :data:`FILE_FORMATS`;
    * the target of a load job, where all tables are read as of the same commit;
    * ``catalog:<namespace>``, for tables in Spark's catalog, which may be backed by a database;
    * ``json:<path>``, for incoming bundles stored one per file;
    * ``<one of the first three>,json:<path>``, for both tables and bundle files.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        tables_location, _, self._delivery_files = f",{location}".partition(
            f",{JSON_PREFIX}"
        )
        self.location = tables_location.removeprefix(",").rstrip("/")
        self.only_deliveries = not self.location
        self.namespace = self._folder = self._warehouse = None
        if self.location.startswith(CATALOG_PREFIX):
            self.namespace = self.location.removeprefix(CATALOG_PREFIX)
        elif not self.only_deliveries:
            self._folder = Folder(spark, self.location)
            self._warehouse = Warehouse(spark, self.location)

    @property
    def committed_names(self) -> list[str]:
        """The names of the tables committed at this location."""
        return list(self._warehouse or ())

    def committed(self, name: str) -> DataFrame | None:
        """Read the named table, or return None if it has not been committed at this location."""
        return self._warehouse.read(name) if name in self.committed_names else None

    @property
    def marks(self) -> dict:
        """The metadata markers that jobs have committed at this location."""
        return {} if self._warehouse is None else self._warehouse.marks

    def is_at(self, location: str) -> bool:
        """Return whether this source and ``location`` resolve to the same folder URI."""
        return (
            self._folder is not None
            and self._folder.uri == Folder(self.spark, location).uri
        )

    def version(self, table: Table) -> str | None:
        """Return a version string for a table in this folder, or None if the table is missing.

        The version changes whenever the table does.
        """
        if table.name in self.committed_names:
            return self._warehouse.table_version(table.name)
        if (file_format := self._format_of(table)) is None:
            return None
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files = reader.load(f"{self.location}/{table.name}.{file_format}")
        return str(
            files.selectExpr(
                "bit_xor(xxhash64(path, length, modificationTime))"
            ).first()[0]
        )

    def scan(self, table: Table) -> DataFrame:
        """Read one declared table."""
        if table == BUNDLES and self._delivery_files:
            return read_bundle_files(self.spark.read, self._delivery_files)
        if self.namespace:
            df = conform_schema(
                self.spark.table(f"{self.namespace}.{table.name}"), table.fields
            )
            # Spark assumes a table without statistics is huge. Materializing it provides an
            # accurate size for deciding whether to broadcast it.
            needs_size_stats = table in LOOKUP_TABLES and not is_small(df)
            return materialize(df, lasting=True) if needs_size_stats else df
        if (committed_df := self.committed(table.name)) is not None:
            return committed_df.selectExpr(*table.columns)
        return self._read_files(self.spark.read, table)

    def stream(
        self, table: Table, max_files_per_trigger: int | None = None
    ) -> DataFrame:
        """Stream a table's files as they arrive. The location must be a folder of files."""
        reader = self.spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if table == BUNDLES and self._delivery_files:
            return read_bundle_files(reader, self._delivery_files)
        if self.namespace or table.name in self.committed_names:
            raise ValueError(f"{self.location} is not a folder in which files land")
        return self._read_files(reader, table)

    def _format_of(self, table: Table) -> str | None:
        available_formats = (
            suffix
            for suffix in FILE_FORMATS
            if f"{table.name}.{suffix}" in self._folder
        )
        return next(available_formats, None)

    def _read_files(
        self, reader: DataFrameReader | DataStreamReader, table: Table
    ) -> DataFrame:
        if self.only_deliveries:
            raise FileNotFoundError(
                f"No table {table.name} in a source of deliveries only"
            )
        if (file_format := self._format_of(table)) is None:
            raise FileNotFoundError(f"No table {table.name} in {self.location}")
        name = f"{table.name}.{file_format}"
        if isinstance(reader, DataStreamReader):
            # A streaming source needs a glob pattern to accept a single file as well as a folder.
            name = "{" + name + "}"
        reader = reader.format(file_format).options(**FILE_FORMATS[file_format])
        if file_format != "csv":
            return reader.schema(table.schema).load(f"{self.location}/{name}")
        # Read as strings: a cast accepts more formats than the CSV reader, such as 't' for true.
        string_schema = ", ".join(f"{column} string" for column in table.columns)
        return conform_schema(
            reader.schema(string_schema).load(f"{self.location}/{name}"), table.fields
        )
