"""Readers for external input tables, with schema validation."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rulescope.storage import files
from rulescope.storage.tables import COMPANY_INPUTS, Table, TableError
from rulescope.storage.warehouse import table_path


class CompanyData(NamedTuple):
    """The three tables from the external company data provider."""

    companies: DataFrame
    characteristics: DataFrame
    reports: DataFrame


@dataclass(frozen=True)
class Inputs:
    """A folder of input tables, each stored as a ``<name>.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    def has(self, table: Table) -> bool:
        """Return whether the input table exists."""
        return files.exists(self.spark, table_path(self.folder, table))

    def read(self, table: Table) -> DataFrame:
        """Read a table's declared columns. Extra columns are ignored and values are not cast."""
        reader = self.spark.read.schema(table.ddl)
        df = reader.parquet(self.checked_path(table), recursiveFileLookup=table.nested)
        return df.select(*table.columns)

    def checked_path(self, table: Table) -> str:
        """Validate a table's schema against its definition and return its path.

        Raises ``TableError`` for a missing table, a missing column or a type mismatch. Casting is
        unsafe: a CIK delivered as an integer has already lost its leading zeros.
        """
        path = table_path(self.folder, table)
        if not self.has(table):
            raise TableError(f"Input table {table.name} is missing: nothing at {path}")
        dtypes = self.spark.read.parquet(path, recursiveFileLookup=table.nested).dtypes
        # Whether Spark infers a time zone for Parquet timestamps depends on a session setting.
        actual_types = {
            name: "timestamp_ntz" if dtype == "timestamp" else dtype
            for name, dtype in dtypes
        }
        mismatches = [
            f"{column} must be {expected} but is {actual_types.get(column, 'missing')}"
            for column, expected in table.types.items()
            if actual_types.get(column) != expected
        ]
        if mismatches:
            raise TableError(
                f"Input table {table.name} at {path}: {'; '.join(mismatches)}"
            )
        return path

    def read_optional(self, table: Table) -> DataFrame | None:
        """Like ``read``, but return None if the table does not exist."""
        return self.read(table) if self.has(table) else None

    def has_company_data(self) -> bool:
        """Return whether any company table exists. ``company_data`` requires all three."""
        return any(map(self.has, COMPANY_INPUTS))

    def company_data(self) -> CompanyData:
        """Read the three company tables."""
        return CompanyData(*map(self.read, COMPANY_INPUTS))
