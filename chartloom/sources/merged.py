"""Keyed merge-on-read tables. Upserts append rows, so write cost scales with the changes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.schemas import Schema
from chartloom.sources.tables import ANALYTICS, STAGING
from chartloom.sources.warehouse import Table, TableSpec, Warehouse

_COMPACTED, _APPENDED = 0, 1


@dataclass(frozen=True)
class MergedView:
    """A view, ``analytics.<name>``, that merges the row versions in ``staging.<name>_versions``.

    ``merge`` is a SQL query over ``{versions}`` that returns one row per value of ``keys``. Its
    result must not depend on version order or duplicates, so that every step is idempotent.
    """

    name: str
    schema: Schema
    keys: tuple[str, ...]
    merge: str

    def versions(self, warehouse: Warehouse) -> Table:
        """Return the view's backing table."""
        name = f"{self.name}_versions"
        schema = {**self.schema, "layer": "int"}
        return warehouse.table(TableSpec(STAGING, name, schema, "layer", self.keys))

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Create the view and return its rows. Key filters are pushed down to the file scan."""
        table_name = self.versions(warehouse).name
        warehouse.spark.catalog.refreshTable(table_name)
        query = f"SELECT {', '.join(self.schema)} FROM ({self.merge.format(versions=table_name)})"
        return warehouse.create_view(ANALYTICS, self.name, query)

    def add(self, warehouse: Warehouse, df: DataFrame) -> None:
        """Upsert ``df`` by appending row versions, without reading or rewriting existing files."""
        self.versions(warehouse).append(df.withColumn("layer", F.lit(_APPENDED)))

    def overwrite(self, warehouse: Warehouse, df: DataFrame) -> None:
        """Replace all stored versions with ``df``."""
        self.versions(warehouse).overwrite(df.withColumn("layer", F.lit(_COMPACTED)))
        self.read(warehouse)

    def compact(self, warehouse: Warehouse, min_growth: float = 0.0) -> None:
        """Compact the table if the ratio of appended to compacted rows exceeds ``min_growth``.

        Compacting whenever the table doubles in size rewrites each row only a few times.
        """
        table = self.versions(warehouse)
        if (
            table.read([_APPENDED]).count()
            > min_growth * table.read([_COMPACTED]).count()
        ):
            self.overwrite(warehouse, self.read(warehouse))
