"""Register Parquet directories as external tables in the Spark catalog so that any session can query them with SQL."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tablepulse.functions.columns import quoted

_COLUMNS_PROPERTY = "tablepulse.columns"


class ExternalTable(NamedTuple):
    """An external table, which does not own its files. Same-named tables created elsewhere are never modified."""

    namespace: str
    table: str

    def __str__(self) -> str:
        return f"{quoted(self.namespace)}.{quoted(self.table)}"

    def point_to(self, spark: SparkSession, location: str, schema: StructType) -> None:
        """Register the table at ``location``, using a single ALTER if the columns and their comments are unchanged."""
        schema_ddl = schema.toNullable().toDDL()
        if self._published_columns(spark) == schema_ddl:
            spark.sql(f"ALTER TABLE {self} SET LOCATION {_quote_sql_literal(location)}")
            spark.catalog.refreshTable(str(self))
            return
        self.release(spark)
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quoted(self.namespace)}")
        spark.sql(
            f"CREATE TABLE {self} ({schema_ddl}) USING parquet LOCATION {_quote_sql_literal(location)}"
            f" TBLPROPERTIES ('{_COLUMNS_PROPERTY}' = {_quote_sql_literal(schema_ddl)})"
        )

    def release(self, spark: SparkSession) -> None:
        """Drop the table from the catalog without deleting its data files."""
        if self._published_columns(spark):
            spark.sql(f"DROP TABLE {self}")

    def _published_columns(self, spark: SparkSession) -> str | None:
        if not spark.catalog.tableExists(str(self)):
            return None
        return dict(spark.sql(f"SHOW TBLPROPERTIES {self}").collect()).get(
            _COLUMNS_PROPERTY
        )


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
