"""SQL fact tables in the Spark catalog or in a JDBC database."""

import uuid
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from cropsky.folders import create_folder
from cropsky.operators.facts import (
    assign_fact_ids,
    split_overlong,
    exclude_matching_keys,
)
from cropsky.operators.grids import require_columns
from cropsky.operators.history import retained_rows
from cropsky.schemas import (
    FACT_COLUMNS,
    FACT_LABELS,
    FACT_SCHEMA,
    HISTORY_COLUMNS,
    MAX_LABEL_LENGTH,
)
from cropsky.sources.quarantine import report_findings
from cropsky.sources.stored import REPLACE, WriteLog, create_empty_df, read_published
from cropsky.workspace import materialize, scratch_scope

# Name and columns of the SQL fact table.
TABLE_NAME = "weather"
TEXT_COLUMNS = ", ".join(f"{name} VARCHAR({MAX_LABEL_LENGTH})" for name in FACT_LABELS)
COLUMN_DEFINITION = f"ts TIMESTAMP_NTZ, date DATE, {TEXT_COLUMNS}, value DOUBLE"

# JDBC batch size and connection limit, to bound the load on the database.
ROWS_PER_INSERT = 1000
MAX_WRITERS = 6

_APPLIED_MARKER = "applied"


class CatalogTable:
    """Fact table in the Spark catalog, optionally qualified by a ``schema``."""

    def __init__(
        self, spark: SparkSession, schema: str | None = None, name: str = TABLE_NAME
    ):
        self.spark = spark
        self.name = ".".join(_quote_identifier(part) for part in (schema, name) if part)

    def create(
        self, folder: str | None = None, columns: str = COLUMN_DEFINITION
    ) -> None:
        """Create the table if it does not exist: external at ``folder``, or else managed."""
        statement = f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet"
        if folder:
            statement += _location_clause(self.spark, folder)
        self.spark.sql(statement)

    def recreate(self, work_dir: str | None = None) -> None:
        """Drop the table if it exists and recreate it empty, in ``work_dir`` or the warehouse."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self.create(work_dir and f"{work_dir}/sql_table-{uuid.uuid4().hex}")

    def append(self, facts_df: DataFrame) -> None:
        """Insert facts, matching columns by name."""
        facts_df.select(*self.read().columns).write.insertInto(self.name)

    def keep_only(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must be stored outside this table."""
        df.select(*self.read().columns).write.insertInto(self.name, overwrite=True)

    def read(self) -> DataFrame:
        """Read the table, raising ``ValueError`` if it does not exist."""
        if not self.spark.catalog.tableExists(self.name):
            raise ValueError(f"there is no table {self.name}")
        return self.spark.table(self.name)


def create_schema(spark: SparkSession, schema: str, folder: str) -> None:
    """Create a schema located at ``folder`` in the Spark catalog, if it does not exist."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)}{_location_clause(spark, folder)}"
    )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _location_clause(spark: SparkSession, folder: str) -> str:
    """Build a LOCATION clause with an absolute path, as relative ones resolve to the warehouse."""
    path = (
        unquote(create_folder(spark, folder)).replace("\\", "\\\\").replace("'", "\\'")
    )
    return f" LOCATION '{path}'"


class DatabaseTable:
    """Fact table in a JDBC database, optionally qualified by a ``schema``.

    Each write task inserts its rows in one transaction. A task that fails after committing but
    before reporting success is retried, which duplicates its rows until the table is rebuilt.

    Args:
        options: Additional Spark JDBC options, such as ``user`` and ``password``.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        schema: str | None = None,
        name: str = TABLE_NAME,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = f"{schema}.{name}" if schema else name
        self._options = {**(options or {}), "url": url, "dbtable": self.name}

    def recreate(self, work_dir: str | None = None) -> None:
        """Drop the table if it exists and recreate it empty. ``work_dir`` is ignored."""
        writer = self._writer(create_empty_df(self.spark, FACT_SCHEMA))
        # Spark binds null strings as CLOB on Derby, which a VARCHAR column would reject.
        if not self._options["url"].startswith("jdbc:derby:"):
            writer.option("createTableColumnTypes", TEXT_COLUMNS)
        writer.save(mode="overwrite")

    def append(self, facts_df: DataFrame) -> None:
        """Insert facts by column name, in batches and through a bounded number of connections."""
        self._writer(facts_df.select(*FACT_COLUMNS)).save(mode="append")

    def keep_only(self, df: DataFrame) -> None:
        """Sync the table to ``df`` by ``id``: insert missing rows, then delete rows not in ``df``.

        The ids to delete are written to the staging table ``<name>_superseded_ids``.
        """
        id_column = next(name for name in self.read().columns if name.lower() == "id")
        existing_ids_df = materialize(self.read().select(id_column))
        self._writer(df.join(existing_ids_df, "id", "left_anti")).save(mode="append")
        staging_table = f"{self.name}_superseded_ids"
        superseded_ids_df = existing_ids_df.join(df, "id", "left_anti")
        self._writer(superseded_ids_df).save(mode="overwrite", dbtable=staging_table)
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self._options["url"]
        )
        quoted_id = dialect.quoteIdentifier(id_column)
        delete_sql = f"DELETE FROM {self.name} WHERE {quoted_id} IN (SELECT {quoted_id} FROM {staging_table})"
        # Spark's JDBC source only runs custom statements when it opens a session for a read.
        self.read(dbtable=staging_table, sessionInitStatement=delete_sql).take(1)

    def read(self, **options: str) -> DataFrame:
        """Read the table. Pass ``partitionColumn`` and its bounds to read in parallel."""
        reader = self.spark.read.format("jdbc").options(**self._options)
        return reader.load(preferTimestampNTZ=True, **options)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format("jdbc").options(**self._options)
        return writer.options(batchsize=ROWS_PER_INSERT, numPartitions=MAX_WRITERS)


SqlTable = CatalogTable | DatabaseTable


def filter_insertable_facts(facts_df: DataFrame, report_folder: str) -> DataFrame:
    """Return the facts within the SQL text length limit and write the rest to ``report_folder``."""
    require_columns(facts_df, FACT_COLUMNS, "a fact table")
    valid_df, overlong_df = split_overlong(facts_df)
    report_findings(overlong_df, report_folder, "rows have overlong text")
    return valid_df


def rebuild_table(table: SqlTable, facts_df: DataFrame, work_dir: str) -> None:
    """Recreate and reload a SQL table, quarantining facts with overlong text in ``work_dir``."""
    valid_df = filter_insertable_facts(facts_df, f"{work_dir}/overlong_rows")
    table.recreate(work_dir)
    table.append(valid_df)


class ExistingFactTable:
    """A user's existing SQL fact table with an ``id`` column, appended to and pruned in place.

    Not every table supports atomic updates, so the target contents are first written to a
    write-ahead journal in the work folder, from which the next load recovers an interrupted one.
    Concurrent writers are not supported. Extra columns are preserved, and are null in new rows.
    """

    def __init__(self, table: SqlTable, work_dir: str):
        self._table = table
        require_columns(self._stored(), HISTORY_COLUMNS, table.name)
        self._journal = WriteLog(table.spark, f"{work_dir}/sql_journal")

    def loads(self) -> set[str]:
        """Return the labels of all journaled loads, whether applied or awaiting recovery."""
        return set(self._journal.labels()) - {_APPLIED_MARKER}

    @scratch_scope()
    def load(
        self, facts_df: DataFrame, label: str = "facts", replace_copies: bool = False
    ) -> None:
        """Append facts with new ids assigned in input order, and delete all superseded rows.

        With ``replace_copies``, existing rows that share an export key with a new row are also
        deleted, so reloading the same facts does not duplicate their forecasts.
        """
        existing_df = self._stored()
        if self._journal.labels()[-1:] not in ([], [_APPLIED_MARKER]):
            existing_df = existing_df.unionByName(
                self._journalled().join(existing_df, "id", "left_anti")
            )
        new_df = materialize(
            assign_fact_ids(facts_df, existing_df.agg(F.max("id")).first()[0] or 0)
        )
        if replace_copies:
            existing_df = exclude_matching_keys(new_df, existing_df)
        self._record(
            retained_rows(existing_df.unionByName(new_df, allowMissingColumns=True)),
            label,
        )
        self._table.keep_only(self._journalled())
        self._record(new_df.limit(0), _APPLIED_MARKER)

    def _stored(self) -> DataFrame:
        df = self._table.read()
        return df.toDF(*map(str.lower, df.columns))

    def _journalled(self) -> DataFrame:
        return read_published(self._table.spark, self._journal.folder)

    def _record(self, df: DataFrame, label: str) -> None:
        self._journal.save(df.write.format("parquet"), REPLACE, label)
