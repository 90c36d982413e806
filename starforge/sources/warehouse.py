"""A warehouse of typed Parquet tables in the Spark catalog."""

import contextlib
import hashlib
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starforge import files
from starforge.errors import StarforgeError
from starforge.operators.constraints import assert_key_constraints
from starforge.operators.dedupe import first_per_key
from starforge.operators.joins import prefilter_by_keys, resolve_foreign_keys
from starforge.sources.tables import AppendTable
from starforge.specs import TableSpec, to_ddl, load_order, quoted
from starforge.workspace import is_scratch

# Lineage column stored outside the declared schema: the row's source line, record or file.
SOURCE = "source_no"

_SCHEMA_PREFIX = "star_"


@contextlib.contextmanager
def short_lived_schemas(spark: SparkSession) -> Iterator[None]:
    """On exit, drop any warehouse schemas that the block created in scratch space.

    Their files are deleted when the application ends, but a persistent metastore would still
    list them.
    """

    def list_schemas() -> set[str]:
        return {
            name
            for (name,) in spark.sql(f"SHOW SCHEMAS LIKE '{_SCHEMA_PREFIX}*'").collect()
        }

    existing_schemas = list_schemas()
    try:
        yield
    finally:
        for name in list_schemas() - existing_schemas:
            if is_scratch(spark, spark.catalog.getDatabase(name).locationUri):
                spark.sql(f"DROP SCHEMA {quoted(name)} CASCADE")


class Warehouse:
    """The tables in ``specs``, stored under ``location`` and registered as ``schema.table``.

    The files are the source of truth, so later applications see the same rows with any catalog.
    ``schema`` defaults to a name derived from the location. Assumes a single writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        specs: Sequence[TableSpec],
        schema: str | None = None,
    ):
        self.spark = spark
        self.location = files.qualify_path(location)
        self.specs = [spec for level in load_order(specs) for spec in level]
        location_hash = hashlib.sha256(self.location.encode()).hexdigest()[:12]
        self.schema = schema or f"{_SCHEMA_PREFIX}{location_hash}"

    def create(self) -> None:
        """Create the schema and any missing tables, preserving existing data."""
        self.spark.sql(
            "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:schema) LOCATION :location",
            {"schema": quoted(self.schema), "location": self.location},
        )
        for spec in self.specs:
            if not self.spark.catalog.tableExists(self.name_of(spec)):
                self.spark.catalog.createTable(
                    self.name_of(spec),
                    path=self._folder(spec).path,
                    source="parquet",
                    schema=StructType.fromDDL(to_ddl(spec.columns)),
                    recursiveFileLookup="true",
                )
        if missing := {spec.name.lower() for spec in self.specs} - set(
            self.table_names()
        ):
            raise StarforgeError(
                f"tables {sorted(missing)} were not created in {self.schema}"
            )

    def reset(self) -> None:
        """Drop the tables (facts first), archive their files and recreate them empty."""
        catalog = self.spark.catalog
        existing = list(
            filter(catalog.tableExists, map(self.name_of, reversed(self.specs)))
        )
        # Managed tables were not created by this warehouse, and dropping one deletes its files.
        if managed := [
            name for name in existing if catalog.getTable(name).tableType == "MANAGED"
        ]:
            raise StarforgeError(
                f"{managed} do not belong to the warehouse at {self.location}"
            )
        for name in existing:
            self.spark.sql(f"DROP TABLE {name}")
        for spec in reversed(self.specs):
            files.archive_path(f"{self.location}/{spec.name}")
        self.create()

    def name_of(self, spec: TableSpec) -> str:
        """Return the quoted, schema-qualified table name."""
        return f"{quoted(self.schema)}.{quoted(spec.name)}"

    def table_names(self) -> list[str]:
        """Return the sorted names of the tables registered in the schema."""
        tables = self.spark.sql(f"SHOW TABLES IN {quoted(self.schema)}").collect()
        return sorted(table.tableName for table in tables if not table.isTemporary)

    def is_new(self, spec: TableSpec) -> bool:
        """Return whether the table has had no commits since it was created or reset."""
        return not files.list_visible_names(self._folder(spec).path)

    def has_rows(self) -> bool:
        """Return whether any table contains rows."""
        existing_specs = (
            spec for spec in self.specs if files.exists(f"{self.location}/{spec.name}")
        )
        return any(not self.read(spec).isEmpty() for spec in existing_specs)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the table's current rows."""
        return self.read_with_source(spec).drop(SOURCE)

    def read_with_source(self, spec: TableSpec) -> DataFrame:
        """Read the table with its `SOURCE` lineage column, which is null if not provided."""
        return self._folder(spec).read()

    def keys(self, spec: TableSpec) -> DataFrame:
        """Read the table's current primary keys."""
        return self.read_with_source(spec).select(spec.key)

    def has_load(self, spec: TableSpec, load_id: str) -> bool:
        """Return whether the given load has been committed to the table."""
        return self._folder(spec).has_commit(f"load-{load_id}")

    def can_resume(self, load_id: str) -> bool:
        """Return whether the load completed its reset step and is safe to resume.

        Resuming before that point would mix its keys with those of an earlier load.
        """
        has_started = any(self.has_load(spec, load_id) for spec in self.specs)
        return has_started or all(map(self.is_new, self.specs))

    def append(
        self,
        spec: TableSpec,
        df: DataFrame,
        verify: bool = True,
        load_id: str | None = None,
    ) -> None:
        """Append rows atomically. ``verify`` checks key constraints before they become visible."""

        def validate_keys(written_df: DataFrame) -> None:
            assert_key_constraints(
                written_df, spec, self.keys(spec), self._parent_keys(spec)
            )

        table = self._folder(spec)
        typed_df = df.to(StructType.fromDDL(table.schema))
        table.append(
            typed_df,
            f"load-{load_id or files.generate_unique_name()}",
            validate_keys if verify else None,
        )
        self.spark.catalog.refreshTable(self.name_of(spec))

    def insert_new(
        self,
        spec: TableSpec,
        df: DataFrame,
        order_col: str,
        verify: bool = False,
        load_id: str | None = None,
    ) -> None:
        """Insert the row with the lowest ``order_col`` for each key not already in the table.

        Foreign keys with no matching parent row are set to null. The insert is idempotent.
        """
        resolved_df = resolve_foreign_keys(df, self._parent_keys(spec))
        new_df = first_per_key(resolved_df, [spec.key], [order_col])
        if not self.is_new(spec):
            new_df = new_df.join(
                prefilter_by_keys(self.keys(spec), df, [spec.key]), spec.key, "anti"
            )
        self.append(spec, new_df.withColumnRenamed(order_col, SOURCE), verify, load_id)

    def quarantine_path(self, spec: TableSpec) -> str:
        """Return the path of the rows rejected by the table's latest load."""
        return f"{self.location}/rejected/{spec.name}"

    def _folder(self, spec: TableSpec) -> AppendTable:
        schema = to_ddl({**spec.columns, SOURCE: "bigint"})
        return AppendTable(self.spark, f"{self.location}/{spec.name}", schema)

    def _parent_keys(self, spec: TableSpec) -> dict[str, DataFrame]:
        return {name: self.keys(parent) for name, parent in spec.foreign_keys.items()}
