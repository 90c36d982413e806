"""Specifications for a star schema and its target warehouse tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column


def quoted(name: str) -> str:
    """Quote an identifier with backticks so it can contain dots and spaces."""
    return f"`{name.replace('`', '``')}`"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to SQL types into a DDL schema string."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True)
class DimensionSpec:
    """A dimension built from the distinct values of ``columns``, with surrogate key ``key``.

    ``normalisers`` maps a column to a function that converts its values to a canonical form.
    """

    name: str
    key: str
    columns: Sequence[str]
    normalisers: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)


@dataclass(frozen=True)
class StarSpec:
    """A mapping from source records to dimension tables and a fact table.

    ``order`` is the column that determines record order. ``defaults`` fill missing values before
    the dimensions are built. ``fact_columns`` may include the dimensions' surrogate keys.
    """

    fact_name: str
    order: str
    defaults: Mapping[str, str | float]
    dimensions: Sequence[DimensionSpec]
    fact_columns: Sequence[str]

    @property
    def input_columns(self) -> list[str]:
        """The source columns used by the star schema."""
        surrogate_keys = {dimension.key for dimension in self.dimensions}
        natural_keys = [
            name for dimension in self.dimensions for name in dimension.columns
        ]
        referenced_cols = dict.fromkeys([self.order, *natural_keys, *self.fact_columns])
        return [name for name in referenced_cols if name not in surrogate_keys]


@dataclass(frozen=True)
class CellRules:
    """Rules for cleaning raw string values before casting. Empty strings always become null.

    ``truncate_numerals`` truncates every numeric value to an integer, even in string columns. It
    turns ``3.0`` into an integer, but also ``2.5`` into 2 and ``02134`` into 2134, so it is
    disabled by default.
    """

    null_words: Sequence[str] = ()
    ignore_case: bool = False
    truncate_numerals: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A typed warehouse table. Its first column is the primary key.

    ``foreign_keys`` maps a column to the table it references. Staged columns are matched to
    ``columns`` by position unless ``by_name`` is set; staged columns in ``ignored`` are dropped.
    """

    name: str
    columns: Mapping[str, str]
    foreign_keys: Mapping[str, "TableSpec"] = field(default_factory=dict)
    rules: CellRules = CellRules()
    by_name: bool = False
    ignored: Sequence[str] = ()

    @property
    def key(self) -> str:
        """The primary key column."""
        return next(iter(self.columns))


def load_order(tables: Sequence[TableSpec]) -> list[list[TableSpec]]:
    """Topologically sort tables into levels, so each comes after the tables it references."""
    levels = []
    pending = {table.name: table for table in tables}
    while pending:
        level = [
            table
            for table in pending.values()
            if not any(parent.name in pending for parent in table.foreign_keys.values())
        ]
        if not level:
            raise ValueError(f"foreign keys form a cycle among {sorted(pending)}")
        levels.append(level)
        for table in level:
            del pending[table.name]
    return levels
