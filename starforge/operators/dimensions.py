"""Build and extend dimension tables, and attach their surrogate keys to records.

Normalisation can be expensive, so it runs once per distinct raw value. Rows then look up their
surrogate key by that raw value.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.columns import fill_defaults, require_columns
from starforge.operators.dedupe import first_seen
from starforge.operators.joins import lookup, lookup_all, anti_join
from starforge.operators.ordering import add_row_numbers
from starforge.operators.skew import with_size_statistics
from starforge.specs import DimensionSpec, StarSpec
from starforge.workspace import run_concurrently, materialize


def build_dimension(df: DataFrame, spec: DimensionSpec, order: str) -> DataFrame:
    """Return the distinct members with consecutive surrogate keys from 1, in first-seen order."""
    return _assign_surrogate_keys(
        first_seen(_values(df, spec, order), spec.columns, order), spec, order
    )


def build_star_schema(df: DataFrame, spec: StarSpec) -> dict[str, DataFrame]:
    """Build the dimension and fact tables of a star schema, keyed by table name.

    The fact table has one row per input record, with the ordering column first.
    """
    require_columns(df, [*spec.input_columns, *spec.defaults])
    filled_df = fill_defaults(df, spec.defaults)

    def build_dimension_and_lookup(
        dimension: DimensionSpec,
    ) -> tuple[DataFrame, DataFrame]:
        values_df = _values(filled_df, dimension, spec.order)
        distinct_df = first_seen(values_df, dimension.columns, spec.order)
        members_df = _assign_surrogate_keys(distinct_df, dimension, spec.order)
        return members_df, _lookup_keys_by_raw_value(values_df, members_df, dimension)

    results = run_concurrently(
        df.sparkSession, build_dimension_and_lookup, spec.dimensions
    )
    dimension_tables, lookups = {}, []
    for dimension, (members_df, lookup_df) in zip(spec.dimensions, results):
        dimension_tables[dimension.name] = members_df
        lookups.append((lookup_df, dimension.columns))
    fact_df = lookup_all(filled_df, lookups).select(
        *dict.fromkeys([spec.order, *spec.fact_columns])
    )
    return {**dimension_tables, spec.fact_name: fact_df}


def extend_dimension(
    df: DataFrame,
    stored_df: DataFrame,
    spec: DimensionSpec,
    order: str,
    above: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the members missing from ``stored_df`` and a key `lookup` table for all of ``df``.

    New members get consecutive keys in first-seen order, starting at ``above + 1``. ``above``
    defaults to the maximum stored key. Duplicate stored members resolve to their lowest key.
    """
    if above is None:
        above = stored_df.agg(F.max(spec.key)).first()[0] or 0
    existing_df = deduplicate_stored_members(stored_df, spec).drop("n_members")
    if spec.normalisers:
        existing_df = materialize(existing_df)
    values_df = _values(df, spec, order)
    unmatched_df = anti_join(
        first_seen(values_df, spec.columns, order), existing_df, spec.columns
    )
    new_members_df = _assign_surrogate_keys(unmatched_df, spec, order, start=above + 1)
    return new_members_df, _lookup_keys_by_raw_value(
        values_df, existing_df.unionByName(new_members_df), spec
    )


def find_new_members(
    df: DataFrame, members_df: DataFrame, spec: DimensionSpec, order: str
) -> DataFrame:
    """Return the new members with their surrogate keys, as `extend_dimension` does.

    ``members_df`` must already be deduplicated and normalised.
    """
    max_key = members_df.agg(F.max(spec.key)).first()[0] or 0
    distinct_df = with_size_statistics(
        first_seen(_values(df, spec, order), spec.columns, order)
    )
    return _assign_surrogate_keys(
        anti_join(distinct_df, members_df, spec.columns), spec, order, start=max_key + 1
    )


def deduplicate_stored_members(stored_df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return one row per normalised value, with its lowest key and its row count ``n_members``."""
    return (
        normalize_dimension_values(stored_df, spec)
        .groupBy(*spec.columns)
        .agg(F.min(spec.key).alias(spec.key), F.count("*").alias("n_members"))
    )


def attach_surrogate_keys(
    df: DataFrame,
    specs: Sequence[DimensionSpec],
    dimension_tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Add each dimension's surrogate key to ``df`` using null-safe joins.

    ``dimension_tables`` maps each dimension name to its distinct members. Key columns already in
    ``df`` are preserved, so the operation is idempotent.
    """
    pending_specs = [spec for spec in specs if spec.key not in df.columns]
    lookups = [
        (
            _lookup_keys_by_raw_value(
                _values(df, spec), dimension_tables[spec.name], spec
            ),
            spec.columns,
        )
        for spec in pending_specs
    ]
    return lookup_all(df, lookups)


def normalize_dimension_values(df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Apply the dimension's normalisers to the corresponding columns of ``df``."""
    normalized_columns = {
        name: normalize(F.col(name)) for name, normalize in spec.normalisers.items()
    }
    return df.withColumns(normalized_columns) if normalized_columns else df


def _values(df: DataFrame, spec: DimensionSpec, order: str | None = None) -> DataFrame:
    """Return one normalised row per distinct raw value, keeping the raw value in ``_spelling``.

    If the dimension has no normalisers, return ``df`` unchanged.
    """
    if not spec.normalisers:
        return df
    columns = spec.columns
    raw_values_df = (
        first_seen(df, columns, order) if order else df.select(*columns).distinct()
    )
    return materialize(
        normalize_dimension_values(
            raw_values_df.withColumn("_spelling", F.struct(*columns)), spec
        )
    )


def _lookup_keys_by_raw_value(
    values_df: DataFrame, members_df: DataFrame, spec: DimensionSpec
) -> DataFrame:
    if not spec.normalisers:
        return members_df
    lookup_columns = members_df.drop(*spec.columns).columns
    return materialize(
        lookup(values_df, members_df, spec.columns).select(
            *lookup_columns, "_spelling.*"
        )
    )


def _assign_surrogate_keys(
    members_df: DataFrame, spec: DimensionSpec, order: str, start: int = 1
) -> DataFrame:
    numbered_df = add_row_numbers(members_df, [order, *spec.columns], spec.key, start)
    return numbered_df.select(spec.key, *spec.columns)
