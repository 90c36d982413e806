"""DuckDB SQL equivalents of the ownership jobs."""

from starforge.plans.sql_fragments import (
    FIRST_RECORDS,
    HAS_ID,
    document,
    normalise_name,
)

_HOLDINGS = f"""(
    SELECT DISTINCT properties.id, state, owner_occupied,
        {normalise_name("json_extract_string(listed.value, '$')")} AS owner_name
    FROM (SELECT *, json_extract({document("owner")}, '$.names') AS names FROM {FIRST_RECORDS})
        AS properties, json_each(names) AS listed
    WHERE json_type(names) = 'ARRAY' AND listed.type = 'VARCHAR' AND owner_name <> '')"""

# Connected components: propagate the minimum label from ``seeds`` over ``links`` until convergence.
_LABEL_PROPAGATION_CTE = """labels (node, label) USING KEY (node) AS (
    SELECT node, label FROM seeds
    UNION ALL
    SELECT links.b, min(changed.label)
    FROM labels AS changed JOIN links ON links.a = changed.node
    JOIN recurring.labels AS held ON held.node = links.b
    WHERE changed.label < held.label GROUP BY links.b)"""

OWNER_PORTFOLIOS = f"""
SELECT owner_name, count(*) AS n_properties, count(*) FILTER (n_owners > 1) AS n_shared,
    count(*) FILTER (NOT owner_occupied) AS n_not_occupied, count(DISTINCT state) AS n_states
FROM (SELECT *, count(*) OVER (PARTITION BY id) AS n_owners FROM {_HOLDINGS})
GROUP BY owner_name"""

CO_OWNER_GROUPS = f"""
WITH RECURSIVE holdings AS {_HOLDINGS},
seeds AS (SELECT DISTINCT owner_name AS node, owner_name AS label FROM holdings),
links AS (
    SELECT one.owner_name AS a, other.owner_name AS b
    FROM holdings AS one JOIN holdings AS other USING (id)),
{_LABEL_PROPAGATION_CTE},
sizes AS (
    SELECT label, count(DISTINCT node) AS n_owners, count(DISTINCT id) AS n_properties
    FROM labels JOIN holdings ON owner_name = node GROUP BY label)
SELECT node AS owner_name, label AS group_name, n_owners, n_properties
FROM labels JOIN sizes USING (label)"""

SAME_PROPERTY_IDS = f"""
WITH RECURSIVE records AS (
    SELECT id, record_seq,
        list_transform([state, county, assessor_id], lambda part: upper(trim(part, ' '))) AS parcel
    FROM property_records WHERE {HAS_ID}),
seeds AS (SELECT id AS node, min(record_seq) AS label FROM records GROUP BY id),
claims AS (
    SELECT DISTINCT id, parcel FROM records
    WHERE len(list_filter(parcel, lambda part: part NOT IN ('', 'UNKNOWN'))) = 3),
links AS (SELECT one.id AS a, other.id AS b FROM claims AS one JOIN claims AS other USING (parcel)),
{_LABEL_PROPAGATION_CTE},
sizes AS (
    SELECT label, arg_min(id, record_seq) AS canonical_id, count(DISTINCT id) AS n_ids,
        count(*) AS n_records
    FROM labels JOIN records ON id = node GROUP BY label)
SELECT node AS id, canonical_id, n_ids, n_records FROM labels JOIN sizes USING (label)"""
