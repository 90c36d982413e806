"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import lookup, lookup_all
from starforge.operators.skew import with_size_statistics
from starforge.workspace import materialize

# A graph with fewer edges has no hub large enough to justify a dedicated contraction pass.
_HUB_DEGREE_THRESHOLD = 500


def label_components(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` label shared by rows whose ``node_col`` is connected through ``edges``.

    ``edges`` has two columns of node ids. Each pass merges every node into the lowest-hash node
    among itself and its neighbours. On average this removes at least a quarter of the nodes for any
    graph shape, so even a long path takes a logarithmic number of progressively smaller passes.
    On alternate passes, leaf nodes always merge into their neighbour, contracting a hub at once.
    The first pass uses the lowest node id instead, which resolves stars centred on their lowest id.
    The label is an arbitrary node of the component.
    """
    leader_mappings = []
    edges = _deduplicate_edges(edges)
    while n_edges := edges.count():
        contract_hubs = (
            len(leader_mappings) % 2 == 1 and n_edges >= _HUB_DEGREE_THRESHOLD
        )
        leaders = materialize(
            _select_leaders(edges, len(leader_mappings), contract_hubs)
        )
        leader_mappings.append(leaders)
        endpoint_lookups = [
            (leaders.toDF(endpoint, f"{endpoint}_leader"), [endpoint])
            for endpoint in ("a", "b")
        ]
        edges = _deduplicate_edges(
            lookup_all(edges, endpoint_lookups).select("a_leader", "b_leader")
        )

    if not leader_mappings:
        return nodes.withColumn("component", F.col(node_col))
    labels = leader_mappings.pop()
    while leader_mappings:
        resolved = lookup(
            leader_mappings.pop(), labels.toDF("leader", "final"), ["leader"]
        )
        labels = resolved.select("node", F.coalesce("final", "leader"))
    labelled_nodes = lookup(
        with_size_statistics(nodes), labels.toDF(node_col, "component"), [node_col]
    )
    return labelled_nodes.withColumn("component", F.coalesce("component", node_col))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least(*edges.columns).alias("a"), F.greatest(*edges.columns).alias("b")
    )
    return materialize(canonical_edges.filter(F.col("a") != F.col("b")).distinct())


def _select_leaders(edges: DataFrame, seed: int, contract_hubs: bool) -> DataFrame:
    def build_sort_key(endpoint: str) -> Column:
        rank = F.xxhash64(F.lit(seed), endpoint) if seed else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(endpoint).alias("node"))

    leader = F.min(F.least(build_sort_key("a"), build_sort_key("b")))["node"]
    if contract_hubs:
        neighbour = F.when(F.col("node") == F.col("a"), F.col("b")).otherwise(
            F.col("a")
        )
        leader = F.when(F.count("*") == 1, F.min(neighbour)).otherwise(leader)
    incident_edges = edges.withColumn("node", F.explode(F.array("a", "b")))
    return incident_edges.groupBy("node").agg(leader.alias("leader"))
