"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration every vertex merges into the neighbour, or itself, with the lowest hash. The graph
shrinks by a constant factor regardless of topology, so a chain of n vertices needs about log n iterations
and a star needs one. The last dozen iterations would be dominated by overhead, so once the edge count is
small enough, the remaining edges are collected and resolved with union-find on the driver.
"""

from itertools import count

from pyspark.sql import DataFrame, Row

from floodsift.functions.sql import to_aliased_columns
from floodsift.operators.joins import Lookup
from floodsift.sources.storage import materialize
from floodsift.sources.tables import create_local_dataframe

MAX_REMAINDER_EDGES = 20_000


def _select_parents(edges: DataFrame, iteration: int) -> Lookup:
    """Select each vertex's parent: the ``head`` with the lowest hash among its incident edges."""
    candidates = edges.selectExpr("explode(array(tail, head)) AS vertex", "head")
    return Lookup(
        candidates.groupBy("vertex").agg(
            *to_aliased_columns(
                parent=f"min(struct(xxhash64({iteration}, head), head)).head"
            )
        )
    )


def _relabel_with_parents(
    df: DataFrame, column: str, spread_by: str, parents: Lookup
) -> DataFrame:
    joined = parents.join(
        df.withColumnRenamed(column, "vertex"), ["vertex"], spread_by, "left"
    )
    return joined.selectExpr(
        "* EXCEPT (vertex, parent)", f"coalesce(parent, vertex) AS {column}"
    )


def _contract_edges(
    edges: DataFrame, parents: Lookup, next_iteration: int
) -> DataFrame:
    relabeled = _relabel_with_parents(
        _relabel_with_parents(edges, "head", "tail", parents), "tail", "head", parents
    ).filter("tail != head")
    endpoints = ", ".join(
        f"struct(xxhash64({next_iteration}, {endpoint}) AS rank, {endpoint} AS vertex)"
        for endpoint in ("tail", "head")
    )
    return relabeled.selectExpr(
        f"greatest({endpoints}).vertex AS tail", f"least({endpoints}).vertex AS head"
    ).distinct()


def _find_roots_locally(edges: list[Row]) -> list[tuple]:
    parent = {vertex: vertex for edge in edges for vertex in edge}

    def find_root(vertex):
        while parent[vertex] != vertex:
            parent[vertex] = parent[parent[vertex]]
            vertex = parent[vertex]
        return vertex

    for tail, head in edges:
        parent[find_root(tail)] = find_root(head)
    return [(vertex, find_root(vertex)) for vertex in parent]


def connected_components(edges: DataFrame, finish_locally: bool = True) -> DataFrame:
    """Return ``(member, component)`` for materialized ``(tail, head)`` edges; a component's id is one of its members.

    Edge direction does not affect the result, but the first iteration merges most if heads are high-degree vertices.
    If ``finish_locally`` is false, contraction runs until no edges remain, and none are collected to the driver.
    """
    levels = []
    for iteration in count():
        levels.append(_select_parents(edges, iteration))
        edges = materialize(_contract_edges(edges, levels[-1], iteration + 1))
        edge_count = edges.count()
        if edge_count <= (MAX_REMAINDER_EDGES if finish_locally else 0):
            break
    if edge_count:
        vertex_type = dict(edges.dtypes)["head"]
        local_roots = _find_roots_locally(edges.collect())
        levels.append(
            Lookup(
                create_local_dataframe(
                    edges.sparkSession,
                    local_roots,
                    f"vertex {vertex_type}, parent {vertex_type}",
                ),
                stored=True,
            )
        )
    roots = levels.pop()
    for level in reversed(levels):
        resolved = _relabel_with_parents(
            level.rows.toDF("member", "component"), "component", "member", roots
        )
        roots = Lookup(resolved.toDF("vertex", "parent"))
    return roots.rows.toDF("member", "component")
