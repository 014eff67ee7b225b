"""Property-graph basics over a vertex DataFrame and an edge DataFrame.

A graph is a pair of frames: vertices with an ``id`` column plus attributes, and edges
with ``src`` and ``dst`` plus attributes. Parallel edges and self-loops are allowed. Every
operator returns a new frame and lets Catalyst pick join strategies; degree counts are
single partial aggregations, so a hub vertex costs no more than any other key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def endpoints(edges: DataFrame, src: str = "src", dst: str = "dst", name: str = "id") -> DataFrame:
    """Distinct ids that occur as sender or receiver."""
    ids = edges.select(F.explode(F.array(F.col(src), F.col(dst))).alias(name))
    return ids.distinct()


def in_degrees(edges: DataFrame, dst: str = "dst", name: str = "id") -> DataFrame:
    """Incoming edge rows per receiver; parallel edges count each time, zeros omitted."""
    return edges.groupBy(F.col(dst).alias(name)).agg(F.count(F.lit(1)).alias("in_degree"))


def out_degrees(edges: DataFrame, src: str = "src", name: str = "id") -> DataFrame:
    """Outgoing edge rows per sender; parallel edges count each time, zeros omitted."""
    return edges.groupBy(F.col(src).alias(name)).agg(F.count(F.lit(1)).alias("out_degree"))


def degrees(edges: DataFrame, vertex_ids: DataFrame | None = None, src: str = "src", dst: str = "dst", name: str = "id") -> DataFrame:
    """Both degrees of every vertex, zero-filled, in one aggregation.

    Vertices are the endpoints plus, when given, the ids of ``vertex_ids`` (one column).
    Each edge contributes an in-count to its receiver and an out-count to its sender; the
    map side pre-aggregates, so one shuffle of per-id partial sums does the work.
    """
    counted = edges.select(
        F.explode(
            F.array(
                F.struct(F.col(dst).alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
                F.struct(F.col(src).alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
            )
        ).alias("e")
    ).select("e.*")
    if vertex_ids is not None:
        listed = vertex_ids.select(F.col(vertex_ids.columns[0]).alias("id"), F.lit(0).alias("i"), F.lit(0).alias("o"))
        counted = counted.unionByName(listed)
    return counted.groupBy(F.col("id").alias(name)).agg(
        F.sum("i").cast("long").alias("in_degree"), F.sum("o").cast("long").alias("out_degree")
    )


def graph_vertices(nodes: DataFrame, edges: DataFrame, id_col: str = "id", src: str = "src", dst: str = "dst") -> DataFrame:
    """Every listed vertex and every edge endpoint; unlisted endpoints get null attributes.

    ``nodes`` must hold one row per id. ``listed`` tells whether the id has a node row.
    """
    ends = endpoints(edges, src, dst, id_col)
    tagged = nodes.withColumn("listed", F.lit(True))
    out = ends.join(tagged, id_col, "full")
    return out.withColumn("listed", F.coalesce(F.col("listed"), F.lit(False)))


def triplets(nodes: DataFrame, edges: DataFrame, attrs: list[str], id_col: str = "id", src: str = "src", dst: str = "dst") -> DataFrame:
    """Each edge with ``attrs`` of both endpoints as ``src_<a>`` and ``dst_<a>``.

    Edges with an endpoint missing from ``nodes`` are dropped (two inner joins).
    """
    s = nodes.select(F.col(id_col).alias(src), *[F.col(a).alias(f"src_{a}") for a in attrs])
    d = nodes.select(F.col(id_col).alias(dst), *[F.col(a).alias(f"dst_{a}") for a in attrs])
    return edges.join(s, src, "inner").join(d, dst, "inner")


def drop_isolated(nodes: DataFrame, edges: DataFrame, id_col: str = "id", src: str = "src", dst: str = "dst") -> DataFrame:
    """Vertices that take part in at least one edge; a self-loop counts."""
    ends = endpoints(edges, src, dst, id_col)
    return nodes.join(ends, id_col, "left_semi")


def sources(edges: DataFrame, vertex_ids: DataFrame | None = None, name: str = "id") -> DataFrame:
    """Vertices no edge points to, isolated ones included, with their out-degree."""
    return degrees(edges, vertex_ids, name=name).where(F.col("in_degree") == 0).select(name, "out_degree")


def filter_edges(edges: DataFrame, condition: Column) -> DataFrame:
    """Keep the edges where ``condition`` holds; vertices are untouched."""
    return edges.where(condition)


def aggregate_messages(nodes: DataFrame, edges: DataFrame, send: Column, merge, attrs: list[str], id_col: str = "id") -> DataFrame:
    """Evaluate ``send`` on every triplet and merge the messages per receiver.

    ``send`` is a Column over ``src_<a>``, ``dst_<a>`` and edge columns; null sends
    nothing. ``merge`` maps the message Column to an aggregate (for example ``F.sum``).
    Returns ``(id, msg)`` for receivers only.
    """
    t = triplets(nodes, edges, attrs, id_col)
    msgs = t.select(F.col("dst").alias(id_col), send.alias("msg")).where(F.col("msg").isNotNull())
    return msgs.groupBy(id_col).agg(merge(F.col("msg")).alias("msg"))


@dataclass(frozen=True)
class Graph:
    """A vertex frame (``id`` plus attributes) and an edge frame (``src``, ``dst`` plus attributes)."""

    vertices: DataFrame
    edges: DataFrame

    @classmethod
    def from_frames(cls, nodes: DataFrame, edges: DataFrame) -> "Graph":
        """Vertices are the listed nodes plus every endpoint, unlisted ones with null attributes."""
        return cls(graph_vertices(nodes, edges), edges)

    def validate(self) -> DataFrame:
        """Rows ``(id, issue, rows)`` for null or repeated vertex ids."""
        v = self.vertices.groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
        nulls = v.where(F.col("id").isNull()).withColumn("issue", F.lit("null_id"))
        dups = v.where(F.col("id").isNotNull() & (F.col("rows") > 1)).withColumn("issue", F.lit("repeated_id"))
        return nulls.unionByName(dups).select("id", "issue", "rows")

    def degrees(self) -> DataFrame:
        return degrees(self.edges, self.vertices.select("id"))

    def map_vertices(self, **cols: Column) -> "Graph":
        return Graph(self.vertices.withColumns(cols), self.edges)

    def join_vertices(self, other: DataFrame, defaults: dict[str, object]) -> "Graph":
        """Left-join ``other`` (keyed by ``id``) onto the vertices; unmatched take ``defaults``."""
        joined = self.vertices.join(other, "id", "left")
        return Graph(joined.fillna(defaults) if defaults else joined, self.edges)

    def subgraph(self, edge_condition: Column) -> "Graph":
        return Graph(self.vertices, self.edges.where(edge_condition))

    def without_isolated(self) -> "Graph":
        return Graph(drop_isolated(self.vertices, self.edges), self.edges)
