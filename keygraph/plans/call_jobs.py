"""Jobs over the directed call graph ``call_links(src, dst, attr)``.

Vertices have no table of their own: they are the link endpoints. Repeated links count
once wherever a job speaks of distinct links; degree counts keep every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keygraph.operators.graph import degrees, endpoints
from keygraph.plans.components import component_edges, component_members, cyclic_components, release_order, strong_components
from keygraph.plans.cycles import cycle_members, reach, simple_cycles, simple_paths
from keygraph.plans.dominators import gatekeepers
from keygraph.plans.impact import ancestor_counts
from keygraph.plans.path_set_cycles import path_set_cycles
from keygraph.plans.pregel import min_label_propagation
from keygraph.plans.ranking import walk_ranks
from keygraph.session import run_folder
from keygraph.sources.tables import read_table, write_table

# Shared hub vertices of the call graph: the common callee and the common entry caller.
HUBS = (900, 901)
ENTRY = 901
CYCLE_MAX_LENGTH = 8


def links(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "call_links")


def call_degrees(spark: SparkSession, root: str) -> DataFrame:
    """In- and out-degree of every call graph vertex, to find hubs such as a shared callee."""
    return degrees(links(spark, root))


def call_scc_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every call graph vertex labelled with its strongly connected component's smallest id."""
    return strong_components(links(spark, root))


def call_component_members(spark: SparkSession, root: str) -> DataFrame:
    """Members of every call graph component of more than one vertex, the only places cycles can be."""
    return component_members(cyclic_components(links(spark, root)))


def call_component_edges(spark: SparkSession, root: str) -> DataFrame:
    """Call links that stay inside one multi-vertex component, tagged with it."""
    e = links(spark, root)
    return component_edges(e, cyclic_components(e))


def call_min_ancestor_label(spark: SparkSession, root: str) -> DataFrame:
    """For every call graph vertex, the smallest id that can reach it, itself included."""
    return min_label_propagation(links(spark, root))


def call_reach_from_entry(spark: SparkSession, root: str) -> DataFrame:
    """Every vertex reachable from the shared entry caller, with its fewest-link distance."""
    return reach(links(spark, root), ENTRY).withColumn("hops", F.col("hops").cast("int"))


def call_paths_three(spark: SparkSession, root: str) -> DataFrame:
    """Every simple directed path of exactly three call links."""
    return simple_paths(links(spark, root), 3)


def call_cycles_reference(spark: SparkSession, root: str) -> DataFrame:
    """Cycles as the path-set search reports them, with ``num_iter`` equal to the cycle limit."""
    return path_set_cycles(links(spark, root), num_iter=CYCLE_MAX_LENGTH)


def without_hubs(e: DataFrame, hubs=HUBS) -> tuple[DataFrame, DataFrame]:
    """``(links, kept_vertices)`` with the hub vertices cut out.

    Links touching a hub go; every other vertex stays, also when all its links touched a
    hub. Repeated links are kept.
    """
    kept_links = e.where(~F.col("src").isin(*hubs) & ~F.col("dst").isin(*hubs)).select("src", "dst")
    kept_vertices = endpoints(e).where(~F.col("id").isin(*hubs))
    return kept_links, kept_vertices


def call_graph_without_hubs(spark: SparkSession, root: str) -> DataFrame:
    """Links without the hubs; the kept vertex ids are written as a second output."""
    kept_links, kept_vertices = without_hubs(links(spark, root))
    write_table(kept_vertices, f"{run_folder(spark, 'call_graph_without_hubs')}/kept_vertices")
    return kept_links


def cycle_job(e: DataFrame, out: str, max_length: int = CYCLE_MAX_LENGTH, max_frontier: int = 50_000_000) -> DataFrame:
    """Write every simple cycle of 2 to ``max_length`` vertices to ``out/cycles``; fails instead of truncating."""
    return write_table(simple_cycles(e, max_length, max_frontier=max_frontier), f"{out}/cycles")


def call_cycle_job(spark: SparkSession, root: str) -> DataFrame:
    """Every simple call cycle up to the length limit, in canonical form, written to a fresh run folder."""
    return cycle_job(links(spark, root), run_folder(spark, "call_cycles"))


def call_cycle_members(spark: SparkSession, root: str) -> DataFrame:
    """Per call graph vertex, how many simple cycles up to the length limit pass through it."""
    return cycle_members(simple_cycles(links(spark, root), CYCLE_MAX_LENGTH))


def call_order_job(spark: SparkSession, root: str) -> DataFrame:
    """The call graph in bottom-up release order, members of a cycle together; written to a fresh run folder."""
    return write_table(release_order(links(spark, root)), f"{run_folder(spark, 'call_order')}/stages")


def call_impact_job(spark: SparkSession, root: str) -> DataFrame:
    """About how many other functions reach each function through calls, to see how far a change to it can spread."""
    return ancestor_counts(links(spark, root)).withColumnRenamed("ancestors", "callers")


def call_gatekeepers_job(spark: SparkSession, root: str) -> DataFrame:
    """The functions that every call path from the shared entry must pass, with how many others each would cut off."""
    return gatekeepers(links(spark, root), ENTRY)


def call_rank_job(spark: SparkSession, root: str) -> DataFrame:
    """Functions ranked by how often a random walk along calls visits them, to review the central ones first."""
    return walk_ranks(links(spark, root))


# Reference SQL (DuckDB, tables as views under their names) for the queries above; the
# tests compare each query with it. Components come from the reachability closure.

_LINKS = "links AS (SELECT DISTINCT src, dst FROM call_links)"
_CLOSURE = f"""{_LINKS},
ids AS (SELECT src AS id FROM call_links UNION SELECT dst FROM call_links),
reach(a, b) AS (SELECT src, dst FROM links UNION SELECT r.a, l.dst FROM reach r JOIN links l ON l.src = r.b),
comp AS (
  SELECT ids.id, least(ids.id, coalesce(min(r.b) FILTER (WHERE back.a IS NOT NULL), ids.id)) AS component
  FROM ids LEFT JOIN reach r ON r.a = ids.id LEFT JOIN reach back ON back.a = r.b AND back.b = ids.id
  GROUP BY ids.id)"""

CALL_DEGREES_SQL = """
WITH ids AS (SELECT src AS id FROM call_links UNION SELECT dst FROM call_links)
SELECT id, (SELECT count(*) FROM call_links l WHERE l.dst = ids.id) AS in_degree,
           (SELECT count(*) FROM call_links l WHERE l.src = ids.id) AS out_degree
FROM ids"""

SCC_LABELS_SQL = f"WITH RECURSIVE {_CLOSURE} SELECT id, component FROM comp"

SCC_MEMBERS_SQL = f"""
WITH RECURSIVE {_CLOSURE}
SELECT component, list_sort(list(id)) AS members, CAST(count(*) AS INTEGER) AS size
FROM comp GROUP BY component HAVING count(*) > 1"""

SCC_EDGES_SQL = f"""
WITH RECURSIVE {_CLOSURE},
big AS (SELECT component FROM comp GROUP BY component HAVING count(*) > 1)
SELECT l.src, l.dst, s.component
FROM links l JOIN comp s ON s.id = l.src JOIN comp d ON d.id = l.dst
WHERE s.component = d.component AND s.component IN (SELECT component FROM big)"""

RELEASE_ORDER_SQL = f"""
WITH RECURSIVE {_CLOSURE},
between AS (SELECT DISTINCT s.component AS a, d.component AS b FROM links l JOIN comp s ON s.id = l.src JOIN comp d ON d.id = l.dst
            WHERE s.component <> d.component),
steps(component, stage) AS (
  SELECT component, 0 FROM comp UNION SELECT b.a, s.stage + 1 FROM steps s JOIN between b ON b.b = s.component)
SELECT comp.id, comp.component, stage FROM comp JOIN (SELECT component, max(stage) AS stage FROM steps GROUP BY component) m
ON m.component = comp.component"""

MIN_ANCESTOR_SQL = f"""
WITH RECURSIVE {_CLOSURE}
SELECT ids.id, least(ids.id, coalesce(min(r.a), ids.id)) AS label FROM ids LEFT JOIN reach r ON r.b = ids.id GROUP BY ids.id"""

THREE_LINK_PATHS_SQL = f"""
WITH {_LINKS}
SELECT concat_ws('->', a.src, a.dst, b.dst, c.dst) AS text, [a.src, a.dst, b.dst, c.dst] AS path
FROM links a JOIN links b ON b.src = a.dst JOIN links c ON c.src = b.dst
WHERE a.src <> a.dst AND a.src <> b.dst AND a.src <> c.dst AND a.dst <> b.dst AND a.dst <> c.dst AND b.dst <> c.dst"""

HUB_FREE_LINKS_SQL = f"SELECT src, dst FROM call_links WHERE src NOT IN {HUBS} AND dst NOT IN {HUBS}"

SIMPLE_CYCLES_SQL = f"""
WITH RECURSIVE {_CLOSURE},
inner_links AS (SELECT l.src, l.dst FROM links l JOIN comp s ON s.id = l.src JOIN comp d ON d.id = l.dst
                WHERE s.component = d.component AND l.src <> l.dst),
walk(root, tip, path) AS (
  SELECT src, dst, [src, dst] FROM inner_links WHERE dst > src
  UNION ALL
  SELECT w.root, l.dst, list_append(w.path, l.dst) FROM walk w JOIN inner_links l ON l.src = w.tip
  WHERE l.dst > w.root AND NOT list_contains(w.path, l.dst) AND len(w.path) < {CYCLE_MAX_LENGTH})
SELECT array_to_string(w.path, '->') AS path, w.path AS cycle, CAST(len(w.path) AS INTEGER) AS length
FROM walk w JOIN inner_links l ON l.src = w.tip AND l.dst = w.root"""

CYCLE_MEMBERS_SQL = f"""
SELECT id, count(*) AS cycles, CAST(min(length) AS INTEGER) AS shortest
FROM (SELECT unnest(cycle) AS id, length FROM ({SIMPLE_CYCLES_SQL}) c) m
GROUP BY id"""
