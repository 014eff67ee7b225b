"""Jobs over the cost graph export: ``cost_nodes`` (raw vertex rows) and ``cost_links``.

``cost_nodes`` carries numbers as text and holds redelivered copies; ``cost_links`` holds
parallel links and links to ids no node row lists. The jobs type and validate the
export, report its problems, and roll costs up the dependency graph.

A node row is *valid* when ``action_ref`` reads as a 32-bit whole number and
``cost_text`` as an exact ``DECIMAL(30,12)``; exact copies count once and an id with
differing rows is invalid. Only links between valid nodes count, parallel ones each time.

Run a roll-up from the command line::

    python -m keygraph.plans.cost_jobs --nodes NODES.parquet --links LINKS.parquet --out DIR [--mode conserving]
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keygraph.functions.coerce import coerce_columns, to_decimal, to_int, to_long, unreadable_values, wrap_to_int
from keygraph.operators.graph import degrees, drop_isolated, endpoints, graph_vertices, in_degrees, out_degrees, sources, triplets
from keygraph.plans.cost_flows import attribute_to_sinks, costliest_chains
from keygraph.plans.costs import one_round_inflow, rollup_conserving, rollup_cumulative
from keygraph.session import cut_lineage, run_folder
from keygraph.sources.tables import read_table, write_table

NODE_COLS = ["node_id", "kind", "action_ref", "cost_text", "legacy_code", "label", "updated_at"]
NODE_TYPES = {"action_ref": "int", "cost_text": "decimal", "legacy_code": "int"}


def nodes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cost_nodes")


def links(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cost_links")


def distinct_nodes(raw: DataFrame) -> DataFrame:
    """One row per ``node_id``: redelivered copies of a node row count once.

    Rows sharing an id are copies in a well-formed export; where they are not,
    :func:`validate_nodes` quarantines the id and this keeps one of its rows.
    """
    return raw.dropDuplicates(["node_id"])


def typed_nodes(raw: DataFrame) -> DataFrame:
    """``(node_id, kind, action_id, cost, legacy_id, valid)`` per node id."""
    one = distinct_nodes(raw)
    return one.select(
        "node_id", "kind",
        to_int(F.col("action_ref")).alias("action_id"),
        to_decimal(F.col("cost_text")).alias("cost"),
        wrap_to_int(F.col("legacy_code")).alias("legacy_id"),
    ).withColumn("valid", F.col("action_id").isNotNull() & F.col("cost").isNotNull())


def validate_nodes(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)`` node rows.

    Valid rows are typed ``(node_id, kind, action_id, cost)``. Quarantined rows keep their
    raw columns plus ``reason``: 'conflicting_rows', 'bad_action_ref' or 'bad_cost'.
    """
    exact = raw.dropDuplicates()
    per_id = exact.groupBy("node_id").agg(F.count(F.lit(1)).alias("versions"), F.any_value(F.struct(*NODE_COLS)).alias("row"))
    rows = per_id.select("versions", "row.*")
    typed = rows.withColumn("action_id", to_int(F.col("action_ref"))).withColumn("cost", to_decimal(F.col("cost_text")))
    reason = (
        F.when(F.col("versions") > 1, F.lit("conflicting_rows"))
        .when(F.col("action_id").isNull(), F.lit("bad_action_ref"))
        .when(F.col("cost").isNull(), F.lit("bad_cost"))
    )
    typed = typed.withColumn("reason", reason)
    valid = typed.where(F.col("reason").isNull()).select("node_id", "kind", "action_id", "cost")
    conflicting = exact.join(per_id.where(F.col("versions") > 1).select("node_id"), "node_id", "left_semi").withColumn(
        "reason", F.lit("conflicting_rows")
    )
    bad = typed.where(F.col("reason").isNotNull() & (F.col("versions") == 1)).select(*NODE_COLS, "reason")
    return valid, bad.unionByName(conflicting.select(*NODE_COLS, "reason"))


def validate_links(raw_links: DataFrame, valid_nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)`` links: both endpoints must be valid nodes; parallel links stay."""
    ids = valid_nodes.select("node_id")
    s = ids.select(F.col("node_id").alias("src"), F.lit(True).alias("src_ok"))
    d = ids.select(F.col("node_id").alias("dst"), F.lit(True).alias("dst_ok"))
    tagged = raw_links.join(s, "src", "left").join(d, "dst", "left")
    reason = F.when(F.col("src_ok").isNull(), F.lit("invalid_src")).when(F.col("dst_ok").isNull(), F.lit("invalid_dst"))
    tagged = tagged.withColumn("reason", reason).drop("src_ok", "dst_ok")
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def valid_graph(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    valid, _ = validate_nodes(nodes(spark, root))
    good_links, _ = validate_links(links(spark, root), valid)
    return valid, good_links


def _reader(raw: DataFrame, column: str, value) -> DataFrame:
    one = distinct_nodes(raw).select("node_id", column, value.alias("value"))
    return one.withColumn("ok", F.col("value").isNotNull())


def action_ref_to_int(spark: SparkSession, root: str) -> DataFrame:
    """``action_ref`` read as a strict 32-bit whole number (null and ``ok`` false on failure)."""
    return _reader(nodes(spark, root), "action_ref", to_int(F.col("action_ref")))


def action_ref_to_long(spark: SparkSession, root: str) -> DataFrame:
    """``action_ref`` read as a strict 64-bit whole number."""
    return _reader(nodes(spark, root), "action_ref", to_long(F.col("action_ref")))


def cost_text_to_decimal(spark: SparkSession, root: str) -> DataFrame:
    """``cost_text`` read as an exact ``DECIMAL(30,12)``."""
    return _reader(nodes(spark, root), "cost_text", to_decimal(F.col("cost_text")))


def legacy_code_to_int(spark: SparkSession, root: str) -> DataFrame:
    """``legacy_code`` narrowed to 32 bits by keeping its low bits (wrapping)."""
    return _reader(nodes(spark, root), "legacy_code", to_int(F.col("legacy_code"), T.LongType()))


def cost_nodes_typed(spark: SparkSession, root: str) -> DataFrame:
    """Typed cost nodes: action id as a strict 32-bit integer, cost as an exact decimal,
    legacy code wrapped to 32 bits, and a validity flag."""
    return typed_nodes(nodes(spark, root))


def load_nodes_job(raw: DataFrame, out: str, strict: bool = False) -> DataFrame:
    """Write the typed node table to ``out/nodes`` and return the unreadable values, written to ``out/unreadable``.

    The typed table holds every column of the nodes without an unreadable value. With
    ``strict`` the first such value fails the job instead, with the name of its column.
    """
    rows = raw.dropDuplicates()
    typed = coerce_columns(rows, NODE_TYPES, on_error="raise" if strict else "null")
    write_table(typed if strict else typed.dropna(subset=list(NODE_TYPES)), f"{out}/nodes")
    return write_table(unreadable_values(rows, NODE_TYPES, "node_id"), f"{out}/unreadable")


def cost_nodes_load_job(spark: SparkSession, root: str) -> DataFrame:
    """The raw cost node export loaded into typed columns; returns every value that cannot be read, with its reason."""
    return load_nodes_job(nodes(spark, root), run_folder(spark, "cost_nodes_load"))


def cost_graph_validate(spark: SparkSession, root: str) -> DataFrame:
    """Data problems: ``(node_id, issue, rows)`` for repeated rows, conflicting rows, unlisted endpoints."""
    raw = nodes(spark, root)
    groups = raw.groupBy(*NODE_COLS).agg(F.count(F.lit(1)).alias("copies"))
    per_id = groups.groupBy("node_id").agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    repeated = per_id.where(F.col("rows") > F.col("distinct_rows")).select("node_id", F.lit("repeated_row").alias("issue"), "rows")
    conflicting = per_id.where(F.col("distinct_rows") > 1).select("node_id", F.lit("conflicting_rows").alias("issue"), "rows")
    named = links(spark, root).select(F.explode(F.array_distinct(F.array("src", "dst"))).alias("node_id"))
    counted = named.groupBy("node_id").agg(F.count(F.lit(1)).alias("rows"))
    unlisted = counted.join(raw.select("node_id"), "node_id", "left_anti").select("node_id", F.lit("unlisted_endpoint").alias("issue"), "rows")
    return repeated.unionByName(conflicting).unionByName(unlisted).withColumn("rows", F.col("rows").cast("long"))


def cost_graph_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Every listed node and link endpoint: ``(node_id, kind, cost_text, listed)``."""
    one = distinct_nodes(nodes(spark, root)).select(F.col("node_id").alias("id"), "kind", "cost_text")
    out = graph_vertices(one, links(spark, root))
    return out.select(F.col("id").alias("node_id"), "kind", "cost_text", "listed")


def cost_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct vertex id that sends or receives a cost link."""
    return endpoints(links(spark, root), name="node_id")


def cost_in_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Incoming cost links per receiving vertex, parallel links counted each time."""
    return in_degrees(links(spark, root), name="node_id")


def cost_out_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Outgoing cost links per sending vertex, parallel links counted each time."""
    return out_degrees(links(spark, root), name="node_id")


def cost_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Both degrees of every listed node and link endpoint, zero-filled."""
    return degrees(links(spark, root), nodes(spark, root).select("node_id"), name="node_id")


def cost_sources(spark: SparkSession, root: str) -> DataFrame:
    """Vertices with no in-link, isolated ones included, with their out-degree."""
    return sources(links(spark, root), nodes(spark, root).select("node_id"), name="node_id")


def cost_triplets(spark: SparkSession, root: str) -> DataFrame:
    """Every cost link with the attributes of both of its endpoints."""
    one = distinct_nodes(nodes(spark, root)).select(F.col("node_id").alias("id"), "kind", "cost_text")
    t = triplets(one, links(spark, root).select("src", "dst"), ["kind", "cost_text"])
    return t.select("src", "dst", "src_kind", "src_cost_text", "dst_kind", "dst_cost_text")


def cost_drop_isolated(spark: SparkSession, root: str) -> DataFrame:
    """The listed cost nodes that take part in at least one link."""
    one = distinct_nodes(nodes(spark, root)).select(F.col("node_id").alias("id"), "kind")
    return drop_isolated(one, links(spark, root)).select(F.col("id").alias("node_id"), "kind")


def cost_inflow_one_round(spark: SparkSession, root: str) -> DataFrame:
    """One round of equal-share cost messages over the valid graph: ``(node_id, inflow, senders)``."""
    valid, good = valid_graph(spark, root)
    flow = one_round_inflow(valid.select(F.col("node_id").alias("id"), "cost"), good)
    return flow.select(F.col("id").alias("node_id"), F.col("inflow").cast("double").alias("inflow"), "senders")


def cost_mode_gap(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative and conserving totals per valid node and their difference."""
    valid, good = valid_graph(spark, root)
    v = cut_lineage(valid.select(F.col("node_id").alias("id"), "cost"))
    good = cut_lineage(good.select("src", "dst"))
    con, _ = rollup_conserving(v, good)  # raises on a cycle, which the other mode would follow without end
    cum, _ = rollup_cumulative(v, good)
    both = v.select("id").join(cum.select("id", F.col("cost").alias("cum")), "id").join(con.select("id", F.col("total").alias("con")), "id")
    return both.select(
        F.col("id").alias("node_id"), F.col("cum").cast("double").alias("cumulative"), F.col("con").cast("double").alias("conserving"),
        (F.col("cum") - F.col("con")).cast("double").alias("gap"),
    )


def cost_rollup_by_kind(spark: SparkSession, root: str) -> DataFrame:
    """Conserved totals summed per node kind, with each kind's share of all own costs.

    With nothing lost on the way, the kinds without out-links (divisions) hold close to
    a share of 1: a check that the roll-up conserves what it moves.
    """
    valid, good = valid_graph(spark, root)
    valid = cut_lineage(valid.select("node_id", "kind", "cost"))
    totals, _ = rollup_conserving(valid.select(F.col("node_id").alias("id"), "cost"), good)
    per_node = valid.join(totals.withColumnRenamed("id", "node_id"), "node_id")
    per_kind = per_node.groupBy("kind").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.sum(F.col("cost").cast("double")).alias("own"),
        F.sum(F.col("total").cast("double")).alias("total"),
    )
    # one row per kind, so the total over all kinds is a window over a handful of rows
    everything = F.sum("own").over(Window.partitionBy())
    return per_kind.select("kind", "nodes", "total", (F.col("total") / everything).alias("share"))


def rollup_job(raw_nodes: DataFrame, raw_links: DataFrame, out: str, mode: str = "cumulative", max_iter: int = 100) -> DataFrame:
    """Validate, quarantine, roll up and write; returns the written result table.

    Writes ``out/quarantine_nodes``, ``out/quarantine_links`` and ``out/result``. The
    result holds ``(node_id, kind, action_id, cost)`` in cumulative mode and
    ``(node_id, kind, action_id, total)`` in conserving mode, as doubles. The cumulative
    mode raises when not settled after ``max_iter`` rounds, the conserving mode when the
    valid graph has a cycle.
    """
    valid, bad_nodes = validate_nodes(raw_nodes)
    valid = cut_lineage(valid)
    good, bad_links = validate_links(raw_links, valid)
    write_table(bad_nodes, f"{out}/quarantine_nodes")
    write_table(bad_links, f"{out}/quarantine_links")
    v = valid.select(F.col("node_id").alias("id"), "cost")
    if mode == "cumulative":
        rolled, _ = rollup_cumulative(v, good, max_iter=max_iter)
        value = F.col("cost").cast("double").alias("cost")
    elif mode == "conserving":
        rolled, _ = rollup_conserving(v, good)
        value = F.col("total").cast("double").alias("total")
    else:
        raise ValueError("mode must be 'cumulative' or 'conserving'")
    result = valid.drop("cost").join(rolled.withColumnRenamed("id", "node_id"), "node_id").select("node_id", "kind", "action_id", value)
    return write_table(result, f"{out}/result")


def cost_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative roll-up of the validated cost graph, written to a fresh run folder."""
    return rollup_job(nodes(spark, root), links(spark, root), run_folder(spark, "cost_rollup"), "cumulative")


def cost_rollup_conserving_job(spark: SparkSession, root: str) -> DataFrame:
    """Conserving roll-up of the validated cost graph, written to a fresh run folder."""
    return rollup_job(nodes(spark, root), links(spark, root), run_folder(spark, "cost_rollup_conserving"), "conserving")


def attribution_job(raw_nodes: DataFrame, raw_links: DataFrame, out: str) -> DataFrame:
    """Write where the cost of each valid node ends up to ``out/attribution``, and return that table.

    One row for each node and final receiver that it reaches: ``(node_id, sink_id, share, amount)``.
    Raises when the valid graph has a cycle.
    """
    valid, good = _valid_parts(raw_nodes, raw_links)
    shares = attribute_to_sinks(valid.select(F.col("node_id").alias("id")), good)
    named = shares.select(F.col("id").alias("node_id"), F.col("sink").alias("sink_id"), "share").join(valid.select("node_id", "cost"), "node_id")
    return write_table(named.select("node_id", "sink_id", "share", (F.col("cost").cast("double") * F.col("share")).alias("amount")), f"{out}/attribution")


def cost_attribution_job(spark: SparkSession, root: str) -> DataFrame:
    """How much of every node's own cost ends up in each final receiver, written to a fresh run folder."""
    return attribution_job(nodes(spark, root), links(spark, root), run_folder(spark, "cost_attribution"))


def cost_costliest_chain_job(spark: SparkSession, root: str) -> DataFrame:
    """The costliest chain of nodes into each final receiver: ``(sink_id, path, chain_cost)``, written to a fresh run folder."""
    valid, good = _valid_parts(nodes(spark, root), links(spark, root))
    chains = costliest_chains(valid.select(F.col("node_id").alias("id"), "cost"), good)
    return write_table(chains.withColumnRenamed("sink", "sink_id"), f"{run_folder(spark, 'cost_costliest_chain')}/chains")


def _valid_parts(raw_nodes: DataFrame, raw_links: DataFrame) -> tuple[DataFrame, DataFrame]:
    valid = cut_lineage(validate_nodes(raw_nodes)[0])
    return valid, validate_links(raw_links, valid)[0].select("src", "dst")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Roll costs up a validated dependency graph.")
    parser.add_argument("--nodes", required=True, help="Parquet path of the raw node rows")
    parser.add_argument("--links", required=True, help="Parquet path of the links")
    parser.add_argument("--out", required=True, help="new folder for the result and quarantine tables")
    parser.add_argument("--mode", default="cumulative", choices=["cumulative", "conserving"])
    parser.add_argument("--max-iter", type=int, default=100)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("keygraph-cost-rollup").getOrCreate()
    rollup_job(spark.read.parquet(args.nodes), spark.read.parquet(args.links), args.out, args.mode, args.max_iter)


if __name__ == "__main__":
    main()


# Reference SQL (DuckDB, tables as views under their names) for the queries above; the
# tests compare each query with it.

_ONE_NODE = "nodes1 AS (SELECT DISTINCT ON (node_id) * FROM cost_nodes)"
_WHOLE = r"regexp_full_match(action_ref, '[+-]?[0-9]+')"
_NUMBER = r"regexp_full_match(cost_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
_EXACT_COST = (
    f"CASE WHEN {_NUMBER} AND (TRY_CAST(cost_text AS DECIMAL(38,20)) IS NULL "
    "OR TRY_CAST(cost_text AS DECIMAL(38,20)) = TRY_CAST(cost_text AS DECIMAL(30,12))) "
    "THEN TRY_CAST(cost_text AS DECIMAL(30,12)) END"
)
_ACTION_INT = f"CASE WHEN {_WHOLE} THEN TRY_CAST(action_ref AS INTEGER) END"
_WRAPPED = (
    "CAST(CASE WHEN ((legacy_code % 4294967296) + 4294967296) % 4294967296 >= 2147483648 "
    "THEN ((legacy_code % 4294967296) + 4294967296) % 4294967296 - 4294967296 "
    "ELSE ((legacy_code % 4294967296) + 4294967296) % 4294967296 END AS INTEGER)"
)
_VALID_GRAPH = f"""
distinct_rows AS (SELECT DISTINCT * FROM cost_nodes),
single AS (SELECT node_id FROM distinct_rows GROUP BY node_id HAVING count(*) = 1),
valid AS (
  SELECT node_id, kind, {_ACTION_INT} AS action_id, {_EXACT_COST} AS cost
  FROM distinct_rows WHERE node_id IN (SELECT node_id FROM single)
),
vnodes AS (SELECT * FROM valid WHERE action_id IS NOT NULL AND cost IS NOT NULL),
vlinks AS (SELECT src, dst FROM cost_links
           WHERE src IN (SELECT node_id FROM vnodes) AND dst IN (SELECT node_id FROM vnodes)),
outdeg AS (SELECT src, count(*) AS d FROM vlinks GROUP BY src)"""

STRICT_INT_READ_SQL = f"""
WITH {_ONE_NODE}
SELECT node_id, action_ref, {_ACTION_INT} AS value, ({_ACTION_INT}) IS NOT NULL AS ok FROM nodes1"""

UNREADABLE_VALUES_SQL = f"""
WITH rows1 AS (SELECT DISTINCT * FROM cost_nodes)
SELECT node_id, 'action_ref' AS column_name, action_ref AS value,
       CASE WHEN action_ref IS NULL THEN 'null' WHEN {_WHOLE} THEN 'does_not_fit' ELSE 'not_a_number' END AS reason
FROM rows1 WHERE ({_ACTION_INT}) IS NULL
UNION ALL
SELECT node_id, 'cost_text', cost_text,
       CASE WHEN cost_text IS NULL THEN 'null' WHEN {_NUMBER} THEN 'does_not_fit' ELSE 'not_a_number' END
FROM rows1 WHERE ({_EXACT_COST}) IS NULL
UNION ALL
SELECT node_id, 'legacy_code', NULL, 'null' FROM rows1 WHERE legacy_code IS NULL"""

STRICT_LONG_READ_SQL = f"""
WITH {_ONE_NODE}
SELECT node_id, action_ref, CASE WHEN {_WHOLE} THEN TRY_CAST(action_ref AS BIGINT) END AS value,
       (CASE WHEN {_WHOLE} THEN TRY_CAST(action_ref AS BIGINT) END) IS NOT NULL AS ok FROM nodes1"""

EXACT_DECIMAL_READ_SQL = f"""
WITH {_ONE_NODE}
SELECT node_id, cost_text, {_EXACT_COST} AS value, ({_EXACT_COST}) IS NOT NULL AS ok FROM nodes1"""

WRAPPED_INT_READ_SQL = f"""
WITH {_ONE_NODE}
SELECT node_id, legacy_code, {_WRAPPED} AS value, legacy_code IS NOT NULL AS ok FROM nodes1"""

TYPED_NODES_SQL = f"""
WITH {_ONE_NODE}
SELECT node_id, kind, {_ACTION_INT} AS action_id, {_EXACT_COST} AS cost, {_WRAPPED} AS legacy_id,
       ({_ACTION_INT}) IS NOT NULL AND ({_EXACT_COST}) IS NOT NULL AS valid
FROM nodes1"""

GRAPH_PROBLEMS_SQL = """
WITH g AS (SELECT node_id, kind, action_ref, cost_text, legacy_code, label, updated_at, count(*) AS c
           FROM cost_nodes GROUP BY ALL),
p AS (SELECT node_id, sum(c) AS rows, count(*) AS d FROM g GROUP BY node_id),
named AS (SELECT unnest(list_distinct([src, dst])) AS node_id FROM cost_links),
e AS (SELECT node_id, count(*) AS rows FROM named GROUP BY node_id)
SELECT node_id, 'repeated_row' AS issue, CAST(rows AS BIGINT) AS rows FROM p WHERE rows > d
UNION ALL SELECT node_id, 'conflicting_rows', CAST(rows AS BIGINT) FROM p WHERE d > 1
UNION ALL SELECT node_id, 'unlisted_endpoint', rows FROM e
  WHERE NOT EXISTS (SELECT 1 FROM cost_nodes n WHERE n.node_id = e.node_id)"""

GRAPH_VERTICES_SQL = f"""
WITH {_ONE_NODE},
ids AS (SELECT node_id FROM nodes1 UNION SELECT src FROM cost_links UNION SELECT dst FROM cost_links)
SELECT ids.node_id, n.kind, n.cost_text, n.node_id IS NOT NULL AS listed
FROM ids LEFT JOIN nodes1 n ON n.node_id = ids.node_id"""

ENDPOINTS_SQL = "SELECT src AS node_id FROM cost_links UNION SELECT dst FROM cost_links"

IN_DEGREES_SQL = "SELECT dst AS node_id, count(*) AS in_degree FROM cost_links GROUP BY dst"

OUT_DEGREES_SQL = "SELECT src AS node_id, count(*) AS out_degree FROM cost_links GROUP BY src"

_DEGREES = """
ids AS (SELECT node_id FROM cost_nodes UNION SELECT src FROM cost_links UNION SELECT dst FROM cost_links),
deg AS (
  SELECT ids.node_id,
         (SELECT count(*) FROM cost_links l WHERE l.dst = ids.node_id) AS in_degree,
         (SELECT count(*) FROM cost_links l WHERE l.src = ids.node_id) AS out_degree
  FROM ids)"""

DEGREES_SQL = f"WITH {_DEGREES} SELECT node_id, in_degree, out_degree FROM deg"

SOURCES_SQL = f"WITH {_DEGREES} SELECT node_id, out_degree FROM deg WHERE in_degree = 0"

TRIPLETS_SQL = f"""
WITH {_ONE_NODE}
SELECT l.src, l.dst, s.kind AS src_kind, s.cost_text AS src_cost_text, d.kind AS dst_kind, d.cost_text AS dst_cost_text
FROM cost_links l JOIN nodes1 s ON s.node_id = l.src JOIN nodes1 d ON d.node_id = l.dst"""

LINKED_NODES_SQL = f"""
WITH {_ONE_NODE}
SELECT node_id, kind FROM nodes1
WHERE node_id IN (SELECT src FROM cost_links UNION SELECT dst FROM cost_links)"""

ONE_ROUND_INFLOW_SQL = f"""
WITH {_VALID_GRAPH}
SELECT l.dst AS node_id, sum(CAST(v.cost AS DOUBLE) / o.d) AS inflow, count(DISTINCT l.src) AS senders
FROM vlinks l JOIN vnodes v ON v.node_id = l.src JOIN outdeg o ON o.src = l.src
GROUP BY l.dst"""

CONSERVING_TOTALS_SQL = f"""
WITH RECURSIVE {_VALID_GRAPH},
flow(node_id, amount, depth) AS (
  SELECT node_id, CAST(cost AS DOUBLE), 0 FROM vnodes
  UNION ALL
  SELECT l.dst, f.amount / o.d, f.depth + 1
  FROM flow f JOIN vlinks l ON l.src = f.node_id JOIN outdeg o ON o.src = f.node_id
  WHERE f.depth < 100
)
SELECT v.node_id, v.kind, v.action_id, sum(f.amount) AS total
FROM vnodes v JOIN flow f ON f.node_id = v.node_id
GROUP BY v.node_id, v.kind, v.action_id"""

COST_BY_KIND_SQL = f"""
SELECT t.kind, count(*) AS nodes, sum(t.total) AS total,
       sum(t.total) / (SELECT sum(CAST(cost AS DOUBLE)) FROM (WITH {_VALID_GRAPH} SELECT cost FROM vnodes) c) AS share
FROM ({CONSERVING_TOTALS_SQL}) t GROUP BY t.kind"""
