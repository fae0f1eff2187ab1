"""Mesh network health from node link reports (``peer_links``).

Each node of a wireless mesh reports the peers its radio interfaces hear.
These jobs turn the reports into a link table with a quality verdict per
link, group nodes into networks (connected components over all links) and
decide per network whether every node can reach every other over good links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casekit.operators.graph import bfs_levels, connected_components
from casekit.operators.links import (flatten_links, interface_owners, lift_links_to_nodes,
                                     node_pairs, parse_reports, report_rejects)
from casekit.session import checkpoint, scratch_path
from casekit.sources.tables import read_table

REPORT_SCHEMA = "network_id long, n_members long, members array<long>, verdict string"


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_reports(read_table(spark, data_dir, "peer_links").select("node", "blob"))


def mesh_link_table(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """One row per reporting interface and peer with its modulation index and quality.

    Links without a modulation index carry mcs 0 and count as bad.  They are
    written as JSON to ``bad-links`` under ``out_path``, and reports that are not
    valid JSON, with node and reason, to ``rejects``.
    """
    parsed = checkpoint(_parsed(spark, data_dir))
    links = flatten_links(parsed)
    path = out_path or scratch_path(spark, "mesh-links")
    report_rejects(parsed).select("node", "reason").write.mode("errorifexists").json(f"{path}/rejects")
    links_without_mcs(links).write.mode("errorifexists").json(f"{path}/bad-links")
    return links


def mesh_report_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports that could not be parsed, with node and reason."""
    return report_rejects(_parsed(spark, data_dir)).select("node", "reason")


def links_without_mcs(links: DataFrame) -> DataFrame:
    """Links whose bitrate names no modulation index."""
    return links.where(F.regexp_extract(F.coalesce("rx_bitrate", F.lit("")), r"VHT-MCS \d", 0) == "")


def mesh_bad_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links whose reported bit rate names no modulation index, to be inspected; the rate is copied unchanged."""
    return links_without_mcs(flatten_links(_parsed(spark, data_dir))).select("node", "src", "dst", "rx_bitrate")


def _node_links(spark: SparkSession, data_dir: str):
    parsed = checkpoint(_parsed(spark, data_dir))
    links = flatten_links(parsed)
    lifted, rejects = lift_links_to_nodes(links, interface_owners(parsed))
    vertices = parsed.where(F.col("parsed").isNotNull()).select(F.col("node").alias("id")).distinct()
    return vertices, checkpoint(lifted), rejects


def mesh_unknown_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links whose peer interface belongs to no reporting node."""
    return _node_links(spark, data_dir)[2]


def network_health(vertices: DataFrame, pairs: DataFrame) -> DataFrame:
    """Networks with their members and a verdict.

    ``vertices``: ``(id)``; ``pairs``: directed ``(src_node, dst_node, good)``.
    A network is a connected component over all pairs, ignoring direction
    and quality, identified by its smallest member.  Its verdict is
    ``single_node``, ``connected`` when the good pairs make it strongly
    connected (checked by a forward and a backward search from the smallest
    member reaching everyone), or ``broken``.
    """
    comp = checkpoint(connected_components(vertices, pairs, "id", "src_node", "dst_node"))
    sizes = comp.groupBy("component").agg(
        F.count("*").alias("n_members"), F.sort_array(F.collect_list("id")).alias("members"))
    good = pairs.where("good").select(F.col("src_node").alias("src"), F.col("dst_node").alias("dst"))
    roots = sizes.where(F.col("n_members") > 1).select(
        F.col("component").alias("root"), F.col("component").alias("node"))
    fwd = bfs_levels(good, roots).groupBy("root").agg(F.count("*").alias("fwd"))
    back = bfs_levels(good.select(F.col("dst").alias("src"), F.col("src").alias("dst")),
                      roots).groupBy("root").agg(F.count("*").alias("back"))
    reach = fwd.join(back, "root", "full").withColumnRenamed("root", "component")
    joined = sizes.join(reach, "component", "left")
    verdict = (F.when(F.col("n_members") == 1, F.lit("single_node"))
               .when((F.col("fwd") == F.col("n_members")) & (F.col("back") == F.col("n_members")),
                     F.lit("connected"))
               .otherwise(F.lit("broken")))
    return joined.select(F.col("component").alias("network_id"), "n_members", "members",
                         verdict.alias("verdict"))


def mesh_network_report(spark: SparkSession, data_dir: str, out_path: str | None = None
                        ) -> DataFrame:
    """Networks, members and health verdicts, written as JSON and read back.

    Links whose peer belongs to no reporting node are written beside the
    report, to the same path with ``-unknown-peers`` added.
    The collected member list of one network is bounded by the mesh size
    (a few dozen radios), not by the data.
    """
    vertices, lifted, rejects = _node_links(spark, data_dir)
    report = network_health(vertices, node_pairs(lifted))
    path = out_path or scratch_path(spark, "mesh-report")
    report.write.mode("errorifexists").json(path)
    rejects.write.mode("errorifexists").json(f"{path}-unknown-peers")
    return spark.read.schema(REPORT_SCHEMA).json(path)


def mesh_undirected_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One edge per unordered node pair with its strongest link and link count."""
    _, lifted, _ = _node_links(spark, data_dir)
    pairs = lifted.where(F.col("src_node") != F.col("dst_node")).select(
        F.least("src_node", "dst_node").alias("a"), F.greatest("src_node", "dst_node").alias("b"),
        "mcs")
    return pairs.groupBy("a", "b").agg(F.max("mcs").alias("weight"),
                                       F.count("*").alias("n_links"))


def symmetric_adjacency(edges: DataFrame) -> DataFrame:
    """Both directions of every undirected edge ``(a, b, weight)``."""
    return edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), "weight").unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"), "weight"))


_REPAIRED_SQL = """
WITH r AS (
  SELECT node, blob,
    replace(replace(replace(replace(replace(replace(replace(replace(blob,
      '"{', '{'), '{"', '{'), '"}', '}'), '}"', '}'), '",', ','), ',"', ','), '":', ':'), ':"', ':')
      AS j
  FROM peer_links),
p AS (SELECT node, blob, j FROM r WHERE json_valid(j)),
i AS (SELECT node, blob, k.key AS dst, k.value AS iface FROM p, json_each(p.j) k),
l AS (SELECT node, blob, dst, e.key AS src, e.value ->> 'rx_bitrate' AS rx_bitrate
      FROM i, json_each(i.iface -> 'links') e),
c AS (SELECT node, dst, src, arg_max(rx_bitrate, blob) AS rx_bitrate FROM l GROUP BY node, dst, src),
links AS (
  SELECT node, src, dst, rx_bitrate,
         coalesce(TRY_CAST(nullif(regexp_extract(rx_bitrate, 'VHT-MCS (\\d+)', 1), '') AS INTEGER), 0)
           AS mcs
  FROM c)
"""

MESH_LINK_TABLE_SQL = _REPAIRED_SQL + """
SELECT node, src, dst, rx_bitrate, mcs,
       coalesce((right(src, 1) = '3' AND mcs >= 6) OR (right(src, 1) = '4' AND mcs >= 8), false)
         AS good
FROM links
"""

MESH_UNDIRECTED_EDGES_SQL = _REPAIRED_SQL + """,
owners AS (SELECT k.key AS iface, min(node) AS owner FROM p, json_each(p.j) k GROUP BY k.key),
lifted AS (SELECT o.owner AS s, l.node AS d, l.mcs FROM links l JOIN owners o ON o.iface = l.src)
SELECT least(s, d) AS a, greatest(s, d) AS b, max(mcs) AS weight, count(*) AS n_links
FROM lifted WHERE s <> d GROUP BY 1, 2
"""

MESH_REPORT_REJECTS_SQL = _REPAIRED_SQL.split("\np AS")[0].rstrip(",\n") + """
SELECT node, CASE WHEN blob IS NULL THEN 'missing' ELSE 'invalid_json' END AS reason
FROM r WHERE blob IS NULL OR NOT json_valid(j)
"""

MESH_BAD_LINKS_SQL = _REPAIRED_SQL + """
SELECT node, src, dst, rx_bitrate FROM links
WHERE NOT coalesce(regexp_matches(rx_bitrate, 'VHT-MCS [0-9]'), false)
"""
