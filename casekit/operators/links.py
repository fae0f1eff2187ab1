"""Mesh radio link reports as tables.

A node reports, per radio interface, the peers it hears and at what bitrate.
Reports arrive as JSON embedded in CSV quoting; these operators repair and
flatten them to one row per (node, interface, peer), classify link quality
from the modulation scheme, and lift interface links to node links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The CSV quoting doubles every quote and wraps the object in quotes.  These
# replacements undo it, applied in this order, each to all non-overlapping
# occurrences from the left.
QUOTE_REPAIRS = [('"{', '{'), ('{"', '{'), ('"}', '}'), ('}"', '}'),
                 ('",', ','), (',"', ','), ('":', ':'), (':"', ':')]

LINK_SCHEMA = ("map<string, struct<links: map<string, "
               "struct<rx_bitrate: string, signal: string>>>>")

# Minimum modulation index for a good link, by the last character of the
# peer's address: 3 marks a 5 GHz radio, 4 a 2.4 GHz radio.
GOOD_MCS = {"3": 6, "4": 8}


def repair_quotes(blob: Column) -> Column:
    out = blob
    for old, new in QUOTE_REPAIRS:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def parse_reports(reports: DataFrame, node: str = "node", blob: str = "blob") -> DataFrame:
    """``(node, blob, parsed)``: the repaired blob parsed, null when it is not valid JSON."""
    return reports.select(F.col(node).alias("node"), F.col(blob).alias("blob"),
                          F.from_json(repair_quotes(F.col(blob)), LINK_SCHEMA).alias("parsed"))


def report_rejects(parsed: DataFrame) -> DataFrame:
    """Reports that cannot be used, with a reason."""
    return parsed.where(F.col("parsed").isNull()).select(
        "node", F.when(F.col("blob").isNull(), F.lit("missing"))
        .otherwise(F.lit("invalid_json")).alias("reason"), "blob")


def mcs_index(rx_bitrate: Column) -> Column:
    """The integer after ``VHT-MCS ``; 0 when absent."""
    found = F.regexp_extract(rx_bitrate, r"VHT-MCS (\d+)", 1)
    return F.coalesce(F.nullif(found, F.lit("")).try_cast("int"), F.lit(0))


def is_good(peer: Column, mcs: Column) -> Column:
    last = F.substring(peer, -1, 1)
    cond = F.lit(False)
    for digit, floor in GOOD_MCS.items():
        cond = cond | ((last == digit) & (mcs >= floor))
    return F.coalesce(cond, F.lit(False))


def flatten_links(parsed: DataFrame) -> DataFrame:
    """One row per distinct (node, interface, peer) of the parsable reports.

    A node reported more than once contributes each link once, taking the
    peer entry from the report with the greatest blob text.  Direction is
    peer to reporter: ``src`` is the peer address, ``dst`` the interface.
    """
    ifaces = parsed.where(F.col("parsed").isNotNull()).select(
        "node", "blob", F.explode("parsed").alias("dst", "iface"))
    links = ifaces.select("node", "blob", "dst", F.explode("iface.links").alias("src", "entry"))
    chosen = links.groupBy("node", "dst", "src").agg(
        F.max_by("entry", "blob").alias("entry"))
    mcs = mcs_index(F.col("entry.rx_bitrate"))
    return chosen.select("node", "src", "dst", F.col("entry.rx_bitrate").alias("rx_bitrate"),
                         mcs.alias("mcs"), is_good(F.col("src"), mcs).alias("good"))


def interface_owners(parsed: DataFrame) -> DataFrame:
    """``(iface, owner)``: an interface belongs to the node whose report lists it
    as a top-level key (the smallest such node if several claim it)."""
    keys = parsed.where(F.col("parsed").isNotNull()).select(
        "node", F.explode(F.map_keys("parsed")).alias("iface"))
    return keys.groupBy("iface").agg(F.min("node").alias("owner"))


def lift_links_to_nodes(links: DataFrame, owners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Interface links as node links ``(src_node, dst_node, mcs, good)``.

    The reporting node owns ``dst``; the peer's owner comes from ``owners``.
    Links whose peer belongs to no node are returned separately as rejects.
    """
    joined = links.join(owners.select(F.col("iface").alias("src"), "owner"), "src", "left")
    lifted = joined.where(F.col("owner").isNotNull()).select(
        F.col("owner").alias("src_node"), F.col("node").alias("dst_node"), "src", "dst", "mcs",
        "good")
    rejects = joined.where(F.col("owner").isNull()).select(
        "node", "src", "dst", F.lit("unknown_peer").alias("reason"))
    return lifted, rejects


def node_pairs(lifted: DataFrame) -> DataFrame:
    """Directed node pairs, good if any of their links is; self pairs left out."""
    return lifted.where(F.col("src_node") != F.col("dst_node")).groupBy(
        "src_node", "dst_node").agg(F.bool_or("good").alias("good"))
