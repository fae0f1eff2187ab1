"""Mesh network verdicts against a plain Python search over the link table."""

from __future__ import annotations

from collections import defaultdict

import pytest

from casekit.plans import mesh as M


def reach(start, adj):
    seen, todo = {start}, [start]
    while todo:
        n = todo.pop()
        for m in adj[n]:
            if m not in seen:
                seen.add(m)
                todo.append(m)
    return seen


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_network_report_matches_python(spark, which, request, tmp_path):
    folder = request.getfixturevalue(which)
    parsed = M._parsed(spark, folder).where("parsed IS NOT NULL")
    vertices = {r["node"] for r in parsed.select("node").collect()}
    owners = {}
    for r in parsed.select("node", "parsed").collect():
        for iface in r["parsed"]:
            owners[iface] = min(owners.get(iface, r["node"]), r["node"])
    undirected, good = defaultdict(set), defaultdict(set)
    for r in M.mesh_link_table(spark, folder).collect():
        if r["src"] not in owners:
            continue
        a, b = owners[r["src"]], r["node"]
        if a == b:
            continue
        undirected[a].add(b)
        undirected[b].add(a)
        if r["good"]:
            good[a].add(b)
    want, done = {}, set()
    for v in sorted(vertices):
        if v in done:
            continue
        comp = reach(v, undirected)
        done |= comp
        members = sorted(comp)
        if len(members) == 1:
            verdict = "single_node"
        elif all(reach(m, good) >= comp for m in members):
            verdict = "connected"
        else:
            verdict = "broken"
        want[members[0]] = (len(members), members, verdict)
    got = {r["network_id"]: (r["n_members"], list(r["members"]), r["verdict"])
           for r in M.mesh_network_report(spark, folder, out_path=str(tmp_path / "r")).collect()}
    assert got == want
    if which == "sf001":
        assert {v for _, _, v in want.values()} == {"single_node", "connected", "broken"}


def test_link_table_writes_rejects_and_links_without_mcs(spark, odd_dir, tmp_path):
    links = M.mesh_link_table(spark, odd_dir, out_path=str(tmp_path / "links")).collect()
    bad = spark.read.schema("node long, src string, dst string").json(str(tmp_path / "links" / "bad-links")).collect()
    assert {tuple(r) for r in bad} == {(r["node"], r["src"], r["dst"]) for r in links
                                       if "VHT-MCS" not in (r["rx_bitrate"] or "")}
    rejects = spark.read.schema("node long, reason string").json(str(tmp_path / "links" / "rejects"))
    assert sorted(map(str, rejects.collect())) == sorted(map(str, M.mesh_report_rejects(spark, odd_dir).collect()))
