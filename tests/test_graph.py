"""Connected components on built graphs: long paths, stars, cycles and lone nodes."""

import random

from sightline import workspace
from sightline.operators.graph import connected_components


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    ids = [f"n{i:04d}" for i in range(400)]
    rng.shuffle(ids)
    path = ids[:200]
    edges = list(zip(path, path[1:]))
    star = ids[200:260]
    edges += [(star[0], s) for s in star[1:]]
    cycle = ids[260:300]
    edges += list(zip(cycle, cycle[1:] + cycle[:1]))
    edges += [(ids[300], ids[300])]  # a self loop, ignored
    nodes = ids  # ids[300:] are alone
    ndf = spark.createDataFrame([(n,) for n in nodes], "id string")
    edf = spark.createDataFrame(edges, "src string, dst string")
    got = connected_components(spark, ndf, edf, workspace.new_run_dir(spark, "graph_test"))
    assert {r["id"]: r["component"] for r in got.collect()} == union_find(nodes, edges)
