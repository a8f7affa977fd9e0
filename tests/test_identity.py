"""Identity groups equal the connected components found by a union-find over shared keys."""

import random

from emporium.plans.customers import connected_identities


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for cid, key in edges:
        find(cid)
        if key in by_key:
            parent[find(cid)] = find(by_key[key])
        else:
            by_key[key] = cid
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), []).append(cid)
    return {cid: (min(g), len(g)) for g in groups.values() for cid in g}


def test_long_chain_and_hot_key_match_union_find(spark):
    rng = random.Random(5)
    ids = list(range(1, 25))
    rng.shuffle(ids)
    # Made-up keys: a chain where neighbours share one key, a star around one hot e-mail, a loner.
    edges = [(ids[i], f"k{i}") for i in range(len(ids) - 1)] + [(ids[i + 1], f"k{i}") for i in range(len(ids) - 1)]
    edges += [(c, "e:shared@example.test") for c in range(500, 560)] + [(999, "p:5550100")]
    df = spark.createDataFrame(edges, "customer_id bigint, key string").distinct()
    got = {r["customer_id"]: (r["identity_id"], r["identity_size"]) for r in connected_identities(df).collect()}
    assert got == _components(edges)
    assert got[ids[0]] == (1, 24)
