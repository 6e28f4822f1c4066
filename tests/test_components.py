import random

from shelfprice.operators.components import connected_components


def union_find(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def found(spark, links):
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(rows) == len({r["node"] for r in rows})
    return {r["node"]: r["component"] for r in rows}


def test_chain_of_over_a_thousand_links(spark):
    ids = list(range(1500))
    random.Random(5).shuffle(ids)
    assert set(found(spark, list(zip(ids, ids[1:]))).values()) == {0}


def test_random_links_match_union_find(spark):
    draw = random.Random(7)
    links = [(draw.randrange(900), draw.randrange(900)) for _ in range(500)]
    links += [(3, 3), (None, 4), (5, None), (1, 2), (2, 1)] + [(2000, 2000 + i) for i in range(300)]
    assert found(spark, links) == union_find(links)


def test_no_links(spark):
    assert found(spark, []) == {}
