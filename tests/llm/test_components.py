import random

from ledgerlake.llm import components


def test_components_match_union_find(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(1000, 1100)] + [(5000, i) for i in range(4000, 4050)] + [(7, 7), (7, 7)]
    links += [(rng.randrange(10, 600), rng.randrange(10, 600)) for _ in range(350)]
    parent = {x: x for link in links for x in link}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    found = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert len(found) == len(parent) and dict(found) == {x: top(x) for x in parent}
    assert components.connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_links_inside_a_group_go_into_one_round_only(spark, monkeypatch):
    kept, write = [], components.materialize

    def counted(df, path, *rest):
        out = write(df, path, *rest)
        if out.columns == ["a", "b"]:
            kept.append(out.count())
        return out

    monkeypatch.setattr(components, "materialize", counted)
    dense = [(a, b) for a in range(40) for b in range(a)]
    found = components.connected_components(spark.createDataFrame([*dense, (39, 100), (100, 101)], "a bigint, b bigint"))
    assert {r.component for r in found.collect()} == {0} and sum(kept) < 10
