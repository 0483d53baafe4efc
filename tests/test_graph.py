"""Co-star graph jobs against a plain Python breadth-first search over actor pairs."""

import collections

from marquee.plans import graph
from marquee.sources.tables import Tables
from tests.util import data_root


def _python_graph(spark, scale):
    t = Tables(spark, data_root(scale))
    actors = {r[0] for r in t.actor.select("actor_id").collect()}
    casts = collections.defaultdict(set)
    for a, f in t.film_actor.select("actor_id", "film_id").collect():
        if a in actors:
            casts[f].add(a)
    nbrs = collections.defaultdict(set)
    for cast in casts.values():
        for a in cast:
            nbrs[a] |= cast - {a}
    return actors, nbrs


def _bfs(nbrs, src):
    dist = {src: 0}
    queue = collections.deque([src])
    while queue:
        v = queue.popleft()
        for u in nbrs[v]:
            if u not in dist:
                dist[u] = dist[v] + 1
                queue.append(u)
    return dist


def test_components(spark):
    for scale in ("sf0.01", "odd"):
        actors, nbrs = _python_graph(spark, scale)
        t = Tables(spark, data_root(scale))
        got = dict(graph.actor_costar_components(t.actor, t.film_actor).collect())
        assert set(got) == actors
        for a in actors:
            assert got[a] == min(_bfs(nbrs, a)), a


def test_degrees_of_separation(spark):
    from pyspark.sql import functions as F

    actors, nbrs = _python_graph(spark, "sf0.01")
    t = Tables(spark, data_root("sf0.01"))
    counts = collections.Counter(r[0] for r in t.film_actor.select("actor_id").collect() if r[0] in actors)
    src = min(counts, key=lambda a: (-counts[a], a))
    got = dict(graph.actor_degrees_of_separation(spark, t.actor, t.film_actor).collect())
    assert got == _bfs(nbrs, src)
    other = min(actors)
    one = spark.range(1).select(F.lit(other).cast("bigint").alias("actor_id"))
    assert dict(graph.actor_degrees_of_separation(spark, t.actor, t.film_actor, source=one).collect()) == _bfs(nbrs, other)
