"""The actor co-star graph: components and degrees of separation.

Two actors are linked when they appear in the same film. Listing those links means
pairing every actor of a film with every other, which grows with the square of the
cast and explodes for the few actors who appear in very many films. These jobs work
on the actor-film bipartite graph instead (one edge per film_actor row): two actors
are linked exactly when they are two hops apart through a film, so

* connected components of actors are the components of the bipartite graph, and
* the co-star distance between actors is half their bipartite distance.

Both run as iterative Spark jobs (star contraction and breadth-first search) whose
per-step work is a join and an aggregate over film_actor. The loop on the driver only
decides when to stop; each step's state is checkpointed to the session's
checkpoint folder so lineage stays short and lost executors recompute little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.components import connected_components
from marquee.session import checkpoint_root
from marquee.sources.tables import Tables


def actor_film_edges(actor: DataFrame, film_actor: DataFrame) -> DataFrame:
    """Distinct (actor_id, film_id) edges of known actors."""
    return (
        film_actor.select("actor_id", "film_id")
        .join(actor.select("actor_id"), "actor_id", "left_semi")
        .distinct()
    )


def actor_costar_components(actor: DataFrame, film_actor: DataFrame) -> DataFrame:
    """Component id (smallest actor_id of the component) of every actor.

    Actors sort before films in the bipartite graph, so the smallest node of a component
    is its smallest actor. Actors without links keep their own id.
    """
    node = lambda kind, column: F.struct(F.lit(kind).alias("kind"), F.col(column).cast("long").alias("id"))
    links = actor_film_edges(actor, film_actor).select(node(0, "actor_id").alias("a"), node(1, "film_id").alias("b"))
    groups = connected_components(links).where("node.kind = 0").select(
        F.col("node.id").alias("actor_id"), F.col("component.id").alias("component_id")
    )
    return actor.select("actor_id").join(groups, "actor_id", "left").select(
        "actor_id", F.coalesce("component_id", "actor_id").alias("component_id")
    )


def most_cast_actor(actor: DataFrame, film_actor: DataFrame) -> DataFrame:
    """One-row frame with the actor having the most film_actor rows (ties: smallest id)."""
    counts = film_actor.join(actor.select("actor_id"), "actor_id", "left_semi").groupBy("actor_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.orderBy(F.col("n").desc(), F.col("actor_id")).limit(1).select("actor_id")


def actor_degrees_of_separation(spark: SparkSession, actor: DataFrame, film_actor: DataFrame,
                                source: DataFrame | None = None, checkpoint_every: int = 3) -> DataFrame:
    """Fewest co-star links from the source actor to every reachable actor.

    ``source`` is a one-row frame holding ``actor_id``; by default the actor with the
    most film_actor rows. Breadth-first search on the bipartite graph: the frontier's
    films are joined with their actors and actors not reached before join the next
    frontier with one more hop.
    """
    checkpoint_root(spark)
    edges = actor_film_edges(actor, film_actor).checkpoint()
    start = source if source is not None else most_cast_actor(actor, film_actor)
    reached = start.select("actor_id", F.lit(0).alias("hops")).checkpoint()
    frontier = reached
    hops = 0
    while True:
        hops += 1
        films = frontier.join(edges, "actor_id").select("film_id").distinct()
        nxt = (
            films.join(edges, "film_id").select("actor_id").distinct()
            .join(reached, "actor_id", "left_anti")
            .select("actor_id", F.lit(hops).alias("hops"))
        )
        nxt = nxt.checkpoint()
        if nxt.limit(1).count() == 0:
            break
        reached = reached.unionByName(nxt)
        if hops % checkpoint_every == 0:
            reached = reached.checkpoint()
        frontier = nxt
    return reached.select("actor_id", F.col("hops").cast("int"))


# ---------------------------------------------------------------------------
# jobs over a folder of tables


def actor_costar_components_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return actor_costar_components(t.actor, t.film_actor)


def actor_degrees_of_separation_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return actor_degrees_of_separation(spark, t.actor, t.film_actor)
