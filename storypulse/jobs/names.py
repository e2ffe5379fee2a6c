"""Named entity analysis: which entities the posts mention, how often, and with what engagement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from storypulse.jobs.ingest import read_current_posts
from storypulse.operators import entities
from storypulse.parallel import rebalance_if_small
from storypulse.sources.scratch import materialize
from storypulse.sources.tables import write_tables
from storypulse.sources.word_lists import WordLists


def study_names(
    spark: SparkSession,
    posts_location: str,
    output_dir: str,
    word_lists_dir: str | None = None,
) -> DataFrame:
    """Extract named entities from the full text of each post's latest fetch and return the written ``names`` table.

    Also writes ``top_entities``, per-post ``entity_counts`` and ``entity_density`` to ``output_dir``.
    A rerun overwrites all of them. Only the gazetteer is read from ``word_lists_dir``.
    """
    gazetteer = entities.build_gazetteer_lookup(
        WordLists(spark, word_lists_dir)["gazetteer"]
    )
    annotated = entities.with_entities(
        rebalance_if_small(read_current_posts(spark, posts_location)), gazetteer
    )
    posts = materialize(
        annotated.select("post_id", "note_count", "entities"), "post-entities"
    )
    posts_with_counts = posts.withColumn("entity_count", size("entities"))
    tables = {
        "names": entities.entity_statistics(posts),
        "top_entities": entities.most_mentioned(posts),
        "entity_counts": posts_with_counts.select("post_id", "entity_count"),
        "entity_density": entities.mention_density(posts_with_counts),
    }
    return write_tables(tables, output_dir)["names"]
