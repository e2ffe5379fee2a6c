"""Expand a seed sentiment lexicon for a corpus using word co-occurrence statistics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    count_if,
    greatest,
    inline_outer,
    least,
    lit,
    log,
    sqrt,
    struct,
    transform,
    when,
)

from storypulse.functions.arrays import array_sum, bind_once
from storypulse.functions.numeric import is_finite
from storypulse.functions.sentiment import lookup_keys
from storypulse.jobs.ingest import read_current_posts
from storypulse.operators.lookup import LookupFunction, LookupTable
from storypulse.parallel import rebalance_if_small
from storypulse.sources import files
from storypulse.sources.scratch import materialize
from storypulse.sources.tables import Tables, write_table
from storypulse.sources.word_lists import WordLists

WORD_TONES = "word_tones"
MAX_VALENCE = 4.0

# A valence sum that rounds to 0 at nine decimal places is treated as neutral.
_MIN_ABS_TONE = 5e-10


def _tone_counts(posts: DataFrame, seeds: LookupTable) -> DataFrame:
    """Count positive and negative posts per token, excluding its own valence. The null token holds corpus totals."""
    tokens = array_distinct(lookup_keys(col("text")))

    def compute_tones(lookup_valence: LookupFunction) -> Column:
        def score_token(token: Column) -> Column:
            return struct(
                token.alias("token"),
                coalesce(lookup_valence(token), lit(0.0)).alias("valence"),
            )

        def leave_one_out(scored: Column, total: Column) -> Column:
            return transform(scored, lambda x: struct(x.token, total - x.valence))

        scored = transform(array_append(tokens, None), score_token)
        return bind_once(
            scored,
            lambda xs: bind_once(
                array_sum(xs.valence), lambda total: leave_one_out(xs, total)
            ),
        )

    tones = seeds.annotate(posts, "tones", tokens, compute_tones).select(
        inline_outer("tones").alias("token", "tone")
    )
    return tones.groupBy("token").agg(
        count_if(col("tone") >= _MIN_ABS_TONE).alias("positive_posts"),
        count_if(col("tone") <= -_MIN_ABS_TONE).alias("negative_posts"),
    )


def score_words(
    posts: DataFrame, word_lists: WordLists, min_posts: int, min_errors: float
) -> DataFrame:
    """Score each token that occurs in at least ``min_posts`` non-neutral posts, excluding stop words and modifiers.

    *Seeds* are the lexicon entries that have a finite valence and are not modifiers. For a given token, a post's tone
    is the sign of the summed valences of its other distinct seeds. ``score`` is the smoothed log ratio of the token's
    relative frequencies in positive and negative posts. A non-seed token is marked ``added`` if its score is at least
    ``min_errors`` standard errors from 0; its valence is then the score, clipped to +/- ``MAX_VALENCE``.
    """
    modifiers = word_lists["modifiers"].select("token")
    pos = col("positive_posts")
    neg = col("negative_posts")
    seeds = (
        word_lists["lexicon"]
        .filter(is_finite(col("valence")))
        .join(modifiers, "token", "left_anti")
    )
    counts = _tone_counts(posts, LookupTable(seeds, "token", "valence"))
    counts = materialize(
        counts.filter(col("token").isNull() | (pos + neg >= min_posts)), "word-tones"
    )
    total_pos, total_neg = counts.filter("token IS NULL").select(pos, neg).first() or (
        0,
        0,
    )

    excluded = modifiers.union(word_lists["stopwords"].select("token"))
    words = (
        counts.dropna(subset="token")
        .join(excluded, "token", "left_anti")
        .join(seeds, "token", "left")
    )
    score = log((pos + 1.0) * (total_neg + 1) / ((neg + 1.0) * (total_pos + 1)))
    significant = F.abs(score) >= min_errors * sqrt(1 / (pos + 1) + 1 / (neg + 1))
    status = (
        when(col("valence").isNotNull(), "seed")
        .when(significant, "added")
        .otherwise("neutral")
    )
    valence = coalesce(
        "valence",
        when(significant, greatest(least(score, lit(MAX_VALENCE)), lit(-MAX_VALENCE))),
    )
    return words.select(
        "token",
        pos,
        neg,
        score.alias("score"),
        status.alias("status"),
        valence.alias("valence"),
    )


def adapt_lexicon(
    spark: SparkSession,
    posts_location: str,
    output_dir: str,
    word_lists_dir: str | None = None,
    min_posts: int = 5,
    min_errors: float = 3.0,
) -> DataFrame:
    """Score the words in each post's latest fetch by the tone of the posts containing them and return ``word_tones``.

    Also writes ``lexicon.parquet`` to ``output_dir``, with all input entries unchanged plus the added words. That
    directory can then be used as any job's word lists directory, together with your own modifiers and other lists.
    A rerun overwrites both tables.
    """
    word_lists = WordLists(spark, word_lists_dir)
    lexicon_path = Tables(spark, output_dir).location("lexicon")
    for input_path in word_lists.supplied().values():
        files.require_no_overlap(spark, input_path, lexicon_path)
    scored = score_words(
        rebalance_if_small(read_current_posts(spark, posts_location)),
        word_lists,
        min_posts,
        min_errors,
    )
    tones = write_table(scored, files.join_path(output_dir, WORD_TONES))
    added = (
        tones.filter("status = 'added'")
        .select("token", "valence")
        .join(word_lists["lexicon"], "token", "left_anti")
    )
    write_table(word_lists["lexicon"].unionByName(added), lexicon_path)
    return tones
