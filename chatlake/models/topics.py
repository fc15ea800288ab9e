"""Topic modelling of chat, for browsing the archive."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    from_json,
    lit,
    log,
    lower,
    max_by,
    pmod,
    posexplode,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import ArrayType

from chatlake.analytics.records import select_complete_rows
from chatlake.functions.text import tokenize
from chatlake.models import dirichlet
from chatlake.operators.joins import lookup_join
from chatlake.operators.ranking import number_rows
from chatlake.schemas import BROADCAST_KEY
from chatlake.sources.scratch import materialize

_RESULT_SCHEMA = "bj_id string, b_start_time bigint, topic int, share double, top_words array<string>"


def broadcast_topics(
    chat: DataFrame,
    topics: int = 8,
    num_features: int = 2**16,
    max_doc_freq: float = 0.5,
    num_passes: int = 20,
    num_top_words: int = 8,
) -> DataFrame:
    """Return one row per broadcast and ``topic``, with the topic's ``share`` and ``top_words``.

    A single message is too short to model, so each broadcast's chat is one document for latent
    Dirichlet allocation (LDA). Words found in more than a ``max_doc_freq`` fraction of broadcasts are
    dropped as stop words, regardless of language, and broadcasts with no words left are omitted. The
    remaining words are hashed into ``num_features`` buckets, and each of the ``num_passes`` passes reads
    every broadcast. Term frequencies are log-scaled so that a repeated phrase does not become a topic.
    Only the fixed-size model is held on the driver.
    """
    spark = chat.sparkSession
    messages = select_complete_rows(
        chat, [*BROADCAST_KEY, "chat_text", "chat_id"]
    ).distinct()
    tokens = messages.select(
        *BROADCAST_KEY, explode(tokenize(lower("chat_text"))).alias("word")
    )
    word_counts = materialize(tokens.groupBy(*BROADCAST_KEY, "word").count())
    feature = pmod(F.hash("word"), lit(num_features)).alias("feature")
    doc_freqs = materialize(word_counts.groupBy("word").agg(count("*").alias("spread")))
    is_informative = col("spread") <= max(
        max_doc_freq * word_counts.select(*BROADCAST_KEY).distinct().count(), 1
    )
    # The model is dense, so index only the features in use. Label each with its word of highest document frequency.
    used_features = (
        doc_freqs.filter(is_informative)
        .groupBy(feature)
        .agg(max_by("word", struct("spread", "word")).alias("name"))
    )
    vocabulary = number_rows(used_features, ["feature"], "term")
    if not (vocab_size := vocabulary.count()):
        return spark.createDataFrame([], _RESULT_SCHEMA)

    filtered_counts = lookup_join(
        word_counts, doc_freqs.filter(~is_informative), ["word"], "anti"
    ).withColumn("feature", feature)
    documents = materialize(
        lookup_join(filtered_counts, vocabulary.select("feature", "term"), ["feature"])
        .groupBy(*BROADCAST_KEY, "term")
        .agg(F.sum(log("count") + 1).alias("weight"))
        .repartition(spark.sparkContext.defaultParallelism, *BROADCAST_KEY)
        .groupBy(*BROADCAST_KEY)
        .agg(
            _sparse_vector(
                sort_array(collect_list(struct("term", "weight"))), vocab_size
            ).alias("features")
        )
    )
    model = dirichlet.fit(documents, topics, num_passes)
    topic_shares = dirichlet.with_topic_distribution(documents, model).select(
        *BROADCAST_KEY, posexplode("mix").alias("topic", "share")
    )
    return topic_shares.withColumn(
        "top_words",
        _top_terms_per_topic(model, vocabulary, num_top_words)[col("topic")],
    )


def _top_terms_per_topic(
    model: dirichlet.TopicModel, vocabulary: DataFrame, num_terms: int
) -> Column:
    """Return an array literal with the words for each topic's highest-weighted terms."""
    top_indices = (-model.term_weights).argsort(kind="stable")[:, :num_terms].tolist()
    top_terms = vocabulary.filter(
        col("term").isin({term for topic in top_indices for term in topic})
    )
    word_by_term = dict(top_terms.select("term", "name").collect())
    return lit([[word_by_term[term] for term in topic] for topic in top_indices])


def _sparse_vector(entries: Column, size: int) -> Column:
    """Build a sparse ML vector from sorted ``(term, weight)`` entries. Only a JSON round trip avoids a UDF."""
    vector_struct = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        entries["term"].alias("indices"),
        entries["weight"].alias("values"),
    )
    return from_json(to_json(array(vector_struct)), ArrayType(VectorUDT()))[0]
