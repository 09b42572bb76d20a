"""Build shuffled training shards from raw documents using five ``edgeloom.llm`` stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns. Every stage returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from edgeloom.llm import recipes
from edgeloom.llm.columns import ROW_COLUMN, pack, unpack
from edgeloom.llm.decontamination import drop_contaminated
from edgeloom.llm.language import identify_language, train_language_model
from edgeloom.llm.mixing import mix_sources
from edgeloom.llm.near_dedup import drop_near_duplicates
from edgeloom.llm.sharding import shuffle_into_shards
from edgeloom.llm.tables import load_table
from edgeloom.runtime.scratch import IterationStore


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled rows and keep confidently classified documents.

    ``lang`` is overwritten with the prediction, even where it was null. Texts that are null, have
    no letters or use an unseen script are dropped. If no row is labelled, all rows are dropped.
    """
    scored = identify_language(
        pack(docs, {"text": col("text")}), train_language_model(docs)
    )
    confident = scored.filter(col("score") >= recipes.MIN_LANGUAGE_SCORE)
    return unpack(
        confident.select(
            col(ROW_COLUMN).withField("lang", col("lang_pred")).alias(ROW_COLUMN)
        )
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null texts are kept."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture. A document sampled in two epochs appears twice.

    A null source or language is treated as ``unknown``.
    """
    mixing_columns = {name: col(name) for name in ("doc_id", "text", "lang", "source")}
    return unpack(mix_sources(pack(docs, mixing_columns), recipes.MIXTURE).documents)


def shuffle_and_shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle uniformly and assign a unique (``shard``, ``slot``) to each row, even duplicates."""
    return shuffle_into_shards(docs, recipes.N_SHARDS, recipes.SEED)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
    ("sharding", shuffle_and_shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, materializing each result as Parquet."""
    docs = load_table(spark, sf_dir, "documents")
    stage_store = IterationStore()
    for _, stage in STAGES:
        previous_docs, (docs, _) = docs, stage_store.store(stage(spark, docs, sf_dir))
        stage_store.release(previous_docs)
    return docs
