"""Predefined ``(spark, sf_dir) -> DataFrame`` queries that run the operators on a corpus.

``sf_dir`` contains the tables defined in ``edgeloom.llm.tables``. Queries that write output use a
new directory under ``spark.checkpoint.dir`` and report on the data they read back. Where a result
can be expressed in SQL, a constant next to the query holds the DuckDB equivalent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from edgeloom.llm import recipes
from edgeloom.llm.columns import document_fold, words
from edgeloom.llm.decontamination import mark_contaminated
from edgeloom.llm.language import identify_language, train_language_model
from edgeloom.llm.mixing import mix_sources
from edgeloom.llm.near_dedup import near_duplicate_classes
from edgeloom.llm.quality_classifier import score_quality, train_quality_model
from edgeloom.llm.quality_rules import apply_rules, calibrate_cutoffs, text_signals
from edgeloom.llm.sharding import write_shards
from edgeloom.llm.substring_dedup import remove_repeated_passages
from edgeloom.llm.tables import load_table
from edgeloom.llm.token_files import read_token_files, write_token_files
from edgeloom.llm.tokenizer import Tokenizer
from edgeloom.runtime.scratch import scratch_folder, store


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample the training mixture, returning a row for each epoch a document is sampled in."""
    docs = load_table(spark, sf_dir, "documents")
    token_counts = store(
        docs.select("doc_id", "lang", "source", size(words("text")).alias("n_tokens"))
    )
    sampled = mix_sources(token_counts, recipes.MIXTURE, col("n_tokens")).documents
    domain = recipes.MIXTURE.levels[0].node().alias("domain")
    return sampled.select("doc_id", "epoch", domain, "lang", "source", "n_tokens")


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shuffle documents uniformly into eight equal-sized shards and return their positions."""
    docs = load_table(spark, sf_dir, "documents")
    stored = write_shards(
        docs, scratch_folder(spark, "shards"), recipes.N_SHARDS, recipes.SEED
    )
    text = coalesce("text", lit(""))
    return stored.select(
        "doc_id",
        (octet_length(text).cast("bigint") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents held out from training."""
    docs = load_table(spark, sf_dir, "documents").withColumn(
        "held_out", document_fold(4) == 2
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write Arrow token files and return each document's offset, length and token id checksum."""
    folder = scratch_folder(spark, "tokens")
    tokenizer = Tokenizer.load(recipes.TOKENIZER_FILE)
    write_token_files(
        load_table(spark, sf_dir, "documents"), folder, tokenizer, recipes.SEQUENCES
    )
    stored = read_token_files(spark, folder)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


TEXT_SIGNALS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS w
    FROM placed WINDOW own AS (PARTITION BY doc_id ORDER BY place)),
covered AS (
    SELECT doc_id, unnest(range(place, place + 3)) AS place
    FROM (FROM windows WHERE w IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, w) > 1)),
repeats AS (SELECT doc_id, count(DISTINCT place) AS n FROM covered GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text signals and whether it passes its language's calibrated rules."""
    docs = load_table(spark, sf_dir, "documents").select("doc_id", "lang", "text")
    signals = store(text_signals(docs).drop("text"))
    results = apply_rules(
        signals, calibrate_cutoffs(signals, load_table(spark, sf_dir, "labels"))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    reasons = array_join("failed_rules", ",").alias("failed_rules")
    return results.select("doc_id", *count_cols, "base_failed", "kept", reasons)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, with a third of the documents held out from training."""
    docs = load_table(spark, sf_dir, "documents")
    held_out = document_fold(3) == 1
    model = train_quality_model(
        docs, load_table(spark, sf_dir, "labels").filter(~held_out)
    )
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


DEDUPLICATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, list(word) OVER ahead AS w FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
removed AS (
    SELECT doc_id, unnest(range(place, place + 20)) AS place
    FROM (FROM windows WHERE len(w) = 20
          QUALIFY row_number() OVER (PARTITION BY w ORDER BY doc_id, place) > 1)),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS body
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n, 0) AS n_removed,
       sha256(coalesce(body, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 20-word spans and return each document's word counts and resulting hash."""
    docs = load_table(spark, sf_dir, "documents").select("doc_id", "text")
    digest = sha2(concat_ws(" ", words("text")), 256).alias("kept_sha256")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", digest
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best-matching item."""
    docs = load_table(spark, sf_dir, "documents").select("doc_id", "text")
    return mark_contaminated(docs, load_table(spark, sf_dir, "benchmark")).drop("text")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to its class of exact and near duplicates."""
    return near_duplicate_classes(load_table(spark, sf_dir, "documents"))
