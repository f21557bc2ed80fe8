"""From raw documents to token files: the stages of a training corpus, in order.

Each stage takes (spark, docs, folder), works on all documents that the stage
before it left, and returns what goes on. Its result is written to the shared
folder and read back, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tamiz.llm import decontamination, mixing, queries, simhash, token_store, toxicity
from tamiz.session import work_folder
from tamiz.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity grammar rejects."""
    return toxicity.remove_toxic(docs, queries.toxicity_model(docs, read_table(spark, folder, "labels")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.keep_one_of_each_group(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items."""
    return decontamination.remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights, in random order."""
    sizes = mixing.source_sizes(docs)
    return mixing.mix_sources(docs, mixing.repetition_rates(sizes, mixing.tempered_weights(sizes)))


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the mixture in its order into token files; returns each document's place in them."""
    # The Python workers still hold what earlier stages left, so the encoder remembers fewer words.
    manifest = token_store.write_tokens(docs, queries.default_tokenizer(), token_store.token_folder(spark), by_id=False,
                                        known_words=200_000)
    return queries.token_digests(manifest)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("mixing", mix),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    out, docs = work_folder(spark, "corpus"), read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
