"""TF-IDF vocabulary, weights and vocabulary coverage as DataFrame jobs.

Tokens are maximal runs of two or more word characters of the cleaned text;
bigrams join adjacent tokens with one space. Document frequency is a hash
aggregate over the distinct terms of each row. The vocabulary is a table,
never a driver-side list: it is joined to token rows, broadcast only when its
counted size is under ``BROADCAST_MAX_TERMS``.

Weights are sublinear and L2-normalised: ``(1 + ln tf) · idf`` divided by the
row norm, with ``idf = ln((1 + N) / (1 + df)) + 1``.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tamiz.functions.text import tfidf_tokens, whitespace_tokens, with_bigrams
from tamiz.operators.ordering import exact_rank
from tamiz.session import cut_lineage

BROADCAST_MAX_TERMS = 2_000_000
#: Texts whose terms one task counts.
ROWS_PER_TASK = 20_000


class EmptyVocabularyError(ValueError):
    """No term passed the document-frequency limits."""


@dataclass
class Vocabulary:
    """A fitted vocabulary: table ``(term, index, df, idf)`` plus its size and row count."""

    table: DataFrame
    size: int
    n_docs: int

    def for_join(self) -> DataFrame:
        """The table, broadcast when its counted size allows it."""
        t = self.table
        return F.broadcast(t) if self.size <= BROADCAST_MAX_TERMS else t

    def unigrams(self) -> DataFrame:
        t = self.table.filter(~F.contains("term", F.lit(" "))).select("term")
        return F.broadcast(t) if self.size <= BROADCAST_MAX_TERMS else t


def terms_of(text_col: str = "clean_text", ngram_max: int = 2):
    """Column of the terms (unigrams, and bigrams when ``ngram_max`` is 2) of a cleaned text."""
    toks = tfidf_tokens(text_col)
    return with_bigrams(toks) if ngram_max >= 2 else toks


def fit_vocabulary(texts: DataFrame, text_col: str = "clean_text", min_df: int = 2,
                   max_df: float | int = 0.95, ngram_max: int = 2) -> Vocabulary:
    """Fit document frequencies and IDF; keep ``min_df ≤ df ≤ max_df``.

    ``max_df`` is a share of the N rows (empty rows counted) when it is a
    float, or a row count when it is an int. The index is the 0-based position
    in code-point order of the term. The result is materialised in the shared
    folder so later joins read it instead of recomputing it.
    """
    n_docs = texts.count()
    per_doc = texts.select(F.explode(F.array_distinct(terms_of(text_col, ngram_max))).alias("term"))
    return vocabulary_of(per_doc.groupBy("term").agg(F.count(F.lit(1)).alias("df")), n_docs, min_df, max_df)


def vocabulary_of(df_: DataFrame, n_docs: int, min_df: int = 2, max_df: float | int = 0.95) -> Vocabulary:
    """The vocabulary for document frequencies ``(term, df)`` counted over ``n_docs`` rows."""
    if isinstance(max_df, float):
        frac = Fraction(str(max_df))
        keep = (F.col("df") >= min_df) & (F.col("df") * frac.denominator <= F.lit(frac.numerator * n_docs))
    else:
        keep = (F.col("df") >= min_df) & (F.col("df") <= max_df)
    kept = df_.filter(keep).withColumn(
        "idf", F.log((1.0 + n_docs) / (1.0 + F.col("df"))) + 1.0)
    indexed = exact_rank(kept, [], ["term"], "_r").select(
        "term", (F.col("_r") - 1).cast("int").alias("index"), "df", "idf")
    table = cut_lineage(indexed)
    size = table.count()
    if size == 0:
        raise EmptyVocabularyError("no term passed the document-frequency limits")
    return Vocabulary(table, size, n_docs)


def term_frequencies(texts: DataFrame, id_col: str, text_col: str = "clean_text", ngram_max: int = 2) -> DataFrame:
    """``(id, term, tf)`` for every term occurrence count of every row.

    Rows are hash-partitioned by id once; counting and the later per-row norm
    then need no further shuffle of the token rows. The number of tasks follows from
    the counted rows: Spark would size them by the short texts, not by the many terms that come of them.
    """
    tasks = 1 + texts.count() // ROWS_PER_TASK
    return (
        texts.select(id_col, text_col).repartition(tasks, id_col)
        .select(id_col, F.explode(terms_of(text_col, ngram_max)).alias("term"))
        .groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf"))
    )


def tfidf_weights(texts: DataFrame, vocab: Vocabulary, id_col: str, text_col: str = "clean_text",
                  ngram_max: int = 2, with_index: bool = False) -> DataFrame:
    """``(id, term, weight)`` with weight > 0 for every kept term of every row.

    Terms outside the vocabulary are ignored; rows with no kept term have no
    rows. Per row the squared weights sum to 1.
    """
    tf = term_frequencies(texts, id_col, text_col, ngram_max)
    joined = tf.join(vocab.for_join(), "term")
    raw = joined.withColumn("raw", (1.0 + F.log(F.col("tf").cast("double"))) * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(id_col)))
    out = raw.withColumn("weight", F.col("raw") / norm).filter(F.col("weight") > 0)
    cols = [id_col, "term", "weight"] + (["index"] if with_index else [])
    return out.select(*cols)


def vocab_coverage(texts: DataFrame, vocab: Vocabulary, text_col: str = "clean_text",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Per input row: whitespace tokens, tokens equal to a vocabulary unigram, and their share.

    Each row gets a temporary unique id; its tokens are looked up in the
    vocabulary and counted back per id. Partial aggregation collapses the
    tokens of a row before the shuffle, so one row per input row crosses it.
    Coverage is 0.0 for a row without tokens.
    """
    rows = texts.select(*keep, text_col).withColumn("_rid", F.monotonically_increasing_id())
    toks = rows.select("_rid", *keep, F.explode_outer(whitespace_tokens(text_col)).alias("_tok"))
    known = vocab.unigrams().select(F.col("term").alias("_tok"), F.lit(True).alias("_known"))
    looked = toks.join(known, "_tok", "left")
    agg = looked.groupBy("_rid", *keep).agg(
        F.count("_tok").cast("int").alias("n_tokens"),
        F.count_if(F.col("_known").isNotNull()).cast("int").alias("n_known"),
    )
    cov = F.when(F.col("n_tokens") == 0, F.lit(0.0)).otherwise(F.col("n_known") / F.col("n_tokens"))
    return agg.withColumn("coverage", cov).drop("_rid")
