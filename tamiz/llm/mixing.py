"""Mixing sources to target weights by Poisson replication.

A source that should make up the share w of the mixture, but holds the share s
of the text, is repeated w / s times on average. Each document draws its own
number of copies from a Poisson distribution with that mean: a hash of the seed
and the document's id gives a uniform number, at which the distribution function
is inverted. Documents decide alone, so no source is ever gathered or sorted,
and a rerun gives the same copies. The copies are then dealt over all partitions
and ordered inside them by another hash, which shuffles the mixture globally.

Everything is a DataFrame operation. NULL is a source of its own. Rows repeated
with one id get the same number of copies each; rows with a NULL id decide by
all their columns. Texts that are NULL or empty
weigh nothing but are drawn like the others. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

from tamiz.llm.batches import free_name
from tamiz.session import cut_lineage

# Up to this many sources their rates are broadcast: each row holds some hundred numbers.
BROADCAST_SOURCES = 20_000


def source_sizes(docs: DataFrame, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Characters of text per source: ``source``, ``size``."""
    return docs.groupBy(F.col(source_col).alias("source")).agg(
        F.coalesce(F.sum(F.length(text_col)), F.lit(0)).cast("double").alias("size"))


def tempered_weights(sizes: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Target weights in proportion to size to the power ``exponent``: 1 keeps the shares, 0 makes them equal."""
    return sizes.select("source", F.pow("size", F.lit(exponent)).alias("weight"))


def repetition_rates(sizes: DataFrame, weights: DataFrame, epochs: float = 1.0) -> DataFrame:
    """Mean copies per document of each source, so that the mixture holds ``epochs`` times the text of ``docs``.

    Weights are scaled to sum to 1 over the sources that hold text. A source
    without a weight gets rate 0 and is left out of the mixture; one without
    any text keeps its documents ``epochs`` times on average.
    """
    both = sizes.alias("a").join(weights.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source")), "left").select(
        "a.source", "size", F.when(F.col("size") > 0, F.coalesce("weight", F.lit(0.0))).otherwise(0.0).alias("weight"))
    total = both.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    scale = epochs * (total["size"] or 0.0) / (total["weight"] or 1.0)
    return both.select("source", F.when(F.col("size") > 0, F.col("weight") * scale / F.col("size")).otherwise(
        float(epochs)).alias("rate"))


def _distribution(rate):
    """P(copies <= k) for k = 0, 1, ... until the rest is below the resolution of a uniform number."""
    last = F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int")
    log_rate = F.log(rate)

    def add(state, k):
        log_p = state["log_p"] + log_rate - F.log(k.cast("double"))
        below = F.element_at(state["below"], -1) + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), F.concat(state["below"], F.array(below)).alias("below"))

    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("below"))
    return F.aggregate(F.sequence(F.lit(1), last), start, add, lambda s: s["below"])


def mix_sources(docs: DataFrame, rates: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                seed: int = 42, copy_col: str | None = None) -> DataFrame:
    """The mixture: each row of ``docs`` as often as drawn, columns unchanged, in random order.

    ``rates`` holds (source, rate). ``copy_col`` names an extra column with the
    number of the copy, from 0.
    """
    source, below, copy = (free_name(docs, n) for n in ("_source", "_below", copy_col or "_copy"))
    rates = cut_lineage(rates.filter("rate > 0").select(
        F.col("source").alias(source), _distribution(F.col("rate")).alias(below)))
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    key = F.when(F.col(id_col).isNotNull(), F.xxhash64(id_col)).otherwise(
        F.xxhash64(*[f.name for f in docs.schema if not isinstance(f.dataType, (MapType, VariantType))]))
    # 52 bits of the hash as a number strictly between 0 and 1.
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 12) + 0.5) / F.lit(float(1 << 52))
    copies = F.size(F.filter(F.col(below), lambda p: p < uniform))
    drawn = docs.join(rates, docs[source_col].eqNullSafe(F.col(source))).withColumn(
        copy, F.explode(F.sequence(F.lit(0), copies))).filter(F.col(copy) < copies)
    place = F.xxhash64(F.lit(seed + 1), key, F.col(copy))
    order = F.xxhash64(F.lit(seed + 2), key, F.col(copy))
    mixed = drawn.repartition(place).sortWithinPartitions(order)
    return mixed.select(*docs.columns, *([F.col(copy).alias(copy_col)] if copy_col else []))
