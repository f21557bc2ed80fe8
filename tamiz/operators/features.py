"""Lexical features, scaling, feature assembly and class weights."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tamiz.functions.text import word_count
from tamiz.operators.lexicon import any_term, count_terms
from tamiz.profile import DEFAULT_PROFILE, Profile


def lexical_feature_names(profile: Profile = DEFAULT_PROFILE) -> list[str]:
    """The 18 lexical features, in their defined order."""
    return (["text_length_chars", "text_length_words"] + [name for name, _ in profile.flag_terms]
            + ["has_hashtag", "risk_term_count", "positive_safe_count", "negation_safe_count",
               "has_positive_safe", "has_negation_safe", "positive_without_risk", "safe_context", "mixed_context"])


def lexical_features(df: DataFrame, terms: dict[str, list[str]], text_col: str = "clean_text",
                     keep: tuple[str, ...] = ("post_id",), profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Eighteen integer features per row of cleaned text.

    Lengths, fixed word-list flags, lexicon counts (distinct terms found as
    substrings) and context indicators, all as native expressions.
    """
    t = F.col(text_col)
    flags = {name: any_term(t, list(words)).cast("int") for name, words in profile.flag_terms}
    staged = df.select(
        *keep,
        F.length(t).cast("int").alias("text_length_chars"),
        word_count(t).cast("int").alias("text_length_words"),
        *[c.alias(n) for n, c in flags.items()],
        F.contains(t, F.lit("#")).cast("int").alias("has_hashtag"),
        count_terms(t, terms.get("risk", [])).alias("risk_term_count"),
        count_terms(t, terms.get("positive_safe", [])).alias("positive_safe_count"),
        count_terms(t, terms.get("negation_safe", [])).alias("negation_safe_count"),
    )
    r, p, n = F.col("risk_term_count"), F.col("positive_safe_count"), F.col("negation_safe_count")
    return staged.withColumns({
        "has_positive_safe": (p > 0).cast("int"),
        "has_negation_safe": (n > 0).cast("int"),
        "positive_without_risk": ((p > 0) & (r == 0)).cast("int"),
        "safe_context": ((p + n > 0) & (r == 0)).cast("int"),
        "mixed_context": ((p + n > 0) & (r > 0)).cast("int"),
    })


def feature_statistics(train_features: DataFrame, names: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation (1 when 0) of each feature, from one aggregate."""
    aggs = []
    for c in names:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = train_features.agg(*aggs).collect()[0]
    out = {}
    for c in names:
        m, s = row[f"m_{c}"], row[f"s_{c}"]
        out[c] = (m or 0.0, s if s else 1.0)
    return out


def standardize(features: DataFrame, stats: dict[str, tuple[float, float]], keep: tuple[str, ...] = ("post_id",)) -> DataFrame:
    """Wide form: each feature centred and scaled with the given statistics."""
    return features.select(*keep, *[((F.col(c) - F.lit(m)) / F.lit(s)).alias(c) for c, (m, s) in stats.items()])


def to_long(wide: DataFrame, names: list[str], id_col: str = "post_id",
            name_col: str = "feature", value_col: str = "value") -> DataFrame:
    """(id, feature, value) rows from wide feature columns."""
    arr = F.array(*[F.struct(F.lit(c).alias(name_col), F.col(c).cast("double").alias(value_col)) for c in names])
    return wide.select(id_col, F.inline(arr))


def assemble_long(tfidf: DataFrame, scaled_long: DataFrame, vocab_size: int, names: list[str],
                  id_col: str = "post_id") -> DataFrame:
    """(id, position, value) of the non-zero entries of [TF-IDF | scaled lexical features]."""
    pos = {n: i for i, n in enumerate(names)}
    mapping = F.create_map(*[x for n, i in pos.items() for x in (F.lit(n), F.lit(vocab_size + i))])
    lex = scaled_long.select(id_col, mapping[F.col("feature")].cast("int").alias("position"), "value")
    txt = tfidf.select(id_col, F.col("index").cast("int").alias("position"), F.col("weight").alias("value"))
    return txt.unionByName(lex).filter(F.col("value") != 0)


_SPARSE_JSON = T.StructType([T.StructField("v", VectorUDT())])


def sparse_vectors(entries: DataFrame, size: int, id_col: str = "post_id", out_col: str = "features",
                   position: str = "position", value: str = "value") -> DataFrame:
    """One MLlib sparse vector per id from long ``(id, position, value)`` entries.

    Entries are grouped per id (bounded by that row's distinct terms), sorted
    by position and turned into the vector's storage layout through JSON, so
    no Python worker is involved.
    """
    grouped = entries.groupBy(id_col).agg(
        F.array_sort(F.collect_list(F.struct(F.col(position).cast("int").alias("i"),
                                             F.col(value).cast("double").alias("v")))).alias("_e"))
    layout = F.struct(
        F.lit(0).cast("byte").alias("type"), F.lit(size).cast("int").alias("size"),
        F.transform("_e", lambda x: x["i"]).alias("indices"),
        F.transform("_e", lambda x: x["v"]).alias("values"),
    )
    vec = F.from_json(F.to_json(F.struct(layout.alias("v"))), _SPARSE_JSON)["v"]
    return grouped.select(id_col, vec.alias(out_col))


def with_vectors(rows: DataFrame, entries: DataFrame, size: int, id_col: str = "post_id",
                 out_col: str = "features") -> DataFrame:
    """Attach sparse vectors to ``rows``; a row without entries gets the zero vector."""
    vecs = sparse_vectors(entries, size, id_col, out_col)
    empty = F.from_json(F.to_json(F.struct(F.struct(
        F.lit(0).cast("byte").alias("type"), F.lit(size).alias("size"),
        F.array().cast("array<int>").alias("indices"), F.array().cast("array<double>").alias("values"),
    ).alias("v"))), _SPARSE_JSON)["v"]
    return rows.join(vecs, id_col, "left").withColumn(out_col, F.coalesce(F.col(out_col), empty))


def class_weights(train: DataFrame, label_col: str = "label", id_col: str = "post_id") -> DataFrame:
    """Balanced weights N / (C · n_c), from per-class counts (one number per class)."""
    counts = {r[label_col]: r["n"] for r in train.groupBy(label_col).agg(F.count(F.lit(1)).alias("n")).collect()}
    n, c = sum(counts.values()), len(counts)
    w = F.lit(None).cast("double")
    for cls, k in counts.items():
        w = F.when(F.col(label_col) == F.lit(cls), F.lit(n / (c * k))).otherwise(w)
    return train.select(id_col, label_col, w.alias("weight"))
