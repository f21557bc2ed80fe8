"""The active lexicon and substring matching against it.

The lexicon is a small dimension table ``(category, term, origin, position,
term_id)``. Its active form drops blanks and repeats; matching counts, per
text and category, how many distinct active terms occur as substrings.

Matching is a native expression: the active terms of each category are
inlined as literals (a sum of ``contains`` tests, which stays inside
whole-stage code generation), so the text table is never shuffled or joined.
A category with more terms becomes one constant array that is searched per text,
and a large one an automaton that reads each text once for all terms.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tamiz.functions.text import strip_text
from tamiz.operators.term_matching import terms_found
from tamiz.profile import DEFAULT_PROFILE, Profile

# Above this many terms per category the count uses one higher-order function
# instead of one expression per term, to keep generated code small.
MAX_EXPANDED_TERMS = 24
# Above this many terms, testing them one by one takes longer than passing the texts through Python once.
MAX_TESTED_TERMS = 200

CATEGORIES = ("risk", "positive_safe", "negation_safe", "generic_safe")


def merge_lexicon(lexicon_terms: DataFrame) -> DataFrame:
    """Active lexicon: one row per (category, term) with its origin and 1-based rank.

    Category and term are stripped and lowercased; blank terms are dropped.
    Within a category, base rows come before custom rows, each ordered by
    position then term_id, and only the first occurrence of a term is kept.
    """
    t = lexicon_terms.select(
        F.lower(strip_text("category")).alias("category"),
        F.lower(strip_text("term")).alias("term"),
        "origin", "position", "term_id",
    ).filter(F.col("term") != "")
    key = F.struct(
        F.when(F.col("origin") == "base", 0).otherwise(1).alias("o"),
        F.col("position").alias("p"),
        F.col("term_id").alias("i"),
    )
    first = t.groupBy("category", "term").agg(
        F.min(key).alias("k"), F.min_by("origin", key).alias("origin")
    )
    w = Window.partitionBy("category").orderBy("k")
    return first.select(
        "category", "term", "origin", F.row_number().over(w).cast("int").alias("rank")
    )


def lexicon_counts(active: DataFrame) -> DataFrame:
    """Side output of :func:`merge_lexicon`: number of active terms per category."""
    return active.groupBy("category").agg(F.count("*").alias("n_terms"))


def save_custom_terms(lexicon_terms: DataFrame, custom: DataFrame, path: str) -> None:
    """Write a lexicon whose custom rows are replaced by ``custom`` (same schema)."""
    base = lexicon_terms.filter(F.col("origin") == "base")
    base.unionByName(custom.withColumn("origin", F.lit("custom"))).write.mode("errorifexists").parquet(path)


def active_terms(active: DataFrame, categories=CATEGORIES) -> dict[str, list[str]]:
    """Active terms per category, in rank order. A lexicon is kept by hand, so it fits the driver."""
    rows = active.select("category", "term", "rank").collect()
    out: dict[str, list[str]] = {c: [] for c in categories}
    for r in sorted(rows, key=lambda r: (r.category, r.rank)):
        out.setdefault(r.category, []).append(r.term)
    return out


def terms_array(terms: list[str]) -> Column:
    """The terms as one constant array, however many there are; active terms hold no line breaks."""
    return F.split(F.lit("\n".join(terms)), "\n") if terms else F.array().cast("array<string>")


def count_terms(text: Column, terms: list[str]) -> Column:
    """Number of distinct ``terms`` occurring in ``text`` as substrings."""
    terms = list(dict.fromkeys(terms))
    if not terms:
        return F.lit(0)
    if len(terms) <= MAX_EXPANDED_TERMS:
        hits = [F.when(F.contains(text, F.lit(t)), 1).otherwise(0) for t in terms]
        return reduce(lambda a, b: a + b, hits).cast("int")
    if len(terms) > MAX_TESTED_TERMS:
        return F.coalesce(F.size(terms_found(text, terms)), F.lit(0))
    arr = terms_array(terms)
    return F.size(F.filter(arr, lambda t: F.contains(text, t))).cast("int")


def any_term(text: Column, terms: list[str]) -> Column:
    """True when one of ``terms`` occurs in ``text``."""
    terms = list(dict.fromkeys(terms))
    if not terms:
        return F.lit(False)
    if len(terms) <= MAX_EXPANDED_TERMS:
        return reduce(lambda a, b: a | b, [F.contains(text, F.lit(t)) for t in terms])
    if len(terms) > MAX_TESTED_TERMS:
        return F.size(terms_found(text, terms)) > 0
    arr = terms_array(terms)
    return F.exists(arr, lambda t: F.contains(text, t))


def any_term_once(text: Column, terms: list[str]) -> Column:
    """:func:`any_term` for filters, where Spark puts the expression behind ``text`` in the place of its name.

    It is then worked out once per row; :func:`any_term` would clean a text anew for every term.
    """
    if len(set(terms)) > MAX_TESTED_TERMS:
        return any_term(text, terms)
    return F.exists(F.array(text), lambda t: any_term(t, terms))


def lexicon_match(df: DataFrame, text_col: str, terms: dict[str, list[str]],
                  keep: tuple[str, ...] = (), categories=CATEGORIES) -> DataFrame:
    """One row per input row and category: ``n_terms`` distinct terms found, ``any_term``.

    Every input row yields one row per category, matched or not.
    """
    text = F.col(text_col)
    per_cat = F.array(*[
        F.struct(F.lit(c).alias("category"), count_terms(text, terms.get(c, [])).alias("n_terms"))
        for c in categories
    ])
    return (
        df.select(*keep, F.inline(per_cat))
        .withColumn("any_term", F.col("n_terms") > 0)
    )


def keyword_score(df: DataFrame, text_col: str, risk_terms: list[str],
                  profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Rule baseline on the lowercased raw text: any risk term gives a positive verdict.

    Appends ``label`` and ``risk_score``.
    """
    raw = F.lower(F.coalesce(F.col(text_col), F.lit("")))
    hit = any_term(raw, risk_terms)
    return df.withColumns({
        "label": F.when(hit, F.lit(profile.positive)).otherwise(F.lit(profile.negative)),
        "risk_score": F.when(hit, F.lit(profile.keyword_positive_score))
                       .otherwise(F.lit(profile.keyword_negative_score)),
    })


def term_hit_counts(active: DataFrame, uploads_clean: DataFrame, posts_prepared: DataFrame,
                    terms: dict[str, list[str]]) -> DataFrame:
    """Per active term, distinct upload rows and positive / negative posts that contain it.

    Each text contributes an array of the terms it contains (a native
    expression over the inlined lexicon); only those hits are exploded and
    counted, with partial aggregation before the shuffle.
    """
    def hits(text: Column) -> Column:
        def of(category: str) -> Column:
            wanted = list(dict.fromkeys(terms[category]))
            if len(wanted) > MAX_TESTED_TERMS:
                present = F.transform(terms_found(text, wanted), lambda n: F.element_at(terms_array(wanted), n + 1))
            else:
                present = F.filter(terms_array(wanted), lambda t: F.contains(text, t))
            return F.transform(present, lambda t: F.struct(F.lit(category).alias("category"), t.alias("term")))

        found = [of(category) for category in terms]
        return F.concat(*found) if found else F.array().cast("array<struct<category:string,term:string>>")

    up = (uploads_clean.select("row_id", F.explode(hits(F.col("clean_text"))).alias("h"))
          .select("h.category", "h.term", "row_id")
          .groupBy("category", "term").agg(F.countDistinct("row_id").alias("n_uploads")))
    po = (posts_prepared.select("label", F.explode(hits(F.col("clean_text"))).alias("h"))
          .select("h.category", "h.term", "label")
          .groupBy("category", "term").agg(
              F.count_if(F.col("label") == 1).alias("n_pos"),
              F.count_if(F.col("label") == 0).alias("n_neg")))
    return (
        active.select("category", "term")
        .join(up, ["category", "term"], "left")
        .join(po, ["category", "term"], "left")
        .select("category", "term",
                F.coalesce("n_uploads", F.lit(0)).cast("bigint").alias("n_uploads"),
                F.coalesce("n_pos", F.lit(0)).cast("bigint").alias("n_pos"),
                F.coalesce("n_neg", F.lit(0)).cast("bigint").alias("n_neg"))
    )
