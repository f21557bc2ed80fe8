"""Text jobs: cleaning, lexicon, rule baseline, gates, coverage, lemmas and lexical features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.functions import decisions
from tamiz.functions import text as T
from tamiz.operators import features, lexicon, term_suggestions, tfidf
from tamiz.operators.corpus import drop_invalid_text
from tamiz.plans.intake import POSTS_TEXT, UPLOADS_TEXT, prepared_posts
from tamiz.profile import DEFAULT_PROFILE, Profile
from tamiz.session import cut_lineage, work_folder
from tamiz.sources.tables import read_table

LEMMA_BROADCAST_MAX_ROWS = 5_000_000


def active_lexicon(spark: SparkSession, folder: str) -> tuple[DataFrame, dict[str, list[str]]]:
    """The active lexicon table and its terms per category (size-checked)."""
    active = lexicon.merge_lexicon(read_table(spark, folder, "lexicon_terms"))
    return active, lexicon.active_terms(active)


def posts_vocabulary(spark: SparkSession, folder: str) -> tfidf.Vocabulary:
    """Unigram + bigram vocabulary fitted on all prepared posts."""
    return tfidf.fit_vocabulary(prepared_posts(spark, folder))


def clean_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """row_id and clean_text of every upload row."""
    return read_table(spark, folder, "uploads").select("row_id", T.clean_text(UPLOADS_TEXT).alias("clean_text"))


def repair_mojibake_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired post text and whether the repair changed it."""
    posts = read_table(spark, folder, "posts")
    repaired = T.repair_mojibake(POSTS_TEXT)
    return posts.select("post_id", repaired.alias("repaired"),
                        (F.col(POSTS_TEXT).isNull() | (repaired != F.col(POSTS_TEXT))).alias("changed"))


def scrub_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaning step alone on the raw upload text: URLs, mentions, whitespace."""
    up = read_table(spark, folder, "uploads")
    return up.select("row_id", T.remove_urls(UPLOADS_TEXT).alias("no_urls"),
                     T.remove_mentions(UPLOADS_TEXT).alias("no_mentions"),
                     T.normalize_whitespace(UPLOADS_TEXT).alias("spaces"))


def merge_lexicon_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The active lexicon: one row per (category, term) with origin and rank; term counts go to ``<output>/counts``."""
    out = output or work_folder(spark, "merge_lexicon")
    active = lexicon.merge_lexicon(read_table(spark, folder, "lexicon_terms"))
    lexicon.lexicon_counts(active).write.mode("errorifexists").parquet(f"{out}/counts")
    return active


def lexicon_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Active terms per category."""
    return lexicon.lexicon_counts(lexicon.merge_lexicon(read_table(spark, folder, "lexicon_terms")))


def lexicon_match_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload row and category: distinct terms found in the cleaned text."""
    _, terms = active_lexicon(spark, folder)
    up = read_table(spark, folder, "uploads").select("row_id", T.clean_text(UPLOADS_TEXT).alias("clean_text"))
    return lexicon.lexicon_match(up, "clean_text", terms, keep=("row_id",))


def keyword_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rule baseline verdict of every upload row."""
    _, terms = active_lexicon(spark, folder)
    up = read_table(spark, folder, "uploads")
    return lexicon.keyword_score(up, UPLOADS_TEXT, terms.get("risk", [])).select("row_id", "label", "risk_score")


def gate_flags(df: DataFrame, terms: dict[str, list[str]], text_col: str = "clean_text",
               profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Append has_risk, has_safe and gated (a safe phrase and no risk term)."""
    t = F.col(text_col)
    safe = [x for c in profile.safe_categories for x in terms.get(c, [])]
    return (df.withColumns({"has_risk": lexicon.any_term_once(t, terms.get(profile.risk_category, [])),
                            "has_safe": lexicon.any_term_once(t, safe)})
            .withColumn("gated", F.col("has_safe") & ~F.col("has_risk")))


def safe_gate_columns(profile: Profile = DEFAULT_PROFILE) -> dict:
    g = F.col("gated")
    return {
        "predicted_label": F.when(g, F.lit(profile.negative)),
        "probability": F.when(g, F.lit(profile.safe_probability)),
        "confidence": F.when(g, F.lit(profile.confidence_medium)),
    }


def safe_gate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Safe gate of every upload row: safe phrase without risk term → negative at 0.05."""
    _, terms = active_lexicon(spark, folder)
    up = read_table(spark, folder, "uploads").select("row_id", T.clean_text(UPLOADS_TEXT).alias("clean_text"))
    flagged = gate_flags(up, terms)
    return flagged.select("row_id", "has_risk", "has_safe", "gated",
                          *[c.alias(n) for n, c in safe_gate_columns().items()])


def vocab_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each upload's whitespace tokens found among the posts' vocabulary unigrams."""
    vocab = posts_vocabulary(spark, folder)
    up = read_table(spark, folder, "uploads").select("row_id", T.clean_text(UPLOADS_TEXT).alias("clean_text"))
    return tfidf.vocab_coverage(up, vocab, keep=("row_id",)).select("row_id", "n_tokens", "n_known", "coverage")


def coverage_gate_job(spark: SparkSession, folder: str, min_coverage: float = 0.20,
                      profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Abstain on ungated uploads with coverage under the minimum and no risk term."""
    _, terms = active_lexicon(spark, folder)
    vocab = posts_vocabulary(spark, folder)
    up = read_table(spark, folder, "uploads").select("row_id", T.clean_text(UPLOADS_TEXT).alias("clean_text"))
    ungated = gate_flags(up, terms).filter(~F.col("gated")).select("row_id", "has_risk", "clean_text")
    cov = tfidf.vocab_coverage(ungated, vocab, keep=("row_id", "has_risk"))
    abstain = (F.col("coverage") < min_coverage) & ~F.col("has_risk")
    return cov.select(
        "row_id", "coverage", abstain.alias("abstain"),
        F.when(abstain, F.lit(profile.abstain)).alias("predicted_label"),
        F.lit(None).cast("double").alias("probability"),
        F.when(abstain, F.lit(profile.confidence_low)).alias("confidence"),
    )


def review_notes_job(spark: SparkSession, folder: str, min_words: int = 4,
                     profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Reviewer notes of every keyword-scored upload row."""
    _, terms = active_lexicon(spark, folder)
    vocab = posts_vocabulary(spark, folder)
    up = read_table(spark, folder, "uploads")
    scored = lexicon.keyword_score(up, UPLOADS_TEXT, terms.get("risk", []), profile)
    rows = gate_flags(scored.withColumn("clean_text", T.clean_text(UPLOADS_TEXT)), terms).select(
        "row_id", "clean_text", "has_risk",
        T.word_count("clean_text").alias("words"),
        decisions.three_way_label("risk_score", profile.high, profile.low, profile).alias("decided"),
    )
    cov = tfidf.vocab_coverage(rows, vocab, keep=("row_id", "has_risk", "words", "decided"))
    notes = decisions.review_notes("words", "decided", "coverage", "has_risk", min_words, profile)
    return cov.select("row_id", notes.alias("notes"))


def lexical_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 18 lexical features of every post, from its cleaned text."""
    _, terms = active_lexicon(spark, folder)
    posts = read_table(spark, folder, "posts").select("post_id", T.clean_text(POSTS_TEXT).alias("clean_text"))
    return features.lexical_features(posts, terms).select("post_id", *features.lexical_feature_names())


def lemmatize(texts: DataFrame, forms: DataFrame, id_col: str, text_col: str = "clean_text") -> DataFrame:
    """``(id, lemma_text)``: each token of the cleaned text replaced by its lemma.

    Tokens starting with '#' stay as they are, punctuation forms are dropped,
    known forms become their lowercase lemma, other tokens stay. The token
    rows of a text are regrouped by id in position order; partial aggregation
    rebuilds each text before the shuffle.
    """
    n_forms = forms.count()
    table = forms.select(F.col("form").alias("_tok"), F.lower("lemma").alias("_lemma"), "is_punct")
    if n_forms <= LEMMA_BROADCAST_MAX_ROWS:
        table = F.broadcast(table)
    toks = texts.select(id_col, F.posexplode_outer(T.whitespace_tokens(text_col)).alias("_pos", "_tok"))
    looked = toks.join(table, "_tok", "left")
    out = (F.when(F.startswith("_tok", F.lit("#")), F.col("_tok"))
           .when(F.coalesce("is_punct", F.lit(False)), F.lit(None))
           .otherwise(F.coalesce("_lemma", "_tok")))
    grouped = looked.groupBy(id_col).agg(
        F.array_sort(F.collect_list(F.when(out.isNotNull(), F.struct(F.col("_pos"), out.alias("w"))))).alias("_ws"))
    return grouped.select(id_col, F.array_join(F.transform("_ws", lambda x: x["w"]), " ").alias("lemma_text"))


def lemmatize_corpus_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lemmatised cleaned text of every post."""
    posts = read_table(spark, folder, "posts").select("post_id", T.clean_text(POSTS_TEXT).alias("clean_text"))
    return lemmatize(posts, read_table(spark, folder, "lemma_forms"), "post_id")


def term_hit_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per active term: distinct valid uploads and positive / negative posts containing it."""
    active, terms = active_lexicon(spark, folder)
    up = drop_invalid_text(read_table(spark, folder, "uploads"), UPLOADS_TEXT).select(
        "row_id", T.clean_text(UPLOADS_TEXT).alias("clean_text"))
    return lexicon.term_hit_counts(active, up, prepared_posts(spark, folder, keep=()), terms)


def suggest_risk_terms(spark: SparkSession, folder: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Words and word pairs typical of positive posts that the lexicon misses, with the uploads each would newly match."""
    risk = active_lexicon(spark, folder)[1].get(profile.risk_category, [])
    missed = ~lexicon.any_term_once(F.col("clean_text"), risk)
    posts = prepared_posts(spark, folder).select("clean_text", "label").filter(missed).distinct()
    uploads = drop_invalid_text(read_table(spark, folder, "uploads"), UPLOADS_TEXT).select(
        "row_id", T.clean_text(UPLOADS_TEXT).alias("clean_text")).filter(missed).distinct()
    terms = cut_lineage(term_suggestions.typical_terms(cut_lineage(posts)))
    return term_suggestions.count_texts_with(terms, uploads).select("term", "n_pos", "n_neg", "g2", "n_new")
