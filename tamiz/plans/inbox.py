"""Bulk judgement of files as they were uploaded: CSV and workbooks in, one verdict per usable row out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.functions.decisions import three_way_label
from tamiz.functions.text import clean_text, is_invalid_text
from tamiz.operators import lexicon
from tamiz.plans.text_jobs import active_lexicon, gate_flags
from tamiz.profile import DEFAULT_PROFILE, Profile
from tamiz.session import work_folder
from tamiz.sources.tables import read_back, read_table
from tamiz.sources.uploaded_files import read_uploads


def judge_texts(rows: DataFrame, text_col: str, terms: dict[str, list[str]], profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """``rows`` with ``decision_source``, ``probability`` and ``label`` of the gated keyword rule at the usual thresholds."""
    scored = lexicon.keyword_score(rows, text_col, terms.get(profile.risk_category, []), profile).drop("label")
    flagged = gate_flags(scored.withColumn("clean_text", clean_text(text_col)), terms, profile=profile)
    probability = F.when(F.col("gated"), F.lit(profile.safe_probability)).otherwise(F.col("risk_score"))
    return flagged.select(
        *rows.columns, F.when(F.col("gated"), "safe_gate").otherwise("keywords").alias("decision_source"),
        probability.alias("probability"),
        F.when(F.col("gated"), F.lit(profile.negative)).otherwise(
            three_way_label(F.col("risk_score"), profile.high, profile.low, profile)).alias("label"))


def classify_inbox_files(spark: SparkSession, folder: str, output: str | None = None,
                         profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """One verdict per row with usable text of every readable file in the inbox.

    Next to the verdicts (``judged``) it writes ``rejected``, each file left out with the
    reason, and ``summary``: per judged file its rows, its usable rows, and the number and percentage of each label.
    Files are opened once, and all three tables come from the rows written then.
    """
    out = output or work_folder(spark, "classify_inbox_files")
    read = read_uploads(read_table(spark, folder, "inbox_files"))
    read.write.parquet(f"{out}/rows")
    rows = read_back(read, f"{out}/rows")
    data, files = rows.filter("row_number IS NOT NULL").drop("reason"), rows.filter("row_number IS NULL")
    usable = ~is_invalid_text(F.col("contenido"))

    _, terms = active_lexicon(spark, folder)
    columns = ["file_id", "row_number", "sheet", "text_column", "contenido", "row_values", "decision_source", "probability",
               "label"]
    verdicts = judge_texts(data.filter(usable), "contenido", terms, profile).select(*columns)
    verdicts.write.parquet(f"{out}/judged")
    judged = read_back(verdicts, f"{out}/judged")

    sizes = data.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(usable).alias("n_valid"))
    known = files.select("file_id", "reason").join(sizes, "file_id", "left").fillna(0, ["n_rows", "n_valid"])
    known = known.withColumn("reason", F.coalesce("reason", F.when(F.col("n_valid") == 0, "no_valid_text")))
    known.filter("reason IS NOT NULL").select("file_id", "reason").write.parquet(f"{out}/rejected")
    labels = judged.groupBy("file_id", "label").agg(F.count(F.lit(1)).alias("n"))
    known.filter("reason IS NULL").drop("reason").join(labels, "file_id").withColumn(
        "percent", F.bround(100.0 * F.col("n") / F.col("n_valid"), 2)).write.parquet(f"{out}/summary")
    return judged
