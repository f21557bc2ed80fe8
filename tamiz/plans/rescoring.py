"""Keeping scored uploads current when the lexicon changes, without scoring everything again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.functions.text import clean_text
from tamiz.operators import lexicon
from tamiz.plans.bulk import SCORED_COLUMNS, dedupe_rows, score_keyword_rows
from tamiz.plans.intake import UPLOADS_TEXT
from tamiz.profile import DEFAULT_PROFILE, Profile
from tamiz.session import work_folder
from tamiz.sources.tables import read_back, read_table
from tamiz.sources.versions import read_upserted, version_numbers, write_version

_VERDICT = {"source": "decision_source", "probability": "probability", "label": "label"}
CHANGES = ["row_id", "batch_id", *[f"{when}_{name}" for name in _VERDICT for when in ("old", "new")]]


def changed_terms(old: dict[str, list[str]], new: dict[str, list[str]]) -> list[str]:
    """Terms that only one of two lexicons has in some category."""
    return sorted({t for c in {*old, *new} for t in set(old.get(c, [])) ^ set(new.get(c, []))})


def changed_verdicts(uploads: DataFrame, batches: DataFrame, old: dict[str, list[str]], new: dict[str, list[str]],
                     profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """One row per upload whose verdict differs between two lexicons, with both verdicts and its model key.

    Only uploads that hold a changed term, as written or cleaned, can differ; the
    others are neither scored nor shuffled.
    """
    terms = changed_terms(old, new)
    text = F.col(UPLOADS_TEXT)
    touched = uploads.filter(lexicon.any_term_once(F.lower(text), terms) | lexicon.any_term_once(clean_text(text), terms))
    before = score_keyword_rows(touched, batches, old, (UPLOADS_TEXT,), profile).select(
        "row_id", "batch_id", UPLOADS_TEXT, *[F.col(c).alias(f"old_{name}") for name, c in _VERDICT.items()])
    both = score_keyword_rows(before, batches, new, tuple(f"old_{name}" for name in _VERDICT), profile).withColumnsRenamed(
        {c: f"new_{name}" for name, c in _VERDICT.items()})
    differs = [~F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}")) for name in _VERDICT]
    return dedupe_rows(both.filter(differs[0] | differs[1] | differs[2]).select("model_key", *CHANGES))


def rescore_after_lexicon_change(spark: SparkSession, folder: str, scored_path: str | None = None,
                                 profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Bring the scored uploads from the base lexicon to the one with custom terms; returns the changed verdicts.

    ``scored_path`` names the scored table (see :func:`scored_uploads`), which is made from the base
    lexicon where it doesn't exist yet. Changed rows are added as a new version that replaces the
    old rows, so a stopped run leaves the old table in force and can simply be run again.
    """
    rows = read_table(spark, folder, "lexicon_terms")
    old = lexicon.active_terms(lexicon.merge_lexicon(rows.filter("origin = 'base'")))
    new = lexicon.active_terms(lexicon.merge_lexicon(rows))
    uploads, batches = read_table(spark, folder, "uploads"), read_table(spark, folder, "upload_batches")
    path = scored_path or work_folder(spark, "scored_uploads")
    if not version_numbers(spark, path):
        write_version(dedupe_rows(score_keyword_rows(uploads, batches, old, profile=profile)), path)
    changes = changed_verdicts(uploads, batches, old, new, profile)
    out = work_folder(spark, "changed_verdicts")
    changes.write.parquet(out)
    written = read_back(changes, out)
    write_version(written.select("row_id", "batch_id", "model_key", *[
        F.col(f"new_{name}").alias(c) for name, c in _VERDICT.items()]).select(*SCORED_COLUMNS), path)
    return written.select(*CHANGES)


def scored_uploads(spark: SparkSession, path: str) -> DataFrame | None:
    """The current verdict of every upload in the scored table at ``path``."""
    return read_upserted(spark, path, "row_id")
