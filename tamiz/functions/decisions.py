"""Turning scores into labels, confidence bands and reviewer notes (native expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tamiz.profile import DEFAULT_PROFILE, Profile


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _bound(x: Column | float) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x))


def three_way_label(p: Column | str, high: Column | float, low: Column | float,
                    profile: Profile = DEFAULT_PROFILE) -> Column:
    """Positive at ``p >= high``, negative at ``p <= low``, else abstain; NULL for NULL ``p``.

    The thresholds are numbers, or columns when they vary by row (per-file overrides).
    """
    p = _col(p)
    return (F.when(p >= _bound(high), F.lit(profile.positive))
            .when(p <= _bound(low), F.lit(profile.negative))
            .when(p.isNotNull(), F.lit(profile.abstain)))


def numeric_label(label: Column | str, profile: Profile = DEFAULT_PROFILE) -> Column:
    """1 for the positive class, 0 for the negative class, NULL otherwise."""
    lab = _col(label)
    return (F.when(lab == profile.positive, F.lit(1))
            .when(lab == profile.negative, F.lit(0))).cast("int")


def forced_label(numeric: Column | str, p: Column | str) -> Column:
    """The numeric label, or ``p >= 0.5`` when it is NULL."""
    return F.coalesce(_col(numeric), F.when(_col(p) >= F.lit(0.5), 1).when(_col(p).isNotNull(), 0)).cast("int")


def confidence(p: Column | str, profile: Profile = DEFAULT_PROFILE) -> Column:
    """Band of a probability, independent of the decision thresholds."""
    p = _col(p)
    return (F.when(p.isNull(), F.lit(profile.confidence_unknown))
            .when((p >= 0.85) | (p <= 0.15), F.lit(profile.confidence_high))
            .when((p >= 0.70) | (p <= 0.30), F.lit(profile.confidence_medium))
            .otherwise(F.lit(profile.confidence_low)))


def decide(p: Column | str, given_label: Column | str | None = None, high: Column | float | None = None,
           low: Column | float | None = None, profile: Profile = DEFAULT_PROFILE) -> dict[str, Column]:
    """Columns label, numeric_label, forced_label and confidence for probability ``p``.

    A NULL probability keeps ``given_label`` (when provided) as the label, with
    no forced label and an unknown confidence.
    """
    high = profile.high if high is None else high
    low = profile.low if low is None else low
    p = _col(p)
    lab = three_way_label(p, high, low, profile)
    if given_label is not None:
        lab = F.when(p.isNull(), _col(given_label)).otherwise(lab)
    num = numeric_label(lab, profile)
    return {
        "label": lab,
        "numeric_label": num,
        "forced_label": F.when(p.isNull(), F.lit(None).cast("int")).otherwise(forced_label(num, p)),
        "confidence": confidence(p, profile),
    }


def review_notes(word_count: Column | str, label: Column | str, coverage: Column | str | None,
                 has_risk: Column | str, min_words: int, profile: Profile = DEFAULT_PROFILE) -> Column:
    """Comma-joined notes, in fixed order: short text, needs review, low coverage, risk terms.

    With no note the text is the profile's "no notes" wording. ``coverage``
    None leaves out the coverage note (for models without a vocabulary).
    """
    parts = [
        F.when(_col(word_count) < min_words, F.lit(profile.note_short_text)),
        F.when(_col(label) == profile.abstain, F.lit(profile.note_needs_review)),
    ]
    if coverage is not None:
        parts.append(F.when(_col(coverage) < profile.low_coverage_note_below, F.lit(profile.note_low_coverage)))
    parts.append(F.when(_col(has_risk), F.lit(profile.note_has_risk_terms)))
    joined = F.concat_ws(", ", *parts)
    return F.when(joined == "", F.lit(profile.note_none)).otherwise(joined)
