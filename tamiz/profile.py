"""Configuration of a screening domain: class names, thresholds and wording.

One set of operators serves any binary screening task; the profile names the
positive and negative classes, the abstain label, the thresholds of the
decision rules and the words written for human reviewers.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Profile:
    positive: str = "anorexia"
    negative: str = "control"
    abstain: str = "incierto"

    # Decision thresholds of the bulk scorers (high / low) and of direct scoring.
    high: float = 0.70
    low: float = 0.35
    direct_low: float = 0.30
    min_words: int = 3
    direct_min_words: int = 4
    min_coverage: float = 0.20
    low_coverage_note_below: float = 0.40
    safe_probability: float = 0.05

    # Rule baseline scores.
    keyword_positive_score: float = 0.92
    keyword_negative_score: float = 0.08

    # Confidence bands; they ignore the thresholds above.
    confidence_high: str = "alta"
    confidence_medium: str = "media"
    confidence_low: str = "baja"
    confidence_unknown: str = "desconocida"
    confidence_llm: str = "llm"
    confidence_mixed: str = "mixta"

    # Reviewer notes, in their fixed order.
    note_short_text: str = "short_text"
    note_needs_review: str = "needs_review"
    note_low_coverage: str = "low_coverage"
    note_has_risk_terms: str = "has_risk_terms"
    note_none: str = "no_notes"
    note_safe_gate: str = "safe_context_without_risk_terms"
    note_coverage_gate: str = "low_vocabulary_coverage"
    note_no_probability: str = "model_gave_no_probability"

    # Lexicon categories.
    risk_category: str = "risk"
    safe_categories: tuple[str, ...] = ("positive_safe", "negation_safe", "generic_safe")

    # Column names tried, in order, when an upload does not name its text column.
    text_column_hints: tuple[str, ...] = (
        "tweet_text", "text", "texto", "contenido", "post", "mensaje", "comentario", "body", "caption",
    )

    # Fixed word lists of the lexical flags; custom lexicon terms do not extend them.
    flag_terms: tuple[tuple[str, tuple[str, ...]], ...] = field(default_factory=lambda: (
        ("has_thinspo", ("thinspo",)),
        ("has_thinspiration", ("thinspiration",)),
        ("has_proana", ("proana", "#ana")),
        ("has_vomit_term", ("vomit", "purga", "purging")),
        ("has_weight_term", ("peso", "gorda", "flaca", "adelgazar", "grasa")),
        ("has_fasting_term", ("ayuno", "ayunas", "sin comer", "no comer", "dejar de comer")),
        ("has_body_term", ("abdomen", "cuerpo", "bodycheck")),
    ))

    @property
    def classes(self) -> dict[str, int]:
        return {self.positive: 1, self.negative: 0}

    def label_name(self, numeric: int) -> str:
        return self.positive if numeric == 1 else self.negative


DEFAULT_PROFILE = Profile()
