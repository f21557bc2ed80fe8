"""tamiz: screening of large tables of short texts on Spark.

The library ingests and validates a labelled corpus, cleans text, builds
TF-IDF, lexicon and embedding features, trains and tunes MLlib classifiers,
scores rows behind rule gates with a "needs review" outcome, combines a base
model with a user-supplied language model (cascade or ensemble) and measures
the results exactly.

Every operator is a function from DataFrames to a DataFrame. Classes, lexicon,
thresholds and note wording live in a :class:`tamiz.profile.Profile`.
Scores are signals for human review, not diagnoses.
"""

from tamiz.profile import Profile, DEFAULT_PROFILE

__all__ = ["Profile", "DEFAULT_PROFILE"]
