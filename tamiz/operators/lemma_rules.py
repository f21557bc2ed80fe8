"""Lemmas for words that a form dictionary lacks, by endings learned from its entries.

An entry "comidas" with the lemma "comida" teaches a rule: cut one character, add nothing. Each rule is
counted for every ending of the form ("s", "as", "das", ...). A word takes the most frequent rule of its
longest ending that some entry shares. An entry is judged as if it were missing: its own rule is
subtracted from the counts first. For that the two most frequent rules of an ending are enough, as one
entry lowers a single count by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: The longest ending that is looked at, in characters.
MAX_ENDING = 8
#: Up to this many endings the learned rules are broadcast to the words.
BROADCAST_ENDINGS = 2_000_000


def _rule(form: str, lemma: str) -> Column:
    """What turns a form into its lemma: how many characters to cut at the end, and what to add."""
    shared = F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.least(F.length(form), F.length(lemma)))), F.lit(0),
        lambda n, i: F.when((n == i - 1) & (F.substr(form, i, F.lit(1)) == F.substr(lemma, i, F.lit(1)))
                            & (i <= F.length(form)) & (i <= F.length(lemma)), i).otherwise(n))
    return F.struct((shared - F.length(form)).alias("cut"), F.substr(F.col(lemma), shared + 1).alias("add"))


def _endings(form: str) -> Column:
    longest = F.least(F.length(form), F.lit(MAX_ENDING))
    return F.transform(F.sequence(F.lit(1), longest), lambda n: F.right(F.col(form), n))


def ending_rules(entries: DataFrame) -> DataFrame:
    """Per part of speech and ending, ``best`` and ``second``: its two most frequent rules with their counts.

    ``entries`` holds (form, pos, lemma), forms not empty. Rows with a NULL ``pos`` count all entries, for
    words whose part of speech isn't known.
    """
    rules = entries.select("pos", F.explode(_endings("form")).alias("ending"), _rule("form", "lemma").alias("rule"))
    either = rules.select(F.explode(F.array_distinct(F.array(F.col("pos"), F.lit(None)))).alias("pos"), "ending", "rule")
    counts = either.groupBy("pos", "ending", "rule").agg(F.count(F.lit(1)).alias("n")).select(
        "pos", "ending", F.struct("n", "rule").alias("counted"))
    order = Window.partitionBy("pos", "ending").orderBy(F.desc("counted"))
    return (counts.withColumn("place", F.row_number().over(order)).filter("place <= 2").groupBy("pos", "ending").agg(
        F.max("counted").alias("best"), F.max(F.when(F.col("place") == 2, F.col("counted"))).alias("second")))


def learned_lemmas(words: DataFrame, rules: DataFrame) -> DataFrame:
    """``(form, pos, learned)`` for each row of ``words`` (form, pos, lemma).

    ``lemma`` is what the dictionary that ``rules`` come from says of the word, NULL for a word it lacks. It only
    serves to subtract the entry from the counts. A word without a known ending stays as it is, in lower case.
    """
    if rules.count() <= BROADCAST_ENDINGS:
        rules = F.broadcast(rules)
    words = words.select("form", "pos", F.when(F.col("lemma").isNotNull(), _rule("form", "lemma")).alias("own"))
    at = words.select("form", F.col("pos").alias("word_pos"), "own", F.explode_outer(_endings("form")).alias("word_ending"))
    found = at.join(rules, F.col("word_ending").eqNullSafe(F.col("ending")) & F.col("word_pos").eqNullSafe(F.col("pos")), "left")
    best, second = F.col("best"), F.col("second")
    less = F.struct((best["n"] - 1).alias("n"), best["rule"].alias("rule"))
    others = F.when(F.col("own").eqNullSafe(best["rule"]), F.greatest(less, second)).otherwise(best)
    found = found.withColumn("others", others)
    cut, add = F.col("others.rule.cut"), F.col("others.rule.add")
    lemma = F.lower(F.concat(F.left(F.col("form"), F.length("form") + cut), add))
    usable = (F.col("others.n") > 0) & (F.length("form") + cut >= 0) & (lemma != "")
    return found.groupBy("form", F.col("word_pos").alias("pos")).agg(
        F.max_by(F.when(usable, lemma), F.when(usable, F.length("word_ending"))).alias("lemma")).select(
        "form", "pos", F.coalesce("lemma", F.lower("form")).alias("learned"))
