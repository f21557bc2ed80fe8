"""Intake of labelled corpora and uploaded tables: validation, preparation, profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions.text import clean_text, is_invalid_text
from tamiz.profile import DEFAULT_PROFILE, Profile

CHECKS = ("required_columns", "has_rows", "has_text", "known_classes")


class CorpusValidationError(ValueError):
    """A labelled corpus failed one of the validation checks."""


def validate_corpus(df: DataFrame, text_col: str = "tweet_text", class_col: str = "class",
                    profile: Profile = DEFAULT_PROFILE, strict: bool = False) -> DataFrame:
    """One row per check: ``check``, ``passed``, ``detail`` (a count).

    Checks, in order: missing required columns, rows present, rows with
    non-null text, distinct non-null classes outside the known ones. All four
    are computed in one aggregate pass; later checks are reported even when an
    earlier one fails. With ``strict`` the first failure raises.
    """
    spark = df.sparkSession
    missing = [c for c in (text_col, class_col) if c not in df.columns]
    known = list(profile.classes)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs.append(F.count(F.col(text_col)).alias("n_text") if text_col in df.columns
                else F.lit(0).cast("bigint").alias("n_text"))
    if class_col in df.columns:
        cls = F.col(class_col)
        aggs.append(F.count_distinct(F.when(cls.isNotNull() & ~cls.isin(*known), cls)).alias("n_unknown"))
    else:
        aggs.append(F.lit(0).cast("bigint").alias("n_unknown"))
    stats = df.agg(*aggs)
    def check(name, passed, detail):
        return F.struct(F.lit(name).alias("check"), passed.alias("passed"),
                        detail.cast("bigint").alias("detail"))

    report = stats.select(F.inline(F.array(
        check("required_columns", F.lit(len(missing) == 0), F.lit(len(missing))),
        check("has_rows", F.col("n") > 0, F.col("n")),
        check("has_text", F.col("n_text") > 0, F.col("n_text")),
        check("known_classes", F.col("n_unknown") == 0, F.col("n_unknown")),
    )))
    if strict:
        rows = {r.check: r for r in report.collect()}
        for name in CHECKS:
            if not rows[name].passed:
                raise CorpusValidationError(f"corpus check failed: {name} (detail {rows[name].detail})")
        report = spark.createDataFrame(list(rows.values()), report.schema)
    return report


def prepare_labelled(df: DataFrame, text_col: str = "tweet_text", class_col: str = "class",
                     keep: tuple[str, ...] = ("post_id",), profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Rows with non-null text and a known class, with ``clean_text`` and a 0/1 ``label``.

    The class must equal a profile class exactly (case and spaces matter).
    Rows whose text cleans to '' stay; repeated texts stay separate rows.
    """
    label = F.when(F.col(class_col) == profile.positive, 1).when(F.col(class_col) == profile.negative, 0)
    return (
        df.filter(F.col(text_col).isNotNull() & F.col(class_col).isin(*profile.classes))
        .select(*keep, clean_text(text_col).alias("clean_text"), label.cast("int").alias("label"))
    )


def quarantine_reason(text_col: str = "tweet_text", class_col: str = "class",
                      profile: Profile = DEFAULT_PROFILE):
    """Why a labelled row cannot be used: null_text, null_class or unknown_class; else NULL."""
    t, c = F.col(text_col), F.col(class_col)
    return (F.when(t.isNull(), "null_text")
            .when(c.isNull(), "null_class")
            .when(~c.isin(*profile.classes), "unknown_class"))


def split_usable(df: DataFrame, text_col: str = "tweet_text", class_col: str = "class",
                 profile: Profile = DEFAULT_PROFILE) -> tuple[DataFrame, DataFrame]:
    """(usable rows, quarantined rows with a ``reason`` column)."""
    reason = quarantine_reason(text_col, class_col, profile)
    tagged = df.withColumn("reason", reason)
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def drop_invalid_text(df: DataFrame, text_col: str) -> DataFrame:
    """Rows whose text is usable: not NULL, not blank, not nan / none / null in any case."""
    return df.filter(~is_invalid_text(F.col(text_col)))


def invalid_text_counts(df: DataFrame, text_col: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Side output of :func:`drop_invalid_text`: total, valid and dropped rows."""
    bad = is_invalid_text(F.col(text_col))
    g = df.groupBy(*by) if by else df
    return g.agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(~bad).alias("valid"),
                 F.count_if(bad).alias("dropped"))


def guess_text_column(columns: list[str], profile: Profile = DEFAULT_PROFILE) -> str | None:
    """The column most likely to hold the text, from the profile's name hints.

    Names and hints count by their letters and digits alone, in lower case. Of
    all columns whose name contains a hint, equal names win over longer ones,
    then earlier hints, then earlier columns.
    """
    def reduced(name: str) -> str:
        return "".join(filter(str.isalnum, name.lower()))

    hints = [reduced(h) for h in profile.text_column_hints]
    matches = [(reduced(column) != hint, rank, place) for rank, hint in enumerate(hints)
               for place, column in enumerate(columns) if hint and hint in reduced(column)]
    return columns[min(matches)[2]] if matches else None


def profile_source(df: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """One row per column: position, name, Spark type, table row count and text-column guess."""
    guess = guess_text_column(df.columns, profile)
    rows = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString().lower()).alias("data_type"),
                 F.col("n_rows").alias("n_rows"), F.lit(f.name == guess).alias("is_text_guess"))
        for i, f in enumerate(df.schema.fields)
    ]
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.inline(F.array(*rows)))


def preview(df: DataFrame, order_col: str, n: int = 10) -> DataFrame:
    """Side output of :func:`profile_source`: the first ``n`` rows by ``order_col``."""
    return head_rows(df, order_col, n)


def head_rows(df: DataFrame, order_col: str, n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest ``order_col`` (a per-partition top-n, then a merge)."""
    return df.orderBy(F.col(order_col).asc_nulls_last()).limit(n)
