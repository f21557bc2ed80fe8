"""Chat conversations as training text with a loss mask, from a declarative template.

A template states how a turn is marked, which roles there are, which role may
follow which, and whose words are learned. Its roles form a finite-state
machine: the state is the role of the last turn. Every turn becomes three text
segments (opening mark, text, closing mark), each with a flag that tells whether
the loss covers it.

Control strings inside texts are escaped, so the marks of a formatted
conversation are always its own: every ``<|`` in a text gets a backslash between
its two characters, one more if there are some already. :func:`unescape`
takes one away again and gives back any text exactly. Roles stand on one line,
so their line breaks are written as ``\\n`` and ``\\r``, and backslashes as ``\\b``.

All steps are DataFrame operations. The role before each turn is found through
exact ranks, which spread a single huge conversation over many tasks. NULL
texts are empty, a NULL role is an unknown role named ''. Turns that repeat a
number are ordered by role, then text. A role the machine does not know, or
in the wrong place, is formatted like others and marked as out of order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.operators.ordering import exact_rank


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around a turn, allowed successions of roles ('' is the start), and the roles under the loss."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    learned: tuple[str, ...] = ("assistant",)


def escape(text: Column) -> Column:
    """The text without any ``<|``: a backslash more between ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _one_line(role: Column) -> Column:
    """The role without line breaks; every backslash in it begins a mark of two characters."""
    for plain, mark in (("\\", "\\b"), ("\n", "\\n"), ("\r", "\\r")):
        role = F.replace(role, F.lit(plain), F.lit(mark))
    return role


def _with_lines(role: Column) -> Column:
    """The role that :func:`_one_line` was given."""
    for plain, mark in (("\n", "\\n"), ("\r", "\\r"), ("\\", "\\b")):
        role = F.replace(role, F.lit(mark), F.lit(plain))
    return role


def format_turns(turns: DataFrame, template: ChatTemplate = ChatTemplate(), conv_col: str = "conv_id",
                 turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per turn: ``conv_id``, ``position`` (from 1), ``in_order`` and ``segments`` of (text, loss)."""
    rows = turns.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Ranks need a key that is never NULL.
    keyed = rows.withColumn("_key", F.coalesce(F.col("conv_id").cast("string"), F.lit("-")))
    ranked = exact_rank(keyed, ["_key"], ["turn", "role", "text"], "position", few_groups=False)
    before = ranked.select("_key", (F.col("position") + 1).alias("position"), F.col("role").alias("_before"))
    seen = ranked.join(before, ["_key", "position"], "left")
    allowed = F.lit(False)
    for state, roles in template.follows.items():
        came = F.col("_before").isNull() if state == "" else F.col("_before") == state
        allowed = allowed | (F.coalesce(came, F.lit(False)) & F.col("role").isin(*roles))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    no = F.lit(False)
    return seen.select("conv_id", "position", allowed.alias("in_order"), F.array(
        segment(F.concat(F.lit(template.opening), escape(_one_line(F.col("role"))), F.lit(template.after_role)), no),
        segment(escape(F.col("text")), F.col("role").isin(*template.learned)),
        segment(F.lit(template.closing), no)).alias("segments"))


def join_conversations(formatted: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``in_order`` (all turns are) and its ``segments`` in order.

    A conversation is one training example, so its text becomes one value here.
    """
    turn = F.struct("position", "segments")
    return formatted.groupBy("conv_id").agg(
        F.bool_and("in_order").alias("in_order"),
        F.flatten(F.transform(F.array_sort(F.collect_list(turn)), lambda t: t["segments"])).alias("segments"))


def read_conversations(joined: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Parse formatted text back: adds ``formatted``, ``turns`` of (role, text) and ``learned_text``, all unescaped."""
    formatted = F.concat_ws("", F.transform("segments", lambda s: s["text"]))
    pieces = F.split("formatted", "\\Q" + template.opening + "\\E", -1)
    parts = F.slice(pieces, 2, F.size(pieces))

    def parse(part: Column) -> Column:
        head = F.instr(part, template.after_role)
        body = F.substr(part, head + len(template.after_role))
        return F.struct(_with_lines(unescape(F.substr(part, F.lit(1), head - 1))).alias("role"),
                        unescape(F.substr(body, F.lit(1), F.length(body) - len(template.closing))).alias("text"))

    learned = F.concat_ws("", F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])))
    return joined.withColumn("formatted", formatted).withColumns(
        {"turns": F.transform(parts, parse), "learned_text": learned})
