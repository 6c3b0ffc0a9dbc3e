"""Formats conversations for training, from a declarative template.

A finite-state machine over the roles tells whether turns come in an order the
template allows. The output is a list of text segments with a flag each that
says whether the model learns from it. Everything is built-in functions."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """What stands before the role, between role and text, and after the text of
    a turn; which roles are learned from; and which role may follow which
    (``""`` stands for a conversation's start and, as a follower, its end)."""

    opens: str = "<|im_start|>"
    after_role: str = "\n"
    closes: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user", "")})


CHAT = Template()


def escape(text: Column) -> Column:
    """No ``<|`` is left, so no text can look like a control string: each gets one more backslash inside."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_chats(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` (text and loss flag) and ``valid``.

    Turns are ordered by ``turn``; those with equal or no number by role and
    text, nulls first, and repeated rows all stay. A null role or text is
    empty. Conversations with turns out of order are formatted as they are and
    not ``valid``. Rows without a ``conv_id`` are one conversation. Other
    columns are ignored."""
    said = (turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                             F.coalesce("text", F.lit("")).alias("text")).alias("said"))
            .groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said")))
    allowed = F.create_map(*[F.lit(x) for a, followers in template.follows.items() for b in followers
                             for x in (f"{a}>{b}", b)])
    # The state is the last role; a step that the table lacks leads to null, and so does every step from there.
    # A turn without a role is no end: it gets a name that no template has.
    named = F.transform("said.role", lambda role: F.when(role == "", "\n").otherwise(role))
    state = F.aggregate(F.concat(named, F.array(F.lit(""))), F.lit(""),
                        lambda state, role: allowed[F.concat(state, F.lit(">"), role)])
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("said", lambda s: F.array(
        # A role is written URL-encoded, which leaves names as they are and line ends out.
        segment(F.concat(F.lit(template.opens), F.url_encode(s["role"]), F.lit(template.after_role)), F.lit(False)),
        segment(escape(s["text"]), s["role"].isin(*template.learned)),
        segment(F.lit(template.closes), F.lit(False)))))
    return said.select("conv_id", segments.alias("segments"), state.isNotNull().alias("valid"))


def whole(segments: str = "segments") -> Column:
    """The formatted conversation as one text."""
    return F.array_join(F.col(f"{segments}.text"), "")


def read_turns(formatted: Column, template: Template = CHAT) -> Column:
    """The roles and texts that a formatted conversation was made from."""
    turns = F.split(formatted, f"\\Q{template.closes}\\E")
    role_ends = lambda t: F.instr(t, template.after_role)
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.struct(
        F.url_decode(F.substring(t, F.lit(len(template.opens) + 1), role_ends(t) - len(template.opens) - 1)).alias("role"),
        unescape(F.substring(t, role_ends(t) + len(template.after_role), F.char_length(t))).alias("text")))


def chat_report(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """Formats conversations and reads them back: how many turns each has, what
    they and the text under the loss mask say (as SHA-256), and their lengths in characters."""
    sha = lambda text: F.sha2(text.cast("binary"), 256)
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return (format_chats(turns, template).withColumn("formatted", whole())
            .withColumn("turns", read_turns(F.col("formatted"), template)).withColumn("learned", learned)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    sha(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""))
                    .alias("turns_sha256"),
                    F.char_length("learned").cast("long").alias("loss_chars"), sha(F.col("learned")).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars"), "valid"))
