"""Chat formatting with cumulative-snapshot collapse, with built-in expressions only.

Chat services often log the whole history again after every exchange, so one dialogue arrives as a ladder of snapshots,
each the beginning of the next. Training on all of them would repeat the early turns. A rolling hash over the turns
names every beginning of every conversation, and an anti-join keeps the conversations that begin no other.

Input rows have ``conv_id``, ``turn``, ``role`` and ``text``; further columns are ignored.

- Turns go by their number, null first. Only the order counts, so gaps do no harm. Ties go by role and text digest.
- A repeated row counts once. Rows without ``conv_id`` belong to no conversation and are left out.
- A null text is empty. Roles are trimmed and put in lower case, and a missing one is ``unknown``.

Conversations are handled in parts of ``turns_per_part`` turn numbers, so that none has to fit into one task or row.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.documents import text_or_empty
from skytally.llm.prefix_sums import with_blockwise_prefix_sum
from skytally.sources.workspace import checkpoint

TURNS_PER_PART = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``opening``, role, ``after_role``, text, ``closing`` and ``after_turn``.

    Where one of the ``markers`` occurs in a role or text, a space is put after its first character, so that logged
    text cannot pose as the boundary of a turn.
    """

    opening: str
    after_role: str
    closing: str
    after_turn: str = ""
    markers: tuple[str, ...] = ()

    def defused(self, text: Column) -> Column:
        for marker in self.markers:
            text = F.regexp_replace(
                text, f"{re.escape(marker[0])}(?={re.escape(marker[1:])})", "$0 "
            )
        return text


CHATML = ChatTemplate(
    "<|im_start|>",
    "\n",
    "<|im_end|>",
    "\n",
    markers=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the conversations that are not the beginning of a longer one. Of identical ones, the least id stays.

    Returns ``conv_id``, ``part`` (0 unless turn numbers leave the first part), ``n_turns``, ``n_copies`` (identical
    conversations, this one included), ``text``, and ``assistant_spans``: where in ``text`` the assistant's words and
    their closing marker stand, in code points with the end excluded. Parts in order make up the whole conversation.
    """
    role = F.coalesce(F.nullif(F.lower(F.trim("role")), F.lit("")), F.lit("unknown"))
    # Negative and null numbers share part 0, which keeps the parts in the order of the turns.
    part = F.expr(f"greatest(turn, 0) div {turns_per_part}")
    tidy = turns.where("conv_id IS NOT NULL").select(
        "conv_id",
        part.alias("part"),
        "turn",
        role.alias("role"),
        text_or_empty().alias("text"),
    )
    return _render_turns(
        tidy.join(_find_maximal_parts(tidy), ["conv_id", "part"]).distinct(), template
    )


def _find_maximal_parts(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``part`` and ``n_copies`` for the conversations that stay. Only digests are shuffled."""
    digests = checkpoint(
        turns.select("conv_id", "part", "turn", "role", _text_digest()).distinct()
    )
    placed = with_blockwise_prefix_sum(
        digests, "length", F.lit(1), "conv_id", "part", ["turn", "role", "digest"]
    )
    terms = checkpoint(
        placed.select(
            "conv_id", "part", "length", _positional_turn_hash().alias("term")
        )
    )

    # What precedes a turn is a proper beginning of its conversation: ``length`` turns whose terms add up to ``hash``.
    beginnings = with_blockwise_prefix_sum(
        terms, "hash", F.col("term"), "conv_id", "part", ["length"]
    )
    whole = terms.groupBy("conv_id").agg(
        F.count("*").alias("length"), F.sum("term").alias("hash")
    )
    different = whole.groupBy("length", "hash").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    maximal = different.join(
        beginnings.select("length", "hash").distinct(), ["length", "hash"], "left_anti"
    )
    return (
        terms.select("conv_id", "part")
        .distinct()
        .join(maximal.select("conv_id", "n_copies"), "conv_id")
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("digest")


def _positional_turn_hash() -> Column:
    """92 random bits for a turn at its place. Unlike chained hashes, their sums can be split into parts."""
    bits = F.sha2(F.concat_ws(":", "length", F.hex("digest"), "role"), 256)
    high = F.conv(F.substring(bits, 1, 15), 16, 10)
    low = F.conv(F.substring(bits, 16, 8), 16, 10)
    return high.cast("decimal(19, 0)") * 2**32 + low.cast("decimal(10, 0)")


def _render_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    head = F.concat(
        F.lit(template.opening),
        template.defused(F.col("role")),
        F.lit(template.after_role),
    )
    body = F.concat(template.defused(F.col("text")), F.lit(template.closing))
    written = turns.withColumns({"head": head, "body": body, "digest": _text_digest()})

    in_order = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "digest")
    tail = len(template.after_turn)
    located = written.withColumn(
        "end", F.sum(F.length("head") + F.length("body") + tail).over(in_order) - tail
    )
    piece = F.struct(
        "end", F.concat("head", "body", F.lit(template.after_turn)).alias("text")
    )
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    return located.groupBy("conv_id", "part").agg(
        F.count("*").alias("n_turns"),
        F.max("n_copies").alias("n_copies"),
        F.array_join(F.sort_array(F.collect_list(piece))["text"], "").alias("text"),
        F.sort_array(F.collect_list(F.when(F.col("role") == "assistant", span))).alias(
            "assistant_spans"
        ),
    )
