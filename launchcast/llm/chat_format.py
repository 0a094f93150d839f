"""Chat training text from event logs of conversations.

A log records how messages came about: ``start`` opens a message with its role, ``delta``
appends streamed text, ``edit`` replaces the text, and ``regenerate`` discards it so that
later deltas write it anew. Logs are folded in sequence order into final messages, and
each message is rendered as one marked turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"

#: What follows the first character of a control string: those of this template and of
#: common chat models. A backslash after the first character disarms one inside a text.
_TAILS = r"(\||s>|/s>|<SYS>>|</SYS>>|INST\]|/INST\])"
ARMED, DISARMED = r"([<\[])(\\*)" + _TAILS, r"([<\[])\\(\\*)" + _TAILS


def escape(text: Column) -> Column:
    """``text`` without control strings; ``unescape`` restores it."""
    return F.regexp_replace(text, ARMED, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, DISARMED, "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of event logs: ``conv_id``, ``position``, ``role``, ``text``.

    ``events`` has ``conv_id``, ``message_id``, ``seq``, ``kind``, ``role`` and ``text``; other
    columns are ignored. ``position`` is the sequence number of the message's start, and a
    message without one is dropped. Null texts and roles are empty, unknown kinds have no
    effect, and an event that repeats a sequence number of its message exactly counts once.
    Logs are grouped by conversation and message, so a long conversation spreads over tasks.
    """
    resets = F.col("kind").isin("edit", "regenerate")
    step = F.struct("seq", F.col("kind").alias("kind"), F.coalesce("text", F.lit("")).alias("text"))
    last_reset = F.coalesce(F.max(F.when(resets, F.col("seq"))), F.min("seq"))
    written = F.filter("steps", lambda s: (s["seq"] >= F.col("since")) & s["kind"].isin("delta", "edit"))
    return (
        events.groupBy("conv_id", "message_id")
        .agg(F.min(F.when(F.col("kind") == "start", F.struct("seq", F.coalesce("role", F.lit("")).alias("role")))).alias("opened"),
             F.array_sort(F.collect_set(step)).alias("steps"), last_reset.alias("since"))
        .where("opened IS NOT NULL")
        .select("conv_id", F.col("opened.seq").alias("position"), F.col("opened.role").alias("role"),
                F.array_join(F.transform(written, lambda s: s["text"]), "").alias("text"))
    )


def render_turns(messages: DataFrame) -> DataFrame:
    """One marked turn per message: ``conv_id``, ``position``, ``formatted``, ``loss_start``, ``loss_end``.

    A conversation's training text is its turns in order of ``position``. The loss mask
    covers the characters from ``loss_start`` up to ``loss_end`` of a turn: the text of an
    assistant message, nothing of others.
    """
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    body = escape(F.col("text"))
    start = F.length(head)
    return messages.select(
        "conv_id", "position", F.concat(head, body, F.lit(END)).alias("formatted"), start.alias("loss_start"),
        F.when(F.col("role") == "assistant", start + F.length(body)).otherwise(start).alias("loss_end"))


def format_chats(events: DataFrame) -> DataFrame:
    """Rendered turns of event logs; see ``fold_events`` and ``render_turns``."""
    return render_turns(fold_events(events))


def read_turns(turns: DataFrame) -> DataFrame:
    """``role``, ``text`` and ``learned`` (text under the loss mask) parsed from rendered turns."""
    role_start = F.lit(len(TURN) + 1)
    text_mark = F.expr(f"position('{TEXT}', formatted)")
    text_start = text_mark + len(TEXT)
    full = F.length("formatted")
    return turns.select(
        "conv_id", "position", full.cast("long").alias("size"),
        unescape(F.substring("formatted", role_start, text_mark - role_start)).alias("role"),
        unescape(F.substring("formatted", text_start, full - len(END) - text_start + 1)).alias("text"),
        unescape(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))).alias("learned"))


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per conversation; turns come sorted, and only running digests are held."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    current, state = None, None
    for batch in batches:
        done = []
        for conv, role, text, learned, size in zip(batch.conv_id, batch.role, batch.text, batch.learned, batch["size"]):
            if state is None or conv != current:
                if state:
                    done.append(_row(current, state))
                current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            state[0] += 1
            state[1].update(f"{role}\n{text}\n".encode())
            state[2] += len(learned)
            state[3].update(learned.encode())
            state[4] += size
        yield pd.DataFrame(done, columns=names)
    if state:
        yield pd.DataFrame([_row(current, state)], columns=names)


def _row(conv, state):
    return conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]


def format_digest(events: DataFrame) -> DataFrame:
    """Size and digests of each formatted conversation, read back from its rendered turns.

    Rows without ``conv_id`` are left out.
    """
    return (
        read_turns(format_chats(events.where("conv_id IS NOT NULL")))
        .repartition("conv_id").sortWithinPartitions("conv_id", "position")
        .mapInPandas(_digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                               "loss_sha256 string, formatted_chars long")
    )
