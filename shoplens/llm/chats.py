"""Rebuilding conversations from their event logs and formatting them for training.

A log holds events of four kinds, each about one message: ``message`` sets a
message's text, ``delta`` adds to it, ``edit`` replaces it, and ``regenerate``
starts it anew and drops the messages that had followed it until then. Events
are folded by conversation in order of their sequence number.

The format is, for each message, ``### role``, the text and ``</turn>``, each on
a line of its own. Control strings and backslashes inside a text are escaped
with a backslash, so that the text of a user can't end a turn or open another,
and the original can be read back. The loss mask covers the texts of the
assistant.

Defined cases: null texts are empty, null roles are the empty role; events with
equal sequence numbers are taken in order of their kind and text; conversations
without an id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TURN_END = "\\n</turn>\\n"


def escaped(text: str) -> str:
    return f"regexp_replace({text}, '(\\\\\\\\|###|</turn>)', '\\\\\\\\$1')"


def unescaped(text: str) -> str:
    return f"regexp_replace({text}, '(?s)\\\\\\\\(.)', '$1')"


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id, messages`` from events ``conv_id, seq, message_id, kind, role, text``.

    ``messages`` is an array of ``(seq, role, text)`` in order.
    """
    events = events.selectExpr("conv_id", "seq", "message_id", "kind", "coalesce(role, '') AS role",
                               "coalesce(text, '') AS text").repartition("conv_id")
    messages = events.groupBy("conv_id", "message_id").agg(
        F.sort_array(F.collect_list(F.struct("seq", "kind", "text", "role"))).alias("log")).selectExpr(
        "conv_id", "log[0].seq AS seq", "log[0].role AS role",
        "aggregate(log, '', (t, e) -> if(e.kind = 'delta', concat(t, e.text), e.text)) AS text",
        "array_max(transform(filter(log, e -> e.kind = 'regenerate'), e -> e.seq)) AS again")
    # A message goes if an earlier one was generated anew after it had come.
    stay = messages.selectExpr("*", "max(again) OVER (PARTITION BY conv_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING "
                               "AND 1 PRECEDING) AS last").where("coalesce(last < seq, true)")
    return stay.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("seq", "role", "text"))).alias("messages"))


def format_chats(conversations: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss``: the text of each conversation and the character ranges that are learnt."""
    parts = conversations.selectExpr("conv_id", f"""transform(messages, m -> named_struct('head',
        concat('### ', url_encode(m.role), '\\n'), 'body', {escaped('m.text')}, 'learn', m.role = 'assistant')) AS parts""")
    end = len("\n</turn>\n")
    return parts.selectExpr(
        "conv_id", f"array_join(transform(parts, p -> concat(p.head, p.body, '{_TURN_END}')), '') AS formatted",
        f"""aggregate(parts, named_struct('at', 0, 'loss', CAST(array() AS ARRAY<STRUCT<begin: INT, end: INT>>)),
            (s, p) -> named_struct('at', s.at + length(p.head) + length(p.body) + {end}, 'loss', if(p.learn,
              concat(s.loss, array(named_struct('begin', s.at + length(p.head), 'end', s.at + length(p.head) + length(p.body)))),
              s.loss))).loss AS loss""")


def read_chats(formatted: DataFrame) -> DataFrame:
    """``conv_id, formatted, turns, learnt``: roles and texts, and the texts under the loss mask, read from the format."""
    turns = f"filter(split(formatted, '{_TURN_END}', -1), t -> t <> '')"
    return formatted.selectExpr("conv_id", "formatted", f"""transform({turns}, t -> named_struct(
        'role', url_decode(substr(t, 5, instr(t, '\\n') - 5)), 'text', {unescaped("substr(t, instr(t, '\\n') + 1)")})) AS turns""",
        f"transform(loss, s -> {unescaped('substr(formatted, s.begin + 1, s.end - s.begin)')}) AS learnt")


def chat_digests(events: DataFrame) -> DataFrame:
    """For each conversation the number and digest of its turns and of what is learnt, read back from the format."""
    back = read_chats(format_chats(final_messages(events)))
    return back.selectExpr(
        "conv_id", "CAST(size(turns) AS BIGINT) AS n_turns",
        "sha2(array_join(transform(turns, t -> concat(t.role, '\\n', t.text, '\\n')), ''), 256) AS turns_sha256",
        "CAST(length(array_join(learnt, '')) AS BIGINT) AS loss_chars",
        "sha2(array_join(learnt, ''), 256) AS loss_sha256", "CAST(length(formatted) AS BIGINT) AS formatted_chars")
