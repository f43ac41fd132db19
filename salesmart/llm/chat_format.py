"""Chat transcripts rebuilt from event logs and rendered for training.

A log holds streamed pieces of messages, edits and regenerations.  Events are dealt out by
conversation, sorted by sequence number and folded into final messages in one pass that holds a
single conversation at a time.  The rendered text marks turns with control strings; the same
strings inside a message are escaped so that they can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Strings that chat models read as markup; none of them may appear inside a rendered message.
CONTROL_STRINGS = ("<|turn|>", "<|text|>", "<|end|>", "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|system|>",
                   "<|user|>", "<|assistant|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_OPENING = re.compile("|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROL_STRINGS))
_ESCAPED = re.compile(r"\\(\\?)", re.S)
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)

EVENT_SCHEMA = "conv_id long, seq long, kind string, message long, role string, text string"


def escape(text: str) -> str:
    """Double every backslash and put one after the first character of each control string."""
    return _OPENING.sub(lambda m: m[0] + "\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


@dataclass
class Conversation:
    """The messages of one conversation as far as its events have been read."""

    messages: dict[object, tuple[str, list[str]]] = field(default_factory=dict)

    def apply(self, kind: str | None, message: int | None, role: str, text: str) -> None:
        """Fold one event in.

        ``message`` is a whole message that no later event refers to.  ``delta`` (or a null kind) adds
        text to its message and starts it if need be; ``edit`` replaces the text; ``regenerate`` also
        drops all messages that came after it.
        """
        if kind == "message":
            self.messages[object()] = role, [text]
        elif kind == "regenerate":
            order = list(self.messages)
            for later in order[order.index(message) + 1:] if message in self.messages else ():
                del self.messages[later]
            self.messages[message] = role or self.messages.get(message, ("",))[0], [text]
        elif kind == "edit":
            self.messages[message] = role or self.messages.get(message, ("",))[0], [text]
        else:
            self.messages.setdefault(message, (role, []))[1].append(text)

    def render(self, learned: str = "assistant") -> tuple[str, list[int]]:
        """The transcript, and the bounds (from, to, from, to, ...) of the texts to learn, in code points."""
        parts: list[str] = []
        bounds: list[int] = []
        size = 0
        for role, pieces in self.messages.values():
            head, body = f"<|turn|>{escape(role)}<|text|>", escape("".join(pieces))
            if role == learned:
                bounds += [size + len(head), size + len(head) + len(body)]
            parts += [head, body, "<|end|>"]
            size += len(head) + len(body) + len("<|end|>")
        return "".join(parts), bounds


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a rendered transcript."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_chats(events: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``formatted`` and ``loss_bounds`` for each conversation of an event log.

    ``events`` has the columns of ``EVENT_SCHEMA``.  Events of a conversation are applied by ``seq``;
    equal or null ``seq`` values come in the order of ``message``, ``kind``, ``role`` and ``text``, null
    first.  Null roles and texts count as empty.  Rows with a null ``conv_id`` form one conversation.
    A repeated ``delta`` event adds its text again.  Other columns are ignored.
    """
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: tuple | None = None
        chat = Conversation()
        done: list[tuple] = []
        size = 0
        for batch in batches:
            for conv, kind, message, role, text in zip(*(batch[c].to_pylist() for c in
                                                         ("conv_id", "kind", "message", "role", "text"))):
                if current != (conv,):
                    if current:
                        done.append((*current, *chat.render()))
                        size += len(done[-1][1])
                    current, chat = (conv,), Conversation()
                    if size > 4_000_000:
                        yield _rendered(done)
                        done, size = [], 0
                chat.apply(kind, message, role or "", text or "")
        if current:
            done.append((*current, *chat.render()))
        yield _rendered(done)

    order = ["conv_id", "seq", "message", "kind", "role", "text"]
    return (events.select(*order).repartition("conv_id").sortWithinPartitions(*order)
            .mapInArrow(fold, "conv_id long, formatted string, loss_bounds array<int>"))


def _rendered(done: list[tuple]) -> pa.RecordBatch:
    ids, texts, bounds = zip(*done) if done else ((), (), ())
    return pa.record_batch([pa.array(ids, pa.int64()), pa.array(texts, pa.string()),
                            pa.array(bounds, pa.list_(pa.int32()))], names=["conv_id", "formatted", "loss_bounds"])


def turns_as_events(conversations: DataFrame) -> DataFrame:
    """One ``message`` event for each row of a table of finished turns, also where rows repeat a turn."""
    return conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("seq"),
                                F.lit("message").alias("kind"), F.lit(None).cast("long").alias("message"), "role", "text")


def transcript_digests(chats: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what :func:`format_chats` returns, read back from the rendered text.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn; ``loss_sha256`` and
    ``loss_chars`` cover the unescaped texts inside the loss bounds.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv, chat, bounds in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_bounds"))):
                turns = read_turns(chat)
                learned = "".join(unescape(chat[a:b]) for a, b in zip(bounds[::2], bounds[1::2]))
                listed = "".join(f"{role}\n{text}\n" for role, text in turns)
                out.append((conv, len(turns), sha256(listed.encode()).hexdigest(), len(learned),
                            sha256(learned.encode()).hexdigest(), len(chat)))
            columns = list(zip(*out)) or [()] * 6
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return (chats.select("conv_id", "formatted", "loss_bounds")
            .mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                "loss_sha256 string, formatted_chars long"))
