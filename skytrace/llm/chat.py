"""Chat training text from conversations with typed content parts.

A turn's content is a list of parts: text, image, audio or document. A visitor flattens them
in order: text is escaped, any other part becomes a placeholder whose attachment is recorded
with the number of tokens it expands to. Turns are formatted one by one, so a conversation
of any length never has to fit into one task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks of the template. Escaped texts never hold "<|", so no text can pass for a mark.
TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>\n"
MEDIA = ("image", "audio", "document")
PARTS = "array<struct<type:string,text:string,ref:string,tokens:int>>"
TURN_PATTERN = re.compile(r"<\|turn\|>(.*?)<\|says\|>(.*?)<\|end\|>\n", re.DOTALL)


def escape(text: Column) -> Column:
    """Put a backslash before every backslash and inside every "<|"."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL) if "\\" in text else text


def text_parts(text: Column) -> Column:
    """Content that is one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("int").alias("tokens"))).cast(PARTS)


def visit(part: Column) -> Column:
    """Template text of one part; a part of an unknown type counts as text."""
    shown = escape(F.coalesce(part["text"], F.lit("")))
    for kind in MEDIA:
        shown = F.when(part["type"] == kind, F.lit(f"<|{kind}|>")).otherwise(shown)
    return shown


def format_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 parts: str = "parts", learned_role: str = "assistant") -> DataFrame:
    """Format every turn of every conversation.

    Returns ``conversation``, ``turn``, ``formatted``, ``attachments`` (type, ref and expanded
    ``tokens`` of each placeholder, in order), and where the text to learn from starts in
    ``formatted`` and how long it is (``loss_start`` from 0, ``loss_length``; zero length for
    other roles). A null role, text or part list is empty. Joined in the order of their turns,
    the formatted turns are the conversation's text.
    """
    who = escape(F.coalesce(F.col(role), F.lit("")))
    content = F.coalesce(F.array_join(F.transform(F.col(parts), visit), ""), F.lit(""))
    media = F.transform(F.filter(F.coalesce(F.col(parts), F.array().cast(PARTS)), lambda p: p["type"].isin(*MEDIA)),
                        lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"),
                                           F.coalesce(p["tokens"], F.lit(1)).alias("tokens")))
    learned = F.coalesce(F.col(role) == learned_role, F.lit(False))
    return (turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), who.alias("who"),
                         content.alias("content"), media.alias("attachments"), learned.alias("learned"))
            .select("conversation", "turn", F.concat(F.lit(TURN), "who", F.lit(SAYS), "content", F.lit(END)).alias("formatted"),
                    "attachments", (F.length("who") + len(TURN) + len(SAYS)).alias("loss_start"),
                    F.when(F.col("learned"), F.length("content")).otherwise(0).alias("loss_length")))


def read_back(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn in a formatted text; placeholders stay as they are."""
    return [(unescape(role), unescape(text)) for role, text in TURN_PATTERN.findall(formatted)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and digest each conversation.

    Turns stream through in order, so only one batch is held at a time. Turns with one number
    follow their formatted text. Returns conv_id, n_turns, turns_sha256 (role, line feed, text
    and line feed of each turn), loss_chars and loss_sha256 (the text to learn from), and
    formatted_chars.
    """

    def digested(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state, done = None, None, []
        for batch in batches:
            for conversation, text, start, length in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conversation != now:
                    if state:
                        done.append(closed(now, state))
                    now, state = conversation, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in read_back(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
                learned = unescape(text[start:start + length])
                state[2] += len(learned)
                state[3].update(learned.encode("utf-8", "surrogatepass"))
                state[4] += len(text)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if state:
            yield pa.RecordBatch.from_pylist([closed(now, state)], schema)

    def closed(conversation, state) -> dict:
        return dict(zip(schema.names, [conversation, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]]))

    kind = formatted.schema["conversation"].dataType.simpleString()
    schema = pa.schema([("conv_id", {"int": pa.int32(), "bigint": pa.int64()}.get(kind, pa.string())), ("n_turns", pa.int64()),
                        ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                        ("formatted_chars", pa.int64())])
    return (formatted.repartition("conversation").sortWithinPartitions("conversation", "turn", "formatted")
            .select("conversation", "formatted", "loss_start", "loss_length")
            .mapInArrow(digested, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                  "formatted_chars long"))
