"""Chat transcripts as single training texts, with typed content parts and a loss mask.

Only DataFrame functions run here. A turn's content is a list of parts (``type``, ``text``,
``ref``, ``size``). Text parts are written out; images, audio and documents become placeholders
in their place and are listed as attachments with the tokens they will expand to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
PART = "struct<type:string,text:string,ref:string,size:long>"

# What one token of an attachment covers: pixels of an image (28 x 28), milliseconds of audio,
# bytes of a document.
SIZE_PER_TOKEN = {"image": 784, "audio": 40, "document": 4}


def escape(text: Column) -> Column:
    """``text`` with no control string left in it: ``<|`` gets a backslash, backslashes double."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def _role(role: Column) -> Column:
    """A role on one line."""
    return F.replace(escape(role), F.lit("\n"), F.lit("<\\n>"))


def text_part(text: Column) -> Column:
    """The content of a turn that is plain text."""
    nothing = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), nothing.alias("ref"), nothing.alias("size")).cast(PART))


def _visit(part: Column) -> Column:
    """What a part contributes to the text."""
    attached = part["type"].isin(*SIZE_PER_TOKEN)
    return F.when(attached, F.concat(F.lit("<|"), part["type"], F.lit("|>"))).otherwise(escape(F.coalesce(part["text"], F.lit(""))))


def _attachment(turn: Column, part: Column) -> Column:
    tokens = F.lit(0).cast("long")
    for kind, size in SIZE_PER_TOKEN.items():
        tokens = F.when(part["type"] == kind, F.ceil(F.coalesce(part["size"], F.lit(0)) / size)).otherwise(tokens)
    return F.struct(turn.alias("turn"), part["type"].alias("type"), part["ref"].alias("ref"), tokens.cast("long").alias("tokens"))


def format_conversations(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted``, ``loss`` (start and end, in code points, of each text
    by the role ``learn``) and ``attachments`` (turn, type, ref, tokens), all in order of ``turn``.

    ``turns`` has conv_id, turn, role and parts. NULL roles, texts and part lists are empty, a part
    of unknown type is text, and repeated turns all stay, ordered by role and content. Turns
    without conv_id form one conversation. A conversation is one training text and so one row.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    role = F.coalesce("role", F.lit(""))
    rows = turns.select(
        "conv_id",
        F.struct(
            "turn",
            F.concat(F.lit(START), _role(role), F.lit("\n")).alias("head"),
            F.array_join(F.transform(parts, _visit), "").alias("body"),
            (role == learn).alias("learn"),
            F.transform(F.filter(parts, lambda p: p["type"].isin(*SIZE_PER_TOKEN)), lambda p: _attachment(F.col("turn"), p)).alias("attached"),
        ).alias("x"),
    )
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("x")).alias("turns"))
    tail = f"{END}\n"

    def mask(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["head"])
        end = start + F.length(x["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(
            (end + len(tail)).alias("at"), F.when(x["learn"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans")
        )

    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:long,end:long>>").alias("spans"))
    return whole.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda x: F.concat(x["head"], x["body"], F.lit(tail))), "").alias("formatted"),
        F.aggregate("turns", begin, mask, lambda state: state["spans"]).alias("loss"),
        F.flatten(F.transform("turns", lambda x: x["attached"])).alias("attachments"),
    )


def read_turns(formatted: Column | str) -> Column:
    """The turns (role, text) of a formatted conversation."""

    def turn(x: Column) -> Column:
        role = F.substring_index(x, "\n", 1)
        begin = F.length(role) + 2
        text = F.substring(x, begin, F.length(x) - begin + 1 - len(END) - 1)
        return F.struct(unescape(F.replace(role, F.lit("<\\n>"), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    pieces = F.split(formatted, START.replace("|", r"\|"))
    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), turn)


def read_loss(formatted: Column, loss: Column) -> Column:
    """The text under the loss mask."""
    cut = lambda x: unescape(F.substring(formatted, (x["start"] + 1).cast("int"), (x["end"] - x["start"]).cast("int")))
    return F.array_join(F.transform(loss, cut), "")


def summarize_conversations(turns: DataFrame) -> DataFrame:
    """Format plain-text turns (conv_id, turn, role, text) and digest what reads back from it."""
    chats = format_conversations(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    back = chats.select("conv_id", "formatted", read_turns("formatted").alias("turns"), read_loss(F.col("formatted"), F.col("loss")).alias("learned"))
    lines = F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
