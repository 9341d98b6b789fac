"""Chat conversations as one prefix tree, so that turns shared by many conversations are trained on once.

Conversations that begin with the same turns share those turns' text.  The tree
is laid out depth-first in one long sequence of characters.  Every
conversation is a branch: the text from where it leaves the conversations with
smaller ids to its end.  A branch's characters may attend to each other and to the
stretches of the sequence that ``attends`` lists, its ancestors; their position ids go on from there.

A turn is written as ``[INST]role[/INST]text</s>``.  Control strings inside a role or text get a
backslash after their first character (and one more for each that was there), which reading takes out again.

Ids, lengths and hashes alone decide the layout; texts move once, to their conversation's branch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geocorpus.llm.batches import stored
from geocorpus.llm.hot_keys import join_by_key

ROLE, TEXT, END = "[INST]", "[/INST]", "</s>"  # before a turn's role, before its text, after it
CONTROL = r"(?=/?(?:s>|INST\]))"
NO_ID = -(1 << 63)
SHORT = 10_000  # characters of a shared branch that may be broadcast
SPANS = "array<struct<start:bigint,end:bigint>>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_TURN = re.compile(re.escape(ROLE) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)
_ESCAPED = re.compile(r"([<\[]\\*)\\" + CONTROL)


def escaped(text: Column) -> Column:
    """A text without control strings, from which ``unescaped`` gives back the original."""
    return F.regexp_replace(text, r"([<\[]\\*)" + CONTROL, r"$1\\")


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def _turns(turns: DataFrame) -> DataFrame:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select(F.coalesce(F.col("conv_id").cast("bigint"), F.lit(NO_ID)).alias("conv"), "turn", F.xxhash64(role, text).alias("hash"),
                        F.xxhash64(text, role, F.lit(1)).alias("hash2"), (role == "assistant").alias("learnt"),
                        F.concat(F.lit(ROLE), escaped(role), F.lit(TEXT)).alias("head"), F.concat(escaped(text), F.lit(END)).alias("body"))


def _branches(turns: DataFrame) -> DataFrame:
    """Per conversation its ``path``: stretches of turns, each with the conversation that owns them, the smallest that has them."""
    within = Window.partitionBy("conv").orderBy("turn", "hash", "hash2")
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = (turns.select("conv", "turn", "hash", "hash2", (F.length("head") + F.length("body")).cast("bigint").alias("size"))
             .withColumn("place", F.row_number().over(within).cast("bigint"))
             .select("conv", "place", "size", (F.sum("size").over(so_far) - F.col("size")).alias("position"),
                     F.bit_xor(F.xxhash64("place", "hash")).over(so_far).alias("prefix"), F.bit_xor(F.xxhash64("place", "hash2")).over(so_far).alias("prefix2")))
    steps = stored(steps, "chat-turns")
    shared = stored(steps.groupBy("prefix", "prefix2").agg(F.min("conv").alias("owner"), F.count(F.lit(1)).alias("uses")).where("uses > 1"), "chat-prefixes")
    owned = join_by_key(steps, shared, ["prefix", "prefix2"], "left").withColumn("owner", F.coalesce("owner", "conv"))
    parts = owned.groupBy("conv", "owner").agg(F.min("place").alias("place"), F.min("position").alias("position"), F.sum("size").alias("size"))
    return parts.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("place", "owner", "position", "size"))).alias("path"))


def _laid_out(branches: DataFrame) -> DataFrame:
    """Give every branch its ``start`` in the depth-first sequence."""
    # Later departures from a path come first: a branch is followed by what leaves it deepest.
    order = F.flatten(F.transform("path", lambda part: F.array(-part["place"], part["owner"])))
    last = F.element_at("path", -1)
    ranged = branches.select("conv", "path", F.when(last["owner"] == F.col("conv"), last["size"]).otherwise(0).alias("size"), order.alias("order"))
    ranged = stored(ranged.repartitionByRange("order").withColumn("range", F.spark_partition_id()), "chat-order")
    before = Window.partitionBy("range").orderBy("order", "conv").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("range").agg(F.sum("size").alias("total"))  # one row per partition
    bases = ranges.select("range", F.coalesce(F.sum("total").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    return (ranged.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0))).join(F.broadcast(bases), "range")
            .select("conv", "path", "size", (F.col("base") + F.col("before")).alias("start")))


def _ancestors(places: DataFrame) -> DataFrame:
    """Stretches of the sequence that each branch continues, in order (``conv``, ``attends``)."""
    parts = stored(places.select("conv", F.explode("path").alias("part")).select("conv", "part.*").where("owner != conv"), "chat-ancestors")
    uses = parts.groupBy("owner").agg(F.count(F.lit(1)).alias("uses"))
    starts = stored(places.select(F.col("conv").alias("owner"), "start").join(uses, "owner"), "chat-starts")
    return (join_by_key(parts, starts, ["owner"]).groupBy("conv")
            .agg(F.sort_array(F.collect_list(F.struct("place", "start", (F.col("start") + F.col("size")).alias("end")))).alias("found"))
            .select("conv", F.transform("found", lambda x: F.struct(x["start"], x["end"])).cast(SPANS).alias("attends")))


def _written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the turns that each branch owns and mark what is learnt: the assistant's texts."""
    for batch in batches:
        texts, losses = [], []
        for turns in batch.column(4).to_pylist():
            at, spans, parts = 0, [], []
            for turn in turns:
                start, at = at + len(turn["head"]), at + len(turn["head"]) + len(turn["body"])
                if turn["learnt"]:
                    spans.append({"start": start, "end": at - len(END)})
                parts += turn["head"], turn["body"]
            texts.append("".join(parts))
            losses.append(spans)
        yield pa.record_batch([*batch.columns[:4], pa.array(texts, pa.string()), pa.array(losses, _SPANS)], names=["conv_id", "start", "position", "attends", "text", "loss"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """Lay out all conversations as one depth-first sequence; one row per conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  The result has ``conv_id`` and its branch:
    ``text``, the ``start`` of that text in the sequence, the ``position`` id of its first character,
    the stretches of the sequence that it ``attends`` to besides itself, and the parts of ``text`` under the ``loss`` mask.
    All count code points.  A conversation that another one contains from its start has an empty text.

    Turns are ordered by ``turn`` (null first); repeated rows and rows with equal numbers all stay.  A null role
    or text counts as empty.  Rows without ``conv_id`` form one conversation.  Other columns are ignored.
    """
    rows = _turns(turns)
    places = stored(_laid_out(_branches(rows)), "chat-places")
    last = F.element_at("path", -1)
    own = last["owner"] == F.col("conv")
    layout = places.select("conv", "start", F.when(own, last["position"]).otherwise(last["position"] + last["size"]).alias("position"),
                           F.when(own, last["place"]).cast("int").alias("first"))
    texts = rows.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("turn", "hash", "hash2", "learnt", "head", "body"))).alias("turns"))
    kept = F.when(F.col("first").isNull(), F.slice("turns", 1, 0)).otherwise(F.slice("turns", F.coalesce("first", F.lit(1)), F.size("turns")))
    whole = texts.join(layout, "conv").join(_ancestors(places), "conv", "left").select(
        F.when(F.col("conv") != NO_ID, F.col("conv")).alias("conv_id"), "start", "position", F.coalesce("attends", F.array().cast(SPANS)).alias("attends"),
        F.transform(kept, lambda t: F.struct(t["learnt"].alias("learnt"), t["head"].alias("head"), t["body"].alias("body"))).alias("turns"))
    return whole.mapInArrow(_written, f"conv_id bigint, start bigint, position bigint, attends {SPANS}, text string, loss {SPANS}")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    for batch in batches:
        turns, learnt, sizes = [], [], []
        for pieces in batch.column(1).to_pylist():
            text = "".join(p["text"] for p in pieces)
            turns.append([{"role": unescaped(role), "text": unescaped(said)} for role, said in _TURN.findall(text)])
            learnt.append([unescaped(p["text"][span["start"]:span["end"]]) for p in pieces for span in p["loss"] if span["end"] <= len(p["text"])])
            sizes.append(len(text))
        yield pa.record_batch([batch.column(0), pa.array(turns, pa.list_(turn)), pa.array(learnt, pa.list_(pa.string())), pa.array(sizes, pa.int64())],
                              names=["conv_id", "turns", "learnt", "formatted_chars"])


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Give back every conversation from the sequence: what its branch attends to, then the branch itself.

    Returns ``conv_id``, ``turns`` (role and text), ``learnt`` (the texts under the loss mask) and
    ``formatted_chars``.  ``formatted`` is read several times and should be a stored table.
    """
    piece = F.struct("text", "loss")
    alone, joined = formatted.where(F.size("attends") == 0), formatted.where(F.size("attends") > 0)
    parts = stored(joined.select("conv_id", F.posexplode("attends").alias("place", "part")).select("conv_id", "place", "part.*"), "chat-parts")
    uses = parts.groupBy("start").agg(F.count(F.lit(1)).alias("uses"))
    ancestors = stored(formatted.where("text != ''").select("start", "text", "loss").join(uses, "start"), "chat-shared")
    found = join_by_key(parts, ancestors, ["start"], small=F.length("text") <= SHORT)
    pieces = (found.select("conv_id", "place", F.substring("text", F.lit(1), (F.col("end") - F.col("start")).cast("int")).alias("text"), "loss")
              .unionByName(joined.select("conv_id", F.size("attends").alias("place"), "text", "loss"))
              .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "text", "loss"))).alias("pieces"))
              .select("conv_id", F.transform("pieces", lambda p: F.struct(p["text"].alias("text"), p["loss"].alias("loss"))).alias("pieces")))
    return alone.select("conv_id", F.array(piece).alias("pieces")).unionByName(pieces).mapInArrow(
        _read, "conv_id bigint, turns array<struct<role:string,text:string>>, learnt array<string>, formatted_chars bigint")
