"""The prefix trie of a corpus of conversations.

A node is a distinct sequence of opening turns; conversations that open alike share nodes,
down from the textless root. Every prefix gets a digest, the XOR of its turns' hashes by
place, so digests run over the turns without gathering a conversation.

A count-min sketch of all digests screens them: where it estimates one, no other conversation
opens like this, and all longer prefixes of the conversation are its own as well. Such tails
become nodes where they are. Only prefixes that may be shared, and the first one behind
them, are shuffled and grouped exactly. The sketch grows with the number of turns up to
MAX_CELLS; beyond that more prefixes are grouped exactly, and results stay the same.

Nothing walks the tree: sums over subtrees are sums over the conversations in them, each of
which adds the turns that it shares with a conversation of smaller id.

`turns` has conv_id, turn (its place), role and text; turns at one place follow each other in
order of their hash. A null role or text counts as empty. Turns without a conv_id are left
out. Conversations without turns are members of the root. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effortlens.llm.running import in_blocks, running
from effortlens.llm.words import stored

#: Rows of the sketch, and cells of a row: enough for CELLS_PER_TURN a turn, within bounds.
ROWS = 3
CELLS_PER_TURN = 8
MIN_CELLS, MAX_CELLS = 1 << 16, 1 << 25
#: A sketch is merged in pieces of so many cells.
PIECE = 1 << 20
NO_TEXT = hashlib.sha256(b"").hexdigest()


def prefixes(turns: DataFrame) -> DataFrame:
    """One stored row per turn: conv_id, depth, digest, before (the digest one turn earlier),
    chars of the turn, chars_until it, and whether it is the `last` one."""
    said = [F.coalesce(name, F.lit("")) for name in ("role", "text")]
    hashed = turns.filter("conv_id is not null").select("conv_id", "turn", F.xxhash64(*said).alias("said"), F.length(said[1]).cast("long").alias("chars"))
    order = ["turn", "said"]
    blocks = in_blocks(hashed, "conv_id", *order)
    placed = running(blocks, ["conv_id"], order, {"depth": (F.sum, F.lit(1)), "chars_until": (F.sum, F.col("chars"))})
    # Two hashes make equal digests of different prefixes as unlikely as equal 128-bit hashes.
    own = [F.xxhash64("depth", "said", F.lit(i)) for i in (1, 2)]
    placed = placed.withColumns({"own1": own[0], "own2": own[1]})
    done = running(placed, ["conv_id"], order, {"digest1": (F.bit_xor, F.col("own1")), "digest2": (F.bit_xor, F.col("own2"))})
    ends = placed.groupBy("conv_id").agg(F.max("depth").alias("n_turns"))
    pair = lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    return stored(done.join(ends, "conv_id").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), pair(F.col("digest1"), F.col("digest2")).alias("digest"),
        pair(F.col("digest1").bitwiseXOR(F.col("own1")), F.col("digest2").bitwiseXOR(F.col("own2"))).alias("before"),
        "chars", "chars_until", (F.col("depth") == F.col("n_turns")).alias("last")), "prefixes")


def _cells(digest: np.ndarray, cells: int) -> list[np.ndarray]:
    """The digest's cell in every row of the sketch."""
    odd = np.random.default_rng(13).integers(0, 1 << 63, ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
    return [((digest.view(np.uint64) * factor) >> np.uint64(65 - cells.bit_length())).astype(np.int64) for factor in odd]


def sketch(digests: DataFrame, cells: int) -> np.ndarray:
    """For every row and cell one packed bit: whether it counted more than one digest."""
    piece = min(PIECE, cells)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros((2, ROWS, cells), bool)
        for batch in batches:
            for row, cell in enumerate(_cells(batch.column(0).to_numpy(), cells)):
                cell.sort()
                twice[row, cell[1:][cell[1:] == cell[:-1]]] = True
                twice[row, cell[once[row, cell]]] = True
                once[row, cell] = True
        pack = lambda seen: np.packbits(seen.reshape(-1, piece), axis=1)
        for i, (a, b) in enumerate(zip(pack(once), pack(twice))):
            if a.any():
                yield pa.record_batch({"piece": pa.array([i]), "once": pa.array([a.tobytes()]), "twice": pa.array([b.tobytes()])})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The pieces come sorted, so one is open at a time."""
        now, once, twice = None, None, None
        for batch in batches:
            for i, a, b in zip(*(column.to_pylist() for column in batch.columns)):
                a, b = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
                if i == now:
                    once, twice = once | a, twice | b | (once & a)
                    continue
                if now is not None:
                    yield pa.record_batch({"piece": pa.array([now]), "twice": pa.array([twice.tobytes()])})
                now, once, twice = i, a, b
        if now is not None:
            yield pa.record_batch({"piece": pa.array([now]), "twice": pa.array([twice.tobytes()])})

    parts = digests.mapInArrow(count, "piece long, once binary, twice binary")
    merged = parts.repartition("piece").sortWithinPartitions("piece").mapInArrow(merge, "piece long, twice binary")
    found = np.zeros((ROWS * cells // piece, piece // 8), np.uint8)
    # At most ROWS * MAX_CELLS bits, whatever the number of turns.
    for row in merged.collect():
        found[row.piece] = np.frombuffer(row.twice, np.uint8)
    return found.reshape(ROWS, -1)


def _screened(rows: DataFrame) -> DataFrame:
    """`rows` with `tail`: whether the prefix before this turn is proven to be of one conversation."""
    cells = min(MAX_CELLS, max(MIN_CELLS, 1 << (CELLS_PER_TURN * rows.count()).bit_length()))
    shared = rows.sparkSession.sparkContext.broadcast(sketch(rows.select("digest.a"), cells))

    @F.pandas_udf("boolean")
    def single(digest: pd.Series) -> pd.Series:
        at = _cells(digest.to_numpy(np.int64), cells)
        hit = [(shared.value[row, cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 for row, cell in enumerate(at)]
        return pd.Series(np.min(hit, axis=0) == 0)

    return rows.withColumn("tail", (F.col("depth") > 1) & single("before.a")).drop("before")


def trie(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and (conv_id, node, depth): the node where each conversation ends.

    `conversations` lists all conv_ids, also those without turns. A node is named by its depth
    and its smallest member. Nodes: conv_id, depth, parent_conv_id, n_convs (members),
    n_children, n_leaves (childless nodes in its subtree), saved_tokens (the characters of the
    subtree's turns that need no second reading), n_ends (members without further turns) and
    first_end, the smallest of these. Subtrees include their top.
    """
    everyone = stored(conversations.select("conv_id").filter("conv_id is not null").distinct(), "everyone")
    first = F.lit(everyone.agg(F.min("conv_id")).first()[0]).cast("long")
    rows = stored(_screened(prefixes(turns)), "screened")
    shared = rows.filter("not tail")
    of = shared.groupBy("digest").agg(
        F.min("conv_id").alias("node"), F.count("*").alias("n_convs"), F.count_if("last").alias("n_ends"))
    # The digest deals both sides anew, so that the rows of a very common opening can be split.
    named = stored(shared.join(of, "digest").withColumn("own", F.col("node") == F.col("conv_id")), "named")
    # What a conversation shares with smaller ones comes before its own nodes.
    borrowed = ~F.col("own")
    convs = stored(named.groupBy("conv_id").agg(
        F.coalesce(F.max(F.when(borrowed, F.col("depth"))), F.lit(0)).alias("shared_depth"),
        F.coalesce(F.max(F.when(borrowed, F.col("chars_until"))), F.lit(0)).alias("shared_chars"),
        F.coalesce(F.max_by(F.when(borrowed, F.col("node")), F.when(borrowed, F.col("depth"))), first).alias("parent"),
        (~F.bool_or("last") | F.bool_or(F.col("last") & F.col("own") & (F.col("n_ends") == F.col("n_convs")))).alias("leaf"),
        F.max_by(F.struct("last", "node", "depth"), "depth").alias("end"),
    ), "conversations")
    shares = F.greatest(F.lit(0), F.col("shared_chars") - F.col("chars_until") + F.col("chars"))
    child = (F.col("shared_depth") <= F.col("depth")) & ~F.col("last")
    ending = F.when(F.col("last"), F.col("conv_id"))
    exact = stored(named.join(convs.select("conv_id", "shared_depth", "shared_chars", "parent", "leaf"), "conv_id").groupBy("digest").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.max(F.when(F.col("own"), F.when(F.col("depth") == F.col("shared_depth") + 1, F.col("parent")).otherwise(F.col("conv_id")))).alias("parent_conv_id"),
        F.count("*").alias("n_convs"), F.count_if(child).alias("n_children"), F.count_if("leaf").alias("n_leaves"), F.sum(shares).alias("saved_tokens"),
        F.count(ending).alias("n_ends"), F.min(ending).alias("first_end"),
    ).drop("digest"), "shared-nodes")
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    tails = rows.filter("tail").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), one.alias("n_convs"), (~F.col("last")).cast("long").alias("n_children"),
        one.alias("n_leaves"), zero.alias("saved_tokens"), F.col("last").cast("long").alias("n_ends"), ending.alias("first_end"))
    silent = F.when(F.col("leaf").isNull(), F.col("conv_id"))
    root = everyone.join(convs, "conv_id", "left").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if(F.col("shared_depth") == 0).alias("n_children"),
        F.greatest(F.count_if("leaf"), one).alias("n_leaves"), F.coalesce(F.sum("shared_chars"), zero).alias("saved_tokens"),
        F.count(silent).alias("n_ends"), F.min(silent).alias("first_end"),
    ).filter("n_convs > 0").withColumns({"depth": zero, "parent_conv_id": F.lit(None).cast("long")})
    end = lambda rows, node, depth: rows.select("conv_id", node.alias("node"), depth.alias("depth"))
    ends = (
        end(rows.filter("tail and last"), F.col("conv_id"), F.col("depth"))
        .union(end(convs.filter(F.col("end.last")), F.col("end.node"), F.col("end.depth")))
        .union(end(everyone.join(convs, "conv_id", "left_anti"), first, zero)))
    return exact.unionByName(tails).unionByName(root), ends


def members_sha256(ends: DataFrame) -> DataFrame:
    """(node, depth, ends_sha256): the SHA-256 of the comma-joined conv_ids that end at a node,
    in ascending order. The ids pass by in order, so no node's members are gathered."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        schema = pa.schema({"node": pa.int64(), "depth": pa.int64(), "ends_sha256": pa.string()})
        for batch in batches:
            done = []
            for conv_id, *node in zip(*(column.to_pylist() for column in batch.columns)):
                if node == now:
                    state.update(b",%d" % conv_id)
                    continue
                if now:
                    done.append((*now, state.hexdigest()))
                now, state = node, hashlib.sha256(b"%d" % conv_id)
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)
        if now:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*now, state.hexdigest())))], schema)

    return ends.select("conv_id", "node", "depth").repartition("node", "depth").sortWithinPartitions("node", "depth", "conv_id").mapInArrow(
        digest, "node long, depth long, ends_sha256 string")


def trie_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes of the trie with a digest of the conversations that end at each."""
    nodes, ends = trie(turns, conversations)
    of = nodes.filter("n_ends > 1").select(F.col("conv_id").alias("node"), "depth")
    # Only nodes where several conversations end need their members in order.
    digests = members_sha256(ends.join(of, ["node", "depth"], "left_semi")).withColumnRenamed("node", "conv_id")
    many = nodes.filter("n_ends > 1").join(digests, ["conv_id", "depth"])
    alone = F.when(F.col("n_ends") == 1, F.sha2(F.col("first_end").cast("string"), 256)).otherwise(F.lit(NO_TEXT))
    return nodes.filter("n_ends < 2").withColumn("ends_sha256", alone).unionByName(many)
