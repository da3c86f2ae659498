"""Which conversations begin alike: a tree of shared turns, found with bitsets.

Conversations are taken in blocks of neighbouring ids.  Within a block an index
holds, for each position and turn, a bitset of the conversations with that turn
there.  A node of the tree is a bitset too: its children are its intersections with
the postings of the next position.  The blocks' nodes are then matched by a hash of
all their turns.  What is summed over a subtree is first summed in each block, with
every node counted only where its smallest conversation lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.session import checkpoint_dir

# A block ends at the conversation with which it reaches one of these.
BLOCK_CONVERSATIONS, BLOCK_TURNS = 4096, 100_000
_NODES = ("block long, node int, parent int, depth int, path binary, least long, members long, words long, inner boolean, "
          "ends array<long>")
_TOTALS = ("conv_id long, depth long, parent_conv_id long, block long, n_convs long, n_children long, n_leaves long, "
           "saved_tokens long, ends array<long>")


def _members(bits: int) -> Iterator[int]:
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def block_tree(ids: list[int], turns: list[list[bytes]], words: list[list[int]]) -> list[tuple]:
    """``node, parent, depth, path, least, members, words, inner, ends`` of each node, a parent before its children.

    ``ids`` ascend.  ``turns`` identifies each conversation's turns, and ``words``
    counts their words.
    """
    postings: list[dict[bytes, int]] = []
    ended: dict[int, int] = {}
    for k, own in enumerate(turns):
        postings += ({} for _ in range(len(own) - len(postings)))
        for at, turn in zip(postings, own):
            at[turn] = at.get(turn, 0) | 1 << k
        ended[len(own)] = ended.get(len(own), 0) | 1 << k
    nodes, stack = [], [((1 << len(ids)) - 1, 0, b"", -1, 0)]
    while stack:
        members, depth, path, parent, n_words = stack.pop()
        over = members & ended.get(depth, 0)
        left = members ^ over
        nodes.append((len(nodes), parent, depth, path, ids[(members & -members).bit_length() - 1], members.bit_count(),
                      n_words, left > 0, [ids[k] for k in _members(over)]))
        node = len(nodes) - 1
        while left:
            k = (left & -left).bit_length() - 1
            turn = turns[k][depth]
            child = left & postings[depth][turn]
            left ^= child
            stack.append((child, depth + 1, xxhash.xxh3_128_digest(path + turn), node, words[k][depth]))
    return nodes


def _block_nodes(batches: Iterator[pd.DataFrame], most_conversations: int, most_turns: int) -> Iterator[pd.DataFrame]:
    """The trees of blocks of conversations; rows come sorted by conversation and turn."""
    ids, turns, words, held = [], [], [], 0

    def tree() -> pd.DataFrame:
        found = pd.DataFrame(block_tree(ids, turns, words), columns=[
            "node", "parent", "depth", "path", "least", "members", "words", "inner", "ends"])
        found.insert(0, "block", ids[0])
        return found

    for batch in batches:
        id_, turn, n = batch["id"].to_numpy(), batch["turn"].tolist(), batch["words"].tolist()
        starts = np.flatnonzero(np.concatenate([[True], id_[1:] != id_[:-1]]))
        for lo, hi in zip(starts.tolist(), [*starts[1:].tolist(), len(id_)]):
            if not ids or ids[-1] != id_[lo]:
                if len(ids) >= most_conversations or held >= most_turns:
                    yield tree()
                    ids, turns, words, held = [], [], [], 0
                ids.append(int(id_[lo]))
                turns.append([])
                words.append([])
            lo += turn[lo] is None  # this row only says that the conversation exists
            turns[-1] += turn[lo:hi]
            words[-1] += n[lo:hi]
            held += hi - lo
    if ids:
        yield tree()


def _block_totals(nodes: pd.DataFrame) -> pd.DataFrame:
    """What each node of a block adds to the whole tree's node, summed over its subtree in the block."""
    nodes = nodes.sort_values("node", ignore_index=True)
    least, parent, depth = (nodes[c].to_numpy() for c in ("all_least", "parent", "depth"))
    own = least == nodes["least"].to_numpy()  # elsewhere the node is another block's to count
    leaves = (own & ~nodes["all_inner"].to_numpy()).astype(np.int64)
    saved = own * (nodes["all_members"].to_numpy() - 1) * nodes["words"].to_numpy()
    children = np.bincount(parent[own & (parent >= 0)], minlength=len(nodes))
    by_depth = np.argsort(-depth, kind="stable")
    for level in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1):
        if depth[level[0]]:
            np.add.at(leaves, parent[level], leaves[level])
            np.add.at(saved, parent[level], saved[level])
    return pd.DataFrame({
        "conv_id": least, "depth": depth,
        "parent_conv_id": pd.Series(least[parent], dtype="Int64").where(own & (parent >= 0)),
        "block": nodes["block"], "n_convs": nodes["all_members"], "n_children": children, "n_leaves": leaves,
        "saved_tokens": saved, "ends": nodes["ends"]})


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The tree of all beginnings of conversations, and who ends where.

    A node stands for the first ``depth`` turns, role and text, of at least one
    conversation, the root for none.  ``<id_col>`` is the smallest conversation that
    begins so, and names the node together with ``depth``.  The first table has
    ``<id_col>, depth, parent_<id_col>, n_convs, n_children, n_leaves, saved_tokens``:
    conversations that begin so, next turns among them, nodes without a next turn
    below, and the words that need not be read again if shared turns are read once.
    The second table, ``<id_col>, depth, block, ends``, lists the conversations that
    end at a node, in ascending order within and between its blocks.

    Turns are sorted by ``turn_col``, nulls first, and equal ones in a fixed order.
    A null role or text is empty.  Rows without a conversation id are ignored.
    ``conversations`` may list ids that have no turn.  Two empty tables give no node.
    A conversation is held by one task, as 16 bytes a turn.
    """
    checkpoint_dir(turns.sparkSession)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(
        F.col(id_col).cast("long").alias("id"), F.lit(1).alias("real"), F.col(turn_col).cast("long").alias("at"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("turn"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col(id_col).cast("long"), F.lit(0), F.lit(None), F.lit(None), F.lit(0)).distinct())
    nodes = rows.where("id is not null").repartitionByRange("id").sortWithinPartitions("id", "real", "at", "turn").select(
        "id", "turn", "words").mapInPandas(
        lambda batches: _block_nodes(batches, BLOCK_CONVERSATIONS, BLOCK_TURNS), _NODES)
    # A node that very many conversations share has one row a block here.
    same = Window.partitionBy("path", "depth")
    known = nodes.withColumns({
        "all_least": F.min("least").over(same), "all_members": F.sum("members").over(same), "all_inner": F.max("inner").over(same)})
    totals = known.groupBy("block").applyInPandas(_block_totals, _TOTALS).checkpoint()
    tree = totals.groupBy("conv_id", "depth").agg(
        F.max("parent_conv_id").alias("parent"), F.max("n_convs").alias("n_convs"),
        *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    return (tree.withColumnsRenamed({"conv_id": id_col, "parent": f"parent_{id_col}"}),
            totals.where(F.size("ends") > 0).select(F.col("conv_id").alias(id_col), "depth", "block", "ends"))


def end_digests(ends: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``<id_col>, depth, digest``: SHA-256 of each node's ending conversations, ascending and joined by commas.

    ``ends`` is the second table of ``prefix_tree``.  A node's blocks are read one
    after another, so that its list is never held as a whole.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state, done = None, None, []
        for batch in batches:
            for *key, ends in zip(batch[id_col], batch["depth"], batch["ends"]):
                if key != node:
                    if node is not None:
                        done.append((*node, state.hexdigest()))
                    node, state = key, sha256()
                else:
                    state.update(b",")
                state.update(",".join(map(str, ends)).encode())
            yield pd.DataFrame(done, columns=[id_col, "depth", "digest"])
            done = []
        if node is not None:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=[id_col, "depth", "digest"])

    return ends.repartition(id_col, "depth").sortWithinPartitions(id_col, "depth", "block").mapInPandas(
        digest, f"`{id_col}` long, depth long, digest string")
