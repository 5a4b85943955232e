"""Prefix trie of conversations: which openings do how many of them share?

Conversations are sorted by their turns, so those with a common opening lie
side by side.  Of each one the number of turns shared with the one before is
known.  A sparse table of range minima over these numbers lets every opening
search for its first and last member on its own, in steps of powers of two.

The order is cut into blocks that fit into a task.  Openings that touch neither
end of their block are done.  The others are openings of the block's first or
last conversation; those two go on to the next level with the sums that belong
to them, until one block holds what is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.tables import stored

TURN = np.dtype([("a", "<u8"), ("b", "<u8"), ("words", ">u4")])  # a digest of role and text, and the text's words
BLOCK = 1 << 18  # turns that are handled at once
FAR = np.iinfo(np.int64).max
NOTHING = hashlib.sha256(b"").hexdigest()
COLUMNS = {"conv_id": "long", "depth": "long", "parent_conv_id": "long", "n_convs": "long", "n_children": "long", "n_leaves": "long",
           "saved_tokens": "long", "ends_sha256": "string", "key": "binary", "parent_key": "binary",  # openings that are done
           "turns": "binary", "sums": "binary",  # first and last conversations of a block
           "first": "long", "ids": "string"}  # ids of conversations that end at an opening of those


def minima(values: np.ndarray) -> list[np.ndarray]:
    """A sparse table: item k holds the minimum of every 2**k neighbours."""
    table = [values]
    while 2 << (len(table) - 1) <= len(values):
        width = 1 << (len(table) - 1)
        table.append(np.minimum(table[-1][:-width], table[-1][width:]))
    return table


def range_min(table: list[np.ndarray], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The minima of the ranges from ``start`` up to ``end``, none empty."""
    out, power = np.empty(len(start), np.int64), np.frexp(end - start)[1] - 1
    for k in np.unique(power):
        i = power == k
        out[i] = np.minimum(table[k][start[i]], table[k][end[i] - (1 << k)])
    return out


def extents(table: list[np.ndarray], at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and last conversation around ``at`` with the same ``depth``
    turns.  ``table`` is that of the turns shared with the one before."""
    left, right, n = at.copy(), at.copy(), len(table[0])
    for k in reversed(range(len(table))):
        step = 1 << k
        i = np.flatnonzero(right + step < n)
        right[i[table[k][right[i] + 1] >= depth[i]]] += step
        i = np.flatnonzero(left >= step)
        left[i[table[k][left[i] - step + 1] >= depth[i]]] -= step
    return left, right


def opening_keys(turns: bytes) -> list[bytes]:
    """A digest of every opening, from the empty one to all turns."""
    state, keys = hashlib.blake2b(digest_size=16), []
    for at in range(0, len(turns) + 1, TURN.itemsize):
        keys.append(state.digest())
        state.update(turns[at:at + TURN.itemsize])
    return keys


def block_openings(rows: pd.DataFrame, last: bool) -> pd.DataFrame:
    """The openings of sorted conversations that are done, and what the next
    level needs of the others.  With ``last`` all are done.

    Rows hold ``turns`` and either ``conv_id``, for a conversation, or
    ``sums``: five numbers for every opening of a conversation that stands for
    a block.  These are members, saved words, leaves and children that belong to
    no longer opening in ``sums``, and the smallest member.
    """
    turns, m = rows["turns"].tolist(), len(rows)
    record = np.frombuffer(b"".join(turns), TURN)
    lengths = np.array([len(t) // TURN.itemsize for t in turns])
    base = np.r_[0, np.cumsum(lengths + 1)]  # each conversation has a slot for every number of turns from 0 on
    at, slot = np.repeat(np.arange(m), lengths + 1), np.arange(base[-1])
    depth = slot - base[at]
    turn = slot - at - 1  # the last turn of the opening
    before = np.maximum(at - 1, 0)
    same = (at > 0) & (depth > 0) & (depth <= lengths[before])
    other = (turn - lengths[before])[same]
    same[same] = (record["a"][turn[same]] == record["a"][other]) & (record["b"][turn[same]] == record["b"][other])
    shared = np.minimum.reduceat(np.where(same | (depth == 0), lengths[at] + 1, depth), base[:-1]) - 1
    left, right = extents(minima(shared), at, depth)
    owner = base[left] + depth  # the same opening in the first conversation that has it
    node = owner == slot
    parent = np.where(depth > 0, owner[slot - 1], -1)
    done = node & (last | ((left > 0) & (right < m - 1)))

    own = np.zeros((len(slot), 5), np.int64)
    own[:, 4] = FAR
    ids = rows["conv_id"].to_numpy() if "conv_id" in rows else None
    if ids is None:
        own[:] = np.frombuffer(b"".join(rows["sums"]), np.int64).reshape(-1, 5)
    else:
        own[base[1:] - 1, 0], own[base[1:] - 1, 4] = 1, ids
    sums, least = np.zeros((len(slot), 4), np.int64), np.full(len(slot), FAR)
    np.add.at(sums, owner, own[:, :4])
    np.minimum.at(least, owner, own[:, 4])
    end = base[right + 1]

    def below(values: np.ndarray) -> np.ndarray:
        """Sums over an opening and all longer ones, whose slots lie together."""
        total = np.r_[0, np.cumsum(values)]
        return total[end] - total[slot]

    members, least = below(sums[:, 0]), range_min(minima(least), slot, end)
    inner = node & (depth > 0)
    children = sums[:, 3] + np.bincount(parent[inner], minlength=len(slot))
    words = np.where(depth > 0, np.r_[record["words"], 0].astype(np.int64)[turn], 0)
    saved = below(sums[:, 1] + np.where(done, (members - 1) * words, 0))
    leaves = below(sums[:, 2] + (done & (children == 0)))

    keys = {}

    def key(i: int) -> bytes:
        of = 0 if left[i] == 0 else m - 1 if right[i] == m - 1 else at[i]
        if of not in keys:
            keys[of] = opening_keys(turns[of])
        return keys[of][depth[i]]

    digests, pieces = {}, []
    if ids is not None:
        new = np.flatnonzero(np.r_[True, (shared[1:] < lengths[1:]) | (lengths[1:] != lengths[:-1])])
        for i, j in zip(new, np.r_[new[1:], m]):
            text, ends = ",".join(map(str, ids[i:j].tolist())), owner[base[i] + lengths[i]]
            if done[ends]:
                digests[ends] = hashlib.sha256(text.encode()).hexdigest()
            else:
                pieces.append({"key": key(ends), "first": ids[i], "ids": text})
    out = np.flatnonzero(done)
    above = parent[out]
    known = (above >= 0) & done[above]
    found = pd.DataFrame({
        "conv_id": least[out], "depth": depth[out], "parent_conv_id": pd.array(np.where(known, least[above], 0), "Int64"), "n_convs": members[out],
        "n_children": children[out], "n_leaves": leaves[out], "saved_tokens": saved[out],
        "ends_sha256": [digests.get(i, NOTHING) for i in out.tolist()] if ids is not None else None,
        "key": [key(i) for i in out] if ids is None else None,
        "parent_key": [None if ok or i < 0 else key(i) for ok, i in zip(known, above)]})
    found.loc[~known, "parent_conv_id"] = pd.NA
    borders = []
    if not last:
        going = node & ~done
        totals = np.c_[members, saved, leaves]
        longer = going & (depth > 0)
        rest = totals.copy()
        np.subtract.at(rest, parent[longer], totals[longer])
        passed = np.c_[rest, children - np.bincount(parent[longer], minlength=len(slot)), least]
        for i in sorted({0, m - 1}):
            of_chain = passed[owner[base[i]:base[i + 1]]]
            if i:  # what the first conversation shares is passed on with it
                of_chain[left[base[i]:base[i + 1]] == 0] = [0, 0, 0, 0, FAR]
            borders.append({"turns": turns[i], "sums": of_chain.tobytes()})
    return pd.concat([part.reindex(columns=list(COLUMNS)).astype(object) for part in (found, pd.DataFrame(borders), pd.DataFrame(pieces)) if len(part)])


def openings(rows: DataFrame, last: bool, block: int) -> DataFrame:
    """``block_openings`` over sorted ``rows``, in blocks of about ``block``
    turns, or in a single one with ``last``."""
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, turns = [], 0
        for batch in batches:
            sizes = batch["turns"].str.len() // TURN.itemsize + 1
            for _, piece in sizes.groupby((sizes.cumsum() // block).to_numpy()):
                held.append(batch.loc[piece.index])
                turns += int(piece.sum())
                if turns >= block and not last:
                    yield block_openings(pd.concat(held, ignore_index=True), last)
                    held, turns = [], 0
        if held:
            yield block_openings(pd.concat(held, ignore_index=True), last)

    return stored(rows.mapInPandas(blocks, ", ".join(f"{name} {kind}" for name, kind in COLUMNS.items())), "openings")


def end_digests(pieces: DataFrame) -> DataFrame:
    """``(key, digest)``: the SHA-256 of all ``ids`` of a key, joined in the
    order of ``first``.  They are read as a stream, however many there are."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, state = None, None
        for batch in batches:
            out = []
            for new, ids in zip(batch["key"], batch["ids"]):
                if new != key:
                    if state:
                        out.append((key, state.hexdigest()))
                    key, state = new, hashlib.sha256(ids.encode())
                else:
                    state.update(f",{ids}".encode())
            yield pd.DataFrame(out, columns=["key", "digest"])
        if state:
            yield pd.DataFrame([(key, state.hexdigest())], columns=["key", "digest"])

    return pieces.select("key", "first", "ids").repartition("key").sortWithinPartitions("key", "first").mapInPandas(rows, "key binary, digest string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """One row for every distinct opening of a conversation, the empty one too.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; the ids in
    ``conversations`` count too if they have no turn.  An opening is named by
    ``conv_id``, the smallest id of its members (the conversations that begin
    with it), and its ``depth`` in turns.  With it come ``parent_conv_id`` of
    the opening one turn shorter, ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (the words that need not be processed again if every
    opening's last turn is processed once, over all longer openings too) and
    ``ends_sha256``, a digest of the ids that end here.

    Turns are ordered by ``turn``, NULL first, and by a digest where equal;
    repeated rows are turns of their own.  NULL roles and texts are empty.
    Turns without a ``conv_id`` belong to no conversation.  Without any
    conversation there is no row.  Texts never leave their row: a conversation
    is sorted by 20 bytes for each turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    record = F.concat(F.md5(F.concat(F.length(role), F.lit(":"), role, text)), F.lpad(F.hex(words), 8, "0"))
    rows = turns.select(F.col("conv_id").cast("long"), F.struct(F.col("turn").isNotNull(), "turn", record.alias("record")).alias("at"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    joined = F.array_join(F.transform(F.sort_array(F.collect_list("at")), lambda t: t["record"]), "")
    whole = stored(rows.filter("conv_id is not null").groupBy("conv_id").agg(F.unhex(joined).alias("turns")), "conversations")
    level = openings(whole.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id"), False, block)
    found, digests = [level.filter("depth is not null")], end_digests(level.filter("ids is not null"))
    limit, before = max(block >> 4, 2), None
    while (n := (borders := level.filter("turns is not null").select("turns", "sums")).count()) > limit and (before is None or 2 * n <= before):
        level, before = openings(borders.repartitionByRange(-(-n // limit), "turns").sortWithinPartitions("turns"), False, block), n
        found.append(level.filter("depth is not null"))
    found.append(openings(borders.coalesce(1).sortWithinPartitions("turns"), True, block))
    named = found[1]
    for more in found[2:]:
        named = named.union(more)
    named = stored(named.join(digests, "key", "left").withColumn("ends_sha256", F.coalesce("digest", F.lit(NOTHING))), "named")
    nodes = found[0].unionByName(named.select(found[0].columns))
    parents = named.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    out = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    below_borders = nodes.filter("parent_key is not null").join(parents, "parent_key").withColumn("parent_conv_id", F.col("parent"))
    return nodes.filter("parent_key is null").select(out).union(below_borders.select(out))
