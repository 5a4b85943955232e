"""Packs tokenised documents into sequences of a fixed length.

Packing is a cutting-stock problem over the histogram of piece lengths.  A
linear program finds how often to use each pattern (so many pieces of each
length class in one sequence); new patterns are priced in by a knapsack over
its dual values until none helps.  The rounded patterns are then filled with
the pieces in the order of their rank within the length class.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyspark.llm.tables import stored, with_running_total
from tallyspark.plans.tables import table

LENGTH = 4096
UNIT = 16  # tokens; lengths are rounded up to it when patterns are made
END = 2  # closes every document
CHARS = 1 << 23  # of texts whose words are encoded together, besides those of one text
IDS = pa.list_(pa.uint32())
# a word of letters below U+0130, which have one lower-case form each, and marks after it; the tokenizer parts the two
PLAIN = r"^(?P<letters>[A-Za-zªµºÀ-ÖØ-öø-į]*)(?P<rest>[!-/:-@\[-`{-~]*)$"
# the letter that stands for each byte in a byte-level model: itself if it can be seen, else the next from U+0100 on
SEEN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = np.zeros(256, "<u2")
BYTE_LETTERS[SEEN] = SEEN
BYTE_LETTERS[BYTE_LETTERS == 0] = np.arange(0x100, 0x200 - len(SEEN))
BYTE_LETTERS[0x20] = 0x20  # parts the words
HELD = 1 << 20  # ids that wait to be handed on, besides those of one text
GAP = 1e-3  # share of the sequences that better patterns could at most still save when the program ends
ROUNDS = 3000  # of the linear program at most; a plan cut short is complete, only less tight


class WordEncoder:
    """Token ids of texts for a tokenizer that lower-cases and drops white
    space, so that every run of other characters is encoded on its own.  Each
    different word of many texts is encoded once, and its ids are then copied
    to all its places."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)

    def _letters(self, words: list[str]) -> pa.Array:
        """Ids of lower-case words of letters, which the model takes byte by byte."""
        mapped = BYTE_LETTERS[np.frombuffer(" ".join(words).encode(), np.uint8)].tobytes().decode("utf-16-le")
        return pa.array([[t.id for t in self.tokenizer.model.tokenize(w)] for w in mapped.split(" ")], IDS)

    def _any(self, words: list[str]) -> pa.Array:
        return pa.array([self.tokenizer.encode(w, add_special_tokens=False).ids for w in words], IDS)

    def _encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        words = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        places = words.flatten().dictionary_encode()
        parts = pc.extract_regex(places.dictionary, PLAIN)
        letters = pc.fill_null(pc.utf8_lower(pc.struct_field(parts, "letters")), "").dictionary_encode()
        rest = pc.coalesce(pc.struct_field(parts, "rest"), places.dictionary).dictionary_encode()  # or the whole word
        ids = pa.concat_arrays([self._letters(letters.dictionary.to_pylist()), self._any(rest.dictionary.to_pylist())])
        first_rest = len(ids) - len(rest.dictionary)
        halves = ids.take(pa.array(np.column_stack([letters.indices, np.add(rest.indices, first_rest)]).ravel()))
        starts = halves.offsets.take(pa.array(np.arange(0, len(halves) + 1, 2)))
        found = pa.ListArray.from_arrays(starts, halves.values).take(places.indices)
        flat = found.values.to_numpy()
        for start, end in pairwise(found.offsets.take(words.offsets).to_pylist()):
            yield flat[start:end]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text; about CHARS characters are encoded at a time."""
        part = np.cumsum([len(t) for t in texts]) // CHARS
        for _, some in groupby(zip(part, texts, strict=True), itemgetter(0)):
            yield from self._encode([text for _, text in some])


def token_pieces(docs: DataFrame, tokenizer: str, content: Callable[[np.ndarray], object] = lambda ids: ids.astype(np.int32),
                 kind: str = "array<int>", length: int = LENGTH) -> DataFrame:
    """``(doc_id, start, length, doc_tokens, content)``: every document's ids
    with END after them, cut every ``length`` ids.  ``content`` is made from
    the ids of the piece; by default it holds the ids themselves.  NULL and
    empty texts are END alone."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(tokenizer)
        columns = ["doc_id", "start", "length", "doc_tokens", "content"]
        for batch in batches:
            out, held = [], 0
            for doc, ids in zip(batch["doc_id"], encoder.encode([text or "" for text in batch["text"]]), strict=True):
                ids = np.append(ids, np.uint32(END))
                out += [(doc, at, min(length, len(ids) - at), len(ids), content(ids[at:at + length]))
                        for at in range(0, len(ids), length)]
                held += len(ids)
                if held >= HELD:
                    yield pd.DataFrame(out, columns=columns)
                    out, held = [], 0
            yield pd.DataFrame(out, columns=columns)

    schema = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        rows, f"doc_id {schema}, start long, length long, doc_tokens long, content {kind}")


def best_pattern(sizes: np.ndarray, values: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern that fits into ``room`` units, by dynamic
    programming over the room used."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    for used in range(1, room + 1):
        fits = np.flatnonzero(sizes <= used)
        best[used] = best[used - 1]
        if len(fits):
            worth = best[used - sizes[fits]] + values[fits]
            i = int(worth.argmax())
            if worth[i] > best[used] + 1e-12:
                best[used], last[used] = worth[i], fits[i]
    pattern, used = np.zeros(len(sizes)), room
    while used > 0:
        if last[used] < 0:
            used -= 1
        else:
            pattern[last[used]] += 1
            used -= sizes[last[used]]
    return best[room], pattern


def patterns_for(sizes: np.ndarray, wanted: np.ndarray, room: int) -> list[tuple[int, np.ndarray]]:
    """``(times, pieces of each size)`` covering the ``wanted`` numbers of
    pieces exactly.  The linear program starts with one pattern per size;
    each round swaps in the best new pattern.  The sequences used, divided by
    that pattern's worth, are a lower bound of what any plan needs; the program
    ends when it is within GAP of the best such bound, or after ROUNDS.  Its
    solution is rounded down and the few pieces left are placed first fit,
    longest first."""
    columns = np.diag((room // sizes).astype(float))
    amounts = wanted / np.diag(columns)
    least = sizes @ wanted / room
    for _ in range(ROUNDS):
        worth, pattern = best_pattern(sizes, np.linalg.solve(columns.T, np.ones(len(sizes))), room)
        least = max(least, amounts.sum() / worth)
        if worth <= 1 + 1e-6 or amounts.sum() <= least * (1 + GAP):
            break
        change = np.linalg.solve(columns, pattern)
        limit = np.divide(amounts, change, out=np.full(len(sizes), np.inf), where=change > 1e-9)
        leaves = int(limit.argmin())
        amounts = np.maximum(amounts - limit[leaves] * change, 0)
        amounts[leaves] = limit[leaves]
        columns[:, leaves] = pattern
    times = np.floor(amounts + 1e-6).astype(int)
    while (over := columns @ times > wanted).any():  # rounding errors of the solution
        times[np.flatnonzero((columns[over] > 0).any(0) & (times > 0))[0]] -= 1
    chosen = [(int(n), columns[:, i].astype(int)) for i, n in enumerate(times) if n]
    left = (wanted - columns @ times).round().astype(int)
    bins: list[tuple[int, np.ndarray]] = []
    for i in np.argsort(-sizes):
        for _ in range(left[i]):
            at = next((k for k, (free, _) in enumerate(bins) if free >= sizes[i]), None)
            if at is None:
                at, _ = len(bins), bins.append((room, np.zeros(len(sizes), int)))
            bins[at][1][i] += 1
            bins[at] = (bins[at][0] - int(sizes[i]), bins[at][1])
    return chosen + [(1, pattern) for _, pattern in bins]


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id``,
    ``start``, ``length`` from 1 to the sequence length).  The pieces of a
    sequence follow each other without gaps.  Only the histogram of lengths
    reaches the driver, one number per length class.  An empty table stays
    empty."""
    pieces = stored(pieces.withColumns({"_units": F.ceil(F.col("length") / UNIT), "_piece": F.monotonically_increasing_id()}), "pieces")
    histogram = np.array(sorted((r[0], r[1]) for r in pieces.groupBy("_units").count().collect())).reshape(-1, 2)
    sizes, wanted = histogram[:, 0], histogram[:, 1]
    uses, sequence, taken = [], 0, np.cumsum(np.r_[0, wanted])[:-1].copy()
    for times, pattern in patterns_for(sizes, wanted, -(-length // UNIT)) if len(sizes) else []:
        for i in np.flatnonzero(pattern):
            uses.append((taken[i], sequence, pattern[i]))  # first rank, first sequence, pieces in each
            taken[i] += times * pattern[i]
        sequence += times
    first, base, each = np.array(sorted(uses), np.int64).reshape(-1, 3).T

    @F.pandas_udf("long")
    def sequence_of(rank: pd.Series) -> pd.Series:
        use = np.searchsorted(first, rank.to_numpy(), side="right") - 1
        return pd.Series(base[use] + (rank.to_numpy() - first[use]) // each[use])

    # ranks are found without the contents, which join again at the end
    order = [F.col("_units"), F.xxhash64("doc_id", "start"), F.col("_piece")]
    ranked = with_running_total(pieces.select("_piece", "_units", "doc_id", "start", "length", F.lit(1).alias("_one")), order, "_one", "_rank")
    before = Window.partitionBy("sequence_id").orderBy("_rank").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranked.withColumn("sequence_id", sequence_of("_rank")).select(
        "_piece", "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
    return pieces.join(placed, "_piece").drop("_piece", "_units")


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents_table(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document stands, with a checksum of its ids."""
    path = tokenizer or default_tokenizer()
    pieces = token_pieces(table(spark, base, "documents"), path, lambda ids: zlib.crc32(ids.astype("<u4").tobytes()), "long")
    return pack(pieces).select("doc_id", "start", "length", F.col("content").alias("ids_crc32"), "doc_tokens",
                               "sequence_id", "offset")
