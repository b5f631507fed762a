"""Find the passages of benchmark items that documents hold, with an FM-index of each shard of text.

Benchmark texts give phrases: every run of ten words, or a whole shorter text. A task indexes its
documents shard by shard: words get numbers, words that no phrase has cut the text, and what is left
is sorted by suffix. All phrases are then searched backwards at once, each step two ranks in a
wavelet tree. Every eighth suffix position is kept, so the places of the phrases are found by
walking back to the nearest of these. Places that overlap or touch are merged into spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.text_bytes import ALPHANUMERIC, TextSlice, text_slices, word_hashes, word_spans
from kestrel.session import ship_package

PHRASE_WORDS = 10
# Words that are indexed together: places and ranks must fit 21 bits each.
SHARD_WORDS = 1 << 20
# Text that is read at a time.
READ_BYTES = 4 << 20
SAMPLE_RATE = 8
# Benchmark text that is searched for in one pass over the documents; more takes more passes.
PASS_BYTES = 32 << 20
_PLACE_BITS = np.uint64(21)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All whole numbers of the ranges, one range after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class BitRanks:
    """Packed bits that tell how many are set before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros(len(bits) // 64 + 1, np.uint64)
        packed.view(np.uint8)[: -(-len(bits) // 8)] = np.packbits(bits, bitorder="little")
        self.words = packed
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)))[:-1]

    def rank(self, places: np.ndarray) -> np.ndarray:
        word, bit = places >> 6, (places & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def at(self, places: np.ndarray) -> np.ndarray:
        return (self.words[places >> 6] >> (places & 63).astype(np.uint64)) & np.uint64(1) == 1


class WaveletTree:
    """A sequence of small numbers that tells how often any number comes before any place."""

    def __init__(self, values: np.ndarray, symbols: int):
        self.levels, self.zeros = [], []
        self.bits = max(1, int(symbols - 1).bit_length())
        for level in reversed(range(self.bits)):
            ones = (values >> level) & 1 == 1
            self.levels.append(BitRanks(ones))
            self.zeros.append(len(values) - int(ones.sum()))
            values = np.concatenate((values[~ones], values[ones]))
        self.starts = self._descend(np.arange(symbols), np.zeros(symbols, np.int64))

    def _descend(self, values: np.ndarray, places: np.ndarray) -> np.ndarray:
        for depth, (ranks, zeros) in enumerate(zip(self.levels, self.zeros)):
            ones = ranks.rank(places)
            places = np.where((values >> (self.bits - 1 - depth)) & 1 == 1, zeros + ones, places - ones)
        return places

    def rank(self, values: np.ndarray, places: np.ndarray) -> np.ndarray:
        return self._descend(values, places) - self.starts[values]

    def at(self, places: np.ndarray) -> np.ndarray:
        values = np.zeros(len(places), np.int64)
        for ranks, zeros in zip(self.levels, self.zeros):
            one, ones = ranks.at(places), ranks.rank(places)
            values = 2 * values + one
            places = np.where(one, zeros + ones, places - ones)
        return values


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Places of all suffixes in ascending order; a 0 is less than any other number and than a later 0.

    Each round doubles the length by which suffixes are compared, and sorts only those that still
    tie. A 0 is never equal to another, so that ties end at the cuts between texts.
    """
    n = len(text)
    order = np.argsort(text, kind="stable")
    first = np.ones(n, bool)
    first[1:] = (text[order][1:] != text[order][:-1]) | (text[order][1:] == 0)
    rank = np.empty(n + 1, np.uint64)
    rank[n] = 0
    place = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    rank[order] = place + 1
    step = 1
    tied = order[~(first & np.append(first[1:], True))]
    while len(tied):
        key = (rank[tied] << (2 * _PLACE_BITS)) | (rank[np.minimum(tied + step, n)] << _PLACE_BITS) | tied.astype(np.uint64)
        key.sort()
        tied = (key & np.uint64((1 << 21) - 1)).astype(np.int64)
        group, pair = key >> (2 * _PLACE_BITS), key >> _PLACE_BITS
        here = np.arange(len(tied))
        begins = np.append(True, group[1:] != group[:-1])
        slot = here - np.maximum.accumulate(np.where(begins, here, 0)) + group.astype(np.int64) - 1
        order[slot] = tied
        first = np.append(True, pair[1:] != pair[:-1])
        rank[tied] = slot[np.maximum.accumulate(np.where(first, here, 0))] + 1
        tied = tied[~(first & np.append(first[1:], True))]
        step *= 2
    return order


class TextIndex:
    """The FM-index of a text of numbers, in which 0 cuts: no phrase and no walk crosses it."""

    def __init__(self, text: np.ndarray, symbols: int):
        order = sort_suffixes(text)
        before = text[order - 1]  # the first word follows the last, which is 0
        self.tree = WaveletTree(before, symbols)
        self.less = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=symbols))))
        kept = (order % SAMPLE_RATE == 0) | (before == 0)
        self.kept, self.places = BitRanks(kept), order[kept]

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of every phrase: its place, and the phrase's row. Phrases end in the last column."""
        row = np.arange(len(phrases))
        low, high = np.zeros(len(row), np.int64), np.full(len(row), self.less[-1])
        done = []
        for step in range(phrases.shape[1]):
            word = phrases[row, -1 - step]
            low, high = (self.less[word] + self.tree.rank(word, end) for end in (low, high))
            alive = low < high
            whole = alive & (lengths[row] == step + 1)
            done.append((row[whole], low[whole], high[whole]))
            alive &= ~whole
            row, low, high = row[alive], low[alive], high[alive]
        row, low, high = (np.concatenate(parts) for parts in zip(*done))
        return self.locate(_ranges(low, high - low)), np.repeat(row, high - low)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The places of suffixes that are given by their rank."""
        found = np.zeros(len(rows), np.int64)
        waiting = np.arange(len(rows))
        for steps in range(SAMPLE_RATE):
            kept = self.kept.at(rows)
            found[waiting[kept]] = self.places[self.kept.rank(rows[kept])] + steps
            rows, waiting = rows[~kept], waiting[~kept]
            if not len(rows):
                break
            word = self.tree.at(rows)
            rows = self.less[word] + self.tree.rank(word, rows)
        return found


class Phrases:
    """The distinct phrases of some items: words as numbers from 1, and the items that have each phrase."""

    def __init__(self, items: list[str | None], texts: pa.Array, length: int):
        runs, owners = [], []
        for part in text_slices(texts):
            starts, ends, first_word = word_spans(part, ALPHANUMERIC)
            hashes = word_hashes(part, starts, ends)
            for row, (a, b) in enumerate(zip(first_word[:-1], first_word[1:])):
                size = min(length, b - a)
                if size:
                    made = np.zeros((b - a - size + 1, length + 1), np.uint64)
                    made[:, length - size : length] = np.lib.stride_tricks.sliding_window_view(hashes[a:b], size)
                    made[:, length] = size
                    runs.append(made)
                    owners.append(np.full(len(made), part.first_row + row))
        rows = np.concatenate(runs) if runs else np.zeros((0, length + 1), np.uint64)
        owner = np.concatenate(owners) if owners else np.zeros(0, np.int64)
        distinct, phrase = np.unique(rows, axis=0, return_inverse=True)
        self.lengths = distinct[:, length].astype(np.int64)
        used = np.arange(length) >= length - self.lengths[:, None]
        self.vocabulary, numbers = np.unique(distinct[:, :length][used], return_inverse=True)
        self.words = np.zeros((len(distinct), length), np.int64)
        self.words[used] = numbers + 1
        pairs = np.unique(np.stack([phrase.reshape(-1), owner], axis=1), axis=0)
        self.first_item = np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1))
        self.owner, self.items = pairs[:, 1], np.array(items, object)

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, or 0 if no phrase has it."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        place = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[place] == hashes, place + 1, 0)


def _shards(words: np.ndarray, row_starts: np.ndarray, least: int, overlap: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The runs of known words that could hold a phrase, each followed by a 0, and the place of each word."""
    cut = np.append(words == 0, True)
    edges = np.zeros(len(words) + 1, bool)
    edges[row_starts] = True
    starts = np.flatnonzero(~cut[:-1] & (edges[:-1] | np.append(True, cut[:-2])))
    ends = np.flatnonzero(~cut[:-1] & (edges[1:] | cut[1:])) + 1
    long = ends - starts >= least
    starts, ends = starts[long], ends[long]
    most = SHARD_WORDS // 2
    if np.any(ends - starts > most):  # a longer run is cut so that any phrase lies whole in one part
        pieces = [(a, min(a + most, end)) for begin, end in zip(starts.tolist(), ends.tolist()) for a in range(begin, max(begin + 1, end - overlap), most - overlap)]
        starts, ends = np.array(pieces).T
    sizes = np.cumsum(ends - starts + 1)
    first = 0
    while first < len(starts):
        last = int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + SHARD_WORDS - 1, side="right"))
        places = _ranges(starts[first:last], ends[first:last] - starts[first:last] + 1)
        text = np.append(words, 0)[places]
        text[np.cumsum(ends[first:last] - starts[first:last] + 1) - 1] = 0
        yield text, places
        first = last


def _search(part: TextSlice, phrases: Phrases) -> tuple[np.ndarray, ...]:
    """Start, end and row boundaries of a slice's words, which of them are hit, and pairs of row and item."""
    starts, ends, first_word = word_spans(part, ALPHANUMERIC)
    hits, found = np.zeros(len(starts) + 1, np.int64), [np.zeros((0, 2), np.int64)]
    words = phrases.number(word_hashes(part, starts, ends))
    if len(phrases.lengths) and words.any():
        for text, places in _shards(words, first_word, int(phrases.lengths.min()), phrases.words.shape[1] - 1):
            at, phrase = TextIndex(text, len(phrases.vocabulary) + 1).find(phrases.words, phrases.lengths)
            at = places[at]
            np.add.at(hits, at, 1)
            np.add.at(hits, at + phrases.lengths[phrase], -1)
            row = np.searchsorted(first_word, at, side="right") - 1
            pairs = np.unique(row * len(phrases.lengths) + phrase)
            row, phrase = np.divmod(pairs, len(phrases.lengths))
            rows, first = np.unique(row, return_index=True)
            for one, own in zip(rows, np.split(phrase, first[1:])):  # one by one, as many items may share a phrase
                begin = phrases.first_item[own]
                owners = np.unique(phrases.owner[_ranges(begin, phrases.first_item[own + 1] - begin)])
                found.append(np.stack([np.full(len(owners), one), owners], axis=1))
    return starts, ends, first_word, np.cumsum(hits[:-1]) > 0, np.concatenate(found)


def _results(part: TextSlice, phrases: Phrases, earlier: list[dict | None]) -> list[dict]:
    starts, ends, first_word, hit, pairs = _search(part, phrases)
    characters = np.concatenate(([0], np.cumsum((part.data & 0xC0) != 0x80)))
    base = characters[part.offsets[:-1]]
    begins, stops = characters[starts], characters[ends]
    items: dict[int, set[str]] = {}
    for row, owner in pairs.tolist():
        if phrases.items[owner] is not None:
            items.setdefault(row, set()).add(phrases.items[owner])
    results = []
    for row, (a, b) in enumerate(zip(first_word[:-1].tolist(), first_word[1:].tolist())):
        own, names = hit[a:b], items.get(row, set())
        if earlier[row] and earlier[row]["spans"]:
            own, names = own.copy(), names | set(earlier[row]["items"])
            for span in earlier[row]["spans"]:
                own[slice(*np.searchsorted(begins[a:b], [base[row] + span["start"], base[row] + span["end"]]))] = True
        spans = []
        if own.any():
            change = np.flatnonzero(np.diff(np.concatenate(([0], own.astype(np.int8), [0]))))
            spans = [{"start": int(begins[a + i] - base[row]), "end": int(stops[a + j - 1] - base[row])} for i, j in change.reshape(-1, 2)]
        results.append({"words": b - a, "hit_words": int(own.sum()), "spans": spans, "items": sorted(names)})
    return results


_FOUND = "struct<words: long, hit_words: long, spans: array<struct<start: long, end: long>>, items: array<string>>"
_FOUND_ARROW = pa.struct({
    "words": pa.int64(), "hit_words": pa.int64(),
    "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})), "items": pa.list_(pa.string()),
})


def _passes(items: DataFrame, length: int) -> Iterator[Phrases]:
    """The items' phrases, in passes of a bounded size; no items make one pass without phrases."""
    names, texts, size, passes = [], [], 0, 0
    for row in items.toLocalIterator(prefetchPartitions=True):
        names.append(row.item)
        texts.append(row.text)
        size += len(row.text or "")
        if size >= PASS_BYTES:
            yield Phrases(names, pa.array(texts, pa.string()), length)
            names, texts, size, passes = [], [], 0, passes + 1
    if names or not passes:
        yield Phrases(names, pa.array(texts, pa.string()), length)


def _searched(told: Broadcast, text: Column, earlier: Column | None) -> Column:
    """What one pass finds in the texts, together with what earlier passes found."""

    @F.arrow_udf(_FOUND)
    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        made = []
        for part in text_slices(texts, READ_BYTES):
            known = before.slice(part.first_row, part.rows).to_pylist()
            made.append(pa.array(_results(part, told.value, known), _FOUND_ARROW))
        return pa.concat_arrays(made)

    return search(text, F.lit(None).cast(_FOUND) if earlier is None else earlier)


def find_benchmark_text(
    documents: DataFrame, benchmark: DataFrame, length: int = PHRASE_WORDS,
    text_column: str = "text", item_column: str = "item_id", into: str = "contamination",
) -> DataFrame:
    """Add a struct that tells which words of each text lie in a phrase of a benchmark item.

    ``benchmark`` has the item's id and ``text``. The struct holds ``words``, ``hit_words``, ``spans`` (start and
    end in characters of each run of hit words, end exclusive) and ``items`` (sorted ids, as strings, of items with
    a phrase in the text). Words are runs of ASCII letters, digits and all non-ASCII characters, with A-Z
    lower-cased. Null and empty texts have no words and no hits. Items that repeat count once; the
    phrases of an item without an id are hits too, but it is not among ``items``.
    """
    spark = documents.sparkSession
    ship_package(spark)
    found: Column | None = None
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col("text").cast("string").alias("text"))
    for phrases in _passes(items, length):
        told = spark.sparkContext.broadcast(phrases)

        found = _searched(told, F.col(text_column).cast("string"), found)
    return documents.withColumn(into, found)


def without_spans(text: Column, spans: Column) -> Column:
    """The text with the characters of all spans taken out."""
    ends = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
    starts = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(text).cast("long")))
    kept = F.zip_with(ends, starts, lambda a, b: F.substring(text, (a + 1).cast("int"), (b - a).cast("int")))
    return F.when(F.size(spans) > 0, F.array_join(kept, "")).otherwise(text)


def find_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in ten-word phrases of the benchmark, and in how many items."""
    documents, benchmark = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    found = find_benchmark_text(documents.select("doc_id", "text"), benchmark).select("doc_id", "contamination.*")
    return found.select(
        "doc_id", F.col("words").alias("n_words"), F.col("hit_words").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("hit_words") > 0).alias("contaminated"),
    )
