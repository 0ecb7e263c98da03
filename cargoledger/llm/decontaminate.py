"""Find documents that quote benchmark items, also with other numbers, names or units.

Texts become templates: numbers, capitalised words inside a sentence and units after a
number turn into typed placeholders, other words into lower case.  Every window of five
template tokens of a document is looked up among those of the benchmark.  A document is
reported for an item when it holds at least 80 % of the item's windows and what fills the
placeholders is consistent: a filler of the item always became the same filler in the
copy, as when a question is asked again with new figures.

Matches at one distance between their places in document and item belong to one copy.
Each such copy is judged by itself, and so is the whole that the document's copies make up
together, for items that are quoted in pieces; one of them has to pass.

An item without such a window, being short or mostly figures, is found where all its tokens
stand in a row unchanged.  Scripts without spaces between words are read by characters.

A bitmap of fixed size, made from the benchmark, lets tasks discard nearly all windows of
the documents before the join.  It only saves work: with a larger benchmark more windows
pass, and the join still decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargoledger.llm import text as tx
from cargoledger.sources.tables import read_table

WINDOW = 5
#: A window needs as many plain words, or it would fit too many texts.
LEAST_WORDS = 2
BITS = 1 << 23
UNITS = (
    "mm", "cm", "m", "km", "inch", "inches", "feet", "ft", "mile", "miles", "yard", "yards",
    "mg", "g", "kg", "tonnes", "tons", "lb", "lbs", "pound", "pounds", "ounce", "ounces", "oz",
    "ml", "l", "litre", "litres", "liter", "liters", "gallon", "gallons",
    "s", "seconds", "min", "minutes", "h", "hour", "hours", "day", "days", "week", "weeks", "month", "months", "year", "years",
    "percent", "degrees", "dollars", "euros", "cents", "eur", "usd", "gbp", "mph", "kmh", "watts", "volts",
)
DIGITS = np.isin(np.arange(256), np.arange(48, 58))
CAPITALS = np.isin(np.arange(256), np.arange(65, 91))
IN_TOKEN = DIGITS | np.isin(tx.LOWER, np.arange(97, 123)) | (np.arange(256) >= 128)
POINTS = np.isin(np.arange(256), list(b".,"))
SENTENCE_ENDS = np.isin(np.arange(256), list(b".!?:\n"))
#: First two bytes of characters in scripts without spaces: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
SPACELESS = np.zeros(1 << 16, bool)
for low, high in ((0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE381, 0xE383), (0xE390, 0xE9BF), (0xEFA4, 0xEFAB), (0xF0A0, 0xF0B3)):
    SPACELESS[low : high + 1] = True
NUMBER, UNIT, NAME = (np.uint64(k) for k in (1, 2, 3))


def unit_hashes() -> np.ndarray:
    (_, _, data, offsets), = tx.pieces(pa.array(UNITS))
    return np.sort(tx.word_hashes(data, offsets)[0])


def split_characters(data: np.ndarray, inside: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the tokens, with each character of a script without spaces as a token of its own."""
    lead = np.flatnonzero(data[:-1] >= 0xE0)
    lead = lead[SPACELESS[data[lead].astype(int) << 8 | data[lead + 1]]]
    if not len(lead):
        return starts, ends
    cuts = np.union1d(lead, lead + np.where(data[lead] >= 0xF0, 4, 3))
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts - 1]]
    return np.union1d(starts, cuts), np.union1d(ends, cuts)


def sequences(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` words in a row."""
    up, down = tx.powers(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[: len(words)], out=sums[1:])
    return tx.pair_hash((sums[size:] - sums[:-size]) * down[: max(0, len(words) - size + 1)], np.uint64(size))


def templates(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(template token, word itself, is it a placeholder, index of each text's first token)."""
    inside = IN_TOKEN[data]
    # A point or comma between digits belongs to the number.
    points = np.flatnonzero(POINTS[data[1:-1]]) + 1 if len(data) > 2 else np.zeros(0, int)
    inside[points[DIGITS[data[points - 1]] & DIGITS[data[points + 1]]]] = True
    starts, ends = tx.word_bounds(inside.view(np.uint8), offsets, np.arange(256) == 1)
    starts, ends = split_characters(data, inside, starts, ends)
    words = tx.span_hashes(data, starts, ends)
    first = np.searchsorted(starts, offsets)
    stops = np.zeros(len(data) + 1, np.int32)
    np.cumsum(SENTENCE_ENDS[data], out=stops[1:])
    opens = np.ones(len(starts), bool)
    opens[1:] = stops[starts[1:]] > stops[ends[:-1]]
    opens[first[:-1][first[:-1] < len(starts)]] = True
    number = DIGITS[data[starts]]
    name = CAPITALS[data[starts]] & ~opens
    after_number = np.zeros(len(starts), bool)
    after_number[1:] = number[:-1]
    unit = np.zeros(len(starts), bool)
    unit[after_number] = np.isin(words[after_number], unit_hashes())
    return np.select([number, unit, name], [NUMBER, UNIT, NAME], words), words, number | unit | name, first


def windows(key: str, bitmap: np.ndarray | None = None, sizes: tuple[int, ...] = ()):
    """A function for mapInArrow: (key, text) to rows (key, place, size, template, fillers).

    Without a bitmap, a text that has no window gives all its tokens as one sequence; size is
    their number, and 0 for windows.  With one, the rows are windows and sequences of
    ``sizes`` tokens that are in it.
    """
    def known(hashes: np.ndarray) -> np.ndarray:
        spots = hashes & np.uint64(BITS - 1)
        return (bitmap[spots >> np.uint64(3)] >> (spots & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, _, data, offsets in tx.pieces(batch.column(1)):
                tokens, words, slots, first = templates(data, offsets)
                n = max(0, len(tokens) - WINDOW + 1)
                rolled, plain = tokens[:n], (~slots[:n]).astype(np.int8)
                for k in range(1, WINDOW):
                    rolled = tx.pair_hash(rolled, tokens[k : k + n])
                    plain += ~slots[k : k + n]
                good = plain >= LEAST_WORDS
                for k in range(1, WINDOW):  # windows that reach into the next text
                    good[(at := first[1:-1] - k)[(at >= 0) & (at < n)]] = False
                if bitmap is not None:
                    good &= known(rolled)
                at = np.flatnonzero(good)
                text = np.searchsorted(first, at, "right") - 1
                near = at[:, None] + np.arange(WINDOW)
                filled = slots[near] if len(at) else np.zeros((0, WINDOW), bool)
                # (place in the piece, text, size, hash) of windows, then of sequences
                rows = [(at, text, np.zeros(len(at), int), rolled[at])]
                lengths = np.diff(first)
                if bitmap is None:
                    short = np.setdiff1d(np.flatnonzero(lengths), text)
                    rows += [(first[[t]], np.array([t]), lengths[[t]], sequences(words[first[t] : first[t + 1]], int(lengths[t]))) for t in short]
                for size in sizes:
                    if size <= len(words):
                        hashes = sequences(words, size)
                        at = np.flatnonzero(known(hashes))
                        text = np.searchsorted(first, at, "right") - 1
                        whole = at + size <= first[text + 1]
                        rows.append((at[whole], text[whole], np.full(whole.sum(), size), hashes[at[whole]]))
                at, text, size, hashes = (np.concatenate(x) for x in zip(*rows, strict=True))
                ends = np.full(len(at) + 1, filled.sum(), np.int32)
                ends[: len(filled) + 1] = np.concatenate([[0], np.cumsum(filled.sum(1))])
                fillers = pa.ListArray.from_arrays(ends, pa.array(words[near[filled]].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(low + text)), pa.array(at - first[text]), pa.array(size.astype(np.int64)), pa.array(hashes.view(np.int64)), fillers],
                    [key, "place", "size", "template", "fillers"])
    return cut


def consistency(slots: Column) -> Column:
    """struct(steady, changed) of pairs of fillers (was, now).

    steady: mean of 1 / number of fillers that one of the item became; changed: share of
    the item's fillers that never stayed.  Without any it is 1 and 0.
    """
    @F.arrow_udf("struct<steady: double, changed: double>")
    def judge(column: pa.Array) -> pa.Array:
        pairs, rows = column.flatten(), np.repeat(np.arange(len(column)), column.value_lengths().to_numpy(zero_copy_only=False))
        triples = np.unique(np.stack([rows, *(pairs.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))], 1).astype(np.int64), axis=0)
        new = np.ones(len(triples), bool)
        new[1:] = (triples[1:, :2] != triples[:-1, :2]).any(1)
        filler, row = np.cumsum(new) - 1, triples[new, 0]
        ways, same = np.bincount(filler), np.bincount(filler, triples[:, 1] == triples[:, 2])
        count = np.bincount(row, minlength=len(column))
        steady, changed = (np.bincount(row, x, len(column)) / np.maximum(count, 1) for x in (1 / ways, 1 - same))
        return pa.StructArray.from_arrays([pa.array(np.where(count, steady, 1.0)), pa.array(changed)], ["steady", "changed"])

    return judge(slots)


def quoted_items(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """(doc_id, item_id, coverage, changed) for each item that a document quotes.

    docs: doc_id, text; benchmark: item_id, text.  coverage: share of the item's windows
    found; changed: share of its placeholders filled otherwise, 0 for a plain copy.  Null
    and empty texts quote nothing, and an item without any letter or digit can't be found.
    """
    columns = "place long, size long, template long, fillers array<long>"
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    items = items.mapInArrow(windows("item_id"), f"item_id long, {columns}")
    spots, lengths = (x.to_numpy() for x in items.select(F.col("template").bitwiseAND(BITS - 1).alias("spot"), "size").distinct().toArrow().columns)
    bits = np.zeros(BITS, bool)
    bits[spots] = True
    bitmap = np.packbits(bits, bitorder="little")

    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = docs.mapInArrow(windows("doc_id", bitmap, tuple(np.unique(lengths[lengths > 0]).tolist())), f"doc_id long, {columns}").withColumnsRenamed({"place": "at", "fillers": "now"})
    sizes = items.groupBy("item_id").agg(F.count_distinct("place").alias("windows"))
    slots = F.arrays_zip(F.col("fillers").alias("was"), F.col("now").alias("now"))
    met = found.join(items, ["template", "size"]).join(F.broadcast(sizes), "item_id")
    met = met.select("doc_id", "item_id", "windows", "place", (F.col("at") - F.col("place")).alias("shift"), slots.alias("slots"))
    pair, enough = ["doc_id", "item_id", "windows"], F.col("met") >= least * F.col("windows")
    met = met.withColumn("met", F.size(F.collect_set("place").over(Window.partitionBy(*pair)))).where(enough).drop("met")

    # Lists hold one match for each window of the item at most, however long the document is.
    copies = met.groupBy(*pair, "shift", "place").agg(F.first("slots").alias("slots")).groupBy(*pair, "shift")
    copies = copies.agg(F.count("*").alias("met"), F.collect_list(F.struct("place", "slots")).alias("matches"))
    copies = copies.withColumn("fit", consistency(F.flatten("matches.slots")))
    steady = F.col("fit.steady") >= least
    quote = F.when(enough & steady, F.struct(F.col("met") / F.col("windows"), -F.col("fit.changed")).cast("struct<coverage: double, kept: double>"))
    copies = copies.select(*pair, F.struct(steady, "met", "shift").alias("rank"), quote.alias("alone"), F.explode("matches").alias("match"))
    # Together: each window from the copy that is consistent and holds most of the item.
    together = copies.groupBy(*pair, "match.place").agg(F.max_by("match.slots", "rank").alias("slots"), F.max("alone").alias("alone"))
    together = together.groupBy(*pair).agg(F.count("*").alias("met"), F.flatten(F.collect_list("slots")).alias("slots"), F.max("alone").alias("alone"))
    together = together.withColumn("fit", consistency(F.col("slots")))
    best = together.select("doc_id", "item_id", F.greatest("alone", quote).alias("best")).where("best is not null")
    return best.select("doc_id", "item_id", "best.coverage", (0 - F.col("best.kept")).alias("changed"))


def benchmark_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents quote which benchmark items."""
    return quoted_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
