"""Fill-in-the-middle texts: each text is cut in three between words, and a model learns to write the middle last."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands before the prefix, the suffix and the middle. Texts that hold one of them stay as they are.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Classes of characters: inside a word, last of a word, white space, and last of the white space that ends a text.
INSIDE, WORD_END, BLANK, BLANK_END = range(4)


class WaveletMatrix:
    """Small numbers in a row, held as one bitmap for each of their bits, from the highest on.

    Each level holds a bit of all numbers in the order that the levels above
    have sorted them into, zeros first. Counts are kept for every 64 bits.
    """

    def __init__(self, numbers: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (numbers >> bit & 1).astype(bool)
            words = np.packbits(np.pad(ones, (0, 64 - len(ones) % 64)), bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((bit, words, before, len(ones) - int(before[-1])))
            numbers = np.concatenate([numbers[~ones], numbers[ones]])

    def rank(self, number: int, end: int) -> int:
        """How often ``number`` stands among the first ``end``."""
        start = 0
        for bit, words, before, zeros in self.levels:
            ones = [int(before[at >> 6]) + (int(words[at >> 6]) & (1 << (at & 63)) - 1).bit_count() for at in (start, end)]
            start, end = (zeros + ones[0], zeros + ones[1]) if number >> bit & 1 else (start - ones[0], end - ones[1])
        return end - start


def character_classes(text: str) -> np.ndarray:
    """Class of every character; white space is the space and the characters from tab to carriage return."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    blank = (codes == 0x20) | (codes >= 0x09) & (codes <= 0x0D)
    ends = np.append(~blank[:-1] & blank[1:], True)[:len(codes)]
    return (blank * np.uint8(BLANK) + ends).astype(np.uint8)


class Units:
    """The units a text can be cut between: words with the white space before them, and white space that ends the text."""

    def __init__(self, text: str):
        self.length = len(text)
        self.matrix = WaveletMatrix(character_classes(text), 2)
        self.count = self.before(self.length)

    def before(self, end: int) -> int:
        """How many units end among the first ``end`` characters."""
        return self.matrix.rank(WORD_END, end) + self.matrix.rank(BLANK_END, end)

    def end_of(self, unit: int) -> int:
        """Length of the first ``unit`` units in characters, found by bisection on the counts."""
        low, high = 0, self.length
        while low < high:
            middle = (low + high) // 2
            if self.before(middle) < unit:
                low = middle + 1
            else:
                high = middle
        return low


def _digest_number(group: int, seed: int) -> Column:
    """One of four unsigned 32-bit numbers that the seed and the document's id decide; a null id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * group + 1, 8), 16, 10).cast("long")


def infilling_texts(documents: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """Add ``infilling`` (in place of any) to every document: ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``percent`` of the texts are cut at two random places between their ``n``
    units. Form ``psm`` puts prefix, suffix and middle in this order behind
    their marks; ``spm``, taken by ``suffix_first`` percent of the cut texts,
    starts with the suffix. The others are ``plain``: the text as it is,
    without counts. So are null and empty texts, which give an empty output,
    and texts that hold a mark. A document's id alone decides about it, so
    reruns agree and rows with one id and text are treated alike.
    """
    def cut(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for texts, ones, twos in batches:
            rows = []
            for text, one, two in zip(texts, ones, twos):
                units = Units(text)
                first, last = sorted((one % (units.count + 1), two % (units.count + 1)))
                rows.append((units.count, units.end_of(first), units.end_of(last)))
            yield pd.DataFrame(rows, columns=["n", "first", "last"])

    text = F.coalesce(documents["text"], F.lit(""))
    cuts = F.pandas_udf(cut, "n long, first long, last long")(text, _digest_number(0, seed), _digest_number(1, seed))
    rows = documents.select(F.struct(*[documents[c] for c in documents.columns if c != "infilling"]).alias("row"), text.alias("text"), cuts.alias("cuts"),
                            *[_digest_number(i, seed).alias(f"h{i + 1}") for i in (2, 3)])
    marked = F.greatest(*[F.instr("text", mark) for mark in (PREFIX, SUFFIX, MIDDLE)]) > 0
    form = F.when((F.col("text") == "") | marked | (F.col("h3") % 100 >= percent), "plain").when(F.col("h4") % 100 < suffix_first, "spm").otherwise("psm")
    rows = rows.withColumn("form", form)
    first, last = F.col("cuts.first").cast("int"), F.col("cuts.last").cast("int")
    prefix, middle = F.substring("text", F.lit(1), first), F.substring("text", first + 1, last - first)
    suffix = F.substring("text", last + 1, F.char_length("text"))
    output = (F.when(F.col("form") == "plain", F.col("text"))
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    is_cut = F.col("form") != "plain"
    return rows.select("row.*", F.struct(
        F.col("cuts.n").alias("n"), "form", F.when(is_cut, F.col("cuts.first")).alias("prefix_chars"),
        F.when(is_cut, F.col("cuts.last") - F.col("cuts.first")).alias("middle_chars"), output.alias("output")).alias("infilling"))


def restored_text(output: Column, form: Column) -> Column:
    """The text that an output was made from: no mark stands in a text that was cut, so the marks split it."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "plain", output).when(form == "psm", F.concat(part[1], part[3], part[2]))
            .otherwise(F.concat(part[2], part[3], part[1])))


def infilling_digests(documents: DataFrame) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars`` and the SHA-256 of every output and of the text rebuilt from it."""
    def digest(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    output, form = F.col("infilling.output"), F.col("infilling.form")
    return infilling_texts(documents.select("doc_id", "text")).select(
        "doc_id", "infilling.n", "infilling.form", "infilling.prefix_chars", "infilling.middle_chars",
        digest(output).alias("output_sha256"), digest(restored_text(output, form)).alias("restored_sha256"))
