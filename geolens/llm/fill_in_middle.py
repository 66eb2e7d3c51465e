"""Fill-in-the-middle form: a text is cut at two places and its middle moved to the end.

Cuts fall between units, a unit being a word with the white space before it, and white
space that ends a text a unit of its own. A text is laid out in fixed blocks of bytes.
A Fenwick tree over the blocks holds how many units end in each and how many code
points start there, so a descent by halves finds the block of a cut, and only that block
is searched for the place itself. Hashes of a seed and the document's id draw the cuts
and the form, so a document always gets the same ones.

A null text counts as empty and stays plain, as do texts that hold a marker. A null id is
drawn like the empty text; rows that share an id share their draws. Other columns are
kept; an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from geolens.llm.arrow_text import SPACE, as_text, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK_BYTES = 4096


class BlockIndex:
    """Units and code points of one text, counted by block in Fenwick trees."""

    def __init__(self, text: np.ndarray, block: int = BLOCK_BYTES):
        self.text, self.block = text, block
        blocks = -(-len(text) // block)
        self.levels = blocks.bit_length()
        self.tree = np.zeros((blocks + 1, 2), np.int64)
        for b in range(blocks):
            self.tree[b + 1] = len(self._ends(b)), self._starts(b).sum()
        self.units, self.points = self.tree.sum(axis=0).tolist()
        for node in range(1, blocks + 1):
            parent = node + (node & -node)
            if parent <= blocks:
                self.tree[parent] += self.tree[node]

    def _ends(self, b: int) -> np.ndarray:
        """Where units end in a block: after a word's last byte, or after the text's."""
        space = SPACE[self.text[b * self.block : (b + 1) * self.block + 1]]
        if (b + 1) * self.block >= len(self.text):
            return np.flatnonzero(np.append(~space[:-1] & space[1:], True)) + 1
        return np.flatnonzero(~space[:-1] & space[1:]) + 1

    def _starts(self, b: int) -> np.ndarray:
        """Which bytes of a block start a code point."""
        return (self.text[b * self.block : (b + 1) * self.block] & 0xC0) != 0x80

    def points_before(self, unit: int) -> int:
        """Code points in the first `unit` units."""
        if unit == 0:
            return 0
        node, left, points = 0, unit, 0
        for level in reversed(range(self.levels)):
            step = node + (1 << level)
            if step < len(self.tree) and self.tree[step, 0] < left:
                node = step
                left -= int(self.tree[node, 0])
                points += int(self.tree[node, 1])
        return points + int(self._starts(node)[: self._ends(node)[left - 1]].sum())


@F.arrow_udf(StructType().add("n", LongType()).add("prefix_chars", LongType()).add("middle_chars", LongType()))
def cut_places(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Number of units, and code points before and between two drawn cuts."""
    for texts, first, second in batches:
        data, at = text_bytes(as_text(texts))
        out = np.zeros((3, len(texts)), np.int64)
        for i, draws in enumerate(zip(first.to_pylist(), second.to_pylist(), strict=True)):
            index = BlockIndex(data[at[i] : at[i + 1]])
            low, high = sorted(draw % (index.units + 1) for draw in draws)
            before = index.points_before(low)
            out[:, i] = index.units, before, index.points_before(high) - before
        yield pa.StructArray.from_arrays([pa.array(x) for x in out], ["n", "prefix_chars", "middle_chars"])


def with_middle_last(docs: DataFrame, share: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """Adds n, form, prefix_chars, middle_chars and output to documents with doc_id and text.

    `share` percent of the texts are rearranged. Of these, `suffix_first` percent get the
    form 'spm', which starts with the suffix, and the others 'psm'. The rest are 'plain'.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    held = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = F.when((text == "") | held | (draws[2] % 100 >= share), "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")
    cut = docs.withColumn("_cut", cut_places(text, draws[0], draws[1])).withColumn("form", form)
    before, middle = (F.col(f"_cut.{c}").cast("int") for c in ("prefix_chars", "middle_chars"))
    parts = {
        PREFIX: F.substring(text, F.lit(1), before),
        MIDDLE: F.substring(text, before + 1, middle),
        SUFFIX: F.substring(text, before + middle + 1, F.char_length(text)),
    }
    joined = {name: F.concat(*[x for mark in marks for x in (F.lit(mark), parts[mark])]) for name, marks in (("psm", (PREFIX, SUFFIX, MIDDLE)), ("spm", (SUFFIX, PREFIX, MIDDLE)))}
    moved = F.col("form") != "plain"
    return cut.select(
        *[c for c in docs.columns if c not in ("n", "form", "prefix_chars", "middle_chars", "output")],
        F.col("_cut.n").alias("n"),
        "form",
        *[F.when(moved, F.col(f"_cut.{c}")).alias(c) for c in ("prefix_chars", "middle_chars")],
        F.when(F.col("form") == "psm", joined["psm"]).when(F.col("form") == "spm", joined["spm"]).otherwise(text).alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that a rearranged one was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)
