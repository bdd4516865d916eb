"""Document fingerprints as Merkle trees over paragraphs and sections.

A text is cut into sections (at blank lines), paragraphs (at line ends) and
sentences.  Every piece keeps its separators, so the pieces add up to the
text.  A node's hash covers its children's hashes: equal roots mean equal
texts, and where two trees differ, only the branches with an edit differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.operators.ordering import assign_ids

# Zero-width cuts: after a run of line breaks, after one line break, and after
# the white space that follows a sentence's end.
SECTION_CUT = r"(?<=\n\n)(?!\n)"
PARAGRAPH_CUT = r"(?<=\n)(?!\n)"
SENTENCE_CUT = r"(?<=[.!?]\s)(?!\s)"


def _node(children: Column) -> Column:
    return F.sha2(F.array_join(children, ""), 256)


def tree(text: Column) -> Column:
    """Sentence hashes nested by section and paragraph; a null text counts as empty."""
    def pieces(part: Column, cut: str) -> Column:
        return F.split(part, cut, -1)

    return F.transform(pieces(F.coalesce(text, F.lit("")), SECTION_CUT), lambda section: F.transform(
        pieces(section, PARAGRAPH_CUT), lambda paragraph: F.transform(
            pieces(paragraph, SENTENCE_CUT), lambda sentence: F.sha2(sentence, 256))))


def section_hashes(tree_col: Column) -> Column:
    """One hash per section: compare them in order to find the sections that an edit touched."""
    return F.transform(tree_col, lambda section: _node(F.transform(section, _node)))


def root(tree_col: Column) -> Column:
    """The fingerprint: 64 hex digits, equal exactly for equal texts."""
    return _node(section_hashes(tree_col))


def leaf_marks(tree_col: Column) -> Column:
    """The leaves as distinct 60-bit numbers, compact enough to ship and compare."""
    return F.array_distinct(F.transform(F.flatten(F.flatten(tree_col)),
                                        lambda leaf: F.conv(F.substring(leaf, 1, 15), 16, 10).cast("long")))


def likeness(a: Column, b: Column) -> Column:
    """Share of leaves that two trees have in common, from 0 to 1; 1 for equal texts."""
    return F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.size(b))


def successors(rows: DataFrame) -> DataFrame:
    """``(_key, _before, _before_length)`` for each distinct ``_key``: the key before it and its length.

    The first key follows the last.
    """
    lengths = rows.groupBy("_key").agg(F.max(F.char_length("_text")).alias("_length"))
    placed = assign_ids(lengths, "_key", id_col="_place", start=0)
    total = F.lit(placed.count())
    before = placed.select(F.col("_key").alias("_before"), F.col("_length").alias("_before_length"),
                           ((F.col("_place") + 1) % total).alias("_place"))
    return placed.join(before, "_place").select("_key", "_before", "_before_length")


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited copy of it, and rate how alike the trees are.

    The edit replaces the last half of the code points (rounded down) by the
    first as many of the next document in id order; the last is followed by the
    first, a single document by itself.  Null texts count as empty.  Where an id
    repeats, each row is compared, and one of its texts stands for the id when
    the document before it needs its next.  Rows with a null id come last.
    """
    # Both sides of the join below read just these two columns, so that one
    # shuffle of the texts serves them both.
    no_id = F.lit((1 << 63) - 1)
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), no_id).alias("_key"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    same_id = Window.partitionBy("_key").orderBy("_text")
    first = rows.withColumn("_copy", F.lag(F.lit(1)).over(same_id)).filter("_copy is null")
    donors = first.join(successors(rows), "_key").select(
        F.col("_before").alias("_key"), F.expr("left(_text, _before_length div 2)").alias("_start"),
        leaf_marks(tree(F.col("_text"))).alias("_next_marks"))
    joined = rows.join(donors, "_key").withColumn("n_chars", F.char_length("_text").cast("long"))
    edited = joined.withColumn("_edited", F.expr(
        "concat(left(_text, int(n_chars - n_chars div 2)), left(_start, int(n_chars div 2)))"))
    trees = edited.select("_key", "n_chars", F.sha2("_edited", 256).alias("edited_sha256"), "_next_marks",
                          tree(F.col("_text")).alias("_tree"), tree(F.col("_edited")).alias("_edited_tree"))
    marks = trees.select("*", leaf_marks(F.col("_tree")).alias("_marks"),
                         leaf_marks(F.col("_edited_tree")).alias("_edited_marks"))
    return marks.select(
        F.nullif("_key", no_id).alias(id_col), "n_chars", "edited_sha256", root(F.col("_tree")).alias("fingerprint"),
        root(F.col("_edited_tree")).alias("edited_fingerprint"),
        likeness(F.col("_marks"), F.col("_edited_marks")).alias("near_edited"),
        likeness(F.col("_marks"), F.col("_next_marks")).alias("near_next"))
