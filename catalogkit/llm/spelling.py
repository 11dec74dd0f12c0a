"""Groups spelling variants: words one edit apart, found through permuterm rotations.

A word is marked with a terminator at its end and rotated to every place. Rotated
so that the character to be edited comes last, two words that differ in just this
character share all that comes before it: ``cold`` and ``cord`` meet at
``d$co`` + ``l`` or ``r``. The whole rotation ``d$co`` is ``cod``, which lacks the character.
So every edit is a range of sorted rotations with one prefix, and each range
holds at most one word for each character of the alphabet, and one more.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogkit.llm.corpus import LOWER
from catalogkit.operators.common import materialize

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS = 6
MIN_COUNT = 5
# A near word is the right form of a variant that is this many times rarer.
TIMES = 5
END = "\0"
# Different words that a task counts before it passes them on.
HELD_WORDS = 200_000


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Rows (word, n): runs of Latin letters with A-Z in lower case, and how often they occur.

    Null and empty texts have no words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def found() -> pa.RecordBatch:
            kept = {w: n for w, n in counts.items() if len(w) >= min_letters}
            return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(LETTERS.findall((text.as_py() or "").translate(LOWER)))
                if len(counts) > HELD_WORDS:
                    yield found()
                    counts.clear()
        yield found()

    return (docs.select(F.col(text_col)).mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def near_words(words: DataFrame) -> DataFrame:
    """Rows (word, n_near, best): how many other words are one edit away, and the most frequent one.

    ``best`` is (-n, word), so that its minimum is the largest count and then the
    first word by code points. Words without a near one have no row.
    """
    marked = F.concat("word", F.lit(END))
    size = F.char_length("word")

    def rotation(place, skipped: int):
        """All characters but ``skipped`` ones at ``place``, from there around to it."""
        return F.concat(marked.substr(place + 1 + skipped, size + 1), marked.substr(F.lit(1), place))

    edited = F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.struct(
        rotation(i, 1).alias("prefix"), F.lit(True).alias("longer"),
        # The same insertion is possible before its equal neighbour, where it counts.
        ((i > 0) & (marked.substr(i + 1, F.lit(1)) == marked.substr(i, F.lit(1)))).alias("again")))
    whole = F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(
        rotation(i, 0).alias("prefix"), F.lit(False).alias("longer"), F.lit(False).alias("again")))
    rotations = words.where(size > 0).select("word", "n", F.explode(F.concat(edited, whole)).alias("r")).select("word", "n", "r.*")
    groups = (rotations.groupBy("prefix")
              .agg(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("less"), "word", "longer", "again"))).alias("members"))
              .where("size(members) > 1"))

    def summary(m):
        near = F.filter("members", lambda o: (o["word"] != m["word"]) & (m["longer"] | ~o["again"]) & (o["longer"] | ~m["again"]))
        return F.struct(m["word"].alias("word"), F.size(near).alias("found"),
                        F.when(F.size(near) > 0, F.struct(near[0]["less"].alias("less"), near[0]["word"].alias("word"))).alias("first"))

    return (groups.select(F.inline(F.transform("members", summary))).where("found > 0")
            .groupBy("word").agg(F.sum("found").alias("n_near"), F.min("first").alias("best")))


def last_forms(forms: DataFrame) -> DataFrame:
    """Rows (word, root): where following ``forms`` (word, form) ends. Forms never lead back to a word."""
    found = forms.toDF("word", "root").transform(materialize, "forms")
    while True:
        step = found.toDF("via", "further")
        joined = found.join(step, F.col("root") == F.col("via"), "left").transform(materialize, "forms")
        found = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.where("further is not null").isEmpty():
            return found


def spelling_variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """Each word with the form that it is probably a variant of: word, form, root, n, n_near, form_n.

    ``words`` holds (word, n). Two words are near if they differ by one inserted,
    deleted or replaced character; ``n_near`` counts them. ``form`` is the near
    word with the largest n, the first by code points among equals, if it is at
    least ``times`` (2 or more) as frequent, else null. ``root`` is where following the forms
    ends, the word itself if it has none.

    Rows of the same word are added up. Null and empty words, counts that are null or
    not positive, and words with a NUL character are left out. An empty table gives an
    empty result. Other columns of ``words`` are ignored, whatever their names.
    """
    words = (words.where((F.char_length("word") > 0) & (F.col("n") > 0) & ~F.contains("word", F.lit(END)))
             .groupBy("word").agg(F.sum("n").alias("n")).transform(materialize, "words"))
    near = near_words(words).select(F.col("word").alias("of"), "n_near", "best")
    right = -F.col("best.less") >= F.col("n") * times
    found = (words.join(near, F.col("word") == F.col("of"), "left")
             .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                     F.when(right, F.col("best.word")).alias("form"), F.when(right, -F.col("best.less")).alias("form_n"))
             .transform(materialize, "near_words"))
    roots = last_forms(found.where("form is not null").select("word", "form")).select(F.col("word").alias("variant"), "root")
    return (found.join(roots, F.col("word") == F.col("variant"), "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
