"""Group spelling variants: words of a corpus that differ by one letter, led back to the common form.

Words are runs of letters (A-Z, a-z and U+00C0 to U+00FF), A-Z lower-cased, of at least five letters
and three occurrences.  Two words are near if one inserted, deleted or replaced letter turns one into
the other.  A word's ``form`` is its most frequent near word, if that is at least twice as frequent;
``root`` follows forms to the last one.

Near words are found without comparing all pairs.  One error lies in one half of a word, so the other
half stays the same.  Words are dealt out by their halves, and every task builds an FM-index of its
words: the rank of each suffix, in sorted order, and the letter before it.  A search matches the
unchanged half exactly and then goes on across the other half, where it may take one error; the suffixes
that begin with what is matched so far are always one interval of ranks.  Last halves are matched from the
end of the words; for first halves the words are indexed backwards, so both directions are covered.

A null text has no words; extra columns are ignored; repeated rows count again.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pondreport.session import materialize

SHORTEST = 5
LEAST_COUNT = 3
# A form must be this many times as frequent as the word.
FORM_RATIO = 2
WORDS_PER_INDEX = 20_000
_COUNTED_AT_ONCE = 500_000
_FOUND = "word string, n_near bigint, form_n bigint, form string"


def word_counts(texts: DataFrame, shortest: int = SHORTEST, least: int = LEAST_COUNT) -> DataFrame:
    """``word`` and its occurrences ``n`` over all texts."""

    run = re.compile("[a-zÀ-ÿ]{%d,}" % shortest)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    # Only A-Z change case, as these bytes are never part of other letters.
                    total.update(run.findall(text.as_buffer().to_pybytes().lower().decode()))
                if len(total) >= _COUNTED_AT_ONCE:
                    yield counted()
                    total.clear()
        yield counted()

    counts = texts.select("text").mapInArrow(count, "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


@dataclass
class SuffixRanks:
    """FM-index of a list of words, each followed by a delimiter.

    ``steps`` has, for every suffix, its preceding letter and its rank as one number, sorted.  The
    place of (letter, rank) in it is the rank of the suffix that begins one letter earlier.
    """

    steps: np.ndarray
    size: int
    words: int
    letters: np.ndarray
    word_at: np.ndarray
    alphabet: np.ndarray

    @staticmethod
    def build(codes: np.ndarray, ends: np.ndarray) -> SuffixRanks:
        """``codes``: the letters (from 1) of all words with a 0 after each; ``ends``: where the zeros are."""
        size = len(codes)
        # Delimiters come first, in the order of the words, so that no suffix reaches into the next word.
        rank = codes.astype(np.int64) + len(ends)
        rank[ends] = np.arange(len(ends))
        width = 1
        while True:
            after = np.zeros(size, np.int64)
            after[: size - width] = rank[width:] + 1
            after[ends] = 0
            order = np.lexsort((after, rank))
            new = np.cumsum(np.r_[0, (np.diff(rank[order]) != 0) | (np.diff(after[order]) != 0)])
            rank[order] = new
            if new[-1] == size - 1:
                break
            width *= 2
        letters = codes[order - 1]
        word_at = np.searchsorted(ends, order)
        steps = np.sort(letters * (size + 1) + np.arange(size))
        return SuffixRanks(steps, size, len(ends), letters, word_at, np.unique(codes)[1:])

    def before(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The interval of suffixes that begin with ``letter`` followed by what ``low`` to ``high`` begin with."""
        key = letter * (self.size + 1)
        return np.searchsorted(self.steps, key + low), np.searchsorted(self.steps, key + high)

    def choices(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every letter that stands before some suffix of each interval, with the interval's place."""
        wide = np.flatnonzero(high - low > len(self.alphabet))
        place, rank = _spread(low, np.where(high - low > len(self.alphabet), low, high))
        place = np.r_[place, np.repeat(wide, len(self.alphabet))]
        letter = np.r_[self.letters[rank], np.tile(self.alphabet, len(wide))]
        both = np.unique(place[letter > 0] * 512 + letter[letter > 0])
        return both // 512, both % 512

    def begun(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words that begin exactly where the intervals' suffixes do, with the interval's place."""
        place, rank = _spread(low, high)
        begins = self.letters[rank] == 0
        return place[begins], self.word_at[rank[begins]]


def _spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of each interval, with the interval's place."""
    sizes = high - low
    place = np.repeat(np.arange(len(low)), sizes)
    return place, np.arange(len(place)) - np.repeat(np.cumsum(sizes) - sizes - low, sizes)


def _one_error(index: SuffixRanks, queries: np.ndarray, exact: int, longer: bool) -> tuple[np.ndarray, np.ndarray]:
    """Query and word number of all words with one error before the last ``exact`` letters.

    ``queries`` has the letters of equally long words.  With ``longer``, found words have the same
    length or one letter more, else one letter less.
    """
    n, length = queries.shape
    low, high = np.zeros(n, np.int64), np.full(n, index.words)  # the delimiters' ranks
    own = np.arange(n)
    none = np.zeros(0, np.int64)
    wrong = (none, none, none)  # query, low and high of searches that have taken their error
    for left in range(length, -1, -1):
        if length - left >= exact:
            if longer:
                place, letter = index.choices(low, high)
                taken = index.before(letter, low[place], high[place])
                inserted = (own[place], *taken)
                wrong = tuple(map(np.concatenate, zip(wrong, inserted)))
                if left:
                    other = letter != queries[own[place], left - 1]
                    skipped = (own[place][other], taken[0][other], taken[1][other])
            elif left:
                skipped = (own, low, high)
        if not left:
            break
        letter = queries[:, left - 1]
        wrong = (wrong[0], *index.before(letter[wrong[0]], wrong[1], wrong[2]))
        if length - left >= exact:
            wrong = tuple(map(np.concatenate, zip(wrong, skipped)))
        low, high = index.before(letter[own], low, high)
        alive, found = low < high, wrong[1] < wrong[2]
        own, low, high = own[alive], low[alive], high[alive]
        wrong = tuple(x[found] for x in wrong)
    place, word = index.begun(wrong[1], wrong[2])
    pairs = np.unique(wrong[0][place] * (index.size + 1) + word)
    return pairs // (index.size + 1), pairs % (index.size + 1)


def near_words(group: pd.DataFrame) -> pd.DataFrame:
    """Number of near words, and the most frequent one, of each word in a task's group.

    ``word``, ``n``, ``first``: whether first halves are matched, ``shorter``: length of the shorter
    word of the pairs to find, ``indexed``: whether the word is in this group's index.
    """
    first = bool(group["first"].iloc[0])
    known = group[group["indexed"]].drop_duplicates("word").sort_values("word")
    names, counts = known["word"].to_numpy(), known["n"].to_numpy()
    if not len(names):
        return pd.DataFrame({"word": [], "n_near": [], "form_n": [], "form": []})
    read = lambda word: word[::-1] if first else word
    text = "\0".join([*map(read, names), ""])
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    index = SuffixRanks.build(codes, np.flatnonzero(codes == 0))
    found = []
    for (size, shorter), asked in group.groupby([group["word"].str.len(), "shorter"]):
        words = asked["word"].to_numpy()
        queries = np.frombuffer("".join(map(read, words)).encode("utf-32-le"), np.uint32).astype(np.int64).reshape(-1, size)
        half = shorter // 2
        for at in range(0, len(words), 4096):
            query, hit = _one_error(index, queries[at : at + 4096], half if first else shorter - half, size == shorter)
            found.append(pd.DataFrame({"word": words[query + at], "near": names[hit], "near_n": counts[hit], "half": half}))
    pairs = pd.concat(found)
    if not first:
        # Pairs that also share their first halves are counted there.
        apart = [a[:h] != b[:h] for a, b, h in zip(pairs["word"], pairs["near"], pairs["half"])]
        pairs = pairs[np.array(apart, bool)]
    pairs = pairs.sort_values(["word", "near_n", "near"], ascending=[True, False, True])
    best = pairs.groupby("word", sort=False).agg(n_near=("near", "size"), form_n=("near_n", "first"), form=("near", "first"))
    return best.reset_index()


def _groups(words: DataFrame, per_index: int) -> DataFrame:
    """Each word once for every half it may share with a near word, dealt out to groups of bounded size.

    A half that more than ``per_index`` words share has its words split over several indexes, and is
    looked up in each of them.
    """
    half = F.floor(F.col("shorter") / 2).cast("int")
    same = F.when(F.col("first"), F.substring("word", F.lit(1), half)).otherwise(F.expr("right(word, shorter - floor(shorter / 2))"))
    each = (
        words.withColumn("shorter", F.explode(F.array(F.length("word"), F.length("word") - 1)))
        .withColumn("first", F.explode(F.array(F.lit(True), F.lit(False))))
        .withColumn("half", same)
    )
    shared = each.groupBy("first", "shorter", "half").agg(F.count("*").alias("words"))
    crowded = shared.where(F.col("words") > per_index).withColumn("parts", F.ceil(F.col("words") / per_index).cast("int")).drop("words")
    indexes = 4 * words.count() // per_index + 1
    dealt = each.join(crowded, ["first", "shorter", "half"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    own = F.pmod(F.xxhash64("word"), F.col("parts")) == F.col("part")
    bucket = F.when(F.col("parts") > 1, F.xxhash64("shorter", "half", "part")).otherwise(F.pmod(F.xxhash64("shorter", "half"), F.lit(indexes)))
    return dealt.select("first", bucket.alias("bucket"), "word", "n", "shorter", own.alias("indexed"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` of every word with a form.  Forms at least double the count, so there are
    no circles, and chains are followed in steps that double in length."""
    known = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = known.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = materialize(known.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        known = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return known


def spelling_variants(texts: DataFrame, per_index: int = WORDS_PER_INDEX) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word of the column ``text``."""
    words = materialize(word_counts(texts))
    found = _groups(words, per_index).groupBy("first", "bucket").applyInPandas(near_words, _FOUND)
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    clear = -F.col("best.n") >= FORM_RATIO * F.col("n")
    rows = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(clear, F.col("best.form")).alias("form"), F.when(clear, -F.col("best.n")).alias("form_n")
    )
    rows = materialize(rows)
    roots = _roots(rows.where("form is not null"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
