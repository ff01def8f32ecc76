"""Groups spelling variants: words that differ by one character.

The vocabulary is joined with itself by asymmetric q-chunks.  The shorter word of a pair gives
two disjoint chunks, its halves, and the other one its positional grams of the same lengths.  One edit changes
one half at most.  The other half is then a gram of the other word: at the same
place if it stands before the edit, else moved by the difference in length, which is 0 or 1.  Grams
at other places cannot come from one edit and are not made.  Every pair that meets is verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.llm.frames import saved

RUN = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """The text with A-Z, and no other letters, in lower case."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def word_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, word) for every run of Latin letters in the texts.  NULL and empty texts have none."""
    runs = F.regexp_extract_all(F.col(text_column), F.lit(RUN), F.lit(0))
    return documents.select(id_column, F.explode(runs).alias("word")).withColumn("word", lower_ascii(F.col("word")))


def vocabulary(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n) of the words that are long and frequent enough."""
    return (words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def _letters(word: str) -> Column:
    """A bit for each letter in the word, 64 letters in turn.  One edit changes two bits at most."""
    def bit(letter: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(letter) % 64)
    return F.aggregate(F.split(word, ""), F.lit(0).cast("long"), lambda bits, letter: bits.bitwiseOR(bit(letter)))


def _part(size: Column, first: bool, shift: Column) -> Column:
    """One of the two halves of words with ``size`` letters, as it stands in a word that has ``shift`` letters more."""
    half = F.floor((size + 1) / 2).cast("int")
    text = F.left("word", half) if first else F.substring("word", half + shift + 1, size)
    return F.struct(size.alias("size"), F.lit(first).alias("first"), text.alias("gram"))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near, near_n) for each two words of the (word, n) table that differ by one character, both ways.

    The words must be unique and have two characters or more.
    """
    words = saved(vocabulary.where("word is not null").select("word", "n", _letters("word").alias("letters"),
                                                              F.char_length("word").alias("length")), "vocabulary")
    length, none, one = F.col("length"), F.lit(0), F.lit(1)
    chunks = words.select("*", F.inline(F.array(*(_part(length, first, none) for first in (True, False)))))
    grams = words.select("*", F.inline(F.array(*(_part(length - shift, first, shift)
                                                 for shift in (none, one) for first in (True, False)))))
    half = F.floor((F.col("size") + 1) / 2).cast("int")
    a, b = F.col("a.word"), F.col("b.word")
    pairs = (chunks.alias("a").join(grams.alias("b"), ["size", "first", "gram"])
             .where((F.col("a.length") < F.col("b.length")) | (a < b))
             .where(F.bit_count(F.col("a.letters").bitwiseXOR(F.col("b.letters"))) <= 2)
             # Words that share both halves meet twice and count once.
             .where(F.col("first") | (F.left(a, half) != F.left(b, half)))
             .where(F.levenshtein(a, b, 1) == 1))
    both = F.array(F.struct(a.alias("word"), b.alias("near"), F.col("b.n").alias("near_n")),
                   F.struct(b.alias("word"), a.alias("near"), F.col("a.n").alias("near_n")))
    return pairs.select(F.inline(both))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): where following the forms ends.

    Each step doubles how far a word has come.  A form occurs at least twice as often as its
    word, so there are no loops and a handful of steps is enough.
    """
    at = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = at.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(at.join(ahead, "root", "left").select("word", "root", "next"), "roots")
        if not moved.where("next is not null").limit(1).count():
            return at
        at = moved.select("word", F.coalesce("next", "root").alias("root"))


def variants(vocabulary: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of a (word, n) table.

    ``n_near`` counts the words one character away.  ``form`` is the most frequent of them, ties by
    code point, if it occurs at least twice as often as the word; ``form_n`` is its count.  ``root`` is where the
    forms lead in the end, the word itself if it has none.  An empty table gives an empty one.
    """
    vocabulary = saved(vocabulary.select("word", "n"), "vocabulary")
    best = (near_words(vocabulary).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    clear = -F.col("best.less") >= 2 * F.col("n")
    words = saved(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(clear, F.col("best.near")).alias("form"), F.when(clear, -F.col("best.less")).alias("form_n")), "words")
    return (words.join(_roots(words.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
