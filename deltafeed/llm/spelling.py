"""Groups the spelling variants of a word around its most frequent form.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Their letters, taken as a set of (letter, which occurrence) pairs, then
differ in at most two elements: in one for words of different length, in two for
words of equal length.

Such words are found by partitioning and enumerating. The elements are divided
into PARTS parts. If two sets differ in one element, all parts but one are
equal; if in two, all but two. So every way to leave out one or two parts gives
a word one signature, near words share a signature, and an equality join on the
signatures finds every pair of them. The pairs are then verified letter by letter.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deltafeed.llm.staging import staged

WORD = r"[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 6
MIN_COUNT = 5

# A word is a variant of a near word that is at least this many times as frequent.
FORM_FACTOR = 5

PARTS = 6

# Letters from frequent to rare. Dealt out in turn, they give all parts about the same weight.
LETTERS = "etaoinshrdlcumwfgypbvkjxqz"


def words_of(docs: DataFrame) -> DataFrame:
    """(doc_id, word): every run of letters in every text, with A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = F.translate(docs["text"], upper, upper.lower())
    return docs.select(docs["doc_id"], F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("word"))


def frequent_words(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of the different words that are long and frequent enough."""
    return words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def signatures(words: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(key, word) for words of equal length, and for the shorter and the longer of two words."""
    letters = "array_sort(transform(sequence(1, length(word)), i -> substring(word, i, 1)))"
    # The n-th occurrence of a letter is an element of its own; equal letters stand together.
    turn = f"(if(instr('{LETTERS}', x) > 0, instr('{LETTERS}', x), ascii(x)) + 3 * (i - array_position(letters, x)))"
    parts = [F.expr(f"array_join(filter(letters, (x, i) -> pmod({turn}, {PARTS}) = {p}), '')") for p in range(PARTS)]
    split = words.select("word", F.length("word").alias("size"), F.expr(letters).alias("letters"))
    split = split.select("word", "size", *(part.alias(f"p{p}") for p, part in enumerate(parts)))

    def keys(left_out: int, size: Column) -> DataFrame:
        kept = combinations(range(PARTS), PARTS - left_out)
        each = F.array(*(F.xxhash64(F.lit(k), size, *(F.col(f"p{p}") for p in subset)) for k, subset in enumerate(kept)))
        return split.select(F.explode(each).alias("key"), "word")

    return keys(2, F.col("size")), keys(1, F.col("size")), keys(1, F.col("size") - 1)


def near_words(words: DataFrame) -> DataFrame:
    """(a, b): all pairs of ``words`` that one letter tells apart, each pair once."""
    equal, shorter, longer = signatures(words)
    near = F.levenshtein("a", "b", 1) == 1
    replaced = equal.withColumnRenamed("word", "a").join(equal.withColumnRenamed("word", "b"), "key").where("a < b")
    inserted = shorter.withColumnRenamed("word", "a").join(longer.withColumnRenamed("word", "b"), "key")
    return replaced.where(near).select("a", "b").unionByName(inserted.where(near).select("a", "b")).distinct()


def roots(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """(word, root): the last word that following ``form`` from each word leads to.

    Every step leads to a more frequent word, so there are no circles. Each round
    follows chains twice as long as the one before.
    """
    chains = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        chains = staged(spark, chains.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "spelling-roots")
        if chains.where("next is not null").isEmpty():
            return chains.drop("next")
        chains = chains.drop("next")


def group_variants(spark: SparkSession, words: DataFrame, factor: int = FORM_FACTOR) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``words``, given as (word, n).

    The form is the most frequent near word (the first in code-point order of
    several) if it is at least ``factor`` times as frequent as the word, and the
    root is the word at the end of the forms. Words must be different and not null. An
    empty table gives no rows.
    """
    words = staged(spark, words.select("word", "n"), "spelling-words")
    pairs = staged(spark, near_words(words), "spelling-pairs")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both.join(words.toDF("b", "near_n"), "b").groupBy(F.col("a").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("b").alias("form"))).alias("best")
    )
    is_form = -F.col("best.less") >= F.lit(factor) * F.col("n")
    grouped = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n"),
    )
    grouped = staged(spark, grouped, "spelling-forms")
    last = roots(spark, grouped.where("form is not null"))
    return grouped.join(last, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def group_spellings(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The variants among all words of ``docs``; null texts have none, and repeated rows count again."""
    return group_variants(spark, frequent_words(words_of(docs)))
