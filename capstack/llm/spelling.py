"""Spelling variants: words that differ by one letter, grouped under the common spelling.

Near words are found with tries, one for each word length, stored as a table of edges. A
state says how much of a word has been matched and which node of a trie that led to. A
word enters the trie of its own length by replacing one letter, and the trie of the next
shorter length by leaving one out; from there on every letter must match. The states are
joined with the edges level by level, counted from the end of the words, and what arrives
at the end of a trie is a near word.

If two words differ by one letter, either their first or their second half is the same. So
words are stored forwards and backwards, and an edit is only tried beyond the middle. The
node before it is then known without a join, and there few letters can follow.

Words beyond LONGEST letters would need too many levels. They meet by the hash of what is
left when one letter is taken out, for every place of a letter.
"""

from __future__ import annotations

from math import ceil, log, log2
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capstack.session import cut_lineage
from capstack.sources import sinks

SHORTEST = 7
LONGEST = 40
LEAST_OCCURRENCES = 2
#: How much more common the near word must be that a word is a variant of.
FACTOR = 10
#: ASCII letters and the code points C0 to FF.
LETTERS = r"[A-Za-z\u00C0-\u00FF]"
#: Stands for the end of a word in the letters that may follow an edge.
_END = 63


def word_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """(doc_id, word) for every run of at least shortest letters, with A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{shortest},}}"), F.lit(0))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", capitals, capitals.lower()))


def _letter(word: str, place: Column) -> Column:
    """The letter at a place counted from 0; empty at the end."""
    return F.substring(F.col(word), place + 1, F.lit(1))


def _bit(letter: Column) -> Column:
    """Letters share 63 bits, so bits can only rule out what does not follow."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.when(letter == "", _END).otherwise(F.ascii(letter) % _END))


def _places(words: DataFrame) -> DataFrame:
    """(trie, word, place) for every place beyond the middle, forwards and backwards.

    A trie is named by the length of its words, with a minus for backward ones."""
    size = F.length("word")
    half = F.floor(size / 2).cast("int")
    sides = F.array(F.struct(size.alias("trie"), F.col("word").alias("word"), half.alias("start")),
                    F.struct((-size).alias("trie"), F.reverse("word").alias("word"), (size - half).alias("start")))
    return (words.select(F.explode(sides).alias("side")).select("side.*")
            .select("trie", "word", F.explode(F.sequence("start", F.abs("trie") - 1)).alias("place")))


def trie_edges(places: DataFrame) -> DataFrame:
    """(trie, node, letter, left, follow): the edges beyond the middle of all words. A node
    is named by its letters; left says how many letters come after the edge, and follow
    has a bit for each letter that may be next."""
    return places.groupBy(
        "trie", F.substring(F.col("word"), F.lit(1), F.col("place")).alias("node"), _letter("word", F.col("place")).alias("letter")
    ).agg(F.first(F.abs("trie") - 1 - F.col("place")).alias("left"), F.bit_or(_bit(_letter("word", F.col("place") + 1))).alias("follow"))


def _may_follow(letter: Column) -> Column:
    return F.col("follow").bitwiseAND(_bit(letter)) != 0


def _keyed(table: DataFrame, *names: str) -> DataFrame:
    """table with a number for the named columns, which sorts faster than texts do."""
    return table.withColumn("key", F.xxhash64(*names))


def _edited(places: DataFrame, edges: DataFrame) -> DataFrame:
    """(trie, node, word, left): the states right after an edit, with left letters to match.

    Of two words of equal length only the one with the smaller letter looks for the other.
    Of equal letters in a row only the last one in the word is left out."""
    before, own, after = F.substring(F.col("word"), F.lit(1), F.col("place")), _letter("word", F.col("place")), _letter(
        "word", F.col("place") + 1)
    left = (F.abs("trie") - 1 - F.col("place")).alias("left")
    replaced = (
        _keyed(places.withColumn("node", before), "trie", "node")
        .join(_keyed(edges.drop("left"), "trie", "node"), ["key", "trie", "node"])
        .where((F.col("letter") > own) & _may_follow(after))
        .select("trie", F.concat("node", "letter").alias("node"), "word", left))
    next_in_word = F.when(F.col("trie") > 0, after).otherwise(_letter("word", F.col("place") - 1))
    left_out = places.where(own != next_in_word).select(
        (F.col("trie") - F.signum("trie")).cast("int").alias("trie"), before.alias("node"), "word", left)
    return replaced.unionByName(left_out)


def _by_level(table: DataFrame, name: str) -> DataFrame:
    """table, stored beside the checkpoints so that each level reads only its own rows."""
    path = sinks.result_folder(table.sparkSession, None, name, str(uuid4()))
    table.write.partitionBy("left").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _near_in_tries(words: DataFrame, longest: int) -> DataFrame:
    """(word, near) for words of up to longest letters, once for each pair. near may also be
    a word without its last letter that is no word itself."""
    places = _places(words)
    edges = _by_level(trie_edges(places), "trie-edges")
    edited = _by_level(_edited(places, edges), "edited-words")
    # All levels have the same plan but for the files they read, so Spark compiles it once.
    place = F.length("word") - F.col("left")
    matched = edited.limit(0)
    for left in range(ceil(longest / 2) - 1, 0, -1):
        level = edited.where(F.col("left") == left).unionByName(matched).withColumn("letter", _letter("word", place))
        next_edges = edges.where(F.col("left") == left - 1).drop("left")
        matched = cut_lineage(
            _keyed(level, "trie", "node", "letter")
            .join(_keyed(next_edges, "trie", "node", "letter"), ["key", "trie", "node", "letter"])
            .where(_may_follow(_letter("word", place + 1)))
            .select("trie", F.concat("node", "letter").alias("node"), "word", (F.col("left") - 1).alias("left")))
    ended = edited.where("left = 0").unionByName(matched)
    return ended.select(*(F.when(F.col("trie") < 0, F.reverse(name)).otherwise(F.col(name)).alias(alias)
                          for name, alias in (("word", "word"), ("node", "near"))))


def _near_by_rest(words: DataFrame) -> DataFrame:
    """(word, near) for long words, once for each pair."""
    rests = F.transform(F.sequence(F.lit(0), F.length("word") - 1), lambda i: F.struct(
        i.alias("place"), F.xxhash64(F.concat(
            F.col("word").substr(F.lit(1), i), F.col("word").substr(i + 2, F.length("word")))).alias("rest")))
    rests = words.select("word", F.length("word").alias("size"), F.explode(rests).alias("rest")).select("word", "size", "rest.*")
    others = rests.withColumnRenamed("word", "near")
    replaced = rests.join(others, ["size", "place", "rest"]).where("word < near")
    left_out = rests.join(words.select(F.col("word").alias("near"), F.xxhash64("word").alias("rest")), "rest")
    return (replaced.select("word", "near").unionByName(left_out.select("word", "near").distinct())
            .where((F.greatest(F.length("word"), F.length("near")) > LONGEST) & (F.levenshtein("word", "near", 1) == 1)))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near) for all words that differ by one inserted, deleted or replaced letter,
    once in each direction. words has a column word without repeats. There are also rows
    where one side, a word without its last or first letter, is no word of the table."""
    size = F.length("word")
    longest = words.where(size <= LONGEST).agg(F.max(size)).first()[0] or 0
    pairs = _near_in_tries(words.where(size <= LONGEST), longest).unionByName(_near_by_rest(words.where(size >= LONGEST)))
    sides = F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))
    return pairs.select(F.explode(sides).alias("pair")).select("pair.*")


def spelling_variants(occurrences: DataFrame, shortest: int = SHORTEST, least: int = LEAST_OCCURRENCES,
                      factor: int = FACTOR) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of a text collection.

    occurrences has a column word with a row for each occurrence. Words need shortest
    letters and least occurrences, n. Of the n_near near words the most common one, then
    the first in code-point order, is a word's form if it is factor times as common;
    otherwise form and form_n are null. root is where a word's forms lead to in the end, or
    the word itself. Nulls count as no word, and other columns are ignored."""
    if factor < 2:
        raise ValueError("factor must be at least 2, so that forms lead to an end")
    words = cut_lineage(occurrences.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
                        .where(F.col("n") >= least))
    known = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = near_words(words.select("word")).join(known, "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    common = -F.col("best.n") >= factor * F.col("n")
    forms = cut_lineage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.n")).alias("form_n")))
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    # A form is factor times as common as its word, which bounds the chains; each round doubles the steps taken.
    most = words.agg(F.max("n")).first()[0] or 1
    for _ in range(ceil(log2(max(1.0, log(most, factor))))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
