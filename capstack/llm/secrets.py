"""Secrets in texts, with a random forest that removes false positives.

A candidate is a long word with a digit, a value after a word that announces a secret,
a word that starts like a known kind of key, or the password in an address. The last
three count whatever their length. The forest sees a candidate's length, how often the
kind of character changes, how much of it common words cover, where the text comes
from and the words beside it. It learns from findings that were labelled before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capstack.session import cut_lineage

SHORTEST = 12
TREES, DEPTH, SEED = 20, 6, 7
#: Words that are common in addresses, file names and identifiers.
COMMON_WORDS = ("com", "example", "file", "html", "http", "image", "index", "mail", "name", "net", "org", "page",
                "test", "user", "version", "www")
#: Words that announce a secret, in the candidate or just before it.
ANNOUNCING = r"(?i)(?:passw|pwd|passphrase|secret|token|(?:api|access).?key|credential|auth|private)"
#: What may stand between such a word and its value.
_JOINING = r"(?:is|was|[:=]+>?)"
_ANNOUNCED_BY = ANNOUNCING + r"[\w-]*[\"'\]]*\s?" + _JOINING + "?$"
_ASSIGNED = ANNOUNCING + r"[\w-]*[\"'\]]*\s?[:=]+>?\s?[\"']?[^\s\"':=>]"
#: How keys of common services start.
KEY_PREFIXES = (r"(?:^|[^A-Za-z0-9])(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[opsur]_\w{20}|github_pat_\w{20}|glpat-[\w-]{20}|"
                r"AIza[\w-]{30}|xox[abeprs]-[\w-]{10}|[sr]k_(?:live|test)_\w{16}|sk-[\w-]{20}|npm_\w{30}|hf_\w{30})")
#: An address up to its password, the password, and the rest.
ADDRESS = r"^(.*?://[^/\s:@]*:)([^/\s@]+)(@.*)$"
#: Formats that settle what a candidate is, with the word before it: assignments, keys
#: and passwords in addresses are secrets; digests, numbers, other addresses and plain
#: words are not.
REAL_FORMATS = (r"\sAKIA[0-9A-Z]{16}\W*$|(?:^|\s)[\"']?(?:password|secret|token)[\"']?\s?[:=]\s?\S+$|"
                r"= \"[0-9a-f]{32,}\"\W*$|://[^/\s:@]*:(?:[^/\s@]+@|\s[^/\s@]+$)")
FALSE_FORMATS = r"^[0-9a-f]{40}\W?$|^[0-9]{12,19}\W?$|@|^\W?https?://|\.(?:com|org|net)\b|^\p{L}+\W*$"
#: One of so many documents teaches the forest nothing, so that its findings test it.
HELD_OUT = 5
TEST_PATHS = r"(?i)(?:test|example|sample|doc|fixture|mock)"
FEATURES = ("n_chars", "transitions", "upper_share", "digit_share", "symbol_share", "covered", "test_path",
            "announced", "assigned", "known_key", "plain_before", "plain_after")


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """(doc_id, word_number, candidate, before, after, path) of every candidate.

    before and after are its neighbours, empty at the text's ends; before also holds
    the announcing word when only a sign like "=" stands between. The password of an
    address is a candidate beside its whole address, whose parts are its neighbours."""
    words = F.split("text", r"[\x20\x09-\x0D]+")

    def neighbour(i: Column) -> Column:
        return F.coalesce(F.get("words", i), F.lit(""))

    def place(word: Column, i: Column) -> Column:
        previous, earlier = neighbour(i - 1), neighbour(i - 2)
        before = F.when(previous.rlike(f"^{_JOINING}$") & earlier.rlike(_ANNOUNCED_BY),
                        F.concat_ws(" ", earlier, previous)).otherwise(previous)
        value = word.rlike(r"[\p{L}\p{N}]") & ~word.rlike(f"^{_JOINING}$") & before.rlike(_ANNOUNCED_BY)
        taken = (F.length(word) >= SHORTEST) & word.rlike("[0-9]") | value | word.rlike(_ASSIGNED) | word.rlike(KEY_PREFIXES)
        return F.when(taken, F.struct(i.alias("word_number"), word.alias("candidate"), before.alias("before"),
                                      neighbour(i + 1).alias("after")))

    def place_password(word: Column, i: Column) -> Column:
        before, password, after = (F.regexp_extract(word, ADDRESS, part) for part in (1, 2, 3))
        return F.when(word.contains("://") & word.rlike(ADDRESS), F.struct(
            i.alias("word_number"), password.alias("candidate"), before.alias("before"), after.alias("after")))

    found = F.filter(F.concat(F.transform("words", place), F.transform("words", place_password)), lambda c: c.isNotNull())
    # Exploding a single value makes Spark split each text once, not for every word.
    return (docs.select("doc_id", F.col(path).cast("string").alias("path"), F.explode(F.array(words)).alias("words"))
            .select("doc_id", "path", F.explode(found).alias("found")).select("doc_id", "found.*", "path"))


def _share(pattern: str) -> Column:
    return F.regexp_count("candidate", F.lit(pattern)) / F.length("candidate")


def candidate_features(found: DataFrame) -> DataFrame:
    """found with the columns named in FEATURES."""
    uncovered = reduce(lambda rest, word: F.replace(rest, F.lit(word), F.lit("")), COMMON_WORDS, F.lower("candidate"))
    kinds = r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])|(?<=[^a-zA-Z0-9])(?=[a-zA-Z0-9])"
    whole = F.concat_ws(" ", "before", "candidate")
    in_address = F.col("candidate").rlike(ADDRESS) | F.concat("before", "candidate", "after").rlike(ADDRESS)
    columns = {
        "n_chars": F.length("candidate"), "transitions": _share(kinds), "upper_share": _share("[A-Z]"),
        "digit_share": _share("[0-9]"), "symbol_share": _share("[^a-zA-Z0-9]"),
        "covered": 1 - F.length(uncovered) / F.length("candidate"),
        "test_path": F.coalesce(F.col("path").rlike(TEST_PATHS), F.lit(False)),
        "announced": whole.rlike(ANNOUNCING) | in_address,
        "assigned": whole.rlike(_ASSIGNED) | in_address, "known_key": F.col("candidate").rlike(KEY_PREFIXES),
        "plain_before": F.col("before").rlike(r"^\p{L}+$"), "plain_after": F.col("after").rlike(r"^\p{L}+$"),
    }
    return found.withColumns({name: column.cast("double") for name, column in columns.items()})


def judge(found: DataFrame, labelled: DataFrame) -> DataFrame:
    """found with secret_score and is_secret, learned from the label of labelled; both
    have the columns named in FEATURES. Without labels of both kinds every candidate
    scores 0.5 and is reported."""
    labelled = cut_lineage(labelled.where("label in (0, 1)").select(*FEATURES, F.col("label").cast("double")))
    if labelled.select("label").distinct().count() < 2:
        scored = found.withColumn("secret_score", F.lit(0.5))
    else:
        forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=TREES, maxDepth=DEPTH, seed=SEED)
        model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(labelled)
        scored = model.transform(found).withColumn("secret_score", vector_to_array("probability")[1])
    return scored.withColumn("is_secret", F.col("secret_score") >= 0.5)


def find_secrets(docs: DataFrame, findings: DataFrame, path: str = "source") -> DataFrame:
    """The candidates of docs with secret_score and is_secret.

    findings has the columns of candidates and label, 1 for real secrets and 0
    for false positives. They must hold at least one of each; otherwise every
    candidate scores 0.5 and is reported. Null texts have no candidates."""
    return judge(candidate_features(candidates(docs, path)), candidate_features(findings)).select(
        "doc_id", "word_number", "candidate", "before", "after", "path", "secret_score", "is_secret")


def scan(docs: DataFrame, path: str = "source") -> DataFrame:
    """The candidates of docs, judged by a forest that learns from fixed formats.

    Adds label, null where no format settles it, and held_out, true where the label was
    not learned from. Texts are searched once: the candidates, a small part of them, are
    stored and then labelled, learned from and scored."""
    label = F.when(F.concat_ws(" ", "before", "candidate").rlike(REAL_FORMATS), 1).when(
        F.col("candidate").rlike(FALSE_FORMATS), 0)
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    found = cut_lineage(candidate_features(candidates(docs, path)).withColumns({"label": label, "held_out": held_out}))
    return judge(found, found.where("NOT held_out")).select(
        "doc_id", "word_number", "candidate", "before", "after", "path", "secret_score", "is_secret", "label", "held_out")
