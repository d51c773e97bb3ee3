"""Secret scan: candidates found by pattern, false positives removed by a random forest.

A candidate is any value assigned to the name of a credential, or a run of 16
or more characters of keys and tokens that holds a digit.  The forest sees its length, how often it changes between kinds of
characters, how much of it dictionary words cover, the path of its text and
the words next to it.  Everything runs as Spark SQL expressions and Spark's
own forest; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirebook.llm.textscan import distinct_sample

#: Words that name credentials, alone or as a part of a longer name, and words that name harmless identifiers.
CREDENTIAL_WORDS = (
    r"(?i:token|secret|passw(?:or)?d|passw|passphrase|pwd|api.?key|access.?key|private.?key|auth(?:orization)?|bearer|credential)"
    r"(?:[sS]|[0-9]++)?(?:(?![A-Za-z0-9])|(?<=[a-z])(?=[A-Z]))")
IDENTIFIER_WORDS = r"(?i)(sha|md5|hash|checksum|digest|commit|uuid|guid|isbn|order|invoice|phone|card|account|serial)"

# The patterns below start only where a run of characters starts and never give characters back, so that
# the search takes time in proportion to the text, whatever it holds.
_KEY_CHAR = "[A-Za-z0-9_+/-]"
#: An equals sign ends a name or pads a key; a run that it assigns a value to is a name and no candidate.
_KEY = rf"(?<!{_KEY_CHAR})(?=[A-Za-z_+/-]*+[0-9]){_KEY_CHAR}{{16,}}+(?!=[\"'`]?[A-Za-z0-9_+/-])(?:={{1,2}}(?![=A-Za-z0-9_+/-]))?+"
_NAME_END = r"[\"'`\])]{0,3}+[ \t]*+"
#: The name of a credential, which may follow a path, and the sign that assigns a value to it.
_ASSIGNMENT = (
    rf"(?<![\w.+/-])(?:(?=[\w.+/-]++{_NAME_END}[=:])(?:[\w.-]*+[+/]++)*+(?=[\w.-]*?{CREDENTIAL_WORDS})[\w.-]++"
    rf"|(?i:(?:api|access|private) keys?)(?![\w.+/-])){_NAME_END}(?::=|=>|[=:]{{1,3}})[ \t]*+")
#: A quoted value ends at its quote or line; a backslash keeps the next character in it.
_QUOTED = "|".join(rf"(?<={q})(?:[^{q}\\\r\n]++|\\.)++" for q in "\"'`")
#: Any other value ends at white space, a closing quote or tag, or the next name that gets a value; punctuation at its end is left out.
_NEXT_NAME = "[A-Za-z0-9_.%-]++[=:]"
_UNQUOTED = (
    r"(?<![\"'`])(?!</)[^\s\"'`=:>,;)](?:[^\s\"'`,;.)\]}>&<]++|<(?!/)|[\"'`](?=\w)"
    rf"|&(?!{_NEXT_NAME})|[,;.)\]}}>]++(?=[^\s\"'`]|[\"'`]\w)(?!(?<=[,;]){_NEXT_NAME}))*+")
#: Group 1 is what stands before an assigned value, and empty for other candidates.
CANDIDATE = rf"({_ASSIGNMENT}(?:[\"'`]|(?:(?i:bearer|basic|token) )?+))(?:{_QUOTED}|{_UNQUOTED})|{_KEY}"

FEATURES = ["length", "change_rate", "digit_rate", "dictionary_rate", "credential_word", "identifier_word",
            "assigned", "quoted", "in_path", "test_path"]


def _assigns(text: Column) -> Column:
    """Whether the text gives a credential's name a value; most texts are ruled out by the first, much faster search."""
    return text.rlike("(?<=[A-Za-z0-9_.\"'`\\])\\t -])[=:]") & text.rlike(_ASSIGNMENT)


def _matches(text: Column) -> tuple[Column, Column]:
    """All candidates of the text, each with what assigns it (``name``), and the pieces of text between them."""
    pattern = F.when(_assigns(text), F.lit(CANDIDATE)).otherwise(F.lit(_KEY))

    def parts(whole: Column) -> Column:
        name = F.regexp_extract(whole, CANDIDATE, 1)
        return F.struct(name.alias("name"), F.substring(whole, F.length(name) + 1, F.length(whole)).alias("value"))

    found = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), parts)
    return found, F.split(text, pattern, -1)


def candidates(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), text: str = "text", path: str | None = None) -> DataFrame:
    """One row per candidate: ``keep``, ``finding`` (its number in the text, from 1), ``value``, its surroundings and path.

    ``named`` tells whether a credential's name gets the value.  A null text has no candidates.
    Only the 48 characters before and 8 after a candidate are carried along.
    """
    body = F.col(text)
    found, gaps = _matches(body)
    # The outer form keeps Spark from searching each text once more to learn whether the array is empty.
    cut = docs.where(_assigns(body) | body.rlike(_KEY)).select(
        *keep, (F.col(path).cast("string") if path else F.lit(None).cast("string")).alias("path"), found.alias("found"),
        F.transform(gaps, lambda x: F.struct(F.right(x, F.lit(48)).alias("l"), F.left(x, F.lit(8)).alias("r"))).alias("gaps"),
    )
    return cut.select(*keep, "path", "gaps", F.posexplode_outer("found").alias("i", "one")).where("one IS NOT NULL").select(
        *keep, (F.col("i") + 1).alias("finding"), "one.value", "path",
        F.right(F.concat(F.element_at("gaps", F.col("i") + 1).getField("l"), "one.name"), F.lit(48)).alias("before"),
        F.element_at("gaps", F.col("i") + 2).getField("r").alias("after"),
        (F.col("one.name") != "").alias("named"),
    )


def dictionary(docs: DataFrame, text: str = "text", size: int = 400) -> list[str]:
    """The ``size`` most frequent words of three to twelve ASCII letters over all texts."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"(?<![a-z])[a-z]{3,12}+(?![a-z])"), F.lit(0))).alias("w"))
    return [r.w for r in words.groupBy("w").count().orderBy(F.desc("count"), "w").limit(size).collect()]


def features(found: DataFrame, words: list[str]) -> DataFrame:
    """Add the columns ``FEATURES`` to candidates."""
    value = F.col("value")
    kinds = value
    for pattern, kind in (("[a-z]+", "a"), ("[A-Z]+", "B"), ("[0-9]+", "0"), ("[^A-Za-z0-9]+", "-")):
        kinds = F.regexp_replace(kinds, pattern, kind)
    known = "|".join(sorted(words, key=lambda w: (-len(w), w))) or "(?!)"
    n = F.length("value")

    def flag(c: Column) -> Column:
        return F.coalesce(c, F.lit(False)).cast("double")

    return found.withColumns({
        "length": n.cast("double"),
        "change_rate": (F.length(kinds) - 1) / n,
        "digit_rate": F.length(F.regexp_replace(value, "[^0-9]", "")) / n,
        "dictionary_rate": 1 - F.length(F.regexp_replace(F.lower("value"), known, "")) / n,
        "credential_word": flag(F.col("named") | F.col("before").rlike(CREDENTIAL_WORDS + r"[\w.-]*\W{0,6}$")),
        "identifier_word": flag(F.col("before").rlike(IDENTIFIER_WORDS + r"\W{0,6}$")),
        "assigned": flag(F.col("before").rlike(r"[=:]\s*[\"'`]?$")),
        "quoted": flag(F.col("before").rlike(r"[\"'`]$") & F.col("after").rlike(r"^[\"'`]")),
        "in_path": flag(F.col("before").rlike(r"(://\S*|[/\\.])$") | F.col("value").rlike("/.*/")),
        "test_path": flag(F.col("path").rlike(r"(?i)(test|example|sample|mock|fixture|docs?/)")),
    })


def conventional_labels(found: DataFrame) -> DataFrame:
    """Label the findings that plain conventions decide: 1 secret, 0 not; the others are left out.

    A value of digits and other characters assigned to the name of a credential
    is a secret, and stays one where it is pasted without its name: each is
    also given without these surroundings, with another length and mixture, as
    keys of other issuers have.  A value of digits only is none; nor is one in
    running text that is mostly dictionary words or follows the name of an
    identifier.  Other values in running text may be either.  Use reviewed
    findings instead where there are any.
    """
    context = ("credential_word", "assigned", "quoted")
    named = sum(F.col(c) for c in context)
    label = (
        F.when((F.col("credential_word") + F.col("assigned") == 2) & F.col("digit_rate").between(1e-9, 1 - 1e-9), 1)
        .when((F.col("digit_rate") == 1) | ((named == 0) & ((F.col("dictionary_rate") >= 0.5) | (F.col("identifier_word") == 1))), 0)
    )
    labelled = found.withColumn("label", label.cast("double")).where("label IS NOT NULL")
    pasted = labelled.where("label = 1").withColumns({c: F.lit(0.0) for c in context} | {
        "length": (12 + F.pmod(F.xxhash64("value"), F.lit(53))).cast("double"),
        "change_rate": F.col("change_rate") * (1 + F.pmod(F.xxhash64("value", F.lit(1)), F.lit(10))) / 10,
    })
    return labelled.unionAll(pasted.select(labelled.columns))


def train(labelled: DataFrame, max_rows: int = 20_000, trees: int = 20, depth: int = 6) -> PipelineModel | None:
    """Fit the forest on rows of ``FEATURES`` and ``label``, at most ``max_rows`` different ones of each label.

    Returns None unless both labels occur.
    """
    rows = labelled.select("value", *FEATURES, F.col("label").cast("double").alias("label"))
    one, other = (distinct_sample(rows.where(F.col("label") == y), ["value", *FEATURES], max_rows) for y in (1, 0))
    sample = one.unionAll(other).drop("value").checkpoint()
    if sample.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="sqrt", seed=7)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    return PipelineModel([assembler, forest.fit(assembler.transform(sample))])


def judge(found: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``score`` and ``is_secret``.

    Without a model every candidate counts as a secret (score 1): a scan that
    has learned nothing removes nothing.
    """
    if model is None:
        return found.withColumns({"score": F.lit(1.0), "is_secret": F.lit(True)})
    scored = model.transform(found).withColumn("score", vector_to_array("probability")[1])
    return scored.drop("features", "rawPrediction", "probability", "prediction").withColumn("is_secret", F.col("score") >= 0.5)


def redact(docs: DataFrame, secrets: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace the values in ``secrets`` (``text_key`` = xxhash64 of the text, ``value``) in the texts that hold them.

    A value is replaced where it is a candidate.  One of eight or more characters with a digit is replaced
    wherever else the text holds it too; a shorter or plainer one may be a common word there.
    Texts without any candidate pass without a shuffle.  Columns and rows stay as they are.
    """
    has = F.coalesce(_assigns(F.col(text)) | F.col(text).rlike(_KEY), F.lit(False))
    by_text = secrets.select(F.col("text_key").alias("of"), "value").groupBy("of").agg(
        F.array_sort(F.collect_set("value"), lambda a, b: F.length(b) - F.length(a)).alias("values"))
    body = F.col("row").getField(text)
    found, gaps = _matches(body)
    marked = F.transform(found, lambda c: F.concat(c["name"], F.when(F.array_contains("values", c["value"]), F.lit(mark)).otherwise(c["value"])))
    pieces = F.zip_with(gaps, marked, lambda gap, v: F.concat(gap, F.coalesce(v, F.lit(""))))
    distinct = F.filter("values", lambda v: (F.length(v) >= 8) & v.rlike("[0-9]"))
    clean = F.aggregate(distinct, F.array_join(pieces, ""), lambda t, v: F.replace(t, v, F.lit(mark)))
    hit = docs.where(has).select(F.struct("*").alias("row")).withColumn("key", F.xxhash64(body)).join(by_text, F.col("key") == F.col("of"), "left")
    hit = hit.select(*[(F.coalesce(clean, body) if name == text else F.col("row").getField(name)).alias(name) for name in docs.columns])
    return docs.where(~has).unionAll(hit)
