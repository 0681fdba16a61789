"""Secret scan: keys, signed tokens and passwords, told from false alarms by a random forest.

Candidates and their features come from SQL functions, and the forest is
Spark's own, so the scan runs wholly inside the executors' JVMs.  What counts as
a word, and which letters follow each other in words, is learned from the
documents themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.llm.tables import stored

KEY = "[A-Za-z0-9+/_-]"
KEY_ENDS = "(?![A-Za-z0-9+/=_-])"
#: Three parts with dots between, the first being an encoded object.
SIGNED_TOKEN = r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+"
#: What is assigned to a name that ends in one of these words.
PASSWORD = r"""(?<=[=:"' ])(?<=(?:[Pp]assword|PASSWORD|[Pp]asswd|PASSWD|[Pp]wd|PWD|[Pp]assphrase)["']?[=:] ?["']?)[^\s"'<>=:&]{6,}+={0,2}+"""
#: 16 or more key characters with a digit among them.  "=" counts only as padding at the end, so that NAME=value is cut at the value.
LONG_KEY = (rf"(?<!{KEY})(?=[A-Za-z+/_-]*+[0-9])"
            rf"(?:{KEY}{{16,}}+(?:={{1,2}}+{KEY_ENDS})?|{KEY}{{15}}={KEY_ENDS}|{KEY}{{14}}=={KEY_ENDS})")
CANDIDATE = f"{SIGNED_TOKEN}|{PASSWORD}|{LONG_KEY}"
NEAR_CHARS = 40
DICTIONARY_SIZE = 20_000
#: Common pairs of letters make up this share of all neighbouring letters in words.
COMMON_PAIRS = 0.8
SECRET_WORDS = r"(?i)(?<![a-z0-9])(?:token|secret|passw(?:or)?d|pwd|passphrase|api|apikey|key|auth|bearer|credential|private|session|cookie|jwt)(?![a-z0-9])"
BENIGN_WORDS = r"(?i)(?<![a-z0-9])(?:commit|sha1|sha256|md5|digest|checksum|hash|etag|uuid|guid|isbn|serial|order|integrity|revision)(?![a-z0-9])"
FEATURES = ["length", "distinct_share", "digit_share", "upper_share", "symbol_share", "class_changes", "case_changes", "common_pairs", "dictionary_share",
            "in_path", "assigned", "quoted", "secret_words", "benign_words", "only_digits", "only_hex"]
TREES, DEPTH = 50, 8


@dataclass(frozen=True)
class Language:
    """The words that stand in most documents, and the pairs of letters that are common in them."""

    words: tuple[str, ...]
    pairs: tuple[str, ...]


@dataclass(frozen=True)
class SecretModel:
    language: Language
    forest: PipelineModel


def learn_language(docs: DataFrame, text_col: str = "text") -> Language:
    """The ``DICTIONARY_SIZE`` words of 3 or more letters in most documents, counted over all of them, and their common pairs of letters."""
    free_standing = F.regexp_extract_all(F.lower(text_col), F.lit("(?<![a-z0-9+/=_-])[a-z]{3,20}+(?![a-z0-9+/=_-])"), F.lit(0))
    counts = docs.select(F.explode(F.array_distinct(free_standing)).alias("word")).groupBy("word").agg(F.count("*").alias("docs"))
    words = stored(counts.orderBy(F.desc("docs"), "word").limit(DICTIONARY_SIZE), "dictionary")
    places = F.sequence(F.lit(1), F.length("word") - 1)
    pairs = words.select("docs", F.explode(F.transform(places, lambda i: F.substring("word", i, F.lit(2)))).alias("pair")).groupBy("pair").agg(F.sum("docs").alias("n"))
    # At most 26 times 26 pairs.
    order = Window.orderBy(F.desc("n"), "pair")
    share_before = (F.sum("n").over(order) - F.col("n")) / F.sum("n").over(Window.partitionBy())
    common = pairs.select("pair", share_before.alias("before")).where(F.col("before") < COMMON_PAIRS)
    return Language(tuple(r[0] for r in words.select("word").collect()), tuple(r[0] for r in common.select("pair").collect()))


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every candidate in whole texts: ``(doc_id, nth, token, before, after)``, with up to ``NEAR_CHARS`` characters around it.

    Texts that are NULL or hold no candidate give no rows; a token that stands
    twice gives two.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where(F.col("text").rlike(CANDIDATE))
    tokens = F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))
    gaps = F.transform(F.split("text", CANDIDATE, -1), lambda g: F.struct(F.left(g, F.lit(NEAR_CHARS)).alias("head"), F.right(g, F.lit(NEAR_CHARS)).alias("tail")))
    cut = texts.select("doc_id", tokens.alias("tokens"), gaps.alias("gaps"))
    # A name before "=" may be a candidate itself, so what stands before a token includes the one before it.
    before = F.transform(F.slice("gaps", F.lit(1), F.size("tokens")), lambda gap, i: F.right(
        F.when(i == 0, gap["tail"]).otherwise(F.concat(F.get("gaps", i - 1)["tail"], F.get("tokens", i - 1), gap["tail"])), F.lit(NEAR_CHARS)))
    after = F.slice("gaps", F.lit(2), F.size("tokens"))
    return cut.select("doc_id", F.posexplode(F.arrays_zip(F.col("tokens").alias("token"), before.alias("before"), after.alias("after")))).select(
        "doc_id", F.col("pos").cast("long").alias("nth"), F.col("col.token").alias("token"),
        F.coalesce("col.before", F.lit("")).alias("before"), F.coalesce("col.after.head", F.lit("")).alias("after"))


def with_features(found: DataFrame, language: Language) -> DataFrame:
    """``found`` with the forest's features as columns: length, transitions between characters, known words, path and neighbours."""
    token, size = F.col("token"), F.length("token")

    def share(pattern: str) -> Column:
        return F.regexp_count(token, F.lit(pattern)) / size

    near = F.concat_ws(" ", "before", "after")
    parts = F.transform(F.regexp_extract_all(token, F.lit("[A-Z]?[a-z]{2,}|[A-Z]{3,}"), F.lit(0)), F.lower)
    known = F.filter(parts, lambda part: part.isin(*language.words))
    values = {
        "length": size,
        "distinct_share": F.size(F.array_distinct(F.split(F.left(token, F.lit(200)), ""))) / F.least(size, F.lit(200)),
        "digit_share": share("[0-9]"),
        "upper_share": share("[A-Z]"),
        "symbol_share": share("[^A-Za-z0-9]"),
        "class_changes": share("(?<=[A-Za-z])[0-9]|(?<=[0-9])[A-Za-z]"),
        "case_changes": share("(?<=[a-z])[A-Z]|(?<=[A-Z])[a-z]"),
        "common_pairs": F.regexp_count(F.lower(token), F.lit(f"(?={'|'.join(language.pairs) or '(?!)'})")) / size,
        "dictionary_share": F.length(F.array_join(known, "")) / size,
        "in_path": F.col("before").rlike(r"[./\\?&]$") | F.col("after").rlike(r"^[.?&][a-z]") | token.rlike("/.*/"),
        "assigned": F.col("before").rlike(r"[=:]\s*[\"']?$"),
        "quoted": F.col("before").rlike("[\"']$"),
        "secret_words": near.rlike(SECRET_WORDS),
        "benign_words": near.rlike(BENIGN_WORDS),
        "only_digits": token.rlike("^[0-9-]+$"),
        "only_hex": token.rlike("^[0-9a-fA-F]+$"),
    }
    return found.select("*", *[values[name].cast("double").alias(name) for name in FEATURES])


def train_forest(labelled: DataFrame, language: Language) -> SecretModel:
    """A forest that tells secrets from false alarms.

    ``labelled`` has findings (``token``, ``before``, ``after``) and whether
    each ``is_secret``.  It must hold both sorts.
    """
    examples = with_features(labelled, language).withColumn("label", F.col("is_secret").cast("double")).select("label", *FEATURES)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=11, probabilityCol="chances")
    return SecretModel(language, Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(examples))


def scan_secrets(docs: DataFrame, model: SecretModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All candidates with the forest's verdict: ``(doc_id, nth, token_sha256, preview, length, score, is_secret)``.

    ``nth`` counts a document's candidates from 0.  The token itself is not
    repeated, only its digest and first four characters, or two if it is short.
    Rows with a missing or repeated id are scanned like any other.
    """
    judged = model.forest.transform(with_features(candidates(docs, id_col, text_col), model.language))
    score = vector_to_array("chances")[1]
    return judged.select(
        "doc_id", "nth", F.sha2("token", 256).alias("token_sha256"), F.left("token", F.when(F.col("length") < 16, 2).otherwise(4)).alias("preview"),
        F.col("length").cast("long").alias("length"), score.alias("score"), (score >= 0.5).alias("is_secret"))
