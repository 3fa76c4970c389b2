"""Secret scan: broad candidates, and a random forest that removes false positives.

Candidates are long runs of key characters that hold a digit, keys of known
formats, passwords in addresses, and shorter values given to a credential's name. Each is
described by its length, the kinds of character that follow each other in it,
how much of it common words cover, the path it was found under and the words
beside it. A random forest learns from labelled findings which candidates are
secrets; without any it learns from lines made up for it, whose labels are known.
All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorkit.session import ensure_checkpoint_dir

KEY = "[A-Za-z0-9+/_.@-]"
CREDENTIAL = "(?i:token|secret|passw|pwd|api.?key|access.?key|auth(?!or|ent)|authorization|credential|private)"
#: Beginning, further characters and their least number, of keys that services hand out.
KEY_FORMATS = [("AKIA", "A-Z0-9", 16), ("ASIA", "A-Z0-9", 16), ("AIza", "A-Za-z0-9_-", 35), ("ghp_", "A-Za-z0-9", 36),
               ("gho_", "A-Za-z0-9", 36), ("ghs_", "A-Za-z0-9", 36), ("github_pat_", "A-Za-z0-9_", 50),
               ("glpat-", "A-Za-z0-9_-", 20), ("sk_live_", "A-Za-z0-9", 24), ("rk_live_", "A-Za-z0-9", 24),
               ("sk-", "A-Za-z0-9_-", 40), ("xoxb-", "A-Za-z0-9-", 40), ("xoxp-", "A-Za-z0-9-", 40),
               ("npm_", "A-Za-z0-9", 36), ("hf_", "A-Za-z0-9", 34), ("SG.", "A-Za-z0-9_.-", 60), ("eyJ", "A-Za-z0-9_.-", 40)]
KNOWN = "(?:" + "|".join(f"{start.replace('.', '[.]')}[{chars}]{{{n}}}" for start, chars, n in KEY_FORMATS) + ")"
VALUE = r"[^\s\"'`,;:=<>()\[\]{}\\][^\s\"'`,;<>()\[\]{}\\]{5,}+"
#: A value of at least 6 characters that is given to a credential's name. The first condition is the cheaper one.
ASSIGNED = (rf"(?<=[:=]\s{{0,2}}[\"'`]?)(?<={CREDENTIAL}[A-Za-z0-9_.-]{{0,20}}[\"'`]?\s{{0,2}}[:=]\s{{0,2}}[\"'`]?)"
            rf"(?!(?i:bearer|basic)\s){VALUE}|(?<=\sis\s)(?<={CREDENTIAL}[a-z]{{0,9}}\sis\s){VALUE}")
#: The password in scheme://user:password@host
LOGIN = r"(?<=:)(?<=://[^\s/:@]{1,40}:)[^\s/:@]{6,}+(?=@)"
#: A whole run of at least 16 key characters with a digit, or of a known format, that isn't itself a name before '='.
RUN = rf"(?<!{KEY})(?=[A-Za-z+/_.@-]*+[0-9]|{KNOWN}){KEY}{{16,}}+(?!\s?=\s?[\"'`]?{KEY})(?:={{1,2}})?+"
CANDIDATE = f"(?:{LOGIN}|{ASSIGNED}|{RUN})"
#: The same after up to two words, from a word's start or the last candidate on; the next word isn't consumed.
IN_CONTEXT = rf"(?:\G|(?<!\S))((?:\S++\s++){{0,2}}?\S*?)({CANDIDATE})(?=(\S*+(?:\s++\S++)?))"
ASSIGNS = r"(?i)([:=]\s*[\"'`]?|\s(is|bearer|basic)\s+)$"
LOGS_IN = r"://[^\s/:@]*:$"
NAMES_HASH = r"(?i)(commit|revision|sha-?[0-9]*|md5|digest|checksum|hash|etag|merged?|uuid)\W*(\w+\W+)?$"
SAMPLE_PATH = r"(?i)(test|example|sample|doc|fixture|mock)"
SETTINGS_PATH = r"(?i)(\.env|conf|config|settings|secret|\.ya?ml|\.ini|\.properties)"
COMMON_SHARE = 1e-5     # share of all words that puts a word in the dictionary: at most 100,000 are
SAMPLE_ROWS = 10_000    # different labelled findings of each kind that the forest is trained on at most
MIN_PROBABILITY = 0.5
EXAMPLES = 40           # made-up lines of each kind that the forest is trained on
MASK = "[SECRET]"
#: Made-up lines: {hex}, {mixed}, {letters}, {number}, {digits} and {word} are filled in.
SECRET_LINES = [
    'set token = "{hex}" now', 'token = "{mixed}"', "api_key: {mixed}", 'api_key = "{letters}"', "DB_PASSWORD={word}{digits}",
    "password: {word}{digits} for all", "the password is {word}{digits}", "password={letters}{digits}", "SECRET_KEY={mixed}/{mixed}",
    "Authorization: Bearer {mixed}", "postgres://{word}:{letters}{digits}@db.{word}.example/main", "it says {hex} there",
    "amqp://{word}:{word}{digits}@{word}.example", "it is {mixed}{digits} now"]
CLEAN_LINES = [
    "commit {hex}", "fixed in commit {hex} today", "sha256: {hex}{hex}", "md5 of it: {hex}", "revision {hex} was merged",
    "write to {word}.{word}{digits}@mail.example", "mail {word}{digits}@{word}.example or", "{word}.{word}@{word}-{digits}.example",
    "contact: {word}_{digits}@{word}.example", "for r.{digits}@{word}{digits}.example and", "a{digits}@{word}.example", "the number {number} is", "paid with {number} and", "see docs/{word}/{word}-{digits}/{word}.html",
    "www.{word}.example/{word}/{digits}/{word}", "/usr/lib/{word}{digits}/{word}/{word}.so", "token: {word}", "secret: {word} or",
    "the password is {word} for", "password: {word}", "auth = {word}", "the {word}-{word}-{word}-{digits} model"]


def features() -> dict[str, Column]:
    """What the forest is told about a candidate."""
    length = F.length("value")

    def share(pattern: str) -> Column:
        return F.regexp_count("value", F.lit(pattern)) / length

    return {
        "f_length": length,
        "f_digits": share("[0-9]"),
        "f_upper": share("[A-Z]"),
        "f_marks": share("[^A-Za-z0-9]"),
        "f_letter_to_digit": share("[A-Za-z](?=[0-9])"),
        "f_digit_to_letter": share("[0-9](?=[A-Za-z])"),
        "f_case_changes": share("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "f_vowel_to_consonant": share("(?i)[aeiou](?=[b-df-hj-np-tv-z])"),
        "f_only_letters": F.col("value").rlike("^[A-Za-z]?[a-z]+$"),
        "f_mail": F.col("value").contains("@"),
        "f_only_hex": F.col("value").rlike("^[0-9a-fA-F]+$"),
        "f_known": F.col("value").rlike(f"^{KNOWN}"),
        "f_covered": F.col("covered"),
        "f_sample_path": F.coalesce(F.col("path").rlike(SAMPLE_PATH), F.lit(False)),
        "f_settings_path": F.coalesce(F.col("path").rlike(SETTINGS_PATH), F.lit(False)),
        "f_named": F.col("before").rlike(CREDENTIAL),
        "f_logs_in": F.col("before").rlike(LOGS_IN),
        "f_names_hash": F.col("before").rlike(NAMES_HASH),
        "f_assigned": F.col("before").rlike(ASSIGNS),
        "f_quoted": F.col("after").rlike("^[\"'`]"),
    }


def dictionary(docs: DataFrame) -> DataFrame:
    """``word``: lower-case words of three or more ASCII letters that the corpus uses often."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit("[a-z]{3,}"), F.lit(0))).alias("word"))
    counts = words.groupBy("word").count().checkpoint()
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.where(F.col("count") >= COMMON_SHARE * total).select("word")


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, path, before, value, after`` for each candidate of each document."""
    found = docs.select("doc_id", F.col("source").alias("path"), "text").where(F.col("text").rlike(CANDIDATE))
    group = {name: F.regexp_extract_all("text", F.lit(IN_CONTEXT), F.lit(k)) for k, name in
             enumerate(("before", "value", "after"), 1)}
    return (found.select("doc_id", "path", F.explode(F.arrays_zip(*(c.alias(n) for n, c in group.items()))).alias("c"))
            .select("doc_id", "path", "c.before", "c.value", "c.after"))


def described(found: DataFrame, words: DataFrame) -> DataFrame:
    """Candidates with their features; ``words`` is the dictionary."""
    pieces = found.select("value").distinct().withColumn("word", F.explode(
        F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), F.lit(0))))
    covered = (pieces.join(F.broadcast(words), "word")  # at most 1 / COMMON_SHARE words
               .groupBy("value").agg((F.sum(F.length("word")) / F.first(F.length("value"))).alias("covered")))
    return (found.join(covered, "value", "left").fillna(0.0, ["covered"])
            .select("doc_id", "path", "before", "value", "after",
                    *(c.cast("double").alias(n) for n, c in features().items())))


def made_up_findings(spark: SparkSession, words: DataFrame, first: int = 0) -> DataFrame:
    """Described candidates with ``is_secret``, from EXAMPLES lines of each kind; ``first`` numbers the first of them.

    Half of their words are from the dictionary ``words``, if it has any.
    """
    common = [r.word for r in words.where("length(word) > 5").orderBy(F.xxhash64("word")).limit(EXAMPLES).collect()]
    lines = [(1.0, line) for line in SECRET_LINES] + [(0.0, line) for line in CLEAN_LINES]
    kinds = F.array(*(F.struct(F.lit(k).alias("is_secret"), F.lit(line).alias("line")) for k, line in lines))
    rows = (spark.range(first, first + EXAMPLES, numPartitions=1).select("id", F.posexplode(kinds).alias("kind", "k"))
            .select("id", "k.*", F.sha2(F.concat_ws(":", "id", "kind"), 256).alias("h")))

    def number(at: int) -> Column:
        return F.conv(F.substring("h", at, 6), 16, 10).cast("int")

    def word(at: int) -> Column:
        syllables = (F.translate(F.substring("h", at + k, 1), "0123456789abcdef", "bcdfglmnprstvwhk" if k % 2 == 0 else
                                 "aeiouaeiouaeioua") for k in range(8))
        made = F.substring(F.concat(*syllables), F.lit(1), 6 + number(at) % 3)
        if not common:
            return made
        return F.when(number(at + 1) % 2 == 0, made).otherwise(F.array(*map(F.lit, common))[number(at + 2) % len(common)])

    base64 = F.regexp_replace(F.base64(F.unhex("h")), "[+/=]", "")
    values = {"hex": F.left("h", F.lit(40)), "mixed": F.left(base64, 20 + number(1) % 20), "digits": 1 + number(2) % 2100,
              "letters": F.left(F.regexp_replace(base64, "[0-9]", ""), 10 + number(3) % 8),
              "number": F.left(F.regexp_replace(F.concat("h", F.reverse("h")), "[^0-9]", ""), F.lit(16))}
    text = F.col("line")
    for name, value in values.items():
        text = F.replace(text, F.lit(f"{{{name}}}"), value.cast("string"))
    for at in (9, 19, 29):
        text = F.regexp_replace(text, F.lit(r"^(.*?)\{word\}"), F.concat(F.lit("$1"), word(at)))
    # a key of each known format, bare and assigned
    formats = F.explode(F.array(*(F.struct(F.lit(start).alias("start"), F.lit(chars).alias("chars"), F.lit(n).alias("n"))
                                  for start, chars, n in KEY_FORMATS)))
    keys = spark.range(first, first + EXAMPLES // 4, numPartitions=1).select("id", formats.alias("f")).select("id", "f.*")
    random = F.base64(F.unhex(F.concat(*(F.sha2(F.concat_ws(":", "id", "start", F.lit(k)), 512) for k in "ab"))))
    fitting = F.when(F.col("chars").contains("a-z"), random).otherwise(F.upper(random))
    key = F.concat("start", F.substring(F.regexp_replace(fitting, F.concat(F.lit("[^"), "chars", F.lit("]")), F.lit("")),
                                        F.lit(1), F.col("n")))
    keys = keys.select(F.lit(1.0).alias("is_secret"), F.explode(F.array(
        *(F.concat(F.lit(a), key, F.lit(b)) for a, b in (("it is ", ""), ("", " and"), ("API_KEY=", ""), ('key = "', '"'))))).alias("text"))
    made = rows.select("is_secret", text.alias("text")).union(keys)
    # the label goes where a document's id would be
    docs = made.select(F.col("is_secret").alias("doc_id"), F.lit(None).cast("string").alias("source"), "text")
    return described(candidates(docs), words).withColumn("is_secret", F.col("doc_id"))


def secret_findings(docs: DataFrame, labelled: DataFrame | None = None,
                    min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """``doc_id, path, value, probability`` for each secret in ``docs`` (``doc_id``, ``text``, ``source``).

    ``labelled`` holds findings with the columns of ``described`` and
    ``is_secret`` (1.0 or 0.0); without it ``made_up_findings`` are used. The forest is trained on at most SAMPLE_ROWS different ones
    of each kind, in hash order, so copies don't crowd out others. If they are all of one kind there is nothing to learn and
    every candidate is returned with that kind's probability. Null texts hold
    nothing; a null ``doc_id`` or ``source`` stays null; repeated rows repeat
    their findings.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text", "source")
    words = dictionary(docs).checkpoint()
    found = described(candidates(docs), words).checkpoint()
    known = made_up_findings(docs.sparkSession, words) if labelled is None else labelled
    different = known.select("is_secret", "value", *features()).distinct().withColumn("h", F.xxhash64("value", *features()))
    secret, clean = (different.where(F.col("is_secret") == kind).orderBy("h").limit(SAMPLE_ROWS) for kind in (1.0, 0.0))
    sample = secret.union(clean).drop("h").checkpoint()
    kinds = {r.is_secret for r in sample.select("is_secret").distinct().collect()}
    if len(kinds) < 2:
        scored = found.withColumn("probability", F.lit(1.0 if not kinds else kinds.pop()))
    else:
        vectors = VectorAssembler(inputCols=list(features()), outputCol="features")
        forest = RandomForestClassifier(labelCol="is_secret", numTrees=40, maxDepth=8, featureSubsetStrategy="0.5", seed=7)
        model = forest.fit(vectors.transform(sample))
        scored = model.transform(vectors.transform(found)).withColumn(
            "probability", vector_to_array("probability")[1])
    return scored.where(F.col("probability") >= min_probability).select("doc_id", "path", "value", "probability")


def _masked(text: Column, values: Column) -> Column:
    def replaced(t: Column, v: Column) -> Column:
        # a short value can be part of ordinary words
        whole = F.concat(F.lit(r"(?<![A-Za-z0-9])\Q"), v, F.lit(r"\E(?![A-Za-z0-9])"))
        return F.when(F.length(v) >= 16, F.replace(t, v, F.lit(MASK))).otherwise(F.regexp_replace(t, whole, F.lit(MASK)))

    return F.aggregate(values, text, replaced)


def without_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mask and ``n_chars`` set anew where it was.

    Columns and rows stay; longer secrets are replaced before those they contain.
    """
    values = F.reverse(F.array_sort(F.collect_set(F.struct(F.length("value").alias("n"), "value"))))["value"]
    by_doc = (secret_findings(docs, labelled).groupBy(F.col("doc_id").alias("_secret_doc_id"))
              .agg(values.alias("_secret_values")))
    joined = docs.join(by_doc, docs["doc_id"].eqNullSafe(by_doc["_secret_doc_id"]), "left")
    text = F.when(F.col("_secret_values").isNull(), docs["text"]).otherwise(_masked(docs["text"], F.col("_secret_values")))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("_secret_values").isNull(), docs["n_chars"]).otherwise(F.length(text))
    return joined.select(*(changed.get(c, docs[c]).alias(c) for c in docs.columns))
