"""Secrets in texts: candidate strings judged by a random forest.

A candidate is a long run of letters, digits and the marks of encoded keys, with at least one digit, or
whatever is assigned to the name of a credential.  Most are
harmless (numbers, identifiers, digests), so a random forest looks at each: its length, how
often it changes between kinds of characters, how much of it common words cover, the path of its
document and the words around it.  The forest is fitted on labelled findings.  All of it runs as
column expressions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minekit.llm.skew import stored

# '=' only pads the end of a value; elsewhere it parts a name from its value.
RUN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?"
# A private key in its armour is one candidate, whole or cut off.  Groups of any length repeat possessively: so the
# matcher neither goes back into them nor needs a stack that grows with the text.
ARMOUR = r"-----BEGIN [A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
KEY_BODY = (
    r"(?:[^-]++(?:-(?!----)[^-]*+)*+(?=-----END)|"
    r"(?:\s|\\[nr]){0,8}[A-Za-z0-9+/=]{16,}+(?:(?:\s|\\[nr]){1,8}[A-Za-z0-9+/=]{16,}+)*+)"
)
NAMES = (
    r"token(?!i[sz])|secret(?!ar)|passw|pwd|api.?key|access.?key|private.?key|auth(?!or(?!i[sz]))|bearer|credential|signature"
)
# The name of a credential up to what is assigned to it; from the word in NAMES on it fits into CONTEXT.  A name begins where
# a run of its characters does, or where the last match ended, so that each run is looked at once.
# The first line passes quickly over words to which nothing is assigned.
PART = r"""[\w+/.\[\]"'-]"""
NAMED = (
    rf"""(?:(?<!{PART})|\G)(?={PART}++(?:.(?i:key){PART}*+)?[ \t]{{0,8}}[=:])"""
    rf"""{PART}*?(?i:{NAMES})[\w.\[\]"'-]{{0,24}}+[ \t]{{0,8}}(?:=>|:=|=|:)(?!=)[ \t]{{0,8}}(?:(?i:bearer|basic|token)[ \t]{{1,2}})?"""
)
QUOTED = "|".join(rf"{q}(?:[^{q}\\\r\n]++|\\[^\r\n])++(?={q})" for q in "\"'`")
# Without quotes a value ends before white space, a quote or "<", less closing marks, or before the next name=value.
CLOSING = r",;)\]}.&"
NEXT = r"(?![,;&][\w.%-]++=)"
BARE = (
    rf"""["'`]?[^\s"'`](?:[^\s"'`<{CLOSING}]++|{NEXT}(?<![{CLOSING}])(?=[{CLOSING}]++[^\s"'`<])[{CLOSING}]|{NEXT}(?<=[{CLOSING}])[{CLOSING}])*+"""
)
CANDIDATE = f"{ARMOUR}{KEY_BODY}|{NAMED}(?:{QUOTED}|{BARE})|{RUN}"
LEAD = rf"""^(?:{ARMOUR}|{NAMED}["'`]?(?=[\s\S]))"""  # what of a match comes before the value
CONTEXT = 64  # characters looked at on either side
NEARBY = 32  # pieces of text on either side that surely hold so many characters
MAX_LABELLED = 20_000
TREES, DEPTH = 30, 6
SEEN = "0.6"  # share of the features each split may choose from: with few, many trees would judge by the look of a value alone
CREDENTIAL = f"(?i)({NAMES})"
ASSIGNED = CREDENTIAL + r"""[\w.\[\]"'-]*\s*(=>|:=|=|:)\s*((bearer|basic|token)\s+)?["'`]?$"""
# "the token is ...", "--token ...": the name right before a value, without a sign.  This counts for long random values only.
SPOKEN = CREDENTIAL + r"""[\w-]*\s+((key|is|was|->)\s+){0,2}["'`]?$"""
LONG = 16  # from this length on a value stands for itself wherever it occurs
# Assigned without quotes: literals, types, calls and references to where the value is kept.
REFERENCE = (
    r"^(?:(?i:true|false|null|none|nil|undefined|str|string|int|bool|boolean|required|optional)$|[$]?[{(<]|[$][A-Z_]+$|%\w+%$|"
    r"[A-Za-z_][\w.]*[(\[]|(?:self|this|os|process|config|env|settings)\.)"
)
# Keys whose form alone tells what they are.
KNOWN = (
    r"^(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[opsur]_[A-Za-z0-9]{30,}|github_pat_\w{30,}|glpat-[\w-]{20,}|[rs]k_(?:live|test)_[A-Za-z0-9]{16,}|"
    r"sk-[\w-]{20,}|xox[abeoprs]-[\w-]{10,}|AIza[\w-]{35}|npm_[A-Za-z0-9]{36}|eyJ[\w-]{14,})"
)
UUID = r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
# Words and numbers do not change like this inside.
RANDOM = r"[0-9][A-Za-z]|[a-z][A-Z]|[A-Z]{2}[a-z]"
HARMLESS = r"(?i)(example|sample|dummy|placeholder|changeme|fake|test|redacted|checksum|sha\d*|md5|commit|uuid|phone|order)"
# Parts of ordinary words and identifiers; what they cover is not random.
COMMON_WORDS = (
    "about access action after again also array before begin block build byte call check class client code column config "
    "content count create data date default delete device document error event every example field file first format from function "
    "group have header http image index info input item just key last license line link list local main message method model "
    "module more most name next node number object option order other output page param path process product project "
    "public query read request result return sample select server service should size some source start state string system "
    "table test text that their there these they this time token tool type update upload user value version view which "
    "will window with word work world write year your"
).split()


def candidates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """``doc_id, text_hash, path, ordinal, value, before, after``: one row for each candidate of each text."""
    whole = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(path).cast("string").alias("path"),
        F.regexp_extract_all(whole, F.lit(CANDIDATE), 0).alias("_found"), F.split(whole, CANDIDATE, -1).alias("_between"),
    )
    # The text as pieces, in turn what stands between candidates and a candidate; only the ends of long pieces matter.
    def ends(piece: Column) -> Column:
        cut = F.concat(F.substring(piece, 1, CONTEXT), F.substring(piece, -CONTEXT, CONTEXT))
        return F.when(F.length(piece) > 2 * CONTEXT, cut).otherwise(piece)

    pieces = F.flatten(F.transform("_between", lambda b, i: F.array(ends(b), ends(F.coalesce(F.get("_found", i), F.lit(""))))))
    found = found.select("doc_id", "text_hash", "path", "_found", pieces.alias("_pieces"))

    def surrounded(x: Column) -> Column:
        at = 2 * x["ordinal"] + 1
        first = F.greatest(at - NEARBY, F.lit(1))
        before = F.concat(F.array_join(F.slice("_pieces", first, at - first + 1), ""), x["lead"])
        after = F.array_join(F.slice("_pieces", at + 2, F.lit(NEARBY)), "")
        return F.struct(
            x["ordinal"].alias("ordinal"), x["value"].alias("value"),
            F.substring(before, -CONTEXT, CONTEXT).alias("before"), F.substring(after, 1, CONTEXT).alias("after"),
        )

    def parted(match: Column, i: Column) -> Column:
        value = F.regexp_replace(match, LEAD, "")
        return F.struct(i.alias("ordinal"), value.alias("value"), F.substring(match, F.lit(1), F.length(match) - F.length(value)).alias("lead"))

    each = F.filter(F.transform("_found", parted), lambda x: x["value"].rlike("[0-9]") | (x["lead"] != ""))
    return found.select("doc_id", "text_hash", "path", F.inline(F.transform(each, surrounded)))


def _share(value: Column, pattern: str) -> Column:
    """The part of ``value`` that matches of ``pattern`` make up."""
    return 1 - F.length(F.regexp_replace(value, pattern, "")) / F.length(value)


def _known() -> Column:
    """Whether the candidate is a key by its form or by its armour."""
    return F.col("value").rlike(KNOWN) | (F.col("before").rlike(f"{ARMOUR}$") & F.col("value").rlike("[A-Za-z0-9+/=]{16}"))


def _assigned() -> Column:
    """Whether the name of a credential says that the value is one."""
    value, before = F.col("value"), F.col("before")
    return before.rlike(ASSIGNED) | (before.rlike(SPOKEN) & value.rlike(RANDOM) & (F.length("value") >= LONG))


def _plain() -> Column:
    """Whether the value stands without quotes and is a word of running text, a literal or a reference."""
    prose = F.col("value").rlike("^[A-Za-z][a-z]*$") & F.col("after").rlike("^[,.]? [a-z]+([ ,.]|$)")
    return ~F.col("before").rlike("[\"'`]$") & (prose | F.col("value").rlike(REFERENCE) | F.col("value").rlike(r"^\p{Punct}{1,3}$"))


def features() -> dict[str, Column]:
    """What the forest sees of a candidate; never null."""
    value, path = F.col("value"), F.coalesce("path", F.lit(""))
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    around = F.concat_ws(" ", "before", "after")
    return {
        "length": F.length(value).cast("double"),
        "changes": F.length(kinds) / F.length(value),
        "digits": _share(value, "[0-9]"),
        "capitals": _share(value, "[A-Z]"),
        "marks": _share(value, "[^A-Za-z0-9]"),
        "hexadecimal": value.rlike("^([0-9a-f]+|[0-9A-F]+)$").cast("double"),
        "words": _share(F.lower(value), "|".join(sorted(COMMON_WORDS, key=len, reverse=True))),
        "known": _known().cast("double"),
        "assigned": _assigned().cast("double"),
        "plain": _plain().cast("double"),
        "credential": around.rlike(CREDENTIAL).cast("double"),
        "harmless": around.rlike(HARMLESS).cast("double"),
        "path_test": path.rlike(r"(?i)(test|example|sample|fixture|mock|docs?)(/|_|\.|$)").cast("double"),
        "path_config": path.rlike(r"(?i)(\.env|config|settings|credentials|\.ya?ml|\.ini|\.pem)").cast("double"),
    }


def label_clear_findings(found: DataFrame) -> DataFrame:
    """``found`` plus ``label`` for the candidates that a rule can settle; others are left out.

    1: a key by its form, or assigned to the name of a credential, with letters and digits mixed or long and in quotes; nothing
    harmless around it.  0: a word, literal or reference in place of a value; or only digits, or an identifier or words and
    numbers, with no credential's name around.  A random-looking string without a name may be either, and so may a short
    word or number with one.  People's verdicts on findings are better where there are any.
    """
    value, around = F.col("value"), F.concat_ws(" ", "before", "after")
    assigned, letters = _assigned(), value.rlike("[A-Za-z]")
    quoted_key = F.col("before").rlike("[\"'`]$") & value.rlike(f"^[A-Za-z]{{{LONG},}}$") & (features()["words"] < 0.5)
    secret = (_known() | (assigned & ~_plain() & ((letters & value.rlike("[0-9]")) | quoted_key))) & ~around.rlike(HARMLESS)
    usual = ~_known() & ~around.rlike(CREDENTIAL) & (value.rlike(UUID) | ~value.rlike(RANDOM))
    clear = F.when(secret, 1.0).when((~letters & ~assigned) | (assigned & _plain()) | usual, 0.0)
    return found.withColumn("label", clear).where("label is not null")


def without_names(labelled: DataFrame) -> DataFrame:
    """The secrets of ``labelled`` that only their surroundings give away, as harmless strings with nothing around them.

    Next to the secrets themselves they teach that a random look alone is no evidence: digests and identifiers have it too.
    """
    bare = {"before": F.lit(""), "after": F.lit(""), "label": F.lit(0.0)}
    return labelled.where((F.col("label") == 1) & ~_known()).withColumns(bare).select(labelled.columns)


def judge_findings(found: DataFrame, labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``found`` plus ``score``, how likely each candidate is a secret, and ``secret`` (score of 0.5 or more).

    ``labelled`` has the columns of ``candidates`` and ``label`` (0 or 1); at most ``max_labelled`` rows of each
    label, chosen by hash, fit the forest.  With one label only, every candidate gets that label; with none, nothing is a secret.
    """
    inputs = features()
    chosen = [labelled.where(F.col("label") == x).orderBy(F.xxhash64("value", "before"), "value").limit(max_labelled) for x in (0, 1)]
    sample = stored(chosen[0].union(chosen[1]).select(F.col("label").cast("double").alias("label"), *(c.alias(n) for n, c in inputs.items())))
    labels = sorted(r["label"] for r in sample.select("label").distinct().collect())
    if len(labels) < 2:
        score = F.lit(labels[0] if labels else 0.0)
        return found.withColumn("score", score).withColumn("secret", score >= 0.5)
    assembler = VectorAssembler(inputCols=[f"_{n}" for n in inputs], outputCol="_features")
    train = assembler.transform(sample.toDF("label", *(f"_{n}" for n in inputs)))
    forest = RandomForestClassifier(
        labelCol="label", featuresCol="_features", probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_prediction",
        numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy=SEEN, seed=8,
    ).fit(train)
    judged = forest.transform(assembler.transform(found.withColumns({f"_{n}": c for n, c in inputs.items()})))
    score = vector_to_array("_probability")[1]
    return judged.withColumn("score", score).withColumn("secret", F.col("score") >= 0.5).select(*found.columns, "score", "secret")


def scan(docs: DataFrame, labelled: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """All candidates of ``docs``, judged; see ``candidates`` and ``judge_findings``.

    Null and empty texts have no candidates.  Without ``labelled`` findings, the forest
    learns from the candidates that rules can settle.
    """
    found = stored(candidates(docs, doc_id, text, path))
    if labelled is None:
        clear = label_clear_findings(found)
        labelled = clear.union(without_names(clear))
    return judge_findings(found, labelled)


def without_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` (doc_id, text, source, ...) with every secret in ``text`` replaced by ``mask``; no row is dropped.

    A short value is replaced only where it is assigned, as the same few characters may mean something else elsewhere.
    """
    name = F.when(F.length("value") < LONG, F.regexp_extract("before", ASSIGNED, 0)).otherwise("")
    following = F.when(F.length("value") < LONG, F.substring("after", 1, 1)).otherwise("")
    change = F.struct(F.concat(name, "value", following).alias("old"), F.concat(name, F.lit(mask), following).alias("new"))
    secrets = scan(docs).where("secret").groupBy("doc_id", "text_hash").agg(F.collect_set(change).alias("_secrets"))
    secrets = secrets.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.sort_array("_secrets", False).alias("_secrets"))
    masked = F.aggregate("_secrets", F.col("text"), lambda t, v: F.replace(t, v["old"], v["new"]))
    return docs.join(
        secrets, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left"
    ).withColumn("text", F.coalesce(masked, F.col("text"))).select(docs.columns)
