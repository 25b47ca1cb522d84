"""Personal data by bootstrapped contextual extraction, in DataFrame operations.

E-mail and IP addresses, card and phone numbers are recognised by their form.  They
are the seeds: the two words before an identifier are its lexical pattern, and a
graph joins patterns with the identifiers that follow them.  Scores run over it in
turns.  Long hexadecimal numbers are seeds as well, for passwords, keys and tokens, but
only as values of a name that does not say they are public, such as a checksum; they are
reported where their pattern proves good.  A pattern is as good as the share of its followers in the whole corpus that
are personal data, an identifier as good as the patterns that announce it.  Patterns
of high confidence then mark identifiers whose form alone says nothing, such as
account or passport numbers.

Positions are in code points, ends exclusive.

Defined results: a null text is empty and has no spans; repeated rows have the same
spans each; an empty table gives no rows; other columns are ignored, or kept by
:func:`redacted`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.storage import saved
from feedgate.sources.tables import read_table

#: Forms of the seeds.  A match starts where a run of its characters does, or where the
#: last match ended, and never gives characters back, so long runs take linear time.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?:(?<![0-9])|\G)[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What may be an identifier of another kind: a word with four digits or more.
IDENTIFIER = r"(?<![A-Za-z0-9/_-])(?=[A-Za-z/_-]*+(?:[0-9][A-Za-z/_-]*+){4})[A-Za-z0-9/_-]++"
OTHER = "id"
#: Seeds among those: the form of generated keys, the end of a pattern that gives a value
#: to a name, and names whose values are public.
SECRET = r"^(?=.*[a-f])(?=.*[0-9])[0-9a-f]{32,}$"
ASSIGNED = "[:=]$"
PUBLIC = "sha|md0|hash|sum|digest|commit|revision|version|etag|integrity|uuid|guid"
#: Characters before an identifier in which its pattern is looked for.
CONTEXT = 60
#: Different identifiers that a pattern must announce to count.
SUPPORT = 5
ROUNDS = 3
CONFIDENCE = 0.6
#: Patterns up to this many are sent to every executor when followers are counted.
BROADCAST_PATTERNS = 100_000
#: One document in so many shows which patterns are too common to be confident.
PROBE = 16

_WORDS = r"[^\p{L}\p{N}:=#]+"


def _digits(text: F.Column) -> F.Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _valid(kind: str, match: F.Column) -> F.Column:
    digits = _digits(match)
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        parts = F.transform(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
        return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    if kind == "phone":
        return F.length(digits).between(8, 15)
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, k: F.when(k % 2 == 0, d.cast("int")).otherwise(F.get(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int"))),
    )
    return F.when(F.length(digits).between(16, 19), F.aggregate(doubled, F.lit(0), lambda s, d: s + d) % 10 == 0).otherwise(False)


def _check(kind: str):
    return lambda span: _valid(kind, span["match"])


def _located(docs: DataFrame, forms: dict[str, str]) -> DataFrame:
    """Adds a column per form: the places of its matches in ``text``, with the matched text."""
    seldom = {k: F.col("text").contains("@") if k == "email" else F.col("text").rlike("[0-9]") for k in forms}
    found = docs.withColumns({f"_{k}": F.when(seldom[k], F.regexp_extract_all("text", F.lit(form), F.lit(0))) for k, form in forms.items()})
    gaps = {
        f"_{k}_gaps": F.when(F.size(f"_{k}") > 0, F.transform(F.slice(F.split("text", form, -1), F.lit(1), F.size(f"_{k}")), F.length))
        for k, form in forms.items()
    }
    empty = "array<struct<start:int,end:int,match:string>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(empty).alias("spans"))

    def step(state: F.Column, new: F.Column) -> F.Column:
        begin = state["at"] + new["gap"]
        end = begin + F.length(new["match"])
        span = F.struct(begin.alias("start"), end.alias("end"), new["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def spans(kind: str) -> F.Column:
        both = F.zip_with(f"_{kind}_gaps", f"_{kind}", lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
        return F.coalesce(F.aggregate(both, start, step, lambda s: s["spans"]), F.array().cast(empty))

    return found.withColumns(gaps).withColumns({k: spans(k) for k in forms}).drop(*(c for k in forms for c in (f"_{k}", f"_{k}_gaps")))


def pattern_before(text: F.Column, start: F.Column) -> F.Column:
    """The last two words before a position, in lower case and with digits as 0."""
    near = F.substring(text, F.greatest(F.lit(1), start - CONTEXT + 1), F.least(start, F.lit(CONTEXT)))
    words = F.filter(F.split(F.regexp_replace(F.lower(near), "[0-9]", "0"), _WORDS), lambda w: w != "")
    return F.when(F.size(words) > 1, F.array_join(F.slice(words, -2, 2), " "))


def scan(docs: DataFrame) -> DataFrame:
    """One row per document: its seeds by kind, and every identifier with its pattern."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = _located(texts, FORMS | {OTHER: IDENTIFIER})
    found = found.withColumns({k: F.filter(k, _check(k)) for k in FORMS})
    seeds = F.transform(F.concat(*FORMS), lambda s: F.struct(s["start"], s["end"], s["match"], F.lit(True).alias("formal")))
    apart = lambda s: ~reduce(
        lambda a, b: a | b, (F.exists(k, lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"])) for k in FORMS)
    )
    others = F.transform(F.filter(OTHER, apart), lambda s: F.struct(s["start"], s["end"], s["match"], F.lit(False).alias("formal")))
    named = F.transform(
        F.concat(seeds, others),
        lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), s["formal"].alias("formal"), s["match"].rlike(SECRET).alias("secret"),
            F.xxhash64(s["match"]).alias("identifier"), pattern_before(F.col("text"), s["start"]).alias("pattern"),
        ),
    )
    places = {k: F.transform(k, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias(k) for k in FORMS}
    return found.select("doc_id", F.xxhash64("text").alias("text_key"), *places.values(), named.alias("identifiers"))


def confident_patterns(docs: DataFrame, scanned: DataFrame) -> DataFrame:
    """Patterns whose followers in the whole corpus are nearly all personal data."""
    edges = scanned.select(F.explode("identifiers").alias("i")).select("i.*").filter("pattern IS NOT NULL")
    named = F.col("pattern").rlike(ASSIGNED) & ~F.col("pattern").rlike(PUBLIC)
    edges = edges.withColumn("seed", F.col("formal") | (F.col("secret") & named))
    edges = edges.groupBy("pattern", "identifier").agg(F.max("seed").alias("seed"), F.count("*").alias("times"))
    totals = edges.groupBy("pattern").agg(F.count("*").alias("different"), F.sum("times").alias("total")).filter(F.col("different") >= SUPPORT)
    totals = saved(totals, "patterns")
    small = totals.count() <= BROADCAST_PATTERNS
    words = F.filter(F.split(F.regexp_replace(F.lower("text"), "[0-9]", "0"), _WORDS), lambda w: w != "")
    pairs = F.zip_with("words", F.slice("words", F.lit(2), F.size("words")), lambda a, b: F.concat(a, F.lit(" "), b))

    def followed(some: DataFrame, patterns: DataFrame) -> DataFrame:
        found = some.select(words.alias("words")).select(F.explode(pairs).alias("pattern"))
        return found.join(F.broadcast(patterns) if small else patterns, "pattern").groupBy("pattern").agg(F.count("*").alias("followers"))

    # A pattern with too many followers in a part of the corpus has too many in all of it.
    part = followed(docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(PROBE)) == 0), totals.select("pattern"))
    rare = totals.join(part, "pattern", "left").filter(F.coalesce("followers", F.lit(0)) * CONFIDENCE <= F.col("total"))
    followers = followed(docs, saved(rare.select("pattern"), "patterns"))
    edges = saved(edges.join(followers, "pattern"), "pattern-edges")
    scores = edges.select("identifier", F.col("seed").cast("double").alias("score")).groupBy("identifier").agg(F.max("score").alias("score"))
    for _ in range(ROUNDS):
        of_pattern = edges.join(scores, "identifier").groupBy("pattern").agg(
            (F.sum(F.col("score") * F.col("times")) / F.greatest(F.max("followers"), F.sum("times"))).alias("confidence")
        )
        of_pattern = saved(of_pattern, "pattern-scores")
        scores = edges.join(of_pattern, "pattern").groupBy("identifier").agg(F.greatest(F.max(F.col("seed").cast("double")), F.max("confidence")).alias("score"))
    return of_pattern.filter(F.col("confidence") >= CONFIDENCE)


def _joined(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kind(kind: str) -> F.Column:
    return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def personal_data(docs: DataFrame) -> DataFrame:
    """Every document's seeds as a column per kind, and ``found``: identifiers that patterns give away."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    scanned = saved(scan(docs), "identifiers")
    unseen = scanned.select("doc_id", "text_key", F.explode(F.filter("identifiers", lambda i: ~i["formal"])).alias("i")).select("doc_id", "text_key", "i.*")
    hits = unseen.join(confident_patterns(docs, scanned).select("pattern"), "pattern").groupBy(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key")).agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias(OTHER)
    )
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key"))
    found = F.coalesce(OTHER, F.array().cast("array<struct<start:int,end:int>>"))
    return scanned.drop("identifiers").join(hits, same, "left").withColumn(OTHER, found).drop("_doc", "_key")


def redacted(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind in brackets.

    Overlapping spans are replaced as one, named by the first.
    """
    ordered = F.array_sort(F.concat(*map(_of_kind, [*FORMS, OTHER])))
    spans = found.select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), ordered.alias("_spans")).filter(F.size("_spans") > 0).dropDuplicates(["_doc", "_key"])
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(s: F.Column, span: F.Column) -> F.Column:
        clear = F.concat(s["text"], F.substring(F.col("text"), s["at"] + 1, span["start"] - s["at"]), F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.greatest(s["at"], span["end"]).alias("at"), F.when(span["start"] >= s["at"], clear).otherwise(s["text"]).alias("text"))

    rest = lambda s: F.concat(s["text"], F.substring(F.col("text"), s["at"] + 1, F.length("text")))
    joined = docs.join(spans, docs["doc_id"].eqNullSafe(spans["_doc"]) & (F.xxhash64(docs["text"]) == spans["_key"]), "left")
    return joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.aggregate("_spans", state, step, rest))).drop("_doc", "_key", "_spans")


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """All documents with the number and places of the personal data in them."""
    found = personal_data(read_table(spark, base, "documents"))
    seeds = F.concat(*map(_of_kind, FORMS))
    return found.select(
        "doc_id",
        *(F.size(k).cast("long").alias(f"n_{k}") for k in FORMS),
        F.sha2(_joined(seeds), 256).alias("base_sha256"),
        _joined(F.concat(seeds, _of_kind(OTHER))).alias("spans"),
        F.size(F.concat(*FORMS, OTHER)).cast("long").alias("n_spans"),
    )
