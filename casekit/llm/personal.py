"""Finding personal data in texts with DataFrame functions alone.

Four kinds follow fixed patterns and are always reported: e-mail addresses, IP
addresses, card numbers and international phone numbers.  Spans of two looser
kinds, local phone numbers and credentials, are candidates.  Three labelers
vote on every span: its shape, a gazetteer of words that announce such data,
and the characters around it.  Expectation-maximisation estimates from the
votes alone how far each labeler can be trusted, and a logistic regression
trained on the resulting probabilities decides which candidates are reported.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casekit.llm.licences import bound
from casekit.session import materialize
from casekit.sources.tables import read_table

SLICE = 256

# Possessive quantifiers and the look-behinds keep matching linear on long runs.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "local_phone": r"(?<![+0-9A-Za-z])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
    "credential": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{16,}+",
}
BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("local_phone", "credential")
BYTE_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
# Words that announce personal data, in the text before a span.
ANNOUNCING = (r"(?i)\b(?:e-?mail|mail|contact|write to|phone|tel|telephone|call|mobile|fax|ip|host|server|card|visa|"
              r"mastercard|credit|password|passwd|pwd|secret|token|api[ _-]?key|key|credentials?)\b")
ENCLOSED = r"[=:\"'(<\[]\s*$"
STRICT = {"local_phone": r"^\([0-9]{3}\)|^[0-9]{3}([.-])[0-9]{3}\1",
          "credential": r"^(?:[0-9a-f]{32,}|(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9]).{20,})$"}
VOTES = ("shape", "announced", "enclosed")
FEATURES = (*VOTES, "long", "is_credential", "is_base")


def spans_of(text: Column, kind: str) -> Column:
    """All matches of one kind with places, in code points, and the text around them.

    Splitting at a pattern gives the gaps between its matches; gaps and
    matches in turn add up to the places.  Spans are gathered in slices, as
    each addition to an array copies it.
    """
    pattern = F.lit(PATTERNS[kind])
    parts = F.arrays_zip(F.split(text, PATTERNS[kind], -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))
    span_type = "struct<kind:string,start:bigint,end:bigint,value:string,before:string>"

    def begin(at: Column, array_type: str) -> Column:
        return F.struct(at.alias("at"), F.array().cast(array_type).alias("spans"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
                        part["value"].alias("value"), F.right(part["gap"], F.lit(40)).alias("before"))
        spans = F.when(part["value"].isNull(), done["spans"]).otherwise(F.array_append(done["spans"], span))
        return F.struct(end.alias("at"), spans.alias("spans"))

    def join(done: Column, part: Column) -> Column:
        return F.struct(part["at"].alias("at"), F.array_append(done["spans"], part["spans"]).alias("spans"))

    def add_slices(parts: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(parts), F.lit(SLICE))
        return F.aggregate(firsts, begin(F.lit(0).cast("long"), f"array<array<{span_type}>>"), lambda done, first: bound(
            F.aggregate(F.slice(parts, first, F.lit(SLICE)), begin(done["at"], f"array<{span_type}>"), step),
            lambda part: join(done, part)), lambda done: F.flatten(done["spans"]))

    return bound(parts, add_slices)


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    def value(place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        return F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    places = F.transform(F.sequence(F.lit(1), F.length(digits)), value)
    return F.aggregate(places, F.lit(0), lambda total, part: total + part) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """The checks that a match must pass beyond its pattern."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE_PART}(?:\.{BYTE_PART}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def votes_on(span: Column) -> dict[str, Column]:
    """What each labeler and the other features say of a span, as 0 or 1."""
    strict = reduce(lambda rest, kind: F.when(span["kind"] == kind, span["value"].rlike(STRICT[kind])).otherwise(rest),
                    ADDED_KINDS, F.lit(True))
    said = {"shape": strict, "announced": span["before"].rlike(ANNOUNCING), "enclosed": span["before"].rlike(ENCLOSED),
            "long": F.length(span["value"]) >= 32, "is_credential": span["kind"] == "credential",
            "is_base": span["kind"].isin(*BASE_KINDS)}
    return {name: column.cast("int") for name, column in said.items()}


def estimate_votes(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a span with given votes is real, by expectation-maximisation.

    ``patterns`` counts the spans by vote pattern, of which there are eight at
    most.  The labelers are taken to err independently of each other.
    """
    real = {votes: (sum(votes) + 0.5) / (len(votes) + 1) for votes in patterns}
    total = sum(patterns.values())
    for _ in range(rounds):
        weight = sum(n * real[v] for v, n in patterns.items())
        share = (weight + 1) / (total + 2)
        hit = [(sum(n * real[v] for v, n in patterns.items() if v[i]) + 2) / (weight + 3) for i in range(len(VOTES))]
        false = [(sum(n * (1 - real[v]) for v, n in patterns.items() if v[i]) + 1) / (total - weight + 3)
                 for i in range(len(VOTES))]
        for votes in patterns:
            yes, no = share, 1 - share
            for i, vote in enumerate(votes):
                yes *= hit[i] if vote else 1 - hit[i]
                no *= false[i] if vote else 1 - false[i]
            real[votes] = yes / (yes + no)
    return real


def span_classifier(spans: DataFrame) -> list[float]:
    """Weights of the span features and the intercept, fitted to the estimated labels.

    Spans are counted by feature pattern first, so the fit reads a table of
    at most 64 patterns whatever the number of spans.
    """
    counted = materialize(spans.select(*[c.alias(n) for n, c in votes_on(F.col("span")).items()])
                          .groupBy(*FEATURES).agg(F.count("*").alias("n")), "span-patterns")
    patterns = {tuple(r[v] for v in VOTES): r["n"] for r in counted.groupBy(*VOTES).agg(F.sum("n").alias("n")).collect()}
    if not patterns:
        return [0.0] * len(FEATURES) + [-1.0]
    real = estimate_votes(patterns)
    chance = F.lit(0.0)
    for votes, value in real.items():
        match = reduce(lambda a, b: a & b, [F.col(n) == v for n, v in zip(VOTES, votes)])
        chance = F.when(match, value).otherwise(chance)
    labelled = counted.withColumn("real", chance).select(
        *FEATURES, F.explode(F.array(F.struct(F.lit(1.0).alias("label"), (F.col("n") * F.col("real")).alias("weight")),
                                     F.struct(F.lit(0.0).alias("label"), (F.col("n") * (1 - F.col("real"))).alias("weight")))
                             ).alias("case")).select(*FEATURES, "case.*").coalesce(1)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(labelled)
    model = LogisticRegression(weightCol="weight", maxIter=20, regParam=1e-3).fit(vectors)
    return [*map(float, model.coefficients), float(model.intercept)]


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every text: ``doc_id``, ``base`` and ``added`` spans.

    Both are arrays of ``kind``, ``start`` and ``end`` in code points, by kind
    and then by place.  Null counts as empty, which has no spans.  Added spans
    never overlap base ones.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def valid(kind: str) -> Column:
        return F.filter(spans_of(text, kind), lambda s: is_valid(kind, s["value"]))

    base = F.concat(*map(valid, BASE_KINDS))
    loose = F.concat(*[spans_of(text, k) for k in ADDED_KINDS])
    found = materialize(docs.select(F.col(id_col).alias("doc_id"), base.alias("base"), loose.alias("loose")), "spans")
    apart = F.filter("loose", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    found = found.withColumn("loose", apart)
    *weights, intercept = span_classifier(found.select(F.explode(F.concat("base", "loose")).alias("span")))

    def accepted(span: Column) -> Column:
        votes = votes_on(span)
        return reduce(lambda a, b: a + b, [votes[n] * w for n, w in zip(FEATURES, weights)], F.lit(intercept)) > 0

    def places(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    return found.select("doc_id", places(F.col("base")).alias("base"), places(F.filter("loose", accepted)).alias("added"))


def documents_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = personal_spans(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
                        joined(F.concat("base", "added")).alias("spans"))
