"""Find personal data by weak supervision: simple labelers vote, and their votes train a classifier.

Patterns propose stretches of text. Three labelers look at each: a strict check
of its form, a gazetteer of known beginnings and endings, and cue words before
it. No labeler is trusted as such. Expectation maximisation estimates how often
each is right from how they agree, which gives every proposal a probability of
being real; those in turn train a naive Bayes classifier on the votes and the
stretch itself.
What passes its form's check is always reported; the classifier adds the rest.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from skyfence.llm.staging import staged

LEAST_PROBABILITY = 0.5
_LOCAL = "A-Za-z0-9._%+-"


class Kind(NamedTuple):
    """``pattern`` proposes; ``known`` (whole stretch) and ``cue`` (text before it) are regular expressions of labelers."""

    pattern: str
    known: str
    cue: str


# Possessive repeats and the look-behinds keep matching linear on long runs and change no match.
KINDS = {
    "email": Kind(
        rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        r"(?i)\.(com|org|net|edu|gov|io|info|eu|uk|de|fr|es|it|nl|ch|at|be|ca|au|jp|cn|in|br)$",
        r"(?i)(mail|contact|write|reach|courriel|correo|kontakt)\W{0,3}\w{0,6}\W{0,3}$",
    ),
    "ip": Kind(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"^(?!(0|127|255)\.)",
        r"(?i)\b(ip|host|server|address|adresse|from)\W{0,3}$",
    ),
    "card": Kind(
        r"[0-9](?:[\x20-]?[0-9])++",
        r"^(4|5[1-5]|2[2-7]|3[47]|6011|65|35)",
        r"(?i)\b(card|visa|mastercard|amex|carte|karte|tarjeta)\b\D{0,12}$",
    ),
    "phone": Kind(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
        r"(?i)\b(phone|tel|telephone|call|mobile|fax|telefon|tel.fono)\b\W{0,3}$",
    ),
    "secret": Kind(
        r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{16,}+",
        r"^(AKIA|ASIA|AIza|ghp_|gho_|github_pat_|glpat-|xox[abprs]-|sk_live_|sk-|rk_live_|npm_|ya29)",
        r"(?i)\b(token|key|secret|password|passwd|pwd|auth|bearer|credential)s?\W{0,5}$",
    ),
}
BASE_KINDS = ("email", "ip", "card", "phone")
LABELERS = ("form", "known", "cue")
FEATURES = ("form", "known", "cue", "size", "digits", "letters", "quoted")
_FOUND = "array<struct<start:long,end:long,text:string,before:string>>"


def _proposals(df: DataFrame, kind: str) -> DataFrame:
    """Add column ``kind``: all leftmost matches with their places in code points and the text before each.

    Splitting at the pattern gives what lies between the matches, and so the places.
    """
    matches, between = f"{kind}_matches", f"{kind}_between"
    likely = F.col("has_at") if kind == "email" else F.col("has_digit")
    df = df.withColumn(matches, F.when(likely, F.regexp_extract_all("body", F.lit(KINDS[kind].pattern), F.lit(0))))
    df = df.withColumn(between, F.when(F.size(matches) > 0, F.split("body", KINDS[kind].pattern, -1)))

    def add(seen: Column, i: Column) -> Column:
        start = seen["at"] + F.length(F.get(between, i))
        end = start + F.length(F.get(matches, i))
        found = F.struct(start.alias("start"), end.alias("end"), F.get(matches, i).alias("text"), F.right(F.get(between, i), F.lit(24)).alias("before"))
        return F.struct(end.alias("at"), F.concat(seen["found"], F.array(found)).alias("found"))

    none = F.array().cast(_FOUND)
    places = F.aggregate(
        F.sequence(F.lit(0), F.size(matches) - 1), F.struct(F.lit(0).cast("long").alias("at"), none.alias("found")), add, lambda seen: seen["found"]
    )
    return df.withColumn(kind, F.when(F.size(matches) > 0, places).otherwise(none)).drop(matches, between)


def _luhn(digits: Column) -> Column:
    def doubled(d: Column, i: Column) -> Column:
        twice = F.when(i % 2 == 1, d * 2).otherwise(d)
        return F.when(twice > 9, twice - 9).otherwise(twice)

    numbers = F.transform(F.split(F.reverse(digits), "(?!$)"), lambda c: c.cast("int"))
    return F.aggregate(F.transform(numbers, doubled), F.lit(0), lambda total, d: total + d) % 10 == 0


def _well_formed(kind: str, text: Column) -> Column:
    digits = F.regexp_replace(text, "[^0-9]", "")
    if kind == "ip":
        return text.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "secret":
        return text.rlike(r"^([0-9a-f]{32,}|[A-Z0-9]{20,}|(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9].*[0-9])[A-Za-z0-9_/+-]{20,})$")
    return F.lit(True)


def propose_spans(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``proposals``: every stretch that a pattern finds, with its votes and features but not its text."""
    body = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("body"))
    df = body.withColumn("has_at", F.contains("body", F.lit("@"))).withColumn("has_digit", F.rlike("body", F.lit("[0-9]")))
    for kind in KINDS:
        df = _proposals(df, kind)

    def judged(kind: str, order: int) -> Column:
        def vote(found: Column) -> Column:
            text, size = found["text"], F.length(found["text"])
            return F.struct(
                found["start"].alias("start"),
                F.lit(order).alias("order"),
                found["end"].alias("end"),
                F.lit(kind).alias("kind"),
                _well_formed(kind, text).alias("form"),
                text.rlike(KINDS[kind].known).alias("known"),
                found["before"].rlike(KINDS[kind].cue).alias("cue"),
                F.least(F.floor(size / 8), F.lit(8)).cast("int").alias("size"),
                F.floor(4 * F.length(F.regexp_replace(text, "[^0-9]", "")) / size).cast("int").alias("digits"),
                (text.rlike("[a-z]").cast("int") + 2 * text.rlike("[A-Z]").cast("int")).alias("letters"),
                found["before"].rlike("[\"'=:]\\s?$").cast("int").alias("quoted"),
            )

        return F.transform(kind, vote)

    return df.select("doc_id", F.sort_array(F.concat(*(judged(k, i) for i, k in enumerate(KINDS)))).alias("proposals"))


def estimate_truth(votes: dict[tuple, int], rounds: int = 50) -> dict[tuple, float]:
    """Probability that a proposal is real, for each combination of kind and votes, by expectation maximisation.

    ``votes`` counts the combinations. Labelers are taken as independent given
    the truth, with reliabilities common to all kinds and a share of real
    proposals for each kind.
    """
    real = {v: (sum(v[1:]) + 0.5) / len(v) for v in votes}
    kinds = {v[0] for v in votes}
    for _ in range(rounds):
        share = {k: _rate((n * real[v], n) for v, n in votes.items() if v[0] == k) for k in kinds}
        rates = [
            [_rate((n * p(v) * v[1 + i], n * p(v)) for v, n in votes.items()) for i in range(len(LABELERS))]
            for p in (lambda v: real[v], lambda v: 1 - real[v])
        ]
        for v in votes:
            yes, no = share[v[0]], 1 - share[v[0]]
            for i, vote in enumerate(v[1:]):
                yes *= rates[0][i] if vote else 1 - rates[0][i]
                no *= rates[1][i] if vote else 1 - rates[1][i]
            real[v] = yes / (yes + no)
    return real


def _rate(parts) -> float:
    """A share with one imagined case either way, so that none is 0 or 1."""
    some = every = 0.0
    for part, whole in parts:
        some, every = some + part, every + whole
    return (some + 1) / (every + 2)


def train_classifier(counts: list[Row]) -> dict[str, float]:
    """Log odds of each feature value, keyed ``kind:feature:value``, from counts of votes by feature value."""
    votes: dict[tuple, int] = {}
    for r in counts:
        if r["feature"] == FEATURES[0]:
            key = (r["kind"], *(int(r[v]) for v in LABELERS))
            votes[key] = votes.get(key, 0) + r["n"]
    real = estimate_truth(votes)
    totals: dict[str, list[float]] = {}
    for r in counts:
        p = real[(r["kind"], *(int(r[v]) for v in LABELERS))]
        for key in (f"{r['kind']}:{r['feature']}:{r['value']}", f"{r['kind']}:{r['feature']}"):
            pair = totals.setdefault(key, [0.0, 0.0])
            pair[0] += r["n"] * p
            pair[1] += r["n"] * (1 - p)
    odds = {k: math.log((totals[k][0] + 1) / (totals[k][1] + 1)) for k in totals}
    prior = {k.split(":")[0]: odds[k] for k in odds if k.count(":") == 1}
    return {k: v - prior[k.split(":")[0]] for k, v in odds.items() if k.count(":") == 2} | prior


def personal_spans(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``: each stretch of personal data with kind, start, end and whether its form's check passed.

    Places count code points from 0, the end excluded. Spans are in order of
    start, then of ``KINDS``; those of one kind never overlap. Null and empty
    texts have none. One row per row of ``documents``.
    """
    proposed = staged(propose_spans(documents), "proposals")
    each = proposed.select(F.explode("proposals").alias("p")).select("p.*")
    values = F.explode(F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).cast("int").alias("value")) for f in FEATURES)))
    # At most a few hundred rows whatever the input: kinds by votes by feature values.
    odds = train_classifier(each.select("kind", *LABELERS, values.alias("f")).groupBy("kind", *LABELERS, "f.feature", "f.value").agg(F.count(F.lit(1)).alias("n")).collect())
    table = F.create_map(*(F.lit(x) for item in odds.items() for x in item)) if odds else F.lit(None).cast("map<string,double>")

    def evidence(p: Column) -> Column:
        parts = (F.try_element_at(table, F.concat(p["kind"], F.lit(f":{f}:"), p[f].cast("int").cast("string"))) for f in FEATURES)
        return F.try_element_at(table, p["kind"]) + sum((F.coalesce(x, F.lit(0.0)) for x in parts), F.lit(0.0))

    def sure(p: Column) -> Column:
        return p["form"] & p["kind"].isin(*BASE_KINDS)

    least = math.log(LEAST_PROBABILITY / (1 - LEAST_PROBABILITY))
    kept = F.filter("proposals", lambda p: sure(p) | (evidence(p) > least))
    spans = F.transform(kept, lambda p: F.struct(p["kind"].alias("kind"), p["start"].alias("start"), p["end"].alias("end"), sure(p).alias("checked")))
    return proposed.select("doc_id", spans.alias("spans"))


def redact(documents: DataFrame) -> DataFrame:
    """The documents with each stretch of personal data replaced by its kind, as in ``[email]``; all columns stay.

    Where stretches overlap, the first stands for what it covers. Rows that repeat
    an id must repeat its text; a null text stays null.
    """
    found = personal_spans(documents).where(F.size("spans") > 0).dropDuplicates(["doc_id"]).alias("found")
    joined = documents.alias("whole").join(found, F.col("whole.doc_id") == F.col("found.doc_id"), "left")

    def replace(done: Column, s: Column) -> Column:
        here = F.greatest(done["at"], s["start"])
        text = F.concat(done["text"], F.substring("whole.text", done["at"] + 1, here - done["at"]), F.when(s["end"] > done["at"], F.concat(F.lit("["), s["kind"], F.lit("]"))).otherwise(""))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), text.alias("text"))

    clean = F.aggregate(
        "found.spans",
        F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text")),
        replace,
        lambda done: F.concat(done["text"], F.substring("whole.text", done["at"] + 1, F.length("whole.text"))),
    )
    text = F.when(F.col("found.spans").isNull(), F.col("whole.text")).otherwise(clean).alias("text")
    return joined.select(*(text if c == "text" else F.col(f"whole.`{c}`") for c in documents.columns))


def documents_with_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, counts of well-formed stretches by kind, a digest of them, and all spans as text."""
    found = personal_spans(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    checked = F.filter("spans", lambda s: s["checked"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["checked"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(checked), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
