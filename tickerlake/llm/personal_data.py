"""Personal data and secrets in texts.

Exact rules find e-mail addresses, IP and card numbers and telephone numbers.
Broad patterns then propose further, overlapping spans; boosted trees judge
them by format and context, and a threshold calibrated on held-out candidates
selects those to redact.  Everything runs as DataFrame expressions.
"""

import math

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.workspace import Workspace

KINDS = ("email", "ip", "card", "phone")
# Possessive repeats, and starts only at the start of a run: the leftmost matches in linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Proposals: long tokens that mix letters and digits, and groups of digits.
PROPOSALS = {
    "secret": r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{12,}+",
    "number": r"(?<![A-Za-z0-9])[(]?[0-9](?:[\x20()./-]{0,2}[0-9]){7,}+",
}
CONTEXT_CHARS = 24
LEAST_PRECISION = 0.95
_DIGITS = r"[^0-9]"
#: What stands before a secret, and before a telephone, identity or account number.
NAMED_SECRET = r"(password|passwd|pwd|token|secret|(api|secret|access|private|auth)[_\x20-]?key)[\"']?\s*[=:]\s*[\"']?$"
NAMED_NUMBER = (r"(?<![a-z])(tel|phone|telephone|mobile|cell|fax|call|ssn|social security|passport|identity|national id|tax id|account|acct|iban|card)"
                r"([\x20.]*(no|nr|number|card|id))?[\x20.:=#]*$")
#: National telephone numbers and identity numbers that their groups give away.
NUMBER_FORMS = r"^([(][0-9]{3}[)]\x20?[0-9]{3}[\x20.-][0-9]{4}|[0-9]{3}([.-])[0-9]{3}\2[0-9]{4}|0[0-9]([\x20.][0-9]{2}){4}|[0-9]{3}-[0-9]{2}-[0-9]{4})$"


def _found(texts: DataFrame, kind: str, pattern: str) -> DataFrame:
    """Matches with start and end in code points, and the text just before; one row each."""
    pieces, matches = F.split("text", pattern, -1), F.regexp_extract_all("text", F.lit(f"({pattern})"), F.lit(1))
    rows = texts.where(F.regexp_like("text", F.lit(pattern))).select(
        "id", F.posexplode(F.arrays_zip(pieces.alias("gap"), matches.alias("match"))).alias("at", "x")).where("x.match IS NOT NULL")
    rows = rows.select("id", "at", F.length("x.gap").alias("skip"), F.length("x.match").alias("size"), F.col("x.match").alias("match"),
                       F.lower(F.right("x.gap", F.lit(CONTEXT_CHARS))).alias("context")).distinct()  # repeated rows count once
    upto = Window.partitionBy("id").orderBy("at")
    end = F.sum(F.col("skip") + F.col("size")).over(upto)
    return rows.select("id", F.lit(kind).alias("kind"), (end - F.col("size")).alias("start"), end.alias("end"), "match", "context")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a string of up to 19 digits is right."""
    digit = F.filter(F.split(F.reverse(digits), ""), lambda d: d != "")
    summed = F.transform(digit, lambda d, i: F.when(
        i % 2 == 1, (d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")).otherwise(d.cast("int")))
    return F.aggregate(summed, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(found: DataFrame, kind: str) -> DataFrame:
    digits = F.regexp_replace("match", _DIGITS, "")
    if kind == "ip":
        parts = F.transform(F.split("match", r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
        return found.where(F.forall(parts, lambda p: (F.length(p) < 3) | (F.length(p) == 3) & (p <= "255")))
    if kind == "card":
        return found.where(F.length(digits).between(13, 19)).where(_luhn(digits))
    return found.where(F.length(digits).between(9, 15)) if kind == "phone" else found


def _features() -> dict[str, Column]:
    """Format of a proposal, and what stands just before it."""
    return {
        "size": F.length("match"), "digits": F.length(F.regexp_replace("match", _DIGITS, "")),
        "upper": F.length(F.regexp_replace("match", "[^A-Z]", "")), "lower": F.length(F.regexp_replace("match", "[^a-z]", "")),
        "groups": F.size(F.split("match", r"[\x20()./-]+")), "changes": F.regexp_count("match", F.lit("[0-9][A-Za-z]")),
        "first": F.length(F.regexp_extract("match", "^[(]?([0-9]*)", 1)), "last": F.length(F.regexp_extract("match", "([0-9]*)$", 1)),
        "named": F.regexp_like("context", F.lit(NAMED_SECRET)), "told": F.regexp_like("context", F.lit(NAMED_NUMBER)), "assigned": F.regexp_like("context", F.lit(r"[=:]\W*$")),
        "plus": F.endswith("context", F.lit("+")), "secret": F.col("kind") == "secret",
    }


def _label() -> Column:
    """Certain cases: named secrets, access keys of a fixed form, card numbers that pass their check, and telephone, identity and account numbers by form or name."""
    digits = F.regexp_replace("match", _DIGITS, "")
    named = F.regexp_like("context", F.lit(NAMED_SECRET)) | F.regexp_like("match", F.lit("^AKIA[0-9A-Z]{16}$"))
    number = (F.length(digits).between(13, 19) & _luhn(digits)) | (F.endswith("context", F.lit("+")) & F.length(digits).between(9, 15))
    number = number | F.regexp_like("match", F.lit(NUMBER_FORMS)) | F.regexp_like("context", F.lit(NAMED_NUMBER))
    return F.when(F.col("kind") == "secret", named).otherwise(number).cast("double")


def _selected(space: Workspace, proposed: DataFrame) -> DataFrame:
    """The proposals that are certain, and those that the trees find private at a threshold that was precise enough on held-out ones.

    Three quarters of all proposals fit the trees and the others set the
    threshold.  Proposals of equal format, context and label are one row that
    weighs as much as there are of them; both labels weigh the same in the fit,
    however rare one is.
    """
    features = _features()
    names = list(features)
    made = space.keep(proposed.select("*", _label().alias("label"), F.xxhash64("id", "start", "kind").alias("draw"),
                                      *(F.coalesce(c.cast("double"), F.lit(0.0)).alias(n) for n, c in features.items())))
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    cases = assembler.transform(space.keep(made.groupBy("label", *names).agg(
        F.count_if(F.col("draw") % 4 != 0).alias("fitting"), F.count_if(F.col("draw") % 4 == 0).alias("held"))))
    labels = {r["label"]: r["n"] for r in cases.where("fitting > 0").groupBy("label").agg(F.sum("fitting").alias("n")).collect()}
    if len(labels) < 2:
        return made.where("label = 1")
    share = F.when(F.col("label") == 1, sum(labels.values()) / 2 / labels[1.0]).otherwise(sum(labels.values()) / 2 / labels[0.0])
    fitting = cases.where("fitting > 0").withColumn("weight", F.col("fitting") * share)
    # With this many bins the trees look for their splits in all rows, not in some.
    bins = max(32, math.isqrt(fitting.count()) + 1)
    model = GBTClassifier(maxIter=8, maxDepth=4, seed=5, maxBins=bins, weightCol="weight").fit(fitting)
    score = F.round(vector_to_array("probability")[1], 2)
    levels = model.transform(cases.where("held > 0")).groupBy(score.alias("score")).agg(
        F.sum("held").alias("n"), F.sum(F.col("label") * F.col("held")).alias("right")).orderBy(F.desc("score")).collect()
    threshold, n, right = 1.01, 0.0, 0.0
    for level in levels:
        n, right = n + level["n"], right + level["right"]
        if right >= LEAST_PRECISION * n:
            threshold = level["score"]
    return model.transform(assembler.transform(made)).where((score >= threshold) | (F.col("label") == 1))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Every input row in ``row``, with ``base`` and ``spans``: arrays of (kind number, start, kind, end), sorted.

    ``base`` has the matches of the exact rules, ``spans`` also the selected
    proposals that no base span covers.  Offsets count code points; the end is
    exclusive.  Both are null where nothing was found, as in a null or empty text.  Repeated rows get the same
    spans.  The trees are fitted on the proposals themselves, labelled by rules
    that are certain; what those rules find is always selected.
    """
    space = Workspace(docs.sparkSession, "personal-data")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", text).alias("id"), text.alias("text"))
    texts = rows.select("id", "text").where(F.regexp_like("text", F.lit("[0-9]|@")))
    spans = None
    for kind in KINDS:
        found = _valid(_found(texts, kind, PATTERNS[kind]), kind).drop("match", "context")
        spans = found if spans is None else spans.union(found)
    spans = space.keep(spans.distinct())
    proposed = _found(texts, "secret", PROPOSALS["secret"]).union(_found(texts, "number", PROPOSALS["number"])).distinct()
    chosen = _selected(space, proposed).alias("n").join(
        spans.alias("b"), F.expr("n.id = b.id AND n.start < b.end AND b.start < n.end"), "left_anti").select("id", "kind", "start", "end")
    order = F.array_position(F.array(*map(F.lit, (*KINDS, *PROPOSALS))), F.col("kind"))
    item = F.struct(order.alias("order"), F.col("start").cast("long").alias("start"), "kind", F.col("end").cast("long").alias("end"))
    together = spans.withColumn("base", F.lit(True)).union(chosen.withColumn("base", F.lit(False))).groupBy("id").agg(
        F.array_sort(F.collect_list(F.when(F.col("base"), item))).alias("base"), F.array_sort(F.collect_list(item)).alias("spans"))
    slim = rows.drop("text").join(space.keep(together), "id", "left")
    return slim.select("row", "base", "spans")
