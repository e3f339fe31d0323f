"""Lines that recur across documents but for variable fields, found with a fixed-depth template tree.

A line goes down the tree by its number of tokens and its leading tokens.
Tokens with digits are variable fields at once.  In a leaf that many documents
reach, a position where no token prevails is a variable field too, and lines
that agree with the leaf's template at most positions belong to it.  A leaf may
hold several templates: lines that fit none are divided by the most common
token that doesn't prevail, and each part gets a template of its own.  The
leading tokens agree in every leaf, so half of the others must be fixed too:
short sentences that merely begin alike are no template.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.recurrence import copy_groups, recurring, sketch, without_lines
from tickerlake.llm.workspace import Workspace

LEADING_TOKENS = 3
#: How often the lines of a leaf that fit no template are divided.
DIVISIONS = 3
#: Share of a template's positions that must hold a fixed token, and share of them with which a line must agree.
LEAST_FIXED, LEAST_AGREED = 0.6, 0.8
#: A token with a digit, tried only where a token starts.
FIELD = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+"


def _tokens(line: Column) -> Column:
    """The tokens of a line, with variable fields masked; a single empty one if the line has none."""
    plain = F.trim(F.lower(line))
    masked = F.when(F.regexp_like(line, F.lit("[0-9]")), F.regexp_replace(plain, FIELD, "<*>")).otherwise(plain)
    return F.split(masked, r"[\x20\x09-\x0D]+")


def _hashes(text: str) -> Column:
    """For every line of a text: hashes of its tokens and of its leaf; null for a line without a token."""
    tokens = F.transform(F.split(text, "\n"), lambda line: F.when(F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")), _tokens(line)))
    return F.transform(tokens, lambda t: F.when(t.isNotNull(), F.struct(
        F.xxhash64(t).alias("line"), F.xxhash64(F.size(t), F.slice(t, 1, LEADING_TOKENS)).alias("leaf"))))


def _templates(variants: DataFrame) -> DataFrame:
    """Each part's prevailing tokens by position, null where none prevails, and how many there are."""
    counts = variants.select("part", F.posexplode("tokens").alias("at", "token")).groupBy("part", "at", "token").count()
    top = counts.groupBy("part", "at").agg(F.max(F.struct("count", "token")).alias("top"), F.sum("count").alias("n"))
    place = F.struct("at", F.when(F.col("top.count") * 2 > F.col("n"), F.col("top.token")).alias("token"))
    fixed = top.groupBy("part").agg(F.array_sort(F.collect_list(place)).getField("token").alias("fixed"))
    return fixed.withColumn("n_fixed", F.size(F.array_compact("fixed")))


def _divided(rest: DataFrame) -> DataFrame:
    """The lines with the part that they form with all lines that share their most common token beside the prevailing ones."""
    tokens = rest.select("part", "line", F.posexplode("tokens").alias("at", "token"), F.element_at("fixed", F.col("at") + 1).alias("prevails"))
    tokens = tokens.where(~F.col("token").eqNullSafe(F.col("prevails"))).drop("prevails")
    counts = tokens.groupBy("part", "at", "token").agg(F.count("*").alias("n")).where("n > 1")
    choice = tokens.join(counts, ["part", "at", "token"]).groupBy("part", "line").agg(F.max(F.struct("n", "at", "token")).alias("most"))
    return rest.join(choice, ["part", "line"]).select(F.xxhash64("part", "most.at", "most.token").alias("part"), "line", "tokens")


def _fitting(space: Workspace, variants: DataFrame) -> DataFrame:
    """(part, line) of all lines that fit a template."""
    found = None
    for _ in range(DIVISIONS + 1):
        judged = variants.join(_templates(variants), "part")
        same = F.size(F.filter(F.zip_with("tokens", "fixed", lambda a, b: a == b), lambda equal: equal))
        is_template = (F.col("n_fixed") >= LEAST_FIXED * F.size("fixed")) & (
            2 * (F.col("n_fixed") - LEADING_TOKENS) >= F.size("fixed") - LEADING_TOKENS)
        judged = space.keep(judged.withColumn("fits", is_template & (same >= LEAST_AGREED * F.col("n_fixed"))))
        fitting = judged.where("fits").select("part", "line")
        found = fitting if found is None else found.union(fitting)
        variants = space.keep(_divided(judged.where("NOT fits")))
    return found


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """Remove lines whose template recurs across independent documents.

    Returns every input row in ``row``, with text (what remains, lines in
    order), n_lines and n_dropped.  A null text stays null.  Lines without a
    token stay.  A line counts by the documents it stands in, not by its
    repeats, and copies of one document are no evidence (see ``recurrence``).
    Only hashes of lines are stored; tokens are looked at again where a leaf
    recurs.
    """
    space = Workspace(docs.sparkSession, "line-templates")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("text").cast("string").alias("text"),
                       F.xxhash64("doc_id", "text").alias("id"))
    slim = space.keep(rows.where("text IS NOT NULL").select("id", _hashes("text").alias("lines"), sketch("text").alias("sketch")).dropDuplicates(["id"]))
    grouped = slim.select("id", F.array_distinct(F.array_compact("lines")).alias("lines")).join(copy_groups(space, slim), "id")
    held = space.keep(grouped.select("group", F.inline("lines")).distinct())
    exact = recurring(held, ["line"])

    leaves = space.keep(recurring(held, ["leaf"]).join(held.select("leaf", "line").distinct().groupBy("leaf").count().where("count > 1"), "leaf"))
    lines = rows.select(F.explode(F.split("text", "\n")).alias("line")).select(_tokens(F.col("line")).alias("tokens"))
    lines = lines.select(F.xxhash64("tokens").alias("line"), F.xxhash64(F.size("tokens"), F.slice("tokens", 1, LEADING_TOKENS)).alias("leaf"), "tokens")
    variants = space.keep(lines.join(leaves, "leaf").select(F.col("leaf").alias("part"), "line", "tokens").dropDuplicates(["line"]))
    fitting = space.keep(_fitting(space, variants))
    templates = recurring(held.join(fitting, "line"), ["part"])
    common = space.keep(exact.union(fitting.join(templates, "part").select("line")).distinct())

    placed = slim.select("id", F.posexplode("lines").alias("number", "l")).select("id", "number", F.col("l.line").alias("line"))
    lost = placed.join(common, "line").groupBy("id").agg(F.collect_set("number").alias("lost"))
    # As a rule many documents lose a line, so this side grows with the corpus and is never broadcast.
    out = rows.join(space.keep(lost).hint("merge"), "id", "left")
    return out.select("row", without_lines("text", "lost").alias("text"),
                      F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"), F.coalesce(F.array_size("lost"), F.lit(0)).alias("n_dropped"))
