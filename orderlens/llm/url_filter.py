"""URL filters: rules for hosts and paths, and a character model for the rest.

URLs that a rule decides teach two character models what accepted and rejected
addresses look like.  Each predicts a character from up to three before it and
falls back smoothly to shorter contexts where it has seen little.  An undecided
URL is accepted if the accepted model explains it well enough compared with the
rejected one, by character, so that long addresses are not at a disadvantage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ORDER = 4  # characters in a gram: the one predicted and those before it
# Characters as the model sees them: letters, "0" for any digit, these marks, "*" for all else, "^" and "$" at the ends.
MARKS = "/.-_"
SYMBOLS = 26 + 1 + len(MARKS) + 3  # so a model has at most SYMBOLS ** ORDER grams, whatever the number of URLs
BINS = 400  # of the histogram that the threshold is read from
WIDEST = 4.0  # scores beyond this count as this in the histogram


@dataclass(frozen=True)
class Rule:
    """Decides URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str  # allow or block
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty for NULL and for text without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, url.substr(F.instr(url, "://") + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return F.translate(host, UPPER, UPPER.lower()), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits; NULL if none does."""
    found = F.lit(None)
    for r in sorted(rules, key=lambda r: (len(r.name), len(r.host), r.name)):  # the last to fit wins
        fits = ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path))
        found = F.when(fits, F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def grams(host: Column, path: Column) -> Column:
    """Every character of the address, its end included, with the characters before it."""
    folded = F.regexp_replace(F.lower(F.concat(host, path)), "[0-9]", "0")
    folded = F.regexp_replace(folded, f"[^a-z0{MARKS}]", "*")
    characters = F.split(F.concat(F.lit("^" * (ORDER - 1)), folded, F.lit("$")), "")
    return F.transform(
        F.sequence(F.lit(1), F.length(folded) + 1), lambda i: F.array_join(F.slice(characters, i, ORDER), "")
    )


def log_ratios(counts: DataFrame) -> DataFrame:
    """Log of how much likelier the accepted model finds the last character of each gram.

    ``counts`` has a row for each gram with its number in ``accepted`` and
    ``rejected`` URLs.  A context seen n times with t different followers trusts
    its own counts with weight n / (n + t) and the next shorter context with the
    rest; without any context all characters start alike.
    """
    kinds = ("accepted", "rejected")
    below = None
    for k in range(1, ORDER + 1):
        level = counts.groupBy(F.expr(f"right(gram, {k})").alias("gram")).agg(*[F.sum(c).alias(c) for c in kinds])
        context = Window.partitionBy(F.expr(f"left(gram, {k - 1})"))
        if below is None:
            level = level.withColumns({f"{c}_below": F.lit(1.0 / SYMBOLS) for c in kinds})
        else:
            level = level.withColumn("shorter", F.expr(f"right(gram, {k - 1})")).join(below, "shorter").drop("shorter")
        for c in kinds:
            seen, followers = F.sum(c).over(context), F.sum(F.signum(c)).over(context)
            trusted = (F.col(c) + followers * F.col(f"{c}_below")) / (seen + followers)
            level = level.withColumn(f"{c}_p", F.when(seen > 0, trusted).otherwise(F.col(f"{c}_below")))
        below = level.select(F.col("gram").alias("shorter"), *[F.col(f"{c}_p").alias(f"{c}_below") for c in kinds])
    return below.select(
        F.col("shorter").alias("gram"), F.log(F.col("accepted_below") / F.col("rejected_below")).alias("ratio")
    )


def threshold(scored: DataFrame) -> float:
    """The score that best parts the URLs accepted by a rule from the rejected ones.

    Reads a histogram of at most ``BINS`` + 1 rows.  0 if either kind is missing.
    """
    bin_ = F.round((F.greatest(F.lit(-WIDEST), F.least(F.lit(WIDEST), "score")) + WIDEST) * BINS / (2 * WIDEST))
    bins = (
        scored.where(F.col("ruled").isNotNull())
        .groupBy(bin_.alias("bin"))
        .agg(F.count_if(F.col("ruled") == "allow").alias("good"), F.count_if(F.col("ruled") == "block").alias("bad"))
        .orderBy("bin")
        .collect()
    )
    all_good, all_bad = sum(b.good for b in bins), sum(b.bad for b in bins)
    if not all_good or not all_bad:
        return 0.0
    best, cut, good_below, bad_below = 1.0, -WIDEST, 0, 0  # accepting all is right for one kind: 1
    for before, b in zip(bins, bins[1:]):
        good_below, bad_below = good_below + before.good, bad_below + before.bad
        right = (all_good - good_below) / all_good + bad_below / all_bad
        if right > best:
            best, cut = right, (before.bin + b.bin) * WIDEST / BINS - WIDEST  # halfway between the two
    return cut


def judge(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` for every row of ``pages``.

    ``verdict`` is that of the longest rule that fits the ``url``; without one it
    is ``allow`` if ``score``, the mean log ratio by character, reaches the
    threshold learnt from the ruled URLs.  NULL and malformed URLs have an empty
    host and path.  Equal URLs get equal verdicts, and repeated rows stay repeated.
    """
    host, path = host_and_path(F.col("url"))
    urls = (
        pages.select("page_id", host.alias("host"), path.alias("path"))
        .withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
        .select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.col("found.verdict").alias("ruled"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    spread = urls.withColumn("gram", F.explode(grams(F.col("host"), F.col("path"))))
    counts = spread.groupBy("gram").agg(
        F.count_if(F.col("ruled") == "allow").alias("accepted"), F.count_if(F.col("ruled") == "block").alias("rejected")
    )
    # At most SYMBOLS ** ORDER short rows, so small enough to send to every task.
    model = F.broadcast(log_ratios(counts))
    scored = (
        spread.join(model, "gram").groupBy("row", "page_id", "host", "path", "rule", "ruled").agg(F.avg("ratio").alias("score"))
    )
    learnt = F.when(F.col("score") >= threshold(scored), "allow").otherwise("block")
    return scored.select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", learnt).alias("verdict"), "score"
    )


def url_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the address of every page, to decide which pages a crawl keeps."""
    return judge(spark.read.parquet(f"{data_dir}/pages.parquet"))
