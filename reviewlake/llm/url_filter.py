"""URL filtering by rules and, where no rule fits, by character language models.

Two smoothed variable-order Markov models learn what accepted and rejected
URLs look like, from the URLs that the rules decide. A character is predicted
from up to two before it; where a context is rare, the estimate leans on the
shorter one. A URL is judged by the difference of its log-likelihoods under
the two models, divided by its length. The threshold is calibrated on the
URLs that the rules decide.

Characters fall into few classes, so the model has one number for each of
``len(ALPHABET) ** 3`` letter groups and never more: that bounds its broadcast.

A URL that is null or has no ``://`` has no host and path, so no rule fits it;
a null or empty one has no characters to judge and is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.llm.texts import identified, let
from reviewlake.sources.catalog import ensure_checkpoint_dir, read_table

#: (host and path beginning, verdict).
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)

#: Start mark, letters, any digit, URL punctuation, and anything else.
ALPHABET = "^abcdefghijklmnopqrstuvwxyz0.-_~/?#&=%:+*"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct of the longest fitting rule and its verdict, or null.

    A rule fits its host and all subdomains, for paths that start with its own.
    """

    def fits(rule: str) -> Column:
        own_host, slash, own_path = rule.partition("/")
        return ((host == own_host) | F.endswith(host, F.lit("." + own_host))) & F.startswith(path, F.lit(slash + own_path))

    found = [F.when(fits(rule), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))) for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0]))]
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule: string, verdict: string>")


def letter_groups(url: Column) -> Column:
    """Every character's class with those of the two characters before it."""
    bare = F.lower(F.regexp_replace(url, r"(?s)^.*?://", ""))
    classes = F.regexp_replace(F.regexp_replace(bare, "[0-9]", "0"), r"[^a-z0.\-_~/?#&=%:+]", "*")
    groups = lambda letters: F.transform(F.slice(letters, 3, F.size(letters)), lambda letter, i: F.concat(letters[i], letters[i + 1], letter))
    return F.when(bare != "", let(F.split(F.concat(F.lit("^^"), classes), ""), groups))


def _log_likelihood(grams: DataFrame, count: str) -> DataFrame:
    """``grams`` (gram, ...) with the log-probability of the last character after the others.

    Each order's estimate is mixed with that of the next shorter context, which
    weighs as much as the context has different followers.
    """
    estimate = F.lit(1.0 / len(ALPHABET))
    for order in (1, 2, 3):
        key = F.substring("gram", 4 - order, order)
        context = F.substring("gram", 4 - order, order - 1)
        grams = grams.withColumn("_n", F.sum(count).over(Window.partitionBy(key)))
        own = Window.partitionBy(context)
        total = F.sum(count).over(own)
        followers = F.size(F.collect_set(F.when(F.col("_n") > 0, F.substring("gram", 3, 1))).over(own))
        mixed = F.coalesce(F.try_divide(F.col("_n") + followers * estimate, total + followers), estimate)
        grams = grams.withColumn(f"_p{order}", mixed).drop("_n")
        estimate = F.col(f"_p{order}")
    return grams.withColumn(f"log_{count}", F.log("_p3")).drop("_p1", "_p2", "_p3")


def learn_model(urls: DataFrame) -> DataFrame:
    """(gram, ratio): how much likelier each letter group is in accepted than in rejected URLs.

    ``urls`` has ``url`` and ``verdict``. Letter groups that do not occur have a ratio too.
    """
    ensure_checkpoint_dir(urls.sparkSession)
    seen = urls.select("verdict", F.explode(letter_groups(F.col("url"))).alias("gram")).groupBy("gram").agg(
        F.count_if(F.col("verdict") == "allow").alias("accepted"), F.count_if(F.col("verdict") == "block").alias("rejected")
    )
    size = len(ALPHABET)
    letter = lambda place: F.substring(F.lit(ALPHABET), (F.floor(F.col("id") / size**place) % size + 1).cast("int"), F.lit(1))
    every = urls.sparkSession.range(size**3).select(F.concat(letter(2), letter(1), letter(0)).alias("gram"))
    counts = every.join(seen, "gram", "left").fillna(0)
    both = _log_likelihood(_log_likelihood(counts, "accepted"), "rejected")
    return both.select("gram", (F.col("log_accepted") - F.col("log_rejected")).alias("ratio")).checkpoint()


def scored(urls: DataFrame, model: DataFrame) -> DataFrame:
    """``urls`` with ``score``, the mean ratio over their characters; null for a URL without any.

    ``urls`` needs a column ``row`` that tells its rows apart.
    """
    grams = urls.select("row", F.explode(letter_groups(F.col("url"))).alias("gram"))
    return urls.join(grams.join(F.broadcast(model), "gram").groupBy("row").agg(F.avg("ratio").alias("score")), "row", "left")


def calibrated_threshold(decided: DataFrame) -> float:
    """The score from which on to accept, with the lowest mean error over both verdicts.

    Scores are counted in steps of 0.01, so few rows are left to compare. 0 if
    either verdict is missing.
    """
    steps = decided.where("score IS NOT NULL").groupBy(F.round("score", 2).alias("step")).agg(
        F.count_if(F.col("verdict") == "allow").alias("accepted"), F.count_if(F.col("verdict") == "block").alias("rejected")
    )
    below = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    lost = F.coalesce(F.sum("accepted").over(below), F.lit(0)) / F.sum("accepted").over(everything)
    let_in = 1 - F.coalesce(F.sum("rejected").over(below), F.lit(0)) / F.sum("rejected").over(everything)
    both = steps.withColumn("n", F.least(F.sum("accepted").over(everything), F.sum("rejected").over(everything))).where("n > 0")
    best = both.select("step", (lost + let_in).alias("error")).orderBy("error", "step").first() if not both.isEmpty() else None
    return float(best["step"]) - 0.005 if best else 0.0


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for every row of ``pages`` (page_id, url)."""
    url = F.col("url")
    parts = identified(pages.select("page_id", "url"), "row").select("row", "page_id", "url", host_of(url).alias("host"), path_of(url).alias("path"))
    ruled = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).select("row", "page_id", "url", "host", "path", "found.*")
    decided = ruled.where("verdict IS NOT NULL").select("row", "url", "verdict")
    model = learn_model(decided)
    threshold = calibrated_threshold(scored(decided, model))
    judged = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return scored(ruled, model).select("page_id", "host", "path", "rule", F.coalesce("verdict", judged).alias("verdict"), "score")


def run_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return filter_urls(read_table(spark, data_dir, "pages").select("page_id", "url"))
