"""Judge web addresses by host rules and, where no rule fits, by how they are spelt.

Two character models, one for addresses that rules allow and one for those they block,
give each next character a probability from the up to three characters before it, shorter
contexts smoothing longer ones.  An address is blocked when its mean log-likelihood ratio
per character is below a threshold calibrated on the addresses that rules decide.

Everything is DataFrame operations.  The only broadcast is the table of four-character
sequences over a 41-letter alphabet: at most 41**4 = 2.8 million short rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import checkpoint_root

#: Characters that the models tell apart: digits count as 0, all others as *; ^ and $ mark the ends.
OTHER = r"[^a-z0/.:?&=_%#~+\-]"
ALPHABET = 41
SEQUENCE = 4
#: Weight of the shorter context's prediction, in observations.
SMOOTHING = 4.0
#: Width of the score steps between which the threshold is looked for.
STEP = 0.01


@dataclass(frozen=True)
class Rule:
    """``allow`` or ``block`` for a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; empty where there is no ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    url = F.coalesce(url, F.lit(""))
    start = F.instr(url, "://")
    return F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")


def rule_of(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of its name and verdict; null where none does."""
    longest_first = sorted(rules, key=lambda r: -len(r.name))
    fits = [
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict")))
        for r in longest_first
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<name:string,verdict:string>")


def _sequences(url: Column) -> Column:
    spelt = F.regexp_replace(F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), "[0-9]", "0"), OTHER, "*")
    spelt = F.concat(F.lit("^" * (SEQUENCE - 1)), spelt, F.lit("$"))
    return F.transform(F.sequence(F.lit(1), F.length(spelt) - (SEQUENCE - 1)), lambda i: F.substring(spelt, i, F.lit(SEQUENCE)))


def _ratios(labelled: DataFrame) -> DataFrame:
    """For each sequence of the corpus, the log ratio of its last character's two probabilities.

    ``labelled`` has ``url`` and ``verdict``, null where no rule decides; those addresses only
    add their sequences, so that each one to be scored is in the table.
    """
    counts = (
        labelled.select("verdict", F.explode(_sequences(F.col("url"))).alias("seq"))
        .groupBy("seq")
        .agg(*[F.count(F.when(F.col("verdict") == v, 1)).cast("double").alias(v) for v in ("allow", "block")])
    )

    def probability(verdict: str) -> Column:
        def longer(shorter: Column, length: int) -> Column:
            part = F.substring("seq", SEQUENCE + 1 - length, length)
            context = F.substring("seq", SEQUENCE + 1 - length, length - 1)
            seen = F.sum(verdict).over(Window.partitionBy(part))
            before = F.sum(verdict).over(Window.partitionBy(context))
            return (seen + SMOOTHING * shorter) / (before + SMOOTHING)

        return reduce(longer, range(2, SEQUENCE + 1), F.lit(1.0 / ALPHABET))

    return counts.select("seq", (F.log(probability("allow")) - F.log(probability("block"))).alias("ratio"))


def _threshold(scored: DataFrame) -> float:
    """The score below which the share of blocked addresses exceeds that of allowed ones by most.

    It lies halfway to the next higher score that an address has.
    Where either kind is missing there is nothing to calibrate, and no address is below it.
    """
    steps = scored.where("verdict is not null").groupBy(F.floor(F.col("score") / STEP).alias("step")).agg(
        *[F.count(F.when(F.col("verdict") == v, 1)).alias(v) for v in ("allow", "block")]
    )
    # At most a few thousand steps, whatever the number of addresses.
    up_to, every = Window.orderBy("step"), Window.partitionBy()
    share = {v: F.sum(v).over(up_to) / F.nullif(F.sum(v).over(every), F.lit(0)) for v in ("allow", "block")}
    following = F.coalesce(F.lead("step").over(up_to), F.col("step") + 1)
    best = steps.select("step", following.alias("next"), (share["block"] - share["allow"]).alias("gain")).where("gain > 0").orderBy(F.desc("gain"), "step").first()
    return (best["step"] + 1 + best["next"]) / 2 * STEP if best else float("-inf")


def judge(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per row of ``pages``: page_id, host, path, rule, verdict, and the model's score and threshold.

    A null or odd address has an empty host and path, fits no rule and is judged by its
    spelling like any other.  Repeated rows stay as they are; other columns are not used.
    """
    checkpoint_root(pages.sparkSession)
    rows = pages.groupBy(F.col("page_id"), F.col("url")).agg(F.count(F.lit(1)).cast("int").alias("copies"))
    rows = rows.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    rows = rows.withColumn("rule", rule_of(F.col("host"), F.col("path"), rules))
    ratios = _ratios(rows.select("url", F.col("rule.verdict").alias("verdict")))
    keys = ["page_id", "url", "copies"]
    scored = (
        rows.select(*keys, F.explode(_sequences(F.col("url"))).alias("seq"))
        .join(F.broadcast(ratios), "seq")
        .groupBy(*keys)
        .agg(F.avg("ratio").alias("score"))
        .withColumn("host", host_of(F.col("url")))
        .withColumn("path", path_of(F.col("url")))
        .withColumn("found", rule_of(F.col("host"), F.col("path"), rules))
        .select("page_id", "copies", "host", "path", F.col("found.name").alias("rule"), F.col("found.verdict").alias("verdict"), "score")
        .checkpoint()
    )
    threshold = _threshold(scored)
    return scored.select(
        "page_id", "host", "path", "rule",
        F.coalesce("verdict", F.when(F.col("score") < threshold, "block").otherwise("allow")).alias("verdict"),
        "score", F.lit(threshold).alias("threshold"), F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
    ).drop("copy")
