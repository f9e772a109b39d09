"""Sample a corpus so that its sources, languages and topics reach target shares of tokens.

Iterative proportional fitting rakes the token weights of the (source, language, topic)
cells to each facet's target shares in turn until all hold together.  A document is then
kept with the probability that its cell's weight calls for, drawn from a hash of the
document, so a task that runs again keeps the same ones.

All of it is DataFrame operations.  Raking works on the table of cells, which has a row for
each combination of facet values and not for documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import checkpoint_root

FACETS = ("source", "lang", "topic")
WORD = r"[^\x20\x09-\x0D]+"
#: Raking ends when every facet's shares are this close to their targets, in relative terms.
CLOSE = 1e-6
#: Rounds between two looks at how close the shares are, and rounds in all.
ROUNDS, MOST_ROUNDS = 5, 200
#: Flattened facets may leave a cell this part of what it has when cells are flattened one by one.
LEAST = 0.25
#: Cell tables up to this many rows are raked in one task and sent to every task; larger ones stay spread over tasks.
FEW_CELLS = 200_000


def text_form(text: Column) -> Column:
    """``note``, ``article`` or ``long`` by word count: the topic facet of a corpus that carries no topics."""
    words = F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD))
    return F.when(words < 200, "note").when(words < 1000, "article").otherwise("long")


def _with_sum(cells: DataFrame, facet: str | None, amount: Column, name: str, few: bool) -> DataFrame:
    """``cells`` with the sum of ``amount`` over all cells that share the value of ``facet``, or over all."""
    if few:
        return cells.withColumn(name, F.sum(amount).over(Window.partitionBy(*[facet] if facet else [])))
    cells = cells.checkpoint()  # read twice
    if not facet:
        return cells.withColumn(name, cells.agg(F.sum(amount)).scalar())
    return cells.join(cells.groupBy(facet).agg(F.sum(amount).alias(name)), facet)


def _start(cells: DataFrame, amount: Column, few: bool) -> DataFrame:
    """``cells`` with ``weight`` as their shares of ``amount``."""
    return _with_sum(cells, None, amount, "all", few).withColumn("weight", amount / F.nullif("all", F.lit(0.0))).drop("all")


def _with_targets(cells: DataFrame, targets: dict[str, dict[str, float]], power: float, few: bool) -> DataFrame:
    own = F.col("own")
    for facet in FACETS:
        if facet in targets:
            given = reduce(lambda when, item: when.when(F.col(facet) == item[0], float(item[1])), targets[facet].items(), F.when(F.lit(False), 0.0))
            wanted = F.when(own > 0, F.coalesce(given.otherwise(0.0), F.lit(0.0))).otherwise(0.0)
        else:
            wanted = F.when(own > 0, F.pow(own, F.lit(power))).otherwise(0.0)
        cells = _with_sum(cells, facet, F.col("tokens"), "own", few)
        # A value's target is spread over its cells by tokens, so that the sum over cells counts it once.
        spread = F.when(own > 0, wanted * F.col("tokens") / own).otherwise(0.0)
        cells = _with_sum(cells.withColumn("spread", spread), None, F.col("spread"), "all", few)
        cells = cells.withColumn(f"target_{facet}", wanted / F.nullif("all", F.lit(0.0))).drop("own", "spread", "all")
    return cells


def _written(cells: DataFrame, few: bool) -> DataFrame:
    """The cells checkpointed; few ones in one partition, where windows need no shuffle."""
    return cells.checkpoint().coalesce(1) if few else cells.checkpoint()


def _fit(cells: DataFrame, facets: tuple[str, ...], few: bool) -> tuple[DataFrame, float]:
    """``cells`` with ``weight`` raked to the targets of ``facets``, and the largest gap that is left, in relative terms.

    Ends early when the gap no longer shrinks, or when raking starves a cell: its weight is
    below LEAST of ``flat``.
    """
    before = float("inf")
    for _ in range(0, MOST_ROUNDS, ROUNDS):
        for facet in facets * ROUNDS:
            weight = F.when(F.col("now") > 0, F.col("weight") * F.col(f"target_{facet}") / F.col("now")).otherwise(0.0)
            cells = _with_sum(cells, facet, F.col("weight"), "now", few).withColumn("weight", weight).drop("now")
        cells = _written(cells, few)
        looked = reduce(lambda df, f: _with_sum(df, f, F.col("weight"), f"now_{f}", few), facets, cells)
        off = [F.abs(F.col(f"now_{f}") - F.col(f"target_{f}")) / F.nullif(F.col(f"target_{f}"), F.lit(0.0)) for f in facets]
        looked = looked.select(F.array_max(F.array(*off)).alias("off"), (F.col("weight") < LEAST * F.col("flat")).alias("starved"))
        gap, starved = looked.agg(F.coalesce(F.max("off"), F.lit(0.0)), F.coalesce(F.bool_or("starved"), F.lit(False))).first()
        if starved:
            return cells, float("inf")
        if gap <= CLOSE or gap > 0.99 * before:
            break
        before = gap
    return cells, gap


def rake(cells: DataFrame, targets: dict[str, dict[str, float]] | None = None, power: float = 0.7) -> DataFrame:
    """The cells with ``weight``: shares of all tokens that meet every facet's targets.

    ``targets`` gives shares by facet and value; values it leaves out get none.  If no weights
    meet them all, that is an error.  A facet without targets gets its own token shares,
    flattened by ``power``.  Where facets depend on each other, such shares can contradict each
    other or leave next to nothing for some cells; then the cells' own shares are flattened
    instead, which leaves something for each.  ``raked`` says whether the weights come from
    raking.  Facet values must not be null.
    """
    checkpoint_root(cells.sparkSession)
    given = tuple(f for f in FACETS if f in (targets or {}))
    cells = cells.checkpoint()
    few = cells.count() <= FEW_CELLS
    cells = _with_targets(cells.coalesce(1) if few else cells, targets or {}, power, few).withColumn("flat", F.lit(0.0))
    own = F.lit(1.0 if len(given) == len(FACETS) else power)
    flat = _written(_start(cells, F.when(F.col("tokens") > 0, F.pow("tokens", own)).otherwise(0.0), few), few)
    if given:
        flat, gap = _fit(flat, given, few)
        if gap > CLOSE:
            raise ValueError(f"no sample meets the targets for {', '.join(given)} together: a share stays {gap:.2g} of its target away")
    if len(given) == len(FACETS):
        return flat.withColumn("raked", F.lit(True))
    raked, gap = _fit(_start(flat.withColumn("flat", F.col("weight")), F.col("tokens").cast("double"), few), FACETS, few)
    return (raked if gap <= CLOSE else flat).withColumn("raked", F.lit(gap <= CLOSE))


def _scale(cells: DataFrame, share: float) -> float:
    """What to multiply ``ratio`` by so that cells, kept with probability 1 at most, hold ``share`` of all tokens."""
    tokens, weighed = cells.agg(F.sum("tokens"), F.sum(F.when(F.col("ratio") > 0, F.col("tokens")))).first()
    wanted = share * (tokens or 0)
    if wanted >= (weighed or 0):
        return float("inf")
    scale, full = 0.0, -1
    while True:  # each step finds more full cells, or ends
        is_full = F.col("ratio") * F.lit(scale) >= 1
        now, rest = cells.agg(F.coalesce(F.sum(F.when(is_full, F.col("tokens"))), F.lit(0)), F.sum(F.when(~is_full, F.col("ratio") * F.col("tokens")))).first()
        if now <= full or not rest:
            return scale
        scale, full = (wanted - now) / rest, now


def calibrate(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, power: float = 0.7, seed: int = 7, share: float = 1 / 3) -> DataFrame:
    """``docs`` with tokens, raked, probability and kept, where kept documents meet the target shares in expectation.

    The sample has ``share`` of all tokens in expectation, however rare some facet values are.
    Cells too small for their part of it are kept whole, and the others make up for what those
    lack in proportion to their weights.  Cells without a target share are never kept.

    ``docs`` has doc_id, text, source, lang and topic.  Null facet values form a value of
    their own.  Texts without words have no tokens to weigh and are kept as often as their
    cell's other documents, or not at all in a cell without tokens.  Repeated rows share one
    draw.  ``raked`` is false if flattened cells took the place of raking.  Existing columns named
    tokens, raked, probability or kept are replaced; all others stay, whatever their names.
    """
    docs = docs.withColumn("tokens", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long"))
    key = max(docs.columns, key=len) + "_cell"  # longer than any column's name
    named = [F.coalesce(F.col(f).cast("string"), F.lit("\x00none")).alias(f) for f in FACETS]
    cells = rake(docs.select(*named, "tokens").groupBy(*FACETS).agg(F.sum("tokens").alias("tokens")), targets, power)
    cells = cells.withColumn("ratio", F.when(F.col("tokens") > 0, F.coalesce(F.col("weight") / F.col("tokens"), F.lit(0.0))).otherwise(0.0)).checkpoint()
    probability = F.when(F.col("ratio") > 0, F.least(F.lit(1.0), F.col("ratio") * F.lit(_scale(cells, share)))).otherwise(0.0)
    cell = F.struct(*[F.coalesce(F.col(f).cast("string"), F.lit("\x00none")).alias(f) for f in FACETS])
    chance = cells.select(cell.alias(key), "raked", probability.alias("probability"))
    if chance.count() <= FEW_CELLS:
        chance = F.broadcast(chance)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), 11) / F.lit(float(1 << 53))
    return docs.drop("raked", "probability", "kept").withColumn(key, cell).join(chance, key).drop(key).withColumn("kept", draw < F.col("probability"))
