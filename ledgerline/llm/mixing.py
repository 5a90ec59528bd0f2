"""Mixing sources to target weights by iterative proportional fitting.

Token counts by source, language and topic are raked: the weights of each
source, language and topic are scaled in turn until all three marginal sums
meet their targets.  A document's weight is the product of its three factors,
and documents are sampled with probabilities in proportion to it, up to 1.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import stage
from ledgerline.llm.text import WORD, let, present

# Targets flatten the natural shares: share ** FLATTEN, scaled to sum to 1.
FLATTEN = 0.9
# Tokens to sample, as a share of all.
KEEP = 0.9
ROUNDS = 50
TOLERANCE = 1e-6
# Part of its target share a group may lack before fewer tokens are drawn.
MISS = 0.01
SEED = 17


def topic_of(text: Column) -> Column:
    """A coarse topic by form: ``short``, ``data``, ``markup`` or ``prose``."""
    size = F.greatest(F.length(text), F.lit(1))
    digits = size - F.length(F.translate(text, "0123456789", ""))
    marks = size - F.length(F.translate(text, "#*$%&|<>{}[]=;", ""))
    return (
        F.when(size < 200, "short").when(digits > 0.05 * size, "data").when(marks > 0.05 * size, "markup").otherwise("prose")
    )


@dataclass(frozen=True)
class Mixture:
    """Fitted factors: ``sources`` is a table of (source, factor).

    A cell's weight is the product of its three factors, and ``total`` times
    that, at most 1, the probability that draws ``total`` tokens in the wanted
    shares.  ``error`` is how far a language's or topic's share is off.
    """

    sources: DataFrame
    langs: Mapping[str, float]
    topics: Mapping[str, float]
    error: float
    total: float


def _lookup(factors: Mapping[str, float], key: Column) -> Column:
    """The factor of a key; a key not in the table has factor 0."""
    pairs = [F.lit(x) for item in factors.items() for x in item]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), key), F.lit(0.0)) if pairs else F.lit(0.0)


def _scaled(shares: Mapping[str, float]) -> dict[str, float]:
    whole = sum(shares.values())
    return {k: v / whole for k, v in shares.items()}


def _sums(cells: Mapping[tuple[str, str], float], at: int) -> dict[str, float]:
    """Sums by language (``at`` 0) or topic (1)."""
    total: dict[str, float] = {}
    for key, value in cells.items():
        total[key[at]] = total.get(key[at], 0.0) + value
    return total


def _flattened(sums: Callable[[float], tuple[float, float]]) -> float:
    """The factor of flattened shares that makes all shares sum to 1.

    ``sums`` takes a factor and gives the shares of groups that cannot supply
    theirs, and the flattened counts of the others.  The factor only grows from
    round to round, as does the number of groups that are held.
    """
    factor, last = 0.0, -1.0
    while factor > last * (1 + 1e-12):
        held, free = sums(factor)
        last, factor = factor, (1 - held) / free if free > 0 else factor
    return factor


def _default_shares(tokens: Mapping[str, float], total: float) -> dict[str, float]:
    """Flattened shares of groups, none above what its tokens give of ``total``."""
    most = {k: v / total if total else inf for k, v in tokens.items()}

    def sums(factor: float) -> tuple[float, float]:
        full = {k for k, v in tokens.items() if factor * v**FLATTEN > most[k]}
        return sum(most[k] for k in full), sum(v**FLATTEN for k, v in tokens.items() if k not in full)

    factor = _flattened(sums)
    return {k: min(factor * v**FLATTEN, most[k]) for k, v in tokens.items()}


def _source_factor(cells: Column, tokens: Column, share: Column, limit: float) -> Column:
    """The factor that gives a source its share, with weights held at ``limit``.

    Cells come lightest first.  Were only the first n below the limit, the
    factor would follow from what the others leave; the largest n whose
    heaviest cell stays below it is right.
    """

    def state_of(free: Column, left: Column, factor: Column) -> Column:
        return F.named_struct(F.lit("free"), free, F.lit("left"), left, F.lit("factor"), factor)

    def add(state: Column, cell: Column) -> Column:
        free, left = state["free"] + cell["tokens"] * cell["weight"], state["left"] - cell["tokens"]
        factor = (share - limit * left) / free
        fits = factor * cell["weight"] <= limit
        return state_of(free, left, F.when(fits, factor).otherwise(state["factor"]))

    start = state_of(F.lit(0.0), tokens.cast("double"), limit / cells[0]["weight"])
    return F.aggregate(cells, start, add, lambda state: state["factor"])


def fit_mixture(
    cells: DataFrame,
    langs: Mapping[str, float] | None = None,
    topics: Mapping[str, float] | None = None,
    sources: DataFrame | None = None,
    total: float = 0.0,
) -> Mixture:
    """Rake the token counts of ``cells`` (source, lang, topic, tokens).

    ``langs``, ``topics`` and ``sources``, a table of (source, share), give
    target shares, by default the flattened natural ones, as far as the groups
    have tokens for them.  Given shares are
    scaled to sum to 1 over what the cells hold; what they leave out gets
    nothing.  There may be any number of sources: their factors stay in a
    table, and each round brings only two sums per language and topic to the
    driver.

    No cell can give more tokens than it has, so with ``total`` tokens to draw
    weights are held at 1 / ``total`` and the others raked around them.
    Where shares are given, ``total`` is lowered to what the scarcest group allows,
    and further, to a tenth of that at most, where only rare combinations could
    meet the shares.  Default shares never lower it.
    """
    cells = cells.where("tokens > 0")
    for name, shares in (("lang", langs), ("topic", topics)):
        if shares is not None:
            cells = cells.where(F.col(name).isin([k for k, v in shares.items() if v > 0]))
    share = F.lit(0.0)
    if sources is not None:
        wanted = sources.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(F.sum("share").cast("double").alias("share"))
        cells, share = cells.join(wanted.where("share > 0"), "source"), F.first("share")
    held = F.collect_list(F.struct("lang", "topic", "tokens")).alias("cells")
    by_source = stage(cells.groupBy("source").agg(F.sum("tokens").alias("tokens"), share.alias("share"), held), "cells")
    sums = by_source.select(F.explode("cells").alias("cell")).groupBy("cell.lang", "cell.topic").agg(F.sum("cell.tokens").alias("tokens")).collect()
    if not sums:
        return Mixture(by_source.select("source", F.lit(0.0).alias("factor")), {}, {}, 0.0, 0.0)

    natural = [_sums({(r.lang, r.topic): r.tokens for r in sums}, at) for at in (0, 1)]
    given = [shares and _scaled({k: shares[k] for k in tokens}) for tokens, shares in zip(natural, (langs, topics))]
    total = min([total, *(natural[at][k] / v for at in (0, 1) if given[at] for k, v in given[at].items())])
    whole = 1.0
    if sources is not None:
        whole, scarcest = by_source.agg(F.sum("share"), F.min(F.col("tokens") / F.col("share"))).first()
        total = min(total, scarcest * whole)
    targets = [given[at] or _default_shares(natural[at], total) for at in (0, 1)]
    if sources is None:
        flat, most = F.pow("tokens", F.lit(FLATTEN)), F.col("tokens") / total if total else F.lit(inf)

        def sums_of_sources(factor: float) -> tuple[float, float]:
            full = factor * flat > most
            return by_source.agg(F.sum(F.when(full, most).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(flat))).first()

        by_source = by_source.withColumn("share", F.least(_flattened(sums_of_sources) * flat, most))
    least, error = total / 10, 1.0
    factors = [dict.fromkeys(tokens, 1.0) for tokens in natural]
    while True:
        limit = 1 / total if total else sys.float_info.max
        for _ in range(ROUNDS):
            weight = lambda c: _lookup(factors[0], c["lang"]) * _lookup(factors[1], c["topic"])
            weighed = F.array_sort(F.transform("cells", lambda c: F.struct(weight(c).alias("weight"), c["tokens"], c["lang"], c["topic"])))
            source_factor = let(weighed, lambda c: _source_factor(c, F.col("tokens"), F.col("share") / whole, limit))
            reached = F.col("factor") * F.col("cell.weight")
            full = reached >= limit
            rows = (
                by_source.select(source_factor.alias("factor"), F.explode(weighed).alias("cell"))
                .groupBy("cell.lang", "cell.topic")
                .agg(
                    F.sum(F.when(full, F.col("cell.tokens") * limit).otherwise(0.0)).alias("full"),
                    F.sum(F.when(full, 0.0).otherwise(F.col("cell.tokens") * reached)).alias("free"),
                )
                .collect()
            )
            fixed, free = ({(r.lang, r.topic): r[name] for r in rows} for name in ("full", "free"))
            last, error, met = error, 0.0, 1.0
            before = [{k: v + _sums(free, at)[k] for k, v in _sums(fixed, at).items()} for at in (0, 1)]
            fitted = Mixture(by_source.select("source", source_factor.alias("factor")), *factors, 0.0, total)
            for at in (0, 1):
                still, loose, scale = _sums(fixed, at), _sums(free, at), {}
                for key, target in targets[at].items():
                    error = max(error, abs(target - before[at][key]))
                    met = min(met, before[at][key] / target)
                    if loose[key] and still[key] < target:
                        scale[key] = (target - still[key]) / loose[key]
                    else:
                        scale[key] = min(1.0, target / (still[key] + loose[key]))
                factors[at] = {k: v * scale[k] for k, v in factors[at].items()}
                free = {k: v * scale[k[at]] for k, v in free.items()}
            stuck = any(fixed.values()) and error > 0.8 * last
            if error < TOLERANCE or stuck:
                break
        asked = any(given) or sources is not None
        if met > 1 - MISS or total <= least or not any(fixed.values()) or not asked:
            return replace(fitted, error=error)
        total = max(least, total * max(0.5, min(0.9, met)))
        error = 1.0


def sample_mixture(
    docs: DataFrame,
    text: str = "text",
    keep: float = KEEP,
    langs: Mapping[str, float] | None = None,
    topics: Mapping[str, float] | None = None,
    sources: DataFrame | None = None,
) -> DataFrame:
    """Add each document's ``topic``, ``tokens``, ``weight``, ``probability`` and ``sampled``.

    ``docs`` has ``doc_id``, ``source`` and ``lang``; a NULL there counts as
    the empty text.  Target shares are those of ``fit_mixture``.  Expected
    sampled tokens are ``keep`` of all, or fewer where the shares cannot be met
    otherwise, since no document is taken twice.  The draw depends on the id
    and text alone, so repeated rows share their fate and a rerun draws the
    same.  Documents without tokens have weight 0 and stay.
    """
    body = present(F.col(text))
    place = F.struct(F.coalesce("source", F.lit("")).alias("source"), F.coalesce("lang", F.lit("")).alias("lang"), topic_of(body).alias("topic"))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", body, F.lit(SEED)), 11) / float(1 << 53)
    counted = docs.withColumns({"_place": place, "tokens": F.regexp_count(body, F.lit(WORD)).cast("long"), "_draw": draw})
    cells = stage(counted.groupBy("_place").agg(F.sum("tokens").alias("tokens")).select("_place.*", "tokens"), "cells")
    fitted = fit_mixture(cells, langs, topics, sources, keep * (cells.agg(F.sum("tokens")).first()[0] or 0))
    weight = F.col("factor") * _lookup(fitted.langs, F.col("lang")) * _lookup(fitted.topics, F.col("topic"))
    weights = stage(cells.join(fitted.sources, "source").select(F.struct("source", "lang", "topic").alias("_place"), weight.alias("weight")), "weights")
    rates = weights.withColumn("probability", F.least(F.lit(1.0), F.col("weight") * fitted.total))
    named = counted.drop("topic", "weight", "probability", "sampled").join(rates, "_place", "left")
    empty = F.col("tokens") == 0
    chance = F.when(empty, 1.0).otherwise(F.coalesce("probability", F.lit(0.0)))
    return named.withColumns(
        {
            "topic": F.col("_place.topic"),
            "weight": F.when(empty, 0.0).otherwise(F.coalesce("weight", F.lit(0.0))),
            "probability": chance,
            "sampled": F.col("_draw") < chance,
        }
    ).drop("_place", "_draw")


def mixing_report(docs: DataFrame) -> DataFrame:
    """Every document's place in the mixture, and whether it is sampled."""
    sampled = sample_mixture(docs.select("doc_id", "text", "source", "lang")).drop("text")
    return sampled.select("doc_id", "source", "lang", "topic", "tokens", "weight", "probability", "sampled")
