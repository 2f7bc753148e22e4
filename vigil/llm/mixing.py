"""Mixing sources to target weights by hierarchical budgeting.

Documents hang in a tree: domain, then language, then source. A token budget
is handed down the tree by weight. What a branch cannot use, because its texts
may be repeated only so often, goes to its siblings first and to the branches
of its ancestors only when the siblings are full too. Each source then gives
whole passes over its documents and the first part of one more pass, in an
order that seed and pass number decide.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.staging import staged

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class Mix:
    """Target weights by name at each level, the budget as a share of all tokens,
    how often a text may be used, the seed, and for each level the weight of a
    name that isn't listed: without one, it weighs like the lightest listed
    name above 0, or 1 if there is none."""

    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    budget_share: float = 1.0
    max_epochs: int = 1
    seed: int = 17
    unlisted: Mapping[str, float] = field(default_factory=dict)


def token_estimate(text: Column) -> Column:
    """Tokens of a text at four UTF-8 bytes each, the usual size of a
    byte-pair token; null has none."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4).cast("long")


def length_domain(text: Column) -> Column:
    """Domain of a text without a better label: long-form from 2 000 characters."""
    return F.when(F.length(text) >= 2000, "long-form").otherwise("short-form")


def _weight(level: str, mix: Mix) -> Column:
    given = mix.weights.get(level) or {}
    other = F.lit(float(mix.unlisted.get(level, min((w for w in given.values() if w > 0), default=1.0))))
    if not given:
        return other
    table = F.create_map(*[F.lit(x) for name, w in given.items() for x in (name, float(w))])
    return F.coalesce(F.try_element_at(table, F.col(level)), other)


def _shared_out(nodes: DataFrame, parents: list[str], child: str) -> DataFrame:
    """Share each parent's ``given`` among its children in proportion to
    ``weight``, none above its ``room``: all children rise to one level of
    budget per weight, and the full ones stop."""
    ordered = Window.partitionBy(*parents).orderBy(F.col("fill").asc_nulls_last(), child)
    before, rest = ordered.rowsBetween(Window.unboundedPreceding, -1), ordered.rowsBetween(0, Window.unboundedFollowing)
    full = F.coalesce(F.sum("room").over(before), F.lit(0.0))
    return (
        nodes.withColumn("fill", F.try_divide("room", "weight"))
        .withColumn("level", F.try_divide(F.col("given") - full, F.sum("weight").over(rest)))
        .withColumn("level", F.max("level").over(Window.partitionBy(*parents)))
        .withColumn("given", F.least("room", F.col("weight") * F.greatest("level", F.lit(0.0))))
        .drop("fill", "level")
    )


def leaf_budgets(supply: DataFrame, mix: Mix) -> DataFrame:
    """domain, lang, source, tokens (what the source holds) and given (its
    budget) for a table of tokens per source."""
    rooms = supply.withColumn("total", F.sum("tokens").over(Window.partitionBy(F.lit(0))))
    weights = [_weight(level, mix) for level in LEVELS]
    open_leaf = (weights[0] > 0) & (weights[1] > 0) & (weights[2] > 0)
    leaves = rooms.withColumn("room", F.when(open_leaf, F.col("tokens") * float(mix.max_epochs)).otherwise(0.0))
    given = leaves.groupBy(F.lit(0).alias("root")).agg(
        F.least(F.max("total") * mix.budget_share, F.sum("room")).alias("given")
    )
    for depth, level in enumerate(LEVELS):
        parents, path = ["root", *LEVELS[:depth]], ["root", *LEVELS[: depth + 1]]
        nodes = (
            leaves.withColumn("root", F.lit(0)).groupBy(*path).agg(F.sum("room").alias("room"))
            .withColumn("weight", _weight(level, mix))
            .join(given, parents)
        )
        given = _shared_out(nodes, parents, level).select(*path, "given")
    return supply.join(given.drop("root"), list(LEVELS))


def _draw(seed: int, epoch: Column) -> Column:
    return F.xxhash64(F.lit(seed), epoch, F.col("doc_id"))


def mix_plan(docs: DataFrame, mix: Mix, tokens: Column | None = None, domain: Column | None = None) -> DataFrame:
    """Per source: domain, lang, source, tokens, given, epochs (whole passes)
    and last_draw (the end of the part of one more pass; null: none of it)."""
    rows = staged(_labelled(docs, tokens, domain).select("doc_id", *LEVELS, "tokens"), "mix-rows")
    supply = staged(rows.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")), "mix-supply")
    budgets = staged(
        leaf_budgets(supply, mix)
        .withColumn("epochs", F.when(F.col("tokens") > 0, F.floor(F.col("given") / F.col("tokens") + 1e-9))
                    .otherwise(1).cast("long"))
        .withColumn("part", F.col("given") - F.col("epochs") * F.col("tokens")),
        "mix-budgets",
    )
    # The order is cut into 4 096 blocks by its leading bits, so that only the
    # block in which a source's budget ends is summed row by row.
    drawn = (
        rows.withColumnRenamed("tokens", "size").join(budgets, list(LEVELS)).filter("part > 0")
        .withColumn("draw", _draw(mix.seed, F.col("epochs")))
        .withColumn("block", F.shiftright("draw", 52))
    )
    upto = Window.partitionBy(*LEVELS).orderBy("block")
    blocks = (
        drawn.groupBy(*LEVELS, "block").agg(F.sum("size").alias("size"), F.max("part").alias("part"))
        .withColumn("end", F.sum("size").over(upto))
        .withColumn("start", F.col("end") - F.col("size"))
        .filter("start < part and end >= part")
        .select(*LEVELS, "block", "start")
    )
    running = Window.partitionBy(*LEVELS).orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    inside = (
        drawn.join(blocks, [*LEVELS, "block"])
        .withColumn("end", F.col("start") + F.sum("size").over(running))
        # A text on the border is taken when at least half of it fits.
        .filter(F.col("end") - F.col("size") / 2 <= F.col("part"))
        .groupBy(*LEVELS).agg(F.max("draw").alias("last_inside"))
    )
    before = F.shiftleft(F.col("block"), 52) - 1
    ends = blocks.join(inside, list(LEVELS), "left").select(
        *LEVELS, F.coalesce("last_inside", F.when(F.col("block") > -2048, before)).alias("last_draw")
    )
    return staged(budgets.join(ends, list(LEVELS), "left").drop("part"), "mix-plan")


def _labelled(docs: DataFrame, tokens: Column | None, domain: Column | None) -> DataFrame:
    text = F.col("text")
    named = lambda c: F.coalesce(c, F.lit("unknown"))
    return docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        "doc_id",
        named(domain if domain is not None else length_domain(text)).alias("domain"),
        named(F.col("lang")).alias("lang"),
        named(F.col("source")).alias("source"),
        F.coalesce(tokens if tokens is not None else token_estimate(text), F.lit(0)).cast("long").alias("tokens"),
    )


def mixed(docs: DataFrame, mix: Mix, tokens: Column | None = None, domain: Column | None = None) -> DataFrame:
    """The documents of the mix, one row per use: row (all columns of
    ``docs``), doc_id, domain, lang, source, tokens and epoch (from 0).

    ``docs`` needs doc_id, text, lang and source. A null language, source or
    domain counts as "unknown"; sources without any token are used once. Rows
    that repeat a doc_id are taken or left together. The result differs from
    each source's budget by half a text at most. An empty table gives an empty
    result. Texts do not move: only the small plan is joined to them.
    """
    plan = mix_plan(docs, mix, tokens, domain).select(*LEVELS, "epochs", "last_draw")
    taken = _draw(mix.seed, F.col("epochs")) <= F.col("last_draw")
    uses = F.col("epochs") + F.when(taken, 1).otherwise(0)
    return (
        _labelled(docs, tokens, domain).join(plan, list(LEVELS))
        .withColumn("uses", uses).filter("uses > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.col("uses") - 1)))
        .select("row", "doc_id", *LEVELS, "tokens", F.col("epoch").cast("int").alias("epoch"))
    )
