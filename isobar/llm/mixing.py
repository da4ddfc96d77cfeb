"""Mix sources to target weights by repeating each document a Poisson number of times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.column import Column

from isobar.llm.common import stored, table

#: Means up to this size keep exp(-mean) exact enough; larger ones are sums of several draws.
MAX_MEAN = 16.0


def poisson_count(mean: Column, *keys: Column, seed: int) -> Column:
    """A Poisson number with the given mean, fixed by `keys` and `seed`.

    A hash gives a uniform number, and the count is where the Poisson distribution
    function first reaches it.  A mean above MAX_MEAN is split into equal parts whose
    draws are added up.
    """
    parts = F.greatest(F.ceil(mean / MAX_MEAN), F.lit(1)).cast("int")

    def draw(part: Column) -> Column:
        share = mean / parts
        uniform = F.shiftrightunsigned(F.xxhash64(*keys, F.lit(seed), part), 11) / F.lit(float(1 << 53))
        first = F.exp(-share)
        start = F.struct(F.lit(0).alias("count"), first.alias("p"), first.alias("below"))

        def step(s: Column, k: Column) -> Column:
            p = s["p"] * share / k
            return F.when(s["below"] >= uniform, s).otherwise(
                F.struct(k.alias("count"), p.alias("p"), (s["below"] + p).alias("below"))
            )

        # The chance of a count beyond 100 is under 1e-40 for means up to 16.
        return F.aggregate(F.sequence(F.lit(1), F.lit(100)), start, step, lambda s: s["count"])

    return F.when(mean > 0, F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), lambda n, part: n + draw(part))).otherwise(0)


def repetition_rates(docs: DataFrame, targets: dict[str, float] | None, source: str, text: str, epochs: float) -> DataFrame:
    """One row per source: its share of all bytes and how often to repeat its documents."""
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0))).alias("n_bytes"))
    sizes = stored(sizes, "source-sizes")
    if targets is None:
        weight = F.sqrt("n_bytes")
    else:
        named = F.create_map(*[F.lit(x) for kv in targets.items() for x in kv]) if targets else F.lit(None).cast("map<string,double>")
        weight = F.coalesce(named[F.col("source")], F.lit(0.0)).cast("double")
    weighed = sizes.select("source", "n_bytes", weight.alias("weight"))
    totals = weighed.agg(F.sum("n_bytes").alias("b"), F.sum("weight").alias("w")).first()
    scale = epochs * (totals["b"] or 0) / (totals["w"] or 1.0)
    return weighed.select("source", "n_bytes", F.when(F.col("n_bytes") > 0, F.col("weight") * scale / F.col("n_bytes")).otherwise(0.0).alias("rate"))


def mix_sources(
    docs: DataFrame, targets: dict[str, float] | None = None, *, source: str = "source", text: str = "text",
    doc_id: str = "doc_id", epochs: float = 1.0, seed: int = 11, copy_column: str | None = None,
) -> DataFrame:
    """Documents repeated so that each source gets its target share of bytes, in global random order.

    `targets` maps sources to weights; sources it leaves out get none.  Without it a source
    weighs the square root of its bytes, which lifts small sources.  The output has about
    `epochs` times the bytes of the input.  A null source is a source of its own, weighed only
    by the default rule.  A document's count and places depend on its id and text, so repeated
    rows share them; empty and null texts take part with their source's rate.  All columns are
    kept; `copy_column` names an extra one that numbers the copies from 0 and replaces a column of
    that name.
    """
    rates = stored(repetition_rates(docs, targets, source, text, epochs), "source-rates")
    body = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.xxhash64(f"`{text}`").alias("text_hash"))
    rated = body.join(rates, F.col("doc")[source].eqNullSafe(F.col("source")), "left")
    count = poisson_count(F.col("rate"), F.col("doc")[doc_id], F.col("text_hash"), seed=seed)
    repeated = rated.select("doc", "text_hash", count.alias("n")).where("n > 0")
    copies = repeated.select("doc", "text_hash", F.explode(F.sequence(F.lit(1), "n")).alias("copy"))
    order = F.xxhash64(F.col("doc")[doc_id], "text_hash", "copy", F.lit(seed + 1))
    shuffled = copies.select("doc", "copy", order.alias("place")).repartition("place").sortWithinPartitions("place")
    extra = [(F.col("copy") - 1).alias(copy_column)] if copy_column else []
    return shuffled.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c != copy_column], *extra)


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table mixed by the square root of each source's bytes, copies numbered."""
    return mix_sources(table(spark, data_dir, "documents"), copy_column="copy_no")
