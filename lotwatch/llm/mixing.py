"""Mix sources to target weights by entropy balancing.

Every document gets a rate: the number of times its words are wanted in the mix. Of all rates that
give each source its target number of words and stay within a limit, those nearest to one copy per
document (in relative entropy) are exponentials of the document's size, exp(lambda * size), cut at
the limit, with one lambda per source. Newton's method finds all lambdas at once over counts of
equal sizes, which Spark aggregates in each round. The rates are then rounded to whole copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from lotwatch.llm.words import count_words
from lotwatch.sources.tables import read_table

WEIGHTS = (5, 2, 1)
TOTAL = 1.5
MOST_COPIES = 2

ROUNDS = 40
TOLERANCE = 1e-6
CORRECTIONS = 3
_UNIT = 1_000_000
_SLOTS = 64


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, total: float = TOTAL, most_copies: int = MOST_COPIES
) -> DataFrame:
    """``docs`` as a struct ``row`` with size, source_size, target, copies and taken.

    size is the number of words (null text: 0), source_size that of the whole source. Sources in
    code point order, null last, take the weights in turn, over and over, and share ``total`` times
    all words. No source gets more than ``most_copies`` times its words; what it can't take goes to
    the others by weight. copies is how often the document is in the mix, 0 to ``most_copies``, and
    taken its words times copies. A source's taken words differ from its target by less than a
    document. The same rows give the same mix in every run; rows alike in doc_id, source and text
    get the same copies. Documents without words have no copies.
    """
    keyed = docs.select(
        F.struct(*docs.columns).alias("row"), "doc_id", "source", F.xxhash64("text").alias("version"), count_words(F.col("text")).alias("size")
    )
    units = keyed.drop("row").groupBy("doc_id", "source", "version", "size").agg(F.count("*").alias("rows")).checkpoint()
    sources = _targets(units, weights, total, most_copies).checkpoint()
    rates = _tilts(units, sources, most_copies)
    planned = _whole_copies(units, rates, most_copies)

    found = planned.select(*[F.col(name).alias(f"_{name}") for name in ("doc_id", "source", "version", "copies", "source_size", "target")])
    same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in ("doc_id", "source", "version")]
    return keyed.join(found, same[0] & same[1] & same[2]).select(
        "row",
        "size",
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        F.col("_copies").alias("copies"),
        (F.col("size") * F.col("_copies")).alias("taken"),
    )


def run_mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of the documents table: size, source size, target and words taken per document."""
    mix = mix_sources(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    return mix.select("row.doc_id", "size", "source_size", "target", "taken", "copies", "row.source")


def _targets(units: DataFrame, weights: Sequence[float], total: float, most_copies: int) -> DataFrame:
    """One row per source: source_size and target.

    Sharing what full sources leave, again and again, ends where every target is the lesser of the
    source's limit and its weight times one common factor. Sources fill up in the order of limit
    per weight; the factor is largest where exactly the sources that fill up are counted as full.
    """
    turn = F.array(*[F.lit(float(w)) for w in weights])
    sources = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    ranked = sources.withColumn("weight", turn[(F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)])
    limit = F.col("source_size") * F.lit(float(most_copies))
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(F.lit(1))
    factor = F.try_divide(
        F.sum("source_size").over(every) * total - F.coalesce(F.sum(limit).over(before), F.lit(0.0)),
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)),
    )
    return (
        ranked.withColumn("factor", factor)
        .withColumn("factor", F.max("factor").over(every))
        .select("source", "source_size", F.least(limit, F.col("factor") * F.col("weight")).alias("target"))
    )


def _rate(most_copies: int) -> Column:
    """The copies wanted of a document: exp(lambda * x) up to the limit, x being its size over its source's typical size."""
    return F.when(F.col("full"), F.lit(float(most_copies))).otherwise(
        F.exp(F.least(F.col("tilt") * F.col("size") / F.col("typical"), F.log(F.lit(float(most_copies)))))
    )


def _tilts(units: DataFrame, sources: DataFrame, most_copies: int) -> DataFrame:
    """Per source, the lambda (tilt) whose rates give its target, found by Newton steps inside a shrinking bracket."""
    sizes = units.where("size > 0").groupBy(F.col("source").alias("of"), "size").agg(F.sum("rows").alias("docs")).checkpoint()
    typical = sizes.groupBy(F.col("of").alias("s")).agg(
        (F.sum(F.col("docs") * F.col("size") * F.col("size").cast("double")) / F.sum(F.col("docs") * F.col("size"))).alias("typical")
    )
    state = (
        sources.join(typical, F.col("source").eqNullSafe(F.col("s")))
        .drop("s")
        .withColumn("full", F.col("target") >= F.col("source_size") * float(most_copies) * (1 - 1e-9))
        .withColumn("tilt", F.log(F.greatest(F.col("target") / F.col("source_size"), F.lit(1e-12))))
        .withColumns({"low": F.lit(None).cast("double"), "high": F.lit(None).cast("double"), "off": F.lit(1.0)})
        .checkpoint()
    )
    few = _few(state)
    log_rate = F.col("tilt") * F.col("size") / F.col("typical")
    words = F.col("docs") * F.col("size") * _rate(most_copies)
    free = log_rate < F.log(F.lit(float(most_copies)))
    for _ in range(ROUNDS):
        found = (
            sizes.join(F.broadcast(state) if few else state, F.col("of").eqNullSafe(F.col("source")))
            .groupBy(F.col("of").alias("s"))
            .agg(
                F.sum(words).alias("got"),
                F.sum(F.when(free, words * F.col("size") / F.col("typical")).otherwise(0.0)).alias("slope"),
            )
        )
        gap = F.log(F.col("target") / F.col("got"))
        step = F.col("tilt") + gap * F.try_divide(F.col("got"), F.col("slope"))
        outside = step.isNull() | (step <= F.col("low")) | (step >= F.col("high"))
        middle = F.when(
            F.col("low").isNotNull() & F.col("high").isNotNull(), (F.col("low") + F.col("high")) / 2
        ).otherwise(F.col("tilt") + F.signum(gap) * (1 + F.abs("tilt")))
        state = (
            state.join(found, F.col("source").eqNullSafe(F.col("s")))
            .withColumns(
                {
                    "off": F.when(F.col("full"), 0.0).otherwise(F.abs(gap)),
                    "low": F.when(gap > 0, F.col("tilt")).otherwise(F.col("low")),
                    "high": F.when(gap < 0, F.col("tilt")).otherwise(F.col("high")),
                }
            )
            .withColumn("tilt", F.when(F.col("off") <= TOLERANCE, F.col("tilt")).when(F.coalesce(outside, F.lit(False)), middle).otherwise(step))
            .drop("s", "got", "slope")
            .checkpoint()
        )
        if (state.agg(F.max("off")).first()[0] or 0) <= TOLERANCE:
            break
    return state.withColumn("tilt", F.round("tilt", 9))


def _few(sources: DataFrame, limit: int = 10_000) -> bool:
    """Whether the sources are few enough for tables about them to be sent to every executor."""
    return sources.limit(limit + 1).count() <= limit


def _whole_copies(units: DataFrame, rates: DataFrame, most_copies: int) -> DataFrame:
    """Round rates to copies, then mend what a source lacks or has too much.

    Along a fixed order, larger documents first, a document gets the whole copies that the running
    sum of its source's rates passes at it. The words still missing or in excess are mended with
    single copies, again larger documents first, as long as they fit.
    """
    sources = rates.select(F.col("source").alias("s"), "source_size", "target", "full", "tilt", "typical")
    few = _few(sources)
    per_class = max(_SLOTS, units.count() // 1_000_000)
    words = F.col("size") * F.col("rows")
    order = F.xxhash64("doc_id", "version", F.lit(1))
    wanted = (
        units.join(F.broadcast(sources) if few else sources, F.col("source").eqNullSafe(F.col("s")), "left")
        .withColumn("rate", F.when(F.col("size") > 0, F.round(_rate(most_copies) * _UNIT)).otherwise(0).cast("long"))
        .withColumn("order", order)
        .withColumn("slot", (64 - F.floor(F.log2(F.greatest(words, F.lit(1))))) * per_class + F.pmod("order", F.lit(per_class)))
        .drop("s", "full", "tilt", "typical")
    )
    planned = (
        _running_sum(wanted, F.col("rate"), few)
        .withColumn("copies", F.floor((F.col("upto") + _UNIT // 2) / _UNIT) - F.floor((F.col("upto") - F.col("rate") + _UNIT // 2) / _UNIT))
        .drop("rate")
        .checkpoint()
    )
    for _ in range(CORRECTIONS):
        gaps = planned.groupBy(F.col("source").alias("s")).agg(
            F.round(F.first("target") - F.sum(words * F.col("copies"))).cast("long").alias("gap")
        )
        open_rows = planned.drop("upto").join(F.broadcast(gaps) if few else gaps, F.col("source").eqNullSafe(F.col("s"))).drop("s")
        fits = (words > 0) & (words <= F.abs("gap")) & F.when(F.col("gap") > 0, F.col("copies") < most_copies).otherwise(F.col("copies") > 0)
        planned = (
            _running_sum(open_rows, F.when(fits, words).otherwise(0), few)
            .withColumn("copies", F.col("copies") + F.when(fits & (F.col("upto") <= F.abs("gap")), F.signum("gap")).otherwise(0).cast("long"))
            .drop("gap")
            .checkpoint()
        )
    return planned


def _running_sum(rows: DataFrame, value: Column, few: bool) -> DataFrame:
    """``rows`` with the sum of ``value`` up to each row (upto) along slot and order within its source.

    A source of any size is spread over its slots: their totals are added up first, so that no task
    sorts all rows of one source.
    """
    rows = rows.withColumn("value", value)
    totals = rows.groupBy(F.col("source").alias("s"), F.col("slot").alias("t")).agg(F.sum("value").alias("total"))
    before = Window.partitionBy("s").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("s", "t", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("source", "slot").orderBy("order", "doc_id", "version").rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.withColumn("upto", F.sum("value").over(inside))
        .join(F.broadcast(starts) if few else starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("slot") == F.col("t")))
        .withColumn("upto", F.col("upto") + F.col("start"))
        .drop("s", "t", "start", "value")
    )
