"""Mix sources to target weights using dependent rounding (pivotal sampling).

All documents in a source have the same expected number of copies, derived from its target. The
fractional parts are rounded in pairs: fractional word mass moves at random between two documents,
preserving both expectations and their sum, until one has a whole number of copies. The other is
then paired with the next document (Deville and Tillé, "Unequal probability sampling without
replacement through a splitting method", 1998). This runs as a tree reduction with a small fan-in,
so a source of any size is distributed across all tasks. Long documents are rounded first and
their residual carries over to the short ones, so the final rounding error comes from a short
document. The implementation uses only Spark SQL expressions.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.draws import fast_uniform
from starmart.functions.values import clamp, case_when
from starmart.llm.identity import hint_shuffle_hash, deduplicate_by_id
from starmart.operators.joins import join_lookup
from starmart.operators.numbering import number_rows
from starmart.operators.tables import union_all
from starmart.scratch import keeps_only_result, materialize, store_with_metrics

# Adds a ``weight`` column to a DataFrame with ``source`` and ``source_size`` columns.
WeightFunction = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SETTLED_SCHEMA = "array<struct<id: bigint, size: bigint, extra: boolean>>"


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. The key None matches documents with a null source."""
    cases = [
        (F.col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", case_when(cases, default))


def tempered_weights(exponent: float) -> WeightFunction:
    """Weight sources by size raised to ``exponent``: 1 is proportional and 0 is uniform."""
    return lambda sources: sources.withColumn(
        "weight", F.pow("source_size", F.lit(exponent))
    )


def round_robin_weights(*weights: float) -> WeightFunction:
    """Assign the weights round-robin to sources sorted by code point, with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = number_rows(
            sources, [F.asc_nulls_last("source")], "rank", start=0
        ).rows
        weight_idx = (F.col("rank") % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.get(F.lit(list(weights)), weight_idx)
        ).drop("rank")

    return add_weights


@keeps_only_result
def plan_mix(
    docs: DataFrame,
    weights: WeightFunction,
    *,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute the number of copies of each document to include in the mix.

    Sizes are word counts. A total of ``budget`` times the corpus size is allocated to sources by
    weight. Each target is capped at ``max_copies`` times the source size, and the excess is
    redistributed to the other sources. Returns the id, ``size``, ``source_size``, ``target`` (per
    source), ``taken`` (words across all copies), ``source`` and ``copies``. A source deviates from
    its target by at most half its mean document size, or half its longest document if the other
    documents cannot absorb the residual.

    Null is treated as a separate source. Null or empty texts have size 0 and no copies. Rows with
    a null id are dropped and the rest are deduplicated by id. Empty input produces empty output.
    """
    if fan_in < 2:
        raise ValueError("a node of the tree must combine at least two documents")
    word_count = F.zeroifnull(F.regexp_count(text_col, F.lit(_WORD_PATTERN)))
    doc_sizes = materialize(
        deduplicate_by_id(docs, id_col, text_col).select(
            F.col(id_col).cast("bigint").alias("id"),
            F.struct(F.col(source_col).alias("source")).alias("key"),
            word_count.cast("bigint").alias("size"),
        )
    )
    source_totals = doc_sizes.groupBy("key").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    sources, metrics = store_with_metrics(
        materialize,
        weights(source_totals.withColumn("source", F.col("key.source"))),
        words=F.sum("source_size"),
        most_documents=F.max("documents"),
    )

    words_per_weight = _solve_words_per_weight(
        sources, budget * (metrics["words"] or 0), max_copies
    )
    target = F.least(
        F.col("weight") * words_per_weight, F.col("source_size") * float(max_copies)
    )
    quota = F.struct(
        "source", "source_size", "documents", target.alias("target")
    ).alias("quota")
    quotas = sources.select("key", quota)

    sampling_rate = F.zeroifnull(F.try_divide("quota.target", "quota.source_size"))
    is_long = F.col("size") > F.col("quota.source_size") / F.col("quota.documents")
    apply_rounding = partial(
        _apply_dependent_rounding,
        most_documents=metrics["most_documents"] or 0,
        fan_in=fan_in,
        seed=seed,
    )
    long_docs = apply_rounding(
        join_lookup(doc_sizes, quotas, "key").filter(is_long), sampling_rate % 1
    )
    residual_quotas = materialize(
        _with_residual_fractions(quotas, long_docs, sampling_rate % 1)
    )
    short_docs = apply_rounding(
        join_lookup(doc_sizes, residual_quotas, "key").filter(~is_long),
        F.col("fraction"),
    )

    copies = F.when(
        F.col("size") > 0, F.floor(sampling_rate) + F.col("extra").cast("int")
    ).otherwise(0)
    return long_docs.unionByName(short_docs).select(
        F.col("id").alias(id_col),
        "size",
        "quota.source_size",
        "quota.target",
        (copies * F.col("size")).alias("taken"),
        "quota.source",
        copies.alias("copies"),
    )


def apply_mix(
    docs: DataFrame, plan: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Replicate each document by its copy count from ``plan_mix``, preserving all columns."""
    rows = deduplicate_by_id(docs, id_col, text_col).select(
        F.col(id_col).alias("id"), F.struct("*").alias("row")
    )
    copy_counts = plan.filter(F.col("copies") > 0).select(
        F.col(id_col).alias("id"), "copies"
    )
    copy_number = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return (
        rows.join(hint_shuffle_hash(copy_counts), "id")
        .withColumn("copy", copy_number)
        .select("row.*")
    )


def _solve_words_per_weight(
    sources: DataFrame, target_words: float, max_copies: int
) -> float:
    """Find the words per unit weight at which the capped source targets sum to ``target_words``.

    Uses water-filling: each iteration excludes sources that have reached their cap, which raises
    the rate for the rest.
    """
    rate = 0.0
    while True:
        is_capped = F.col("weight") * rate >= F.col("source_size") * max_copies
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)) * max_copies,
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38, 18)"))),
        ).first()
        if (
            not uncapped_weight
            or (next_rate := (target_words - capped_words) / float(uncapped_weight))
            <= rate
        ):
            return rate
        rate = next_rate


def _with_residual_fractions(
    quotas: DataFrame, rounded_docs: DataFrame, fraction: Column
) -> DataFrame:
    """Add the ``fraction`` a source's remaining documents need to offset the rounding error."""
    rounded_totals = rounded_docs.groupBy(F.struct("quota.source").alias("key")).agg(
        F.sum("size").alias("words"),
        F.sum(F.when(F.col("extra"), F.col("size"))).alias("extra"),
    )
    residual_words = fraction * F.col("quota.source_size") - F.zeroifnull("extra")
    residual_fraction = F.zeroifnull(
        F.try_divide(residual_words, F.col("quota.source_size") - F.zeroifnull("words"))
    )
    joined = quotas.join(rounded_totals, "key", "left")
    return joined.select(
        "key", "quota", clamp(residual_fraction, 0, 1).alias("fraction")
    )


def _apply_dependent_rounding(
    documents: DataFrame, fraction: Column, most_documents: int, fan_in: int, seed: int
) -> DataFrame:
    """Round each document's fractional copy, setting ``extra`` if it is rounded up.

    Each level of the tree reduction rounds all but one document per node. The last document in a
    source cannot be paired, so its fraction is rounded to the nearest integer.
    """
    pending = documents.select(
        "quota", "id", "size", (fraction * F.col("size")).alias("mass")
    )
    rounded_by_level, subtree_size = [], 1
    while subtree_size < most_documents:
        subtree_size *= fan_in
        node_id = F.floor(
            fast_uniform(seed, f"node {subtree_size}", "id")
            * F.ceil(F.col("quota.documents") / subtree_size)
        )
        entry = F.struct(
            fast_uniform(seed, f"turn {subtree_size}", "id").alias("turn"),
            fast_uniform(seed, f"coin {subtree_size}", "id").alias("coin"),
            F.struct("id", "size", "mass").alias("entrant"),
        )
        nodes = materialize(
            pending.groupBy("quota", node_id)
            .agg(F.array_sort(F.collect_list(entry)).alias("entries"))
            .select("quota", _reduce_pivotal_sampling(F.col("entries")).alias("result"))
        )
        rounded_by_level.append(nodes.select("quota", F.inline("result.settled")))
        pending = nodes.select("quota", "result.holder.*")
    should_round_up = (2 * F.col("mass") >= F.col("size")).alias("extra")
    return union_all(
        [*rounded_by_level, pending.select("quota", "id", "size", should_round_up)]
    )


def _reduce_pivotal_sampling(entries: Column) -> Column:
    """Reduce entries to one pending document (``holder``) and the rounded ones (``settled``)."""
    initial_state = F.struct(
        entries[0]["entrant"].alias("holder"),
        F.array().cast(_SETTLED_SCHEMA).alias("settled"),
    ).cast(
        f"struct<holder: struct<id: bigint, size: bigint, mass: double>, settled: {_SETTLED_SCHEMA}>"
    )
    return F.aggregate(
        F.slice(entries, 2, F.size(entries)), initial_state, _pivotal_sampling_step
    )


def _pivotal_sampling_step(state: Column, entry: Column) -> Column:
    """Move a pair's mass to a random one of them, up to its size, preserving both expectations."""
    current = state["holder"]
    incoming = entry["entrant"]
    total_mass = current["mass"] + incoming["mass"]
    max_mass = F.least(total_mass, current["size"])
    min_mass = F.greatest(total_mass - incoming["size"], F.lit(0.0))
    is_current_selected = (
        entry["coin"] * (max_mass - min_mass) < current["mass"] - min_mass
    )

    def build_state(
        rounded: Column, extra: bool, pending: Column, mass: Column
    ) -> Column:
        outcome = rounded.dropFields("mass").withField("extra", F.lit(extra))
        return F.struct(
            pending.withField("mass", mass).alias("holder"),
            F.concat(state["settled"], F.array(outcome)).alias("settled"),
        )

    def transfer_mass(receiver: Column, donor: Column) -> Column:
        rounded_up = build_state(receiver, True, donor, total_mass - receiver["size"])
        return F.when(total_mass >= receiver["size"], rounded_up).otherwise(
            build_state(donor, False, receiver, total_mass)
        )

    return F.when(is_current_selected, transfer_mass(current, incoming)).otherwise(
        transfer_mass(incoming, current)
    )
