"""Mix sources to target weights by weighted fair queueing, using only DataFrame operations.

Each source is a queue of its documents, shuffled and repeated once per epoch. A document's virtual finish time
is its source's cumulative word count up to and including that document, divided by the source's target. Sorting
by finish time keeps the sources in the target proportions throughout the stream, which is then truncated at
the word budget. Both running totals are range-partitioned, so a large source spans many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from morrowcast.errors import SettingsError, require_integer
from morrowcast.functions.sql import literal, quote
from morrowcast.llm.tables import (
    DOCUMENT_KEY,
    join_facts,
    look_up,
    with_row_ids,
    other_columns_hash,
    running_totals,
    unused_column_prefix,
    materialise_shared,
)
from morrowcast.operators.frames import derive, summarise

Weights = Mapping[str | None, float] | Sequence[float]

_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Mix:
    """A sampling plan for a source mix. Planning never shuffles document text; only ``documents`` does.

    ``sources`` has each source's ``weight``, ``source_size`` and ``target``. ``stream`` has one row
    per draw, with its ``epoch`` and zero-based ``position``.
    """

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    stream: DataFrame

    def report(self) -> DataFrame:
        """Return each input row's ``size``, its source's size and target, and the words ``taken`` across all draws."""
        draw_counts = self.sizes.join(
            summarise(self.stream, ["serial"], draws="count(*)"), "serial", "left"
        )
        return look_up(draw_counts, self.sources, "source", "source").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * coalesce(draws, 0) AS taken",
            "source",
        )

    def documents(self, part_draws: int = 10_000) -> DataFrame:
        """Return one input row per draw, with ``epoch`` and ``position``. Sort by ``position`` for training.

        Identical rows share a join key and are shuffled once. Keys with more than ``part_draws`` draws are salted,
        and the row is replicated for each salt value. This reduces skew without changing the result.
        """
        require_integer("part_draws", part_draws, 1)
        join_key = row_key(self.docs)
        draws = self.stream.select(*DOCUMENT_KEY, "epoch", "position")
        skewed_keys = materialise_shared(
            summarise(draws, join_key, draws="count(*)").filter(f"draws > {part_draws}")
        )
        if skewed_keys.isEmpty():
            return join_facts(self.docs, draws, join_key, "inner", once=True)
        unskewed_docs = join_facts(
            self.docs,
            draws.join(skewed_keys, list(join_key), "left_anti"),
            join_key,
            "inner",
            once=True,
        )
        return unskewed_docs.unionByName(
            _join_skewed_draws(self.docs, draws, skewed_keys, part_draws)
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    source_column: str = "source",
    seed: int = 0,
) -> Mix:
    """Plan a stream of at most ``budget_share`` times the corpus word count, divided among sources by weight.

    ``weights`` maps sources to weights, and unlisted sources are excluded. If it is a list, the weights are
    assigned cyclically to the sources in code point order. Each target is capped at ``max_epochs`` times
    its source's size; the excess is redistributed among the other sources by weight.

    Null is treated as a separate source and sorts last. Documents without words are never drawn.
    Duplicate rows are drawn independently. Ties in finish time are broken by source order, and the mix is
    deterministic for the same rows and seed, regardless of partitioning.
    """
    require_integer("max_epochs", max_epochs, 1)
    if (
        budget_share < 0
        or not weights
        or min(weights.values() if isinstance(weights, Mapping) else weights) < 0
    ):
        raise SettingsError(
            "A mix needs at least one weight, and neither weights nor the budget may be negative."
        )
    sizes = with_row_ids(
        docs.selectExpr(
            "doc_id",
            *(f"{expr} AS {name}" for name, expr in row_key(docs).items()),
            f"{quote(source_column)} AS source",
            f"bigint(regexp_count(coalesce(text, ''), {literal(_WORD)})) AS size",
        )
    )
    sources = _with_targets(_weighted_sources(sizes, weights), budget_share, max_epochs)
    word_budget = budget_share * (
        summarise(sources, [], words="sum(source_size)").first().words or 0
    )

    doc_epochs = look_up(sizes, sources, "source", "source").selectExpr(
        *DOCUMENT_KEY,
        "serial",
        "size",
        "source_rank",
        "words_ahead",
        "target",
        f"explode(sequence(0, {max_epochs - 1})) AS epoch",
    )
    shuffled = derive(doc_epochs.filter("size > 0"), lot=shuffle_key(seed))
    cumulative_sizes = running_totals(
        shuffled, ["source_rank", "epoch", "lot", "serial"], served="size"
    ).filter("target > 0")
    scheduled = derive(
        cumulative_sizes, finish=f"(served - {max_epochs} * words_ahead) / target"
    )
    scheduled = materialise_shared(
        scheduled.select(
            *DOCUMENT_KEY, "serial", "size", "source_rank", "epoch", "finish"
        )
    )
    stream = running_totals(
        scheduled, ["finish", "source_rank"], spent="size", position="1"
    )
    return Mix(
        docs,
        sizes,
        sources,
        derive(
            stream.filter(f"spent <= {literal(float(word_budget))}"),
            position="position - 1",
        ),
    )


def shuffle_key(seed: int) -> str:
    """Return a SQL hash of the ``row_key`` columns that randomises a source's row order within each ``epoch``."""
    return f"xxhash64({literal(seed)}, epoch, id, variant)"


def row_key(docs: DataFrame) -> dict[str, str]:
    """Return key expressions that distinguish rows unless they are equal in every column."""
    return DOCUMENT_KEY | {"variant": f"xxhash64(text, {other_columns_hash(docs)})"}


def _join_skewed_draws(
    docs: DataFrame, draws: DataFrame, skewed_keys: DataFrame, part_draws: int
) -> DataFrame:
    """Join skewed rows to their draws with a salted join. Salts per key are capped at the shuffle partition count."""
    join_key = row_key(docs)
    salt_column = unused_column_prefix(docs)
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skewed_keys = skewed_keys.selectExpr(
        *join_key, f"least(ceil(draws / {part_draws}), {num_partitions}) AS parts"
    )
    salts = skewed_keys.selectExpr(
        *join_key, f"explode(sequence(0L, parts - 1)) AS {salt_column}"
    )
    salted_docs = join_facts(
        join_facts(docs, skewed_keys.drop("parts"), join_key, "left_semi"),
        salts,
        join_key,
        "inner",
        once=True,
    )
    salted_draws = derive(
        draws.join(skewed_keys, list(join_key)), part="pmod(xxhash64(position), parts)"
    ).drop("parts")
    # Force a sort-merge join: broadcasting the draws would leave all copies of a row in one task and restore the skew.
    return join_facts(
        salted_docs,
        salted_draws.hint("merge"),
        join_key | {"part": salt_column},
        "inner",
    ).drop(salt_column)


def _weighted_sources(sizes: DataFrame, weights: Weights) -> DataFrame:
    totals = derive(
        summarise(sizes, ["source"], source_size="sum(size)"), unnamed="source IS NULL"
    )
    ranked = running_totals(
        totals, ["unnamed", "source"], source_rank="1", words_ahead="source_size"
    )
    if isinstance(weights, Mapping):
        cases = (
            f"WHEN source <=> {literal(name)} THEN {literal(float(value))}"
            for name, value in weights.items()
        )
        weight_expr = f"CASE {' '.join(cases)} ELSE 0 END"
    else:
        weight_expr = f"{literal([float(value) for value in weights])}[int((source_rank - 1) % {len(weights)})]"
    return materialise_shared(
        derive(
            ranked, weight=weight_expr, words_ahead="words_ahead - source_size"
        ).drop("unnamed")
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until uncapped sources use up the budget."""
    level = 0.0
    capacity_expr = f"{max_epochs} * source_size"
    while True:
        is_capped = f"{capacity_expr} <= {literal(level)} * weight"
        remaining_budget = f"{literal(float(budget_share))} * sum(source_size) - sum(if({is_capped}, {capacity_expr}, 0))"
        next_level = (
            summarise(
                sources,
                [],
                level=f"try_divide({remaining_budget}, sum(if({is_capped}, 0, weight)))",
            )
            .first()
            .level
        )
        if next_level is None or next_level <= level:
            return derive(
                sources,
                target=f"least(double({capacity_expr}), {literal(level)} * weight)",
            )
        level = next_level
