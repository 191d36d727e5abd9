"""Score texts with a hierarchical Pitman-Yor bigram model (Teh, 2006).

In Chinese restaurant process terms, each context word has a restaurant whose customers are the
words that follow it. Each of its tables is a customer of one shared root restaurant, whose base
distribution is uniform over the vocabulary plus one unknown word. Seatings are sampled by blocked
Gibbs sweeps, one Spark job per sweep: the pair shards resample the context restaurants given the
root, then the word shards aggregate the table counts, resample the root and draw the rates for the
next sweep. Each restaurant is partitioned across all pair shards, so frequent contexts cause no
skew. A word's probability is its mean predictive probability over the sampled seatings.
"""

from dataclasses import dataclass
from functools import partial
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from shelftalk.llm.arrays import distinct, lengths_to_offsets, sum_by_group
from shelftalk.llm.bigram_counts import (
    FREQUENCY_DTYPE,
    ONCE,
    REPEATEDLY,
    BigramCounts,
    BlockTokens,
)
from shelftalk.llm.blocks import (
    BLOCK_BYTES,
    MESSAGE_SCHEMA,
    Blocks,
    Columns,
    unpack_messages,
    pack_messages,
    hash_to_shard,
)
from shelftalk.llm.seating import Prior
from shelftalk.operators.joins import union_batches
from shelftalk.operators.profiling import observe_metrics
from shelftalk.sources.scratch import materialize, drop_scratch_tables

CONTEXT_PRIOR = Prior(discount=0.8, strength=10.0)
ROOT_PRIOR = Prior(discount=0.5, strength=10.0)
BURN_IN = 3
SAMPLES = 3

_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double, perplexity double"
)
_TABLE_COUNTS_DTYPE = np.dtype([("key", "u8"), ("as_context", "i8"), ("as_dish", "i8")])
_RATES_DTYPE = np.dtype([("opening", "f4"), ("root_mass", "f4")])
_SEATING_DTYPE = np.dtype(
    [("context_tables", "i8"), ("customers", "i8"), ("tables", "i8")]
)
_OWN_MASS_DTYPE = np.dtype([("mass", "f4")])


class _RootTotals(NamedTuple):
    """Root restaurant totals after a sweep, plus the training vocabulary size and token count."""

    customers: int = 0
    tables: int = 0
    words: int = 0
    tokens: int = 0


# Each word shard's seating row holds its partial totals; these columns are null in rate rows.
_SWEEP_SCHEMA = ", ".join(
    [MESSAGE_SCHEMA, *(f"{name} long" for name in _RootTotals._fields)]
)


def score_documents(
    documents: DataFrame,
    training: Column,
    context_prior: Prior = CONTEXT_PRIOR,
    root_prior: Prior = ROOT_PRIOR,
    burn_in: int = BURN_IN,
    samples: int = SAMPLES,
    seed: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where ``training`` is true, then score every row.

    Tokens are ASCII-lowercased words, identified by a 64-bit hash, plus one end token per text; a
    null or empty text has only the end token. Returns ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (seen in training), ``train_tokens``, the log10 probabilities ``base_score``
    (add-one unigram) and ``score``, and ``perplexity``.

    A null ``training`` is treated as false. Duplicate rows count once per occurrence. With no
    training rows, every token maps to the unknown word and scores 0. Scores are deterministic for
    the same rows and ``seed``, regardless of partitioning.
    """
    if burn_in < 0 or samples < 1:
        raise ValueError(
            "at least one sample is needed, and burn_in cannot be negative"
        )
    is_training = coalesce(training, lit(False)).alias("training")
    blocks = Blocks.cut(documents.select("doc_id", "text", is_training), block_bytes)
    sampler = _Sampler(context_prior, root_prior, samples, seed, blocks.count_shards())
    counts = BigramCounts.of(blocks, sampler.shards)

    sweeps, totals_by_sweep = {}, {}
    for sweep_id in range(burn_in + samples + 1):
        sweeps[sweep_id], totals_by_sweep[sweep_id] = _run_sweep(
            sampler,
            counts,
            sweep_id,
            sweeps.get(sweep_id - 1),
            totals_by_sweep.get(sweep_id - 1, _RootTotals()),
        )
        if 0 < sweep_id <= burn_in:
            drop_scratch_tables(sweeps.pop(sweep_id - 1))

    # Pair seatings are not persisted, so recompute them from the same rates and seed.
    sample_sweeps = range(burn_in + 1, burn_in + samples + 1)
    rates = _union_with_tags(
        {
            sweep_id: _filter_rate_rows(sweeps[sweep_id - 1])
            for sweep_id in sample_sweeps
        }
    )
    seatings = _union_with_tags(
        {
            sweep_id: sweeps[sweep_id].dropna(subset=["tables"])
            for sweep_id in sample_sweeps
        }
    )
    pair_responses = counts.pairs.receive(
        rates, partial(sampler.answer_pairs, sample_sweeps, totals_by_sweep)
    )
    pair_responses = materialize(pair_responses)
    seatings = materialize(seatings)
    drop_scratch_tables(counts.pairs.table, *sweeps.values())

    responses = {
        "frequencies": counts.frequencies,
        "pairs": pair_responses,
        "words": counts.words.receive(
            seatings, partial(sampler.answer_words, sample_sweeps, totals_by_sweep)
        ),
    }
    score_block = partial(sampler.score, totals_by_sweep[0])
    scores = materialize(
        blocks.receive(_union_with_tags(responses), score_block, _SCORE_SCHEMA)
    )
    drop_scratch_tables(
        blocks.table, counts.frequencies, counts.words.table, pair_responses, seatings
    )
    return scores


def _run_sweep(
    sampler: "_Sampler",
    counts: BigramCounts,
    sweep_id: int,
    prev_sweep: DataFrame | None,
    root_totals: _RootTotals,
) -> tuple[DataFrame, _RootTotals]:
    """Run and materialize one Gibbs sweep, given ``prev_sweep`` and its ``root_totals``."""
    if prev_sweep is None:
        table_counts = counts.pairs.map(sampler.send_first_tables)
    else:
        table_counts = counts.pairs.receive(
            _filter_rate_rows(prev_sweep),
            partial(sampler.send_new_tables, sweep_id, root_totals),
        )
    sweep = counts.words.receive(
        table_counts, partial(sampler.reseat_root, sweep_id, root_totals), _SWEEP_SCHEMA
    )
    sweep, observation = observe_metrics(
        sweep, **{name: F.sum(name) for name in _RootTotals._fields}
    )
    return materialize(sweep), _RootTotals(
        *(observation.get[name] or 0 for name in _RootTotals._fields)
    )


def _filter_rate_rows(sweep: DataFrame) -> DataFrame:
    return sweep.filter(col("tables").isNull())


def _union_with_tags(dfs_by_tag: dict[int | str, DataFrame]) -> DataFrame:
    return union_batches(
        *(df.withColumn("tag", lit(tag)) for tag, df in dfs_by_tag.items())
    )


def _filter_by_tag(received: pa.Table, tag: int | str) -> pa.Table:
    return received.filter(pc.equal(received["tag"], tag))


@dataclass(frozen=True)
class _Sampler:
    """Gibbs sampling and scoring steps. Each step runs on a single shard or block."""

    context: Prior
    root: Prior
    samples: int
    seed: int
    shards: int

    def _random(self, *stream: int) -> np.random.Generator:
        """Return a generator seeded per step, so that rerunning a step is deterministic."""
        return np.random.default_rng([self.seed, *stream])

    def _unseated_mass(self, root_totals: _RootTotals) -> float:
        """Return the mass that every word, known or not, gets from the root's base distribution."""
        return self.root.parent_mass(root_totals.tables) / (root_totals.words + 1)

    def _root_probability(
        self, own_mass: np.ndarray, root_totals: _RootTotals
    ) -> np.ndarray:
        return (own_mass + self._unseated_mass(root_totals)) / (
            self.root.strength + root_totals.customers
        )

    def _reseat_pairs(
        self,
        sweep_id: int,
        root_totals: _RootTotals,
        shard: int,
        pairs: SimpleNamespace,
        received: pa.Table,
    ) -> np.ndarray:
        rates = unpack_messages(received, _RATES_DTYPE)
        parent_probability = self._root_probability(
            rates.root_mass.astype(float), root_totals
        )
        pair_rates = rates.opening[pairs.context] * parent_probability[pairs.dish]
        return self.context.draw_tables(
            pairs.customers, pair_rates, self._random(1, sweep_id, shard)
        )

    def send_first_tables(self, shard: int, pairs: SimpleNamespace) -> Columns:
        """Initialize each pair with one table and send the counts to the word shards."""
        return self._send_tables(shard, pairs, np.ones_like(pairs.customers))

    def send_new_tables(
        self,
        sweep_id: int,
        root_totals: _RootTotals,
        shard: int,
        pairs: SimpleNamespace,
        received: pa.Table,
    ) -> Columns:
        """Resample pair table counts from the received rates and send them to the word shards."""
        table_counts = self._reseat_pairs(sweep_id, root_totals, shard, pairs, received)
        return self._send_tables(shard, pairs, table_counts)

    def _send_tables(
        self, shard: int, pairs: SimpleNamespace, table_counts: np.ndarray
    ) -> Columns:
        return pack_messages(
            _TABLE_COUNTS_DTYPE,
            hash_to_shard(pairs.words, self.shards),
            shard,
            key=pairs.words,
            as_context=sum_by_group(pairs.context, table_counts, len(pairs.words)),
            as_dish=sum_by_group(pairs.dish, table_counts, len(pairs.words)),
        )

    def reseat_root(
        self,
        sweep_id: int,
        root_totals: _RootTotals,
        shard: int,
        words: SimpleNamespace,
        received: pa.Table,
    ) -> Columns:
        """Resample the root from the context table counts and send new rates to the pair shards."""
        messages = unpack_messages(received, _TABLE_COUNTS_DTYPE)
        num_words = len(words.key)
        word_indices = np.searchsorted(words.key, messages.key)
        context_tables = words.as_context + sum_by_group(
            word_indices, messages.as_context, num_words
        )
        customer_counts = words.as_dish + sum_by_group(
            word_indices, messages.as_dish, num_words
        )

        # The root is a single restaurant, so every shard must draw the same rate for it.
        opening_rate = (
            self.root.draw_opening_rate(root_totals.tables, self._random(2, sweep_id))
            if sweep_id
            else 0
        )
        rng = self._random(3, sweep_id, shard)
        table_counts = self.root.draw_tables(
            customer_counts, opening_rate / (root_totals.words + 1), rng
        )

        seating = {
            "context_tables": context_tables,
            "customers": customer_counts,
            "tables": table_counts,
        }
        seating_row = pa.table(
            pack_messages(_SEATING_DTYPE, np.full(num_words, shard), shard, **seating)
        )
        shard_totals = _RootTotals(
            customer_counts.sum(),
            table_counts.sum(),
            (words.count > 0).sum(),
            words.count.sum(),
        )
        for name, total in shard_totals._asdict().items():
            seating_row = seating_row.append_column(name, [[total]])
        rates = pack_messages(
            _RATES_DTYPE,
            messages.sender,
            shard,
            opening=self.context.draw_opening_rate(context_tables, rng)[word_indices],
            root_mass=rng.gamma(self.root.own_mass(customer_counts, table_counts))[
                word_indices
            ],
        )
        rows = pa.concat_tables(
            [seating_row, pa.table(rates)], promote_options="default"
        )
        return dict(zip(rows.column_names, rows.columns))

    @property
    def _prediction(self) -> np.dtype:
        per_sample = ("f4", (self.samples,))
        return np.dtype(
            [
                ("count", "i8"),
                ("parent_mass", *per_sample),
                ("root_probability", *per_sample),
            ]
        )

    def answer_pairs(
        self,
        sample_sweeps: range,
        totals_by_sweep: dict,
        shard: int,
        pairs: SimpleNamespace,
        received: pa.Table,
    ) -> Columns:
        """Send the blocks each repeated pair's discounted count, averaged over the samples."""
        table_count_sums = sum(
            self._reseat_pairs(
                sweep_id,
                totals_by_sweep[sweep_id - 1],
                shard,
                pairs,
                _filter_by_tag(received, sweep_id),
            )
            for sweep_id in sample_sweeps
        )
        mass = self.context.own_mass(pairs.customers, table_count_sums / self.samples)
        return pack_messages(
            _OWN_MASS_DTYPE, pairs.askers, shard, mass=mass[pairs.asked]
        )

    def answer_words(
        self,
        sample_sweeps: range,
        totals_by_sweep: dict,
        shard: int,
        words: SimpleNamespace,
        received: pa.Table,
    ) -> Columns:
        """Send the blocks each word's count and its per-sample backoff mass and root probability."""
        parent_mass, root_probability = [], []
        for sweep_id in sample_sweeps:
            seating = unpack_messages(
                _filter_by_tag(received, sweep_id), _SEATING_DTYPE
            )
            own_mass = self.root.own_mass(seating.customers, seating.tables)
            parent_mass.append(self.context.parent_mass(seating.context_tables))
            root_probability.append(
                self._root_probability(own_mass, totals_by_sweep[sweep_id])
            )
        return pack_messages(
            self._prediction,
            words.askers,
            shard,
            count=words.count[words.asked],
            parent_mass=np.column_stack(parent_mass)[words.asked],
            root_probability=np.column_stack(root_probability)[words.asked],
        )

    def score(
        self,
        corpus_totals: _RootTotals,
        _: int,
        documents: pa.Table,
        received: pa.Table,
    ) -> Columns:
        """Sum the token log probabilities of each document in a block."""
        tokens = BlockTokens(documents)
        word_ids = distinct(tokens.hashes)[1]
        context_ids = word_ids[tokens.example - 1]
        target_ids = word_ids[tokens.example]
        frequency = unpack_messages(
            _filter_by_tag(received, "frequencies"), FREQUENCY_DTYPE
        ).frequency
        words = unpack_messages(_filter_by_tag(received, "words"), self._prediction)

        mass = np.where(frequency == ONCE, self.context.own_mass(1, 1), 0)
        mass[frequency == REPEATEDLY] = unpack_messages(
            _filter_by_tag(received, "pairs"), _OWN_MASS_DTYPE
        ).mass
        for parent_mass, probability in zip(
            words.parent_mass.T, words.root_probability.T
        ):
            mass += parent_mass[context_ids] * probability[target_ids] / self.samples
        pair_scores = np.log10(
            mass / (self.context.strength + words.count[context_ids])
        )
        word_scores = np.log10(
            (words.count + 1) / (corpus_totals.tokens + corpus_totals.words + 1)
        )

        sum_per_text = partial(
            np.add.reduceat, indices=lengths_to_offsets(tokens.per_text)[:-1]
        )
        score = sum_per_text(pair_scores[tokens.pair])
        return {
            "doc_id": documents["doc_id"],
            "held_out": pc.invert(documents["training"]),
            "n_tokens": tokens.per_text,
            "n_known": sum_per_text((words.count > 0)[word_ids], dtype=np.int64),
            "train_tokens": np.full(len(documents), corpus_totals.tokens),
            "base_score": sum_per_text(word_scores[word_ids]),
            "score": score,
            "perplexity": 10 ** (-score / tokens.per_text),
        }
