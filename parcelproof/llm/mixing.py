"""Weighted source mixing by Sainte-Lague apportionment, using only DataFrame functions.

The mix consists of blocks with equal word counts. Blocks are allocated one at a time to the source
with the highest quotient, and fill the shards in that order. Each shard therefore holds a whole
number of blocks per source, and any prefix of the shards matches the target weights as closely as
whole blocks allow.

Each source's documents are concatenated in a seeded order, once per epoch, and split into blocks.
Quotas are filled from the leading blocks, so the seed determines which text is sampled, and no
word is repeated until its source is exhausted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from parcelproof.functions import derive, project, summarize
from parcelproof.llm.ordering import count_at_most
from parcelproof.llm.rows import pack_row_struct, unpack_row_struct
from parcelproof.llm.words import WORD_PATTERN
from parcelproof.operators.joins import dimension_join
from parcelproof.session import get_shuffle_partitions
from parcelproof.sources.folders import materialize

MIX_COLUMNS = ("size", "source_size", "target", "taken", "excerpts")

# Non-null join key that preserves source order, with the null source sorted last.
_SOURCE_KEY = "coalesce(concat('+', source), '-')"
_WORD_SPLIT_PATTERN = r"r'(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D]+[^\x20\x09-\x0D])'"
_BUCKETS_PER_PARTITION = 4


@dataclass(frozen=True)
class MixConfig:
    """Size and sharding settings for a mix.

    ``budget`` is a multiple of the total input word count, and no word is used more than
    ``max_epochs`` times. A block has ``block_words`` words, or fewer if the smallest target would
    otherwise get fewer than ``min_blocks`` blocks.
    """

    budget: float = 1.0
    max_epochs: int = 1
    shards: int = 1
    block_words: int = 2048
    min_blocks: int = 100
    seed: int = 0

    def __post_init__(self):
        counts = self.max_epochs, self.shards, self.block_words, self.min_blocks
        if not self.budget >= 0 or min(counts) < 1:
            raise ValueError(
                "the budget must not be negative, and all counts must be positive"
            )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Assign word ranges of each document (``doc_id``, ``text``, ``source``) to shards.

    ``weights`` has a ``weight`` for each ``source``. Every input row is returned once, with these
    columns added or replaced:

    - ``size`` and ``source_size``: the word counts of the document and its source;
    - ``target``: the source's target word count. Any shortfall after ``max_epochs`` is
      redistributed to the other sources by weight;
    - ``excerpts``: the ``shard``, ``epoch``, ``first_word`` and ``words`` of each selected range;
    - ``taken``: the total word count of the document's excerpts.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and
    repeated weights are summed. Null or blank texts have size 0 and no excerpts; long texts may
    span shards. Duplicate rows and ids count as separate documents. Tied quotients are broken by
    source name. The result is independent of partitioning, and empty input yields empty output.
    """
    spark = docs.sparkSession
    rows = pack_row_struct(
        docs,
        source_key=_SOURCE_KEY,
        size=f"BIGINT(regexp_count(coalesce(text, ''), {WORD_PATTERN}))",
        draw=f"xxhash64({config.seed}, doc_id, text)",
    )
    # Compute offsets within hash range buckets (`lot`) to spread a large source across tasks.
    bucket_bits = (_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)).bit_length()
    rows = derive(rows, lot=f"shiftright(draw, {64 - bucket_bits})")
    bucket_sizes = materialize(
        summarize(rows, ["source_key", "lot"], words="sum(size)")
    )
    sources = materialize(
        _with_shard_bounds(
            _compute_source_targets(bucket_sizes, weights, config), config
        )
    )

    bucket_offset = "sum(words) OVER (PARTITION BY source_key ORDER BY lot) - words"
    bucket_window = "PARTITION BY source_key, lot ORDER BY draw, row.doc_id ROWS UNBOUNDED PRECEDING"
    with_offsets = derive(
        rows.join(derive(bucket_sizes, lot_start=bucket_offset), ["source_key", "lot"]),
        start=f"lot_start + sum(size) OVER ({bucket_window}) - size",
    )
    with_excerpts = derive(
        dimension_join(with_offsets, sources, ["source_key"]),
        excerpts=_excerpts_expr(config),
    )
    with_totals = derive(
        with_excerpts,
        taken="aggregate(excerpts, 0L, (total, part) -> total + part.words)",
    )
    return unpack_row_struct(with_totals, **{column: column for column in MIX_COLUMNS})


def extract_excerpts(mix: DataFrame) -> DataFrame:
    """Return one row per excerpt, with its ``shard``, ``epoch`` and exact text."""
    excerpts = derive(pack_row_struct(mix), part="explode(row.excerpts)")
    words = f"slice(split(row.text, {_WORD_SPLIT_PATTERN}), part.first_word + 1, part.words)"
    text = f"IF(part.words = row.size, row.text, array_join({words}, ''))"
    return unpack_row_struct(
        excerpts, text=text, shard="part.shard", epoch="part.epoch"
    ).drop(*MIX_COLUMNS)


def select_whole_documents(mix: DataFrame) -> DataFrame:
    """Return each whole document once per ``epoch`` that selects at least half of its words."""
    selected = pack_row_struct(mix.filter("size > 0 AND 2 * taken >= size"))
    with_epochs = derive(
        selected, epoch="explode(sequence(0, INT(round(row.taken / row.size)) - 1))"
    )
    return unpack_row_struct(with_epochs, epoch="epoch").drop(*MIX_COLUMNS)


def apportion(party_votes: DataFrame) -> DataFrame:
    """Allocate ``seats`` to each ``party`` in each ``house`` using the Sainte-Lague method.

    ``party_votes`` has each party's positive ``votes`` and the ``house_size``. Seats go to the
    highest of the quotients votes / 1, votes / 3, votes / 5 and so on. Rounding the shares of a
    slightly smaller house gives a lower bound on each party's seats, so only about three quotients
    per party need ranking.
    """
    shares = derive(
        party_votes,
        share="votes / sum(votes) OVER (PARTITION BY house)",
        parties="count(*) OVER (PARTITION BY house)",
    )
    seat_bounds = derive(
        shares,
        safe="greatest(floor(share * (house_size - parties) + 0.5D), 0)",
        most="floor(share * (house_size + parties) + 0.5D)",
    )
    with_vacancies = derive(
        seat_bounds, vacant="house_size - sum(safe) OVER (PARTITION BY house)"
    )
    candidate_seats = derive(with_vacancies, seat="explode(sequence(safe, most))")
    rank = "row_number() OVER (PARTITION BY house ORDER BY votes / (2 * seat + 1) DESC, party)"
    ranked_seats = derive(candidate_seats, won=f"{rank} <= vacant")
    return summarize(
        ranked_seats, party_votes.columns, seats="min(safe) + count_if(won)"
    )


def _compute_source_targets(
    bucket_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's size and target word count, along with the block size.

    Uses water-filling: sources are exhausted in order of capacity per unit weight. Assuming that
    all sources before a given one are exhausted gives a lower bound on the words per unit weight,
    and the largest of these bounds is the exact value.
    """
    positive_weights = project(
        weights.filter("weight > 0"), "weight", source_key=_SOURCE_KEY
    )
    sources = summarize(bucket_sizes, ["source_key"], source_size="sum(words)").join(
        summarize(positive_weights, ["source_key"], weight="DOUBLE(sum(weight))"),
        "source_key",
        "left",
    )
    with_capacity = derive(
        sources, supply=f"IF(weight IS NULL, 0, {config.max_epochs} * source_size)"
    )
    budget = f"DOUBLE({config.budget}) * sum(source_size) OVER ()"
    exhausted_words = "sum(supply) OVER (ORDER BY supply / weight, source_key) - supply"
    remaining_weight = (
        "sum(weight) OVER (ORDER BY supply / weight DESC, source_key DESC)"
    )
    levels = derive(
        with_capacity, level=f"({budget} - ({exhausted_words})) / {remaining_weight}"
    )
    targets = derive(
        levels, target="least(weight * max(level) OVER (), DOUBLE(supply))"
    )
    max_block_size = f"floor(min(nullif(target, 0)) OVER () / {config.min_blocks})"
    block_size = f"greatest(least({max_block_size}, {config.block_words}), 1)"
    return materialize(
        project(targets, "source_key", "source_size", "target", block=block_size)
    )


def _with_shard_bounds(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``bounds``, the word offsets that split each source into shards, across all epochs."""
    parties = project(
        targets.filter("target > 0"),
        "block",
        party="source_key",
        votes="target",
        blocks="BIGINT(round(sum(target) OVER () / block))",
    )
    shard_prefixes = derive(parties, house=f"explode(sequence(0, {config.shards}))")
    allocations = apportion(
        derive(shard_prefixes, house_size=f"blocks * house div {config.shards}")
    )
    bounds = summarize(
        allocations, ["party"], bounds="sort_array(collect_list(seats * block))"
    )
    return targets.drop("block").join(
        bounds.toDF("source_key", "bounds"), "source_key", "left"
    )


def _excerpts_expr(config: MixConfig) -> str:
    """Return SQL for a document's overlaps with the shards, given its per-epoch ``start`` offset."""
    doc_offset = "(start + epoch * source_size)"
    first_shard, last_shard = (
        f"{count_at_most(offset, 'bounds', config.shards + 1)} - 1"
        for offset in (doc_offset, f"{doc_offset} + size")
    )
    shard_start, shard_end = (
        f"get(bounds, {shard}) - {doc_offset}" for shard in ("shard", "shard + 1")
    )
    n_words = f"IF({shard_end} IS NULL, 0, least({shard_end}, size) - greatest({shard_start}, 0))"
    excerpt = f"struct(shard, epoch, INT(greatest({shard_start}, 0)) AS first_word, INT({n_words}) AS words)"
    epoch_excerpts = (
        f"transform(sequence({first_shard}, {last_shard}), shard -> {excerpt})"
    )
    all_excerpts = f"flatten(transform(sequence(0, {config.max_epochs - 1}), epoch -> {epoch_excerpts}))"
    return f"filter({all_excerpts}, part -> part.words > 0)"
