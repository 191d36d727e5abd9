"""Co-locate candidate duplicate passages so that a per-shard string index can compare them.

A whole corpus does not fit in one index, and comparing all pairs of shards would be quadratic.
Instead, each window of symbols (bytes or words) gets an *anchor*: its minimizer, the minimum hash
of its half-width subwindows. Equal windows have equal anchors, and adjacent windows usually share
one. Windows whose anchor occurs in no other document cannot be duplicates and are never shuffled.
The rest are merged into *passages* and partitioned by the ``home`` key of their anchor, which
identifies the document and segment where it first occurs. All occurrences of a window therefore
land in the same shard. Hashes are only used for partitioning; the index compares actual symbols.

A skewed ``home`` key that is too large for one shard is salted into slices. Windows that are first
occurrences within their slice are then repartitioned by their own hash, which spreads the load
even for a passage that all documents share.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from shelftalk.llm.arrays import (
    Ragged,
    find_run_starts,
    distinct,
    hash_windows,
    min_by_group,
    mix64,
    find_true_runs,
)
from shelftalk.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    Columns,
    unpack_messages,
    pack_messages,
    per_address,
    hash_to_shard,
)
from shelftalk.llm.corpus import MAX_DOC_ID
from shelftalk.operators.joins import lookup_join
from shelftalk.operators.profiling import observe_metrics
from shelftalk.sources.scratch import materialize, drop_scratch_tables

# A range of offsets into the concatenated symbols of a block's documents.
SPAN_SCHEMA = "to long, start long, end long"

_PASSAGE_SCHEMA = "home long, doc long, block long, start long, symbols binary"
_MATCH_SCHEMA = f"{SPAN_SCHEMA}, doc long, symbols binary, repeated boolean"
_ANCHOR_DTYPE = np.dtype(
    [("key", "u8"), ("doc", "i8"), ("stretch", "u2"), ("shared", "?")]
)
_ANCHOR_ROUTE_DTYPE = np.dtype([("key", "u8"), ("home", "i8")])
_FIRST_DOC_DTYPE = np.dtype([("doc", "i8")])

_SEGMENT_SYMBOLS = 2048
_WINDOW_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class WindowSearch:
    """Search for windows of ``width`` symbols that also occur in a document with a smaller id.

    ``symbols_of`` converts a text column to sequences of ``dtype``. ``match(passages, docs,
    width)`` takes a shard's passages sorted by document id and returns, for each position, whether
    the window starting there occurs in an earlier document's passage. Methods run on executors.
    """

    width: int
    dtype: type
    symbols_of: Callable[[pa.ChunkedArray], Ragged]
    match: Callable[[Ragged, np.ndarray, int], np.ndarray]
    shard_symbols: int

    def __post_init__(self) -> None:
        if self.width < 2:
            raise ValueError("a window must be at least two symbols long")

    def _anchored(self, symbols: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, exclusive end and anchor of each run of window starts sharing an anchor."""
        is_window_start = symbols.window_starts(self.width)
        half_width = self.width // 2
        num_windows = len(symbols.values) - self.width + 1
        starts = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        for offset in range(0, num_windows, _WINDOW_BATCH_SIZE):
            batch = symbols.values[
                offset : offset + _WINDOW_BATCH_SIZE + self.width - 1
            ]
            min_hashes = (
                _sliding_min(
                    hash_windows(batch, half_width), self.width - half_width + 1
                )
                | 1
            )
            min_hashes[~is_window_start[offset : offset + len(min_hashes)]] = 0
            run_starts = find_run_starts(min_hashes)
            starts.append(offset + run_starts)
            anchors.append(min_hashes[run_starts])
        bounds = np.concatenate([*starts, [num_windows]])
        anchors = np.concatenate(anchors)
        is_valid = anchors != 0
        return bounds[:-1][is_valid], bounds[1:][is_valid], mix64(anchors[is_valid])

    def send_anchors(self, num_shards: int, block: int, documents: pa.Table) -> Columns:
        """Send each distinct anchor in a block, with its first occurrence, to the anchor's shard."""
        symbols = self.symbols_of(documents["text"])
        starts, _, keys = self._anchored(symbols)
        rows = symbols.row_of(starts)
        anchors = SimpleNamespace(
            key=keys,
            doc=get_doc_ids(documents)[rows],
            stretch=((starts - symbols.offsets[rows]) // _SEGMENT_SYMBOLS).astype(
                np.uint16
            ),
            shared=False,
        )
        merged, _ = _merge_anchors(anchors)
        return pack_messages(
            _ANCHOR_DTYPE, hash_to_shard(merged.key, num_shards), block, **vars(merged)
        )

    def cut_passages(
        self, block: int, documents: pa.Table, received: pa.Table
    ) -> Columns:
        """Merge a block's consecutive windows with the same ``home`` key into passages."""
        symbols = self.symbols_of(documents["text"])
        routes = unpack_messages(received, _ANCHOR_ROUTE_DTYPE)
        starts, ends, keys = self._anchored(symbols)
        route_indices = pc.fill_null(
            pc.index_in(keys, pa.array(routes.key)), -1
        ).to_numpy()
        is_shared = route_indices >= 0
        starts, ends, partition_keys = (
            starts[is_shared],
            ends[is_shared],
            routes.home[route_indices[is_shared]],
        )

        is_boundary = (starts[1:] != ends[:-1]) | (
            partition_keys[1:] != partition_keys[:-1]
        )
        # Also split at fixed intervals, or a text that repeats one phrase would be a single passage.
        breaks = (
            np.flatnonzero(is_boundary | (starts[1:] % _WINDOW_BATCH_SIZE == 0)) + 1
        )
        run_starts, run_ends = find_true_runs(np.ones(len(starts), bool), breaks)
        starts, ends = starts[run_starts], ends[run_ends - 1] + self.width - 1
        return {
            "home": partition_keys[run_starts],
            "doc": get_doc_ids(documents)[symbols.row_of(starts)],
            "block": np.full(len(starts), block),
            "start": starts,
            "symbols": [
                symbols.values[start:end].tobytes() for start, end in zip(starts, ends)
            ],
        }

    def match_shard(self, _: int, received: pa.Table) -> Columns:
        """Return a shard's runs of repeated windows, and runs to recheck against other slices."""
        received = received.sort_by("doc")
        passages = Ragged.from_arrow(received["symbols"], self.dtype)
        doc_ids = received["doc"].to_numpy()
        is_window_start = passages.window_starts(self.width)
        repeated = self.match(passages, doc_ids, self.width) & is_window_start
        unresolved = (
            is_window_start
            & ~repeated
            & np.repeat(received["sliced"].to_numpy(), passages.lengths)
        )

        starts, ends = find_true_runs(
            repeated | unresolved,
            np.append(passages.offsets, find_run_starts(repeated)),
        )
        ends += self.width - 1
        return {
            **_to_block_spans(
                passages, received["block"], received["start"], starts, ends
            ),
            "doc": doc_ids[passages.row_of(starts)],
            "symbols": passages.spans(
                starts, np.where(repeated[starts], starts, ends)
            ).to_arrow(),
            "repeated": repeated[starts],
        }

    @property
    def _window(self) -> np.dtype:
        return np.dtype([("doc", "i8"), ("symbols", self.dtype, (self.width,))])

    def _windows(self, spans: pa.Table) -> SimpleNamespace:
        """Return the spans' distinct windows sorted by hash, and each position's index into them."""
        passages = Ragged.from_arrow(spans["symbols"], self.dtype)
        positions = np.flatnonzero(passages.window_starts(self.width))
        doc_ids = spans["doc"].to_numpy()[passages.row_of(positions)]
        window_symbols = np.lib.stride_tricks.sliding_window_view(
            passages.values, self.width
        )[positions]
        windows = Ragged(
            window_symbols.ravel(), self.width * np.arange(len(positions) + 1)
        )
        unique, first_doc_ids, codes = deduplicate_passages(windows, doc_ids)
        hashes = np.empty(len(first_doc_ids), np.uint64)
        hashes[codes] = mix64(hash_windows(passages.values, self.width)[positions])
        order = np.argsort(hashes, kind="stable")
        return SimpleNamespace(
            hashes=hashes[order],
            symbols=unique.values.reshape(-1, self.width)[order],
            first_docs=first_doc_ids[order],
            passages=passages,
            places=positions,
            docs=doc_ids,
            codes=np.argsort(order)[codes],
        )

    def send_windows(self, num_shards: int, block: int, spans: pa.Table) -> Columns:
        """Hash-partition the distinct windows in a block of spans across shards."""
        windows = self._windows(spans)
        target_shards = hash_to_shard(windows.hashes, num_shards)
        return pack_messages(
            self._window,
            target_shards,
            block,
            doc=windows.first_docs,
            symbols=windows.symbols,
        )

    def name_first_docs(self, shard: int, received: pa.Table) -> Columns:
        """Reply to each window lookup with the window's smallest document id across all blocks."""
        requests = unpack_messages(received, self._window)
        windows = Ragged(
            requests.symbols.ravel(), self.width * np.arange(len(requests.doc) + 1)
        )
        _, first_doc_ids, codes = deduplicate_passages(windows, requests.doc)
        return pack_messages(
            _FIRST_DOC_DTYPE, requests.sender, shard, doc=first_doc_ids[codes]
        )

    def settle(self, _: int, spans: pa.Table, received: pa.Table) -> Columns:
        """Return the runs of a block's windows that first occur in an earlier document."""
        windows = self._windows(spans)
        repeated = np.zeros(len(windows.passages.values), bool)
        repeated[windows.places] = (
            unpack_messages(received, _FIRST_DOC_DTYPE).doc[windows.codes]
            < windows.docs
        )
        starts, ends = find_true_runs(repeated, windows.passages.offsets)
        ends += self.width - 1
        return _to_block_spans(
            windows.passages, spans["to"], spans["start"], starts, ends
        )


def find_shared_passages(search: WindowSearch, blocks: Blocks) -> tuple[DataFrame, int]:
    """Materialize passages whose anchors occur in multiple documents, and count their symbols."""
    anchors = blocks.map(partial(search.send_anchors, blocks.count_shards()))
    passages = blocks.receive(
        per_address(anchors, _assign_anchor_routes),
        search.cut_passages,
        _PASSAGE_SCHEMA,
    )
    length = (F.length("symbols") / np.dtype(search.dtype).itemsize).cast("long")
    passages, observation = observe_metrics(
        passages.withColumn("length", length), symbols=F.sum("length")
    )
    return materialize(passages), observation.get["symbols"] or 0


def assign_shards(
    search: WindowSearch, passages: DataFrame, num_symbols: int
) -> DataFrame:
    """Assign each passage a shard in ``to``, salting skewed keys and flagging them as ``sliced``."""
    skewed_keys = (
        passages.groupBy("home")
        .agg(ceil(F.sum("length") / search.shard_symbols).alias("slices"))
        .filter(col("slices") > 1)
    )
    num_shards = num_symbols // search.shard_symbols + 1
    salt = coalesce(pmod(xxhash64("block", "start"), "slices"), lit(0))
    shard = (pmod(xxhash64("home"), num_shards) + salt) % num_shards
    return lookup_join(passages, skewed_keys, ["home"]).select(
        shard.alias("to"),
        col("slices").isNotNull().alias("sliced"),
        *("doc", "block", "start", "symbols"),
    )


def find_repeated_spans(
    search: WindowSearch, passages: DataFrame, num_symbols: int
) -> DataFrame:
    """Materialize the spans covered by repeated windows as ``SPAN_SCHEMA`` rows. Spans may overlap."""
    sharded = assign_shards(search, passages, num_symbols)
    matched = materialize(per_address(sharded, search.match_shard, _MATCH_SCHEMA))
    repeated_spans = matched.filter("repeated").select("to", "start", "end")
    unresolved = matched.filter(~col("repeated"))
    if unresolved.isEmpty():
        return repeated_spans

    # Once expanded into individual windows, each block is about the size of a document block.
    blocks = Blocks.cut(unresolved, BLOCK_BYTES // search.width)
    windows = blocks.map(partial(search.send_windows, blocks.count_shards()))
    resolved = blocks.receive(
        per_address(windows, search.name_first_docs), search.settle, SPAN_SCHEMA
    )
    repeated_spans = materialize(repeated_spans.union(resolved))
    drop_scratch_tables(matched, blocks.table)
    return repeated_spans


def get_doc_ids(documents: pa.Table) -> np.ndarray:
    """Return a block's document ids as int64, replacing nulls with ``MAX_DOC_ID``."""
    return pc.fill_null(documents["doc_id"].cast(pa.int64()), MAX_DOC_ID).to_numpy()


def deduplicate_passages(
    passages: Ragged, doc_ids: np.ndarray
) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Return the distinct passages, the smallest document id of each, and the inverse indices."""
    encoded = passages.to_arrow().dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique = Ragged.from_arrow(encoded.dictionary, passages.values.dtype)
    return unique, min_by_group(codes, doc_ids, len(encoded.dictionary)), codes


def rewrite_documents(
    documents: DataFrame,
    blocks: Blocks,
    spans: DataFrame,
    edit_fn: Callable[[Ragged, np.ndarray, np.ndarray], Columns],
    result_schema: str,
) -> DataFrame:
    """Set the documents' ``text`` and ``result_schema`` columns from ``edit_fn(texts, starts, ends)``."""
    result_fields = StructType.fromDDL(result_schema)
    schema = StructType([*documents.drop(*result_fields.names).schema, *result_fields])

    def rewrite_block(_: int, rows: pa.Table, received: pa.Table) -> Columns:
        starts = received["start"].to_numpy()
        ends = received["end"].to_numpy()
        edited = edit_fn(Ragged.from_arrow(rows["text"]), starts, ends)
        return {**dict(zip(rows.column_names, rows.columns)), **edited}

    return blocks.receive(spans, rewrite_block, schema)


def build_span_lists(symbols: Ragged, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Group sorted spans into one list per document of document-relative (``start``, ``end``)."""
    doc_offsets = symbols.offsets[symbols.row_of(starts)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, symbols.offsets), spans)


def _to_block_spans(
    passages: Ragged,
    block_ids: pa.ChunkedArray,
    source_offsets: pa.ChunkedArray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> Columns:
    """Convert spans of passages to ``SPAN_SCHEMA`` rows relative to the passages' source blocks."""
    rows = passages.row_of(starts)
    shift = source_offsets.to_numpy()[rows] - passages.offsets[rows]
    return {
        "to": block_ids.to_numpy()[rows],
        "start": starts + shift,
        "end": ends + shift,
    }


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _merge_anchors(anchors: SimpleNamespace) -> tuple[SimpleNamespace, np.ndarray]:
    """Deduplicate anchors by key, returning each key's first occurrence and the inverse indices."""
    keys, codes = distinct(anchors.key)
    first_doc_ids = min_by_group(codes, anchors.doc, len(keys))
    is_first = anchors.doc == first_doc_ids[codes]
    first_segments = min_by_group(codes[is_first], anchors.stretch[is_first], len(keys))
    is_shared = np.zeros(len(keys), bool)
    is_shared[codes[anchors.shared | ~is_first]] = True
    return (
        SimpleNamespace(
            key=keys, doc=first_doc_ids, stretch=first_segments, shared=is_shared
        ),
        codes,
    )


def _assign_anchor_routes(shard: int, received: pa.Table) -> Columns:
    """Send each block the ``home`` partition keys of its anchors that occur in multiple documents."""
    anchors = unpack_messages(received, _ANCHOR_DTYPE)
    merged, codes = _merge_anchors(anchors)
    is_shared = merged.shared[codes]
    codes = codes[is_shared]
    partition_keys = merged.doc[codes] ^ (merged.stretch[codes].astype(np.int64) << 47)
    return pack_messages(
        _ANCHOR_ROUTE_DTYPE,
        anchors.sender[is_shared],
        shard,
        key=merged.key[codes],
        home=partition_keys,
    )
