"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

Identical shingle sets are deduplicated first, so exact duplicates add no further cost. The distinct
sets are passed to ``inverted_join``. Only the texts of candidate matches are shuffled.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, struct, to_json

from shelftalk.llm.blocks import BLOCK_BYTES, Blocks, Columns
from shelftalk.llm.corpus import (
    MAX_DOC_ID,
    ROW_KEY,
    row_key,
    restore_input_columns,
    nest_input_columns,
)
from shelftalk.llm.inverted_join import InvertedJoin, SimilarityCriteria
from shelftalk.llm.minhash import (
    min_collisions,
    set_digest,
    iter_shingle_sets,
    signature,
)
from shelftalk.operators.joins import lookup_join
from shelftalk.operators.ranking import first_per_key
from shelftalk.sources.scratch import materialize, drop_scratch_tables

MIN_SIMILARITY_PERCENT = 80
SHINGLE_WORDS = 5
FALSE_NEGATIVE_RATE = 1e-7
TILE_SHINGLES = 2**18

_SKETCH_SCHEMA = (
    "id long, version long, block long, place int, digest binary, n_shingles long,"
    " signature binary"
)


def find_near_duplicates(
    documents: DataFrame,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    miss_chance: float = FALSE_NEGATIVE_RATE,
    tile_shingles: int = TILE_SHINGLES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``version`` for each row.

    Two documents match if their shingle sets (see ``minhash``) have a Jaccard similarity of at
    least ``min_percent``. Every match is verified exactly, and a pair at the threshold is missed
    with probability below ``miss_chance``. ``component_id`` is the smallest ID in a document's
    connected component, and the document with that ID is marked ``kept``.

    Null and blank texts never match. Rows that share an ID are evaluated separately by their text,
    whose hash is ``version``; if several versions fall in the same component, only one is kept.
    ``component_id`` is null only when every ID in the component is null.
    """
    required_collisions = (
        min_collisions(min_percent / 100, miss_chance) if 0 < min_percent <= 100 else 0
    )
    if not required_collisions or shingle_words < 1:
        raise ValueError(
            "signatures cannot find this similarity, or shingles have no words"
        )
    blocks = Blocks.cut(documents.select(*row_key(), "text"), block_bytes)
    sketches = materialize(
        blocks.map(partial(_sketch_block, shingle_words), _SKETCH_SCHEMA)
    )
    distinct_sets = first_per_key(
        sketches.filter(col("n_shingles") > 0), ["digest"], ["id", "block", "place"]
    )

    join = InvertedJoin(
        blocks,
        SimilarityCriteria(shingle_words, min_percent, required_collisions),
        tile_shingles,
    )
    components = join.components(distinct_sets, block_bytes).withColumnRenamed(
        "node", "digest"
    )
    clustered = materialize(_with_component_ids(sketches, components))
    drop_scratch_tables(blocks.table, sketches)
    return clustered


def drop_near_duplicates(documents: DataFrame, **kwargs) -> DataFrame:
    """Keep exactly one unmodified row per component found by ``find_near_duplicates``."""
    representatives = find_near_duplicates(documents, **kwargs).filter("kept")
    keys = representatives.select(
        coalesce("doc_id", lit(MAX_DOC_ID)).alias("id"), "version"
    ).distinct()
    non_text_cols = documents.drop("text").columns
    tiebreaker = to_json(
        struct(*(documents[f"`{name}`"] for name in non_text_cols))
    ).alias("others")
    deduped = first_per_key(
        nest_input_columns(documents, *row_key(), tiebreaker), ROW_KEY, ["others"]
    )
    return restore_input_columns(deduped.join(keys, list(ROW_KEY), "left_semi"))


def _sketch_block(shingle_words: int, block: int, documents: pa.Table) -> Columns:
    shingle_sets = list(iter_shingle_sets(documents["text"], shingle_words))
    return {
        **{name: documents[name] for name in ROW_KEY},
        "block": np.full(len(shingle_sets), block),
        "place": np.arange(len(shingle_sets)),
        "digest": list(map(set_digest, shingle_sets)),
        "n_shingles": list(map(len, shingle_sets)),
        "signature": [signature(shingles).tobytes() for shingles in shingle_sets],
    }


def _with_component_ids(sketches: DataFrame, components: DataFrame) -> DataFrame:
    """Label each row with the smallest document ID in its connected component."""
    key = struct(*ROW_KEY)
    component = coalesce("component", "digest")
    sketches = lookup_join(sketches, components, ["digest"]).withColumn(
        "component", component
    )
    non_empty = sketches.filter(col("n_shingles") > 0)
    min_keys = non_empty.groupBy("component").agg(F.min(key).alias("leader"))
    min_key = coalesce("leader", key)
    return lookup_join(sketches, min_keys, ["component"]).select(
        nullif("id", lit(MAX_DOC_ID)).alias("doc_id"),
        "n_shingles",
        nullif(min_key["id"], lit(MAX_DOC_ID)).alias("component_id"),
        (min_key == key).alias("kept"),
        "version",
    )
