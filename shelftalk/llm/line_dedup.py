"""Removing lines that many sites share, in built-in functions only.

A line that recurs on one site may be that site's content; one that recurs on many is boilerplate.
Each line's sites are counted with a HyperLogLog sketch, which has a fixed size and merges in
partial aggregation however common the line is. Only lines whose estimate is too close to the
threshold to trust are counted again exactly. While the hashes of the boilerplate fit in a few
megabytes, they are sent to the texts, which then need no shuffle. Beyond that, each text is joined
to the lines it loses.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_repeat,
    btrim,
    coalesce,
    col,
    collect_set,
    contains,
    count_distinct,
    exists,
    flatten,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    lpad,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from shelftalk.llm.corpus import (
    ROW_KEY,
    ASCII_WHITESPACE,
    row_key,
    restore_input_columns,
    text_or_empty,
    nest_input_columns,
)
from shelftalk.operators.joins import lookup_join
from shelftalk.sources.scratch import materialize, drop_scratch_tables

MIN_SITES = 10
SKETCH_BITS = 10
MAX_BROADCAST_LINES = 500_000

# An estimate is trusted beyond this many standard errors from the threshold.
_STANDARD_ERRORS = 7

_HASHES_PER_SLOT = 32


def remove_boilerplate_lines(
    documents: DataFrame,
    site: Column | str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    broadcast_lines: int = MAX_BROADCAST_LINES,
) -> DataFrame:
    """The documents without the lines found on ``min_sites`` or more distinct sites.

    Adds ``n_lines`` and ``n_removed_lines``. Lines are split at line feeds and compared without
    their outer white space, by a 64-bit hash. Blank lines always stay. All null sites are one site,
    and repeated rows add none. A text that loses no line is returned as it is, null included.
    """
    if min_sites < 2:
        raise ValueError("min_sites must be at least 2, or every line would be removed")
    lines = materialize(_explode_and_hash_lines(documents, site))
    boilerplate = find_boilerplate_lines(lines, min_sites, sketch_bits)
    rows = nest_input_columns(documents, *row_key(), col("text"))
    few = boilerplate.take(broadcast_lines + 1)
    if len(few) <= broadcast_lines:
        staying = _exclude_lines_by_hash([row.line for row in few])
    else:
        masks = materialize(
            _build_line_masks(lookup_join(lines, boilerplate, ["line"], "left_semi"))
        )
        rows = lookup_join(rows, masks, ROW_KEY)
        staying = F.filter(
            "lines", lambda _, number: ~get("mask", number).eqNullSafe(True)
        )
    drop_scratch_tables(lines, boilerplate)

    rows = rows.withColumn("lines", split(text_or_empty(), "\n")).withColumn(
        "staying", staying
    )
    removed = (size("lines") - size("staying")).cast("long")
    return restore_input_columns(
        rows,
        text=when(removed == 0, col("text")).otherwise(array_join("staying", "\n")),
        n_lines=size("lines").cast("long"),
        n_removed_lines=removed,
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Of rows (``line``, ``site``), the lines with at least ``min_sites`` distinct sites."""
    margin = 1 + min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    sites = col("sites")
    likely = materialize(
        lines.groupBy("line")
        .agg(estimate.alias("sites"))
        .filter(sites >= min_sites - margin)
    )
    certain = sites > min_sites + margin
    counted = (
        lookup_join(lines, likely.filter(~certain), ["line"], "left_semi")
        .groupBy("line")
        .agg(count_distinct("site").alias("sites"))
    )
    widespread = likely.filter(certain).union(counted.filter(sites >= min_sites))
    found = materialize(widespread.select("line"))
    drop_scratch_tables(likely)
    return found


def _exclude_lines_by_hash(hashes: list[int]) -> Column:
    """Those of a row's ``lines`` that have none of the hashes.

    The hashes are laid out in equally wide slots of one binary value. Unlike a list of literals,
    that is a single node for the planner and a single array for each task to read.
    """
    if not hashes:
        return col("lines")
    slots = [bytearray() for _ in range(len(hashes) // _HASHES_PER_SLOT + 1)]
    for value in hashes:
        slots[value % len(slots)] += value.to_bytes(8, "big", signed=True)
    width = max(map(len, slots))
    table = lit(b"".join(slot.ljust(width, b"\0") for slot in slots))

    def listed(value: Column) -> Column:
        slot = table.substr(pmod(value, len(slots)).cast("int") * width + 1, lit(width))
        return contains(slot, lpad(unhex(F.hex(value)), 8, lit(b"\0")))

    # Passing through an array of one binds the hash, so that it is computed once per line.
    return F.filter(
        "lines", lambda line: ~exists(array(xxhash64(_trim_line(line))), listed)
    )


def _build_line_masks(removed: DataFrame) -> DataFrame:
    """For each text that loses lines, a ``mask`` of its lines up to the last one removed."""

    def up_to(number: Column, place: Column) -> Column:
        before = coalesce(get("numbers", place - 1), lit(-1))
        return array_append(array_repeat(lit(False), number - before - 1), True)

    numbers = removed.groupBy(*ROW_KEY).agg(
        sort_array(collect_set("number")).alias("numbers")
    )
    return numbers.select(*ROW_KEY, flatten(transform("numbers", up_to)).alias("mask"))


def _explode_and_hash_lines(documents: DataFrame, site: Column | str) -> DataFrame:
    keyed = documents.select(
        *row_key(), xxhash64(site).alias("site"), text_or_empty().alias("text")
    )
    numbered = posexplode(split("text", "\n")).alias("number", "line")
    lines = keyed.select(*ROW_KEY, "site", numbered)
    content = _trim_line(col("line"))
    return lines.filter(content != "").withColumn("line", xxhash64(content))


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(ASCII_WHITESPACE))
