"""Interleave sources at target weights with a proportionate-fair schedule.

Documents of a source are numbered and cut into blocks.  A source of weight w
must have received its block k in the window [k / w, (k + 1) / w) of the mix;
giving every place to the released block with the earliest deadline keeps each
source within one block of its target in every prefix.  The schedule repeats, so
at most one period per set of unfinished sources is computed; each document finds
its place by arithmetic.  Weights are exact.  Those in a simple ratio have a short
period whatever the size of the corpus; weights that would have the driver play more than
MOST_PLACES places are refused, so its time and memory are bounded.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from fractions import Fraction
from math import gcd, lcm

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskstream.llm.ranks import rank_in_group
from riskstream.llm.sharding import reading_order
from riskstream.session import materialize

BLOCK_ROWS = 8
# A weight that equals a fraction with at most this denominator (1 / 3) is taken for it, any other for its decimals.
DENOMINATOR = 1000
CHUNK_BITS = 12
MOST_PLACES = 2_000_000


def shares_of(weights: dict[str, float]) -> dict[str, int]:
    """Places of each source in a period: the smallest whole numbers in the ratio of the weights."""
    ratios = {}
    for name, weight in weights.items():
        simple = Fraction(weight).limit_denominator(DENOMINATOR)
        ratios[name] = simple if float(simple) == float(weight) else Fraction(repr(float(weight)))
    common = lcm(*(x.denominator for x in ratios.values()))
    whole = {name: int(x * common) for name, x in ratios.items()}
    shared = gcd(*whole.values())
    return {name: places // shared for name, places in whole.items()}


def one_period(shares: dict[str, int]) -> Iterator[str]:
    """The source of each place: earliest deadline first among the released blocks."""
    places = sum(shares.values())
    # (release, deadline, source, block); exact integers, ties by name.
    waiting = [(0, -(-places // share), name, 0) for name, share in shares.items()]
    heapq.heapify(waiting)
    released: list[tuple[int, str, int]] = []
    place = 0
    while place < places:
        while waiting and waiting[0][0] <= place:
            _, deadline, name, block = heapq.heappop(waiting)
            heapq.heappush(released, (deadline, name, block))
        _, name, block = heapq.heappop(released)
        yield name
        place += 1
        if block + 1 < shares[name]:
            heapq.heappush(waiting, ((block + 1) * places // shares[name],
                                     -(-(block + 2) * places // shares[name]), name, block + 1))


def schedule(blocks: dict[str, int], weights: dict[str, float]) -> list[tuple[str, int, int, int, int, int, list[int]]]:
    """Phases of the mix: (source, first block, end block, share, first place, places, places of its blocks).

    In a phase the unfinished sources keep their relative weights.  Whole periods
    are repeated while every source lasts; then one is played in which sources may end,
    until most of its places have fallen to those.
    """
    left, done, start, phases, played = dict(blocks), dict.fromkeys(blocks, 0), 0, [], 0
    while left := {name: n for name, n in left.items() if n > 0}:
        shares = shares_of({name: weights[name] for name in left})
        times = max(1, min(left[name] // share for name, share in shares.items()))
        places: dict[str, list[int]] = {name: [] for name in left}
        length = skipped = 0
        for name in one_period(shares):
            played += 1
            if played > MOST_PLACES:
                raise ValueError(f"the weights {weights} have no common period within {MOST_PLACES} places: round them")
            if len(places[name]) < left[name]:
                places[name].append(length)
                length += 1
            else:
                skipped += 1
                if skipped > length:
                    break
        for name, at in places.items():
            if at:
                phases.append((name, done[name], done[name] + times * len(at), len(at), start, length, at))
                done[name] += times * len(at)
                left[name] -= times * len(at)
        start += times * length
    return phases


def tempered_weights(documents: DataFrame, power: float = 0.5, source_column: str = "source",
                     text_column: str = "text") -> dict[str | None, int]:
    """A weight for every source, in whole hundredths of the mix, at least one.

    Shares go with the sources' bytes to the ``power``: a large source counts for more
    than a small one, but for less than in proportion, so it does not drown the others.
    """
    # One row per source reaches the driver.
    sizes = {name: (size or 0) + 1 for name, size in
             documents.groupBy(source_column).agg(F.sum(F.octet_length(text_column).cast("long"))).collect()}
    total = sum(size ** power for size in sizes.values())
    return {name: max(1, round(100 * size ** power / total)) for name, size in sizes.items()}


def interleave(documents: DataFrame, weights: dict[str | None, float] | None = None, source_column: str = "source",
               id_column: str = "doc_id", block_rows: int = BLOCK_ROWS, stored: bool = False) -> DataFrame:
    """The documents with ``mix_block`` and ``mix_position``, by which they are to be read.

    All rows are kept.  In every prefix of blocks each unfinished source is
    within one block of its weight; when a source ends, the others share its
    places.  Weights are relative; sources without one get the mean of the others
    (all equal by default), a null source is a source of its own (``None``), and weights must be positive.
    Within a source the order is pseudo-random.  Existing columns with the new names are replaced.
    ``stored`` says that the documents are a written table: their places in its files
    are their keys, and no copy of them is made.
    """
    new = ("mix_block", "mix_position")
    place = reading_order(documents) if stored else None
    rows = documents.select(
        F.struct(*(documents[f"`{c}`"] for c in documents.columns if c not in new)).alias("_row"),
        F.when(F.col(source_column).isNull(), "").otherwise(F.concat(F.lit("="), F.col(source_column).cast("string")))
        .alias("_source"),
        (F.xxhash64(F.col(id_column), F.monotonically_increasing_id()) if place is None else F.xxhash64(place)).alias("_key"))
    if place is None:
        rows = materialize(rows, "mix")
    # One row per source reaches the driver.
    blocks = {name: -(-n // block_rows) for name, n in rows.groupBy("_source").count().collect()}
    given = {"" if name is None else f"={name}": weight for name, weight in (weights or {}).items()}
    usual = sum(given.values()) / len(given) if given else 1.0
    phases = schedule(blocks, {name: given.get(name, usual) for name in blocks})
    plan = documents.sparkSession.createDataFrame(
        phases, "_source string, first long, end long, share int, start long, places int, at array<int>") \
        .groupBy("_source").agg(F.collect_list(F.struct("first", "end", "share", "start", "places", "at")).alias("_phases"))
    ranked = rank_in_group(rows, "_source", F.shiftrightunsigned("_key", 64 - CHUNK_BITS), [F.col("_key")], "_rank")
    placed = (ranked.withColumn("_block", F.floor(F.col("_rank") / block_rows))
              .join(F.broadcast(plan), "_source")
              .withColumn("_phase", F.filter("_phases", lambda p: (p["first"] <= F.col("_block")) & (F.col("_block") < p["end"]))[0])
              .withColumn("_nth", F.col("_block") - F.col("_phase.first"))
              .withColumn("mix_block", F.col("_phase.start") + F.floor(F.col("_nth") / F.col("_phase.share")) * F.col("_phase.places")
                          + F.col("_phase.at")[(F.col("_nth") % F.col("_phase.share")).cast("int")])
              .withColumn("mix_position", F.col("mix_block") * block_rows + F.col("_rank") % block_rows))
    return placed.select("_row.*", *new)
