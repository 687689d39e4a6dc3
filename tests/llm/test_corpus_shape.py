"""Mixing and sharding: budgets, balance and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm.mixing import MixSettings, fit_lengths, mix
from marketlens.llm.sharding import assign_shards, smallest_capacity


def reachable(lengths, counts, budget):
    sums = {0}
    for length, count in zip(lengths, counts, strict=True):
        sums = {s + k * length for s in sums for k in range(count + 1) if s + k * length <= budget}
    return max(sums)


@pytest.mark.parametrize("seed", range(20))
def test_lengths_fill_the_budget_as_well_as_any_choice(seed):
    rng = np.random.default_rng(seed)
    lengths, counts = rng.choice(np.arange(3, 60), 5, replace=False), rng.integers(1, 4, 5)
    budget = int(rng.integers(0, (lengths * counts).sum() + 5))
    taken = fit_lengths(lengths, counts, budget)
    assert (taken >= 0).all() and (taken <= counts).all()
    total, best = int((lengths * taken).sum()), reachable(lengths.tolist(), counts.tolist(), budget)
    assert total <= budget and best - total <= lengths.max()


def water_filled(sizes, weights, total, most):
    """Targets by sharing the excess again until nobody is above the limit."""
    target, full, left = {}, set(), total * sum(sizes.values())
    while True:
        open_ = [s for s in sizes if s not in full]
        share = (left - sum(most * sizes[s] for s in full)) / sum(weights[s] for s in open_) if open_ else 0
        target = {s: most * sizes[s] if s in full else share * weights[s] for s in sizes}
        over = {s for s in open_ if target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def test_mix_meets_the_targets(spark):
    rows = [(i, " ".join("w" * (1 + i % 17)), ["a", "b", "c", None, "é"][i % 5 if i % 3 else 0], i) for i in range(600)]
    rows += [(900, None, "a", 0), (901, " \t", "z", 0), (None, "x y", "b", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int")
    found = [r.asDict() for r in mix(docs).collect()]
    sizes = {}
    for r in found:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
    order = sorted(sizes, key=lambda s: (s is None, s))
    wanted = water_filled(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 1.5, 2)
    for source in sizes:
        mine = [r for r in found if r["source"] == source]
        assert mine[0]["target"] == pytest.approx(wanted[source])
        assert abs(sum(r["times"] * r["size"] for r in mine) - wanted[source]) <= 1
        assert max(r["times"] for r in mine) <= 2
    again = {(r["id"], r["times"]) for r in mix(docs.repartition(7), settings=MixSettings()).collect()}
    assert again == {(r["id"], r["times"]) for r in found}
    assert mix(docs.limit(0)).count() == 0


def fits(sizes, shards, capacity):
    room, used = 0, 0
    for size in sizes:
        if size > capacity:
            return False
        if size > room:
            room, used = capacity, used + 1
        room -= size
    return used <= shards


@pytest.mark.parametrize("first_bits,step_bits", [(16, 8), (3, 2)])
def test_capacity_is_the_smallest_that_fits(spark, first_bits, step_bits):
    rng = np.random.default_rng(first_bits)
    keys = rng.integers(-2**63, 2**63 - 1, 500)
    keys[100:200] = keys[:100]
    groups = spark.createDataFrame([(int(k), int(s)) for k, s in zip(keys, rng.integers(1, 900, 500), strict=True)],
                                   "group bigint, size bigint")
    capacity, begins = smallest_capacity(groups, 7, first_bits, step_bits)
    sizes = [r["size"] for r in groups.groupBy("group").agg(F.sum("size").alias("size")).orderBy("group").collect()]
    assert fits(sizes, 7, capacity) and not fits(sizes, 7, capacity - 1)
    place = F.size(F.filter(F.array(*[F.lit(b) for b in begins]), lambda b: b <= F.col("group")))
    shards = groups.groupBy(place.alias("s")).agg(F.sum("size").alias("size")).collect()
    assert len(shards) <= 7 and max(r["size"] for r in shards) <= capacity


def test_a_giant_group_stays_whole_and_the_rest_even(spark):
    rows = [(i, "same " * 50) for i in range(300)] + [(i, f"text {i} " + "x" * 40) for i in range(300, 1200)]
    docs = spark.createDataFrame([*rows, (None, None)], "doc_id bigint, text string")
    found = assign_shards(docs, shards=6)
    assert found.filter("text LIKE 'same%'").select("shard").distinct().count() == 1
    sizes = [r["n"] for r in found.filter("text LIKE 'text%'").groupBy("shard").agg(F.count("*").alias("n")).collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 8
    assert found.count() == 1201 and assign_shards(docs.limit(0)).count() == 0
