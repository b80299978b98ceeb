from collections import Counter

from shopflow.llm import queries, shards


def placed(spark, tree, n=4000):
    df = shards.assign(spark.range(n).withColumnRenamed("id", "key"), tree, "key")
    return {r.key: r.shard for r in df.collect()}


def test_more_shards_take_rows_only_into_the_new_one(spark):
    for count in (4, 5, 6):
        before = placed(spark, shards.fleet(count, planned=4, per_rack=1, racks=2))
        after = placed(spark, shards.fleet(count + 1, planned=4, per_rack=1, racks=2))
        moved = {k for k in before if before[k] != after[k]}
        assert moved and {after[k] for k in moved} == {count}


def test_rows_follow_weights_and_movement_stays_in_changed_subtrees(spark):
    tree = [shards.Shard("a", "a1", 0, 1), shards.Shard("a", "a2", 1, 3), shards.Shard("b", "b1", 2, 4),
            shards.Shard("b", "b2", 3, 0)]
    before = placed(spark, tree)
    counts = Counter(before.values())
    assert 3 not in counts and abs(counts[1] / 4000 - 3 / 8) < 0.04 and abs(counts[2] / 4000 - 0.5) < 0.04
    # Weight moves from one rack of region a to the other; region b is untouched.
    swapped = [shards.Shard("a", "a1", 0, 3), shards.Shard("a", "a2", 1, 1), *tree[2:]]
    after = placed(spark, swapped)
    assert {k for k in before if before[k] == 2} == {k for k in after if after[k] == 2}


def test_null_and_repeated_keys(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), (7, 3), (7, 4)], "key bigint, shard int")
    rows = shards.number_slots(shards.assign(df, shards.fleet(3), "key"), "shard", "key", 4).collect()
    assert len(rows) == 4
    assert len({r.shard for r in rows if r.key is None}) == len({r.shard for r in rows if r.key == 7}) == 1
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_document_shards(spark, root):
    rows = queries.shard_documents(spark, root).collect()
    assert len(rows) == 1000 and {r.shard for r in rows} == set(range(40))
    assert all(r.grown_shard in (r.shard, 40) for r in rows)
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
