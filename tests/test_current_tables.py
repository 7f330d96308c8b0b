"""Tables that streams keep current, and carts left for a day."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests import builders as b
from winback.session import work_dir
from winback.streaming import carts
from winback.streaming.common import read_stream, run_until_caught_up
from winback.streaming.current import CurrentTable, replace_rows

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("value", T.StringType())])


def test_a_table_holds_the_latest_row_of_each_key(spark):
    folder, choose, want = work_dir(spark, "test_current"), random.Random(1), {}
    assert CurrentTable(spark, folder, SCHEMA, ["id"]).read().count() == 0
    for batch in range(6):
        rows = {choose.randrange(40): f"{batch}" for _ in range(choose.choice([1, 5, 30]))}
        want |= rows
        # opened anew each time, as after a restart
        table = CurrentTable(spark, folder, SCHEMA, ["id"], buckets=4)
        for _ in range(1 + batch % 2):  # a repeated batch changes nothing
            table.update(spark.createDataFrame([*rows.items()], SCHEMA), replace_rows(["id"]))
        assert dict(map(tuple, table.read().collect())) == want
    table.update(spark.createDataFrame([], SCHEMA), replace_rows(["id"]))
    assert dict(map(tuple, table.read().collect())) == want


def test_a_batch_rewrites_only_its_buckets_and_old_places_are_used_again(spark):
    folder = work_dir(spark, "test_current_files")
    table = CurrentTable(spark, folder, SCHEMA, ["id"], buckets=16)

    def files() -> set[str]:
        return {os.path.join(top, name) for top, _, names in os.walk(f"{folder}/rows") for name in names if name.endswith(".parquet")}

    table.update(spark.range(1000).withColumn("value", F.lit("a")), replace_rows(["id"]))
    first = files()
    assert len(first) == 16
    for value in "bcdef":
        table.update(spark.range(1).withColumn("value", F.lit(value)), replace_rows(["id"]))
        assert len(files()) == 17
    assert len(files() & first) == 15  # one bucket has been written to both of its places
    assert table.read().count() == 1000


def test_a_batch_that_fails_before_its_end_changes_nothing(spark):
    table = CurrentTable(spark, work_dir(spark, "test_current_failure"), SCHEMA, ["id"], buckets=2)
    table.update(spark.range(20).withColumn("value", F.lit("a")), replace_rows(["id"]))
    places = table._places()
    table.update(spark.range(20).withColumn("value", F.lit("b")), replace_rows(["id"]))
    # as if the last step, which says where the new rows are, had not happened
    assert {r.value for r in table._rows(places[1]).collect()} == {"a"}
    assert {r.value for r in table.read().collect()} == {"b"}


def plain_abandoned(rows: list[tuple], wait: int) -> list[tuple]:
    """Brute force over ``(event_id, user, product, type, minute)``."""
    latest = max(r[4] for r in rows)
    found = set()
    for _, user, product, kind, at in rows:
        later = [(k, t) for _, u, p, k, t in rows if (u, p) == (user, product) and at <= t <= at + wait]
        if (kind == "add_to_cart" and user and product and latest >= at + wait
                and not any(k == "purchase" or (k == "add_to_cart" and t > at) for k, t in later)):
            found.add((user, product, b.T0 + dt.timedelta(minutes=at)))
    return sorted(found)


def made_up_events(seed: int, count: int = 250) -> list[tuple]:
    choose = random.Random(seed)
    kinds = ["add_to_cart", "add_to_cart", "purchase", "product_view", "remove_from_cart", "Add_to_cart"]
    rows = [(i, choose.choice(["u1", "u2", "u3", None]), choose.choice(["p1", "p2", None]), choose.choice(kinds),
             choose.choice([0, 60, 1440]) + 240 * choose.randrange(90)) for i in range(count)]
    return rows + choose.choices(rows, k=20)  # and redelivered copies


def test_abandoned_carts_equal_brute_force_for_any_order_and_restarts(spark):
    for seed in (1, 2):
        rows, root = made_up_events(seed), work_dir(spark, "test_carts")
        random.Random(seed).shuffle(rows)
        assert carts.read_abandoned_carts(spark, f"{root}/out").count() == 0
        for i in range(3):  # stopped and started again for each part
            b.events(spark, rows[i::3]).coalesce(1).write.parquet(f"{root}/in/part{i}")
            run_until_caught_up(carts.start_abandoned_carts(read_stream(spark, f"{root}/in/*", "user_events"), f"{root}/out", f"{root}/ck"))
            arrived = [r for k in range(i + 1) for r in rows[k::3]]
            want = plain_abandoned(arrived, 1440)
            assert sorted(map(tuple, carts.read_abandoned_carts(spark, f"{root}/out").collect())) == want
        assert want and sorted(map(tuple, carts.abandoned_carts(b.events(spark, rows)).collect())) == want


def test_a_late_purchase_withdraws_a_reported_cart(spark):
    root = work_dir(spark, "test_late_purchase")
    parts = [[(1, "u", "p", "add_to_cart", 0), (2, "u", "q", "add_to_cart", 0), (3, "x", "y", "product_view", 1440)],
             [(4, "u", "p", "purchase", 1440)]]
    found = []
    for i, part in enumerate(parts):
        b.events(spark, part).write.parquet(f"{root}/in/part{i}")
        run_until_caught_up(carts.start_abandoned_carts(read_stream(spark, f"{root}/in/*", "user_events"), f"{root}/out", f"{root}/ck"))
        found.append(sorted(r.product_id for r in carts.read_abandoned_carts(spark, f"{root}/out").collect()))
    assert found == [["p", "q"], ["q"]]
