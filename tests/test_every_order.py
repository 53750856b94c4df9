"""Every order written once, for any cut into micro-batches and with a micro-batch replayed."""

import random
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import T0, lines_table
from landfall.sources.landings import both_feeds
from landfall.streaming.every_order import EveryOrderJob


def test_each_order_is_written_with_the_first_customer_it_can_have(spark, tmp_path):
    rng = random.Random(11)
    customers, orders, arrivals = [], [], defaultdict(list)
    for f in range(24):
        hour, path = rng.randrange(8), f"/in/{rng.randrange(10**6):06}.csv"
        for n in range(1, 6):
            key = rng.randrange(14 if f % 3 else 12)
            if f % 3 == 0:
                name = f"name {f}-{n}" + "x" * 250 * (key == 8)  # customer 8 is too long for the target
                customers.append((path, n, f"{key},{name},Oslo", T0 + timedelta(hours=hour)))
                arrivals[key].append((hour, 0, path, n, name))
            else:
                orders.append((path, n, f"{100 + key},{key},{n}", T0 + timedelta(hours=hour)))
                arrivals[key].append((hour, 1, path, n, None))
    want = []
    for key, records in arrivals.items():
        name, waiting = None, []
        for hour, side, path, n, new_name in sorted(records, key=lambda r: r[:4]):
            if side == 0:
                want += [(100 + key, key, new_name, "Oslo", Decimal(m), p, m, hour, True) for p, m in waiting]
                name, waiting = new_name, []
            elif name is None:
                waiting.append((path, n))
            else:
                want.append((100 + key, key, name, "Oslo", Decimal(n), path, n, hour, False))
    storable = sorted((r for r in want if len(r[2]) <= 255), key=lambda r: r[5:7])
    assert {r[8] for r in storable} == {True, False} and len(storable) < len(want) < len(orders)

    lines = both_feeds(lines_table(spark, customers), lines_table(spark, orders))
    hours = F.timestamp_diff("HOUR", F.lit(T0), "emitted_at")
    for cuts in ([0, 8], [0, 2, 5, 8]):
        job = EveryOrderJob(spark, str(tmp_path / f"cuts-{len(cuts)}"))
        for batch, (start, end) in enumerate(zip(cuts, cuts[1:])):
            landed = lines.filter((F.col("landed_at") >= F.lit(T0 + timedelta(hours=start))) & (F.col("landed_at") < F.lit(T0 + timedelta(hours=end))))
            for _ in range(1 + (batch == 1)):
                job.process_batch(landed, batch)
        got = job.emitted().withColumn("emitted_at", hours).collect()
        assert sorted(map(tuple, got), key=lambda r: r[5:7]) == storable
        assert job.target.contents().count() == len(storable)
        assert job.target.quarantined().count() == len(want) - len(storable)
