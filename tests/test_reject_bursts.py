"""Bursts of rejected requests against plain Python, on requests made up for the test."""

import random
from datetime import datetime, timedelta, timezone

from hirebook.schemas import API_REQUESTS
from hirebook.streaming import reject_bursts

BODIES = {"not json": "payload", '[{"department_name": " "}]': "blank", '[{"department_name": 5}]': "type",
          '[{"department_name": "Sales"}]': None}


def expected(requests, clients, gap):
    by_client = {}
    for request_id, _, at, body in sorted(set(requests), key=lambda r: (r[2], r[0])):
        if BODIES[body] and clients.get(request_id):
            by_client.setdefault(clients[request_id], []).append((at, BODIES[body]))
    out = []
    for client, sent in by_client.items():
        series = [[sent[0]]]
        for before, one in zip(sent, sent[1:]):
            if one[0] - before[0] < gap:
                series[-1].append(one)
            else:
                series.append([one])
        out += [(client, s[0][0], s[-1][0], len(s), sorted({r for _, r in s})) for s in series if len(s) > 1]
    return sorted(out)


def test_bursts_follow_arriving_requests_across_a_restart(spark, tmp_dir):
    rng = random.Random(2)
    first = datetime(2025, 3, 1, tzinfo=timezone.utc)
    requests = [(i, "departments", first + timedelta(minutes=30 * rng.randrange(1500)), rng.choice(list(BODIES))) for i in range(300)]
    requests += [(900 + i, "departments", first + timedelta(days=60, hours=6 * i), "not json") for i in range(3)]  # exactly the gap apart
    clients = {r[0]: rng.choice(["ann", "Ann", "bob", "bob", "bob", None]) for r in requests if r[0] % 20} | dict.fromkeys(range(900, 903), "eve")
    senders = spark.createDataFrame(list(clients.items()), "request_id bigint, client_id string")
    none = spark.createDataFrame([], "department_id bigint, job_id bigint")

    def arrive(rows):
        spark.createDataFrame(rows, API_REQUESTS).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/inbox")
        reject_bursts.run_rejected_requests(spark, f"{tmp_dir}/inbox", senders, none, none, f"{tmp_dir}/checkpoint", f"{tmp_dir}/out")
        found = reject_bursts.bursts(reject_bursts.rejected_requests(spark, f"{tmp_dir}/out")).collect()
        return sorted((r.client_id, r.started_at.astimezone(timezone.utc), r.ended_at.astimezone(timezone.utc), r.requests, r.rules) for r in found)

    assert reject_bursts.bursts(reject_bursts.rejected_requests(spark, f"{tmp_dir}/out")).collect() == []
    gap = timedelta(hours=6)
    assert arrive(requests[:150]) == expected(requests[:150], clients, gap)
    assert arrive(requests[100:]) == expected(requests, clients, gap)  # 50 requests are sent again


def test_late_requests_are_left_out_where_a_limit_is_set(spark, tmp_dir):
    first = datetime(2025, 3, 1, tzinfo=timezone.utc)
    senders = spark.createDataFrame([(i, "ann") for i in range(4)], "request_id bigint, client_id string")
    none = spark.createDataFrame([], "department_id bigint, job_id bigint")
    for batch in ([(0, 48)], [(1, 10), (2, 47)]):
        rows = [(i, "departments", first + timedelta(hours=h), "not json") for i, h in batch]
        spark.createDataFrame(rows, API_REQUESTS).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/inbox")
        reject_bursts.run_rejected_requests(spark, f"{tmp_dir}/inbox", senders, none, none, f"{tmp_dir}/checkpoint", f"{tmp_dir}/out",
                                            max_delay=timedelta(hours=24))
    assert sorted(r.request_id for r in reject_bursts.rejected_requests(spark, f"{tmp_dir}/out").collect()) == [0, 2]
