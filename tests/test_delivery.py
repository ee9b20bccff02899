"""Delivery receipts, folder transport and the seen-key table after a batch run."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from tickerflow.operators import sinks
from tickerflow.plans import delivery_jobs

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_one_receipt_per_outbox_message(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    outbox = Counter((r.endpoint, r.key) for r in delivery_jobs.outbox_messages(spark, path).collect())
    receipts = delivery_jobs.webhook_delivery(spark, path).collect()
    assert Counter((r.endpoint, r.key) for r in receipts) == outbox
    assert all(r.ok and r.status == 200 and r.error is None for r in receipts)


def test_folder_transport_takes_a_file_uri(spark):
    target = tempfile.mkdtemp(prefix="tickerflow-delivered-")
    messages = spark.createDataFrame([("live-news", "s1", '{"story_id": "s1"}'),
                                      ("finra-batch", "20240105", '{"date": "20240105", "records": []}')],
                                     "endpoint string, key string, payload string")
    receipts = sinks.deliver(messages, sinks.FolderTransport(f"file:{target}")).collect()
    assert all(r.ok for r in receipts)
    landed = {}
    for endpoint in ("live-news", "finra-batch"):
        for name in os.listdir(os.path.join(target, endpoint)):
            with open(os.path.join(target, endpoint, name), encoding="utf-8") as fh:
                doc = json.load(fh)
            landed[(doc["endpoint"], doc["key"])] = doc["payload"]
    assert landed == {("live-news", "s1"): {"story_id": "s1"},
                      ("finra-batch", "20240105"): {"date": "20240105", "records": []}}


class _FailOnKey:
    """A transport that fails one key, to show the other messages still get receipts."""

    def send(self, endpoint, key, payload):
        if key == "bad":
            raise RuntimeError("transport broke")
        return True, 200, None


def test_a_failing_message_does_not_stop_the_others(spark):
    messages = spark.createDataFrame([("live-news", k, "{}") for k in ["a", "bad", "c"]],
                                     "endpoint string, key string, payload string").coalesce(1)
    got = {r.key: (r.ok, r.status) for r in sinks.deliver(messages, _FailOnKey()).collect()}
    assert got == {"a": (True, 200), "bad": (False, None), "c": (True, 200)}


def test_http_transport_needs_a_token():
    with pytest.raises(ValueError):
        sinks.HttpTransport("http://hooks.invalid", "")


def test_http_transport_posts_once_with_its_token(monkeypatch):
    import io
    import urllib.error

    sent = []

    class Answer(io.BytesIO):
        status = 202

    def answer(request, timeout):
        sent.append((request.get_method(), request.full_url, dict(request.header_items()), request.data, timeout))
        if "bad" in request.full_url:
            raise urllib.error.HTTPError(request.full_url, 503, "busy", {}, None)
        if "gone" in request.full_url:
            raise urllib.error.URLError("no route")
        return Answer()

    monkeypatch.setattr("urllib.request.urlopen", answer)
    transport = sinks.HttpTransport("http://hooks.example/", "made-up-token")  # no such host or token exists
    assert transport.send("news", "k1", '{"a": "é"}') == (True, 202, None)
    assert transport.send("bad", "k2", "{}")[:2] == (False, 503)
    assert transport.send("gone", "k3", "{}")[:2] == (False, None)
    method, url, headers, data, timeout = sent[0]
    assert (method, url, data, timeout) == ("POST", "http://hooks.example/news", '{"a": "é"}'.encode(), 10.0)
    assert headers["X-internal-token"] == "made-up-token" and headers["Content-type"] == "application/json"
    assert len(sent) == 3
