"""Outbox messages and their delivery to webhook endpoints.

Messages are rows ``(endpoint, key, payload)`` with a JSON payload; ``to_json`` leaves
null fields out, so each record shape keeps only its own fields.  Delivery runs on the
executors in Arrow batches (``mapInPandas``) and produces one receipt per message.  A
retried task may send a message again, so delivery is at-least-once: every request
carries the message key for the receiver to drop repeats.
"""

from __future__ import annotations

import hashlib
import json
import os
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow._shipping import ship_by_value

ship_by_value()

FILING_ENDPOINT = "sec-filing"
BATCH_ENDPOINT = "finra-batch"
NEWS_ENDPOINT = "live-news"
FILING_FIELDS = ["ticker", "form_type", "transaction_date", "shares_traded", "transaction_type", "raw_text",
                 "raw_link", "filing_title"]
BATCH_FIELDS = ["date", "records"]
NEWS_FIELDS = ["source", "story_id", "ticker", "all_tickers", "title", "news_link", "published_at"]
RECEIPT_SCHEMA = "endpoint string, key string, ok boolean, status int, error string, sent_at timestamp"


def to_messages(df: DataFrame, endpoint: str, key: str, fields: list[str]) -> DataFrame:
    """Serialise each row's ``fields`` as one JSON message for ``endpoint``."""
    return df.select(F.lit(endpoint).alias("endpoint"), F.col(key).cast("string").alias("key"),
                     F.to_json(F.struct(*fields)).alias("payload"))


def outbox(filings: DataFrame, batches: DataFrame, news: DataFrame) -> DataFrame:
    """All messages of one run: one per filing record, daily batch and news record."""
    return (to_messages(filings, FILING_ENDPOINT, "raw_link", FILING_FIELDS)
            .unionByName(to_messages(batches, BATCH_ENDPOINT, "date", BATCH_FIELDS))
            .unionByName(to_messages(news, NEWS_ENDPOINT, "story_id", NEWS_FIELDS)))


class HttpTransport:
    """POST to ``{base_url}/{endpoint}`` with a token header, once, without retry."""

    def __init__(self, base_url: str, token: str, timeout: float = 10.0, token_header: str = "X-Internal-Token"):
        if not token:
            raise ValueError("a delivery token is required")
        self.base_url = base_url.rstrip("/")
        self.token = token
        self.timeout = timeout
        self.token_header = token_header

    def send(self, endpoint: str, key: str, payload: str) -> tuple[bool, int | None, str | None]:
        req = urllib.request.Request(
            f"{self.base_url}/{endpoint}", data=payload.encode("utf-8"), method="POST",
            headers={"Content-Type": "application/json", self.token_header: self.token, "X-Message-Key": key})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return 200 <= resp.status < 300, resp.status, None
        except urllib.error.HTTPError as e:
            return False, e.code, str(e)
        except (urllib.error.URLError, OSError, ValueError) as e:
            return False, None, str(e)


class FolderTransport:
    """Drop each message as a JSON file in ``{folder}/{endpoint}/``, named by its key.

    Writing the same key again replaces the file, so repeated sends leave one copy.
    The folder is a POSIX path (a mounted shared folder on a cluster); a ``file:`` URI,
    as Spark reports its own folders, is turned into that path.
    """

    def __init__(self, folder: str):
        self.folder = _posix_path(folder)

    def send(self, endpoint: str, key: str, payload: str) -> tuple[bool, int | None, str | None]:
        target = os.path.join(self.folder, endpoint)
        os.makedirs(target, exist_ok=True)
        name = hashlib.sha256(key.encode("utf-8")).hexdigest() + ".json"
        doc = {"endpoint": endpoint, "key": key, "payload": json.loads(payload)}
        tmp = os.path.join(target, f".{name}.{os.getpid()}.tmp")
        with open(tmp, "w", encoding="utf-8") as fh:
            json.dump(doc, fh, ensure_ascii=False)
        os.replace(tmp, os.path.join(target, name))
        return True, 200, None


def _posix_path(path: str) -> str:
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        raise ValueError(f"the folder transport needs a mounted folder, not {path}")
    return path


def deliver(messages: DataFrame, transport) -> DataFrame:
    """Send every message through ``transport`` on the executors; one receipt each.

    A failure of one message is recorded in its receipt and does not stop the others.
    """

    def send_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for endpoint, key, payload in zip(pdf["endpoint"], pdf["key"], pdf["payload"]):
                try:
                    ok, status, error = transport.send(endpoint, key, payload)
                except Exception as e:  # a transport bug must not lose the other receipts
                    ok, status, error = False, None, repr(e)
                out.append((endpoint, key, bool(ok), status, error, pd.Timestamp.now(tz="UTC").floor("us")))
            yield pd.DataFrame(out, columns=["endpoint", "key", "ok", "status", "error", "sent_at"]).astype(
                {"status": "Int32"})

    return messages.mapInPandas(send_all, RECEIPT_SCHEMA)
