"""Services for ``sinks.requests``: Redis hashes and Elasticsearch indices.

Their Python clients are imported in the tasks, and only needed there. Requests set a
field or a document by its id, so that a repeated task changes nothing.
"""

from __future__ import annotations

import json


class RedisHashes:
    """Takes requests ``hash, field, value``."""

    def __init__(self, host: str, port: int = 6379, db: int = 0, password: str | None = None) -> None:
        self.options = {"host": host, "port": port, "db": db, "password": password}

    def client(self):
        import redis
        connection = redis.Redis(**self.options)

        class Hashes:
            def send(self, requests: list[dict]) -> None:
                pipe = connection.pipeline(transaction=True)
                for r in requests:
                    pipe.hset(r["hash"], r["field"], r["value"])
                pipe.execute()

            def close(self) -> None:
                connection.close()

        return Hashes()

    def commit(self, requests: int) -> None:
        """Fields are set as they come."""

    def abort(self) -> None:
        """Fields that were set stay; the next run sets them again."""


class ElasticsearchIndex:
    """Takes requests ``index, doc`` and, for documents that replace an earlier one, ``id``."""

    def __init__(self, hosts: list[str], **options) -> None:
        self.hosts, self.options = hosts, options

    def client(self):
        from elasticsearch import Elasticsearch, helpers
        connection = Elasticsearch(self.hosts, **self.options)

        class Documents:
            def send(self, requests: list[dict]) -> None:
                helpers.bulk(connection, [
                    {"_index": r["index"], "_source": json.loads(r["doc"])} | ({"_id": r["id"]} if r.get("id") else {})
                    for r in requests])

            def close(self) -> None:
                connection.close()

        return Documents()

    def commit(self, requests: int) -> None:
        """Documents are indexed as they come."""

    def abort(self) -> None:
        """Documents that were indexed stay; with ids, the next run replaces them."""
