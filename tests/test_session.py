"""The package reaches the executors once, however many threads ask for it."""

from __future__ import annotations

import time
from multiprocessing.pool import ThreadPool

from patronage import session


class Context:
    """Takes archives as a cluster does: a second one of the same name is refused."""

    applicationId = "app-of-this-test"

    def __init__(self):
        self.listFiles = []

    def getConf(self):
        return {}

    def addPyFile(self, path):
        time.sleep(0.05)
        if self.listFiles:
            raise ValueError(f"{path} was already registered with a different path")
        self.listFiles.append(path)


class Session:
    def __init__(self):
        self.sparkContext = Context()


def test_threads_ship_one_archive(monkeypatch):
    monkeypatch.setattr(session, "_SHIPPED", set())
    spark = Session()
    with ThreadPool(6) as pool:
        pool.map(session.ship_package, [spark] * 6)
    assert len(spark.sparkContext.listFiles) == 1
    monkeypatch.setattr(session, "_SHIPPED", set())  # as after a fresh import in the same application
    session.ship_package(spark)
    assert len(spark.sparkContext.listFiles) == 1
