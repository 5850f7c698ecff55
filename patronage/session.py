"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "patronage.output.dir"


def build_session(app: str = "patronage", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume.

    Adaptive execution re-plans joins and coalesces partitions at run time, and
    its skew-join handling splits the partitions of hot keys (one wholesale
    customer or one large account can hold a large share of the rows).
    The session time zone is UTC so that zone-less timestamps keep their
    wall-clock value when they are parsed or cast.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Uses ``patronage.output.dir`` when set, else the cluster's
    ``spark.checkpoint.dir``. Only when neither is set (a local run or a test)
    a fresh local folder is made and registered as the checkpoint folder.
    """
    conf = spark.conf
    out = conf.get(OUTPUT_CONF, None)
    if out:
        return out
    ckpt = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/") + "/patronage"
    if not re.match(r"local($|\[)", spark.sparkContext.master):
        raise RuntimeError(f"set {OUTPUT_CONF} or spark.checkpoint.dir to a folder that all machines share")
    local = tempfile.mkdtemp(prefix="patronage-")
    spark.sparkContext.setCheckpointDir(os.path.join(local, "checkpoints"))
    spark.conf.set(OUTPUT_CONF, local)
    return local


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the work folder for one run of one job."""
    return f"{work_dir(spark).rstrip('/')}/{job}/{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``checkpoint()`` has a shared folder to write to."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    target = conf_dir or (work_dir(spark).rstrip("/") + "/checkpoints")
    sc.setCheckpointDir(target)
    return target


_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the executors' Python workers.

    Operators that run Python inside tasks (Arrow-batched UDFs, grouped pandas
    functions) call this once per application; it zips the package and hands
    it to ``addPyFile``, as ``--py-files`` would at submit time. Nothing is
    done when the package already reached the executors that way. A cluster
    takes one archive of a name and refuses a second, so threads that fit
    models side by side wait for the first one's.
    """
    import shutil

    sc = spark.sparkContext
    app = sc.applicationId
    with _SHIPPING:
        if app in _SHIPPED:
            return
        submitted = sc.getConf().get("spark.submit.pyFiles", "") or ""
        if "patronage" not in submitted and not any(f.endswith("/patronage.zip") for f in sc.listFiles):
            pkg_dir = os.path.dirname(os.path.abspath(__file__))
            staging = tempfile.mkdtemp(prefix="patronage-pyfiles-")
            archive = shutil.make_archive(os.path.join(staging, "patronage"), "zip",
                                          root_dir=os.path.dirname(pkg_dir), base_dir="patronage")
            sc.addPyFile(archive)
        _SHIPPED.add(app)
